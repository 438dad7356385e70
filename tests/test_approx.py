"""Approximate and sampling queries within their stated error bounds of exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from cellwise.plans import hotel_queries as hq
from cellwise.plans import weather_queries as wq
from helpers import duck_for


def _sf(small_dir, name):
    return os.path.join(os.path.dirname(small_dir), name)


def test_distinct_points_per_day(spark, small_dir):
    d = _sf(small_dir, "sf0.01")
    got = {(r[0], r[1], r[2]): r[3] for r in wq.approx_distinct_points_per_day(spark, d).collect()}
    exact = dict(((y, m, dd), n) for y, m, dd, n in duck_for(d).sql(
        "SELECT year, month, day, count(DISTINCT (lat, lng)) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) "
        "FROM weather GROUP BY ALL").fetchall())
    assert got.keys() == exact.keys()
    errs = [abs(got[k] - v) / max(v, 1) for k, v in exact.items()]
    assert all(got[k] == v for k, v in exact.items() if v <= 100)
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_distinct_hotels_per_country(spark, odd_dir):
    got = {r[0]: r[1] for r in hq.approx_distinct_hotels_per_country(spark, odd_dir).collect()}
    exact = dict(duck_for(odd_dir).sql("SELECT Country, count(DISTINCT Id) FROM hotels GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    ok = [abs(got[k] - v) <= (0.05 * v if v > 1000 else 50) for k, v in exact.items()]
    assert sum(ok) >= 0.95 * len(ok)


def test_temperature_quantiles_ranks(spark, small_dir):
    d = small_dir
    got = {(r[0], r[1], r[2]): r for r in wq.approx_temperature_quantiles(spark, d).collect()}
    keyed = wq.with_geohash(wq.tables.weather(spark, d), "cell", "lat", "lng", 4, drop_null=True) \
        .where(F.col("avg_tmpr_c").isNotNull() & ~F.isnan("avg_tmpr_c"))
    groups = keyed.groupBy("cell", "year", "month").agg(F.sort_array(F.collect_list("avg_tmpr_c")).alias("v"))
    for r in groups.collect():
        vals, n = r["v"], len(r["v"])
        g = got[(r["cell"], r["year"], r["month"])]
        assert g["readings"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == g[col]]
            assert any(abs(rk - target) <= tol for rk in ranks), (r["cell"], col, target, ranks)


def test_heavy_cells(spark, small_dir):
    d = _sf(small_dir, "sf0.01")
    got = {r[0]: r[1] for r in wq.approx_heavy_cells(spark, d).collect()}
    exact = {r[0]: r[1] for r in wq.cell_daily_of(wq.tables.weather(spark, d)).groupBy("cell")
             .agg(F.sum("observations")).collect()}
    n = sum(exact.values())
    assert all(c in got for c, v in exact.items() if v > 0.01 * n)
    assert all(exact[c] >= 0.005 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_sample_weather(spark, small_dir):
    d = _sf(small_dir, "sf0.1")
    a, b = wq.sample_weather(spark, d), wq.sample_weather(spark, d)
    total = wq.tables.weather(spark, d).count()
    n = a.count()
    assert abs(n - 0.01 * total) <= 4 * math.sqrt(total * 0.01 * 0.99)
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(wq.tables.weather(spark, d)).count() == 0


def test_adaptive_cells(spark, small_dir):
    d = _sf(small_dir, "sf0.01")
    out = hq.adaptive_hotel_cells(spark, d, max_hotels=50).collect()
    cells = {r["cell"] for r in out}
    for c in cells:
        assert not any(o != c and o.startswith(c) for o in cells)
    per = {}
    for r in out:
        per[r["cell"]] = per.get(r["cell"], 0) + 1
    assert all(per[r["cell"]] == r["cell_hotels"] for r in out)
    assert all(r["cell_hotels"] <= 50 or r["precision"] == 12 for r in out)
    assert all(len(r["cell"]) == r["precision"] for r in out)
