"""Periods answered from stored daily summaries, against the readings themselves."""

from __future__ import annotations

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellwise.plans import tables
from cellwise.plans.weather_queries import geohash_cells
from cellwise.sources.files import WEATHER_COLUMNS, WEATHER_SCHEMA
from cellwise.streaming.summaries import add_delivery, period_summary


def readings_of(rows):
    """(day, cell, point, reading) of the rows that count."""
    for r in rows:
        try:
            day = dt.date(r.year, r.month, r.day)
        except ValueError:
            continue
        if r.w_geohash is not None and r.avg_tmpr_c is not None and not math.isnan(r.avg_tmpr_c):
            yield day, r.w_geohash, (r.lat, r.lng), r.avg_tmpr_c


def check(answers, readings, periods):
    readings = list(readings)
    latest, groups = max(r[0] for r in readings), defaultdict(list)
    for day, cell, point, reading in readings:
        for p in periods:
            if (latest - day).days < p:
                groups[p, cell].append((reading, point))
    assert {(a.period_days, a.cell) for a in answers} == groups.keys() and len(answers) == len(groups)
    close = 0
    for a in answers:
        group = groups[a.period_days, a.cell]
        values, points = sorted(v for v, _ in group), len({p for _, p in group})
        n = len(values)
        assert (a.readings, a.min_c, a.max_c) == (n, values[0], values[-1])
        assert a.avg_c == pytest.approx(sum(values) / n)
        for percent, value in ((10, a.p10_c), (50, a.p50_c), (90, a.p90_c)):
            rank, slack = -(-percent * n // 100), max(1, n / 100)
            assert bisect_left(values, value) + 1 - slack <= rank <= bisect_right(values, value) + slack and value in values
        close += abs(a.points_est - points) <= max(2, 0.05 * points)
    assert close >= 0.95 * len(answers)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_deliveries_in_any_order(spark, request, folder, tmp_path):
    tables_dir, store, periods = request.getfixturevalue(folder), str(tmp_path / "store"), (7, 30, 365)
    feed = tables.load(spark, tables_dir, "weather_feed")
    parts = {f"feed {i}": feed.where(F.col("file_no") % 2 == i).select(*WEATHER_COLUMNS) for i in range(2)}
    for name in ("feed 1", "all", "feed 0", "feed 1"):
        written = add_delivery(spark, parts.get(name, tables.weather(spark, tables_dir)), store, name)
    assert written == 0
    cells = spark.createDataFrame([], WEATHER_SCHEMA)
    for part in (*parts.values(), tables.weather(spark, tables_dir)):
        cells = cells.unionByName(part)
    path = tmp_path / "tables"
    cells.write.parquet(str(path / "weather.parquet"))
    check(period_summary(spark, store, periods).collect(), readings_of(geohash_cells(spark, str(path)).collect()), periods)


def test_large_cells_and_odd_rows(spark, tmp_path):
    """Made-up readings: a busy cell on several days, others without a reading, a position or a day."""
    rng, day = random.Random(2), dt.date(2020, 3, 1)
    rows = [(9 + rng.randrange(300) / 10_000, 45.1 + rng.randrange(100) / 10_000, None, rng.gauss(10, 8), "", 2020, 2, 27 + i % 3, None)
            for i in range(60_000)]
    rows += [(9.0, 45.1, None, t, "", *d, None) for t, d in ((None, (2020, 3, 1)), (math.nan, (2020, 3, 1)), (5.0, (2020, 2, 30)))]
    rows += [(None, 45.1, None, 5.0, "", day.year, day.month, day.day, None)]
    weather = spark.createDataFrame(rows, WEATHER_SCHEMA)
    tables_dir, store = tmp_path / "tables", str(tmp_path / "store")
    weather.write.parquet(str(tables_dir / "weather.parquet"))
    for i in range(2):
        add_delivery(spark, weather.where(F.pmod(F.hash("avg_tmpr_c"), F.lit(2)) == i), store, str(i))
    check(period_summary(spark, store, (1, 2)).collect(), readings_of(geohash_cells(spark, str(tables_dir)).collect()), (1, 2))
