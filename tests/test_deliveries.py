"""Taking weather files into a store, against taking in one row after another."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellwise.plans import tables
from cellwise.plans.weather_queries import latest_per_point_day, weather_reason
from cellwise.sources.files import WEATHER_COLUMNS, conform_weather
from cellwise.streaming.deliveries import read_latest_readings, read_ledger, take_in
from helpers import rows_of


def rank(r):
    """The last to arrive comes first, then the smaller readings, missing ones last."""
    return (-r["received_at"].timestamp(), *[(v is None, v or 0.0) for v in (r["avg_tmpr_c"], r["avg_tmpr_f"])])


def plain_ledger(rows, order):
    seen, held, out = set(), {}, {}
    for file_no in order:
        n, before, changed = Counter(), dict(held), set()
        for r in (r for r in rows if r["file_no"] == file_no):
            n["rows"] += 1
            if r["reason"] is not None:
                n["quarantined"] += 1
                continue
            r = {c: None if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in WEATHER_COLUMNS}
            n["redelivered"] += (row := tuple(r.values())) in seen
            seen.add(row)
            at = tuple(r[c] for c in ("lat", "lng", "year", "month", "day"))
            if at not in held or rank(r) < rank(held[at]):
                held[at] = r
                changed.add(at)
        n["replaced"] = len(changed & before.keys())
        n["added"] = len(changed - before.keys())
        out[file_no] = tuple(n[c] for c in ("rows", "quarantined", "redelivered", "added", "replaced"))
    return out


def ledger(spark, store):
    rows = read_ledger(spark, store).collect()
    assert len({r.file_no for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ledger_and_store(spark, request, tmp_path, monkeypatch, folder):
    feed = tables.load(spark, request.getfixturevalue(folder), "weather_feed").where("file_no IS NOT NULL")
    rows = [r.asDict() for r in feed.withColumn("reason", weather_reason()).collect()]
    numbers = sorted({r["file_no"] for r in rows})
    latest = rows_of(latest_per_point_day(conform_weather(feed.where(weather_reason().isNull()))).collect())

    at_once = str(tmp_path / "at-once")
    assert take_in(spark, feed, at_once) == len(numbers)
    assert ledger(spark, at_once) == plain_ledger(rows, numbers)
    assert rows_of(read_latest_readings(spark, at_once).collect()) == latest
    assert spark.read.parquet(f"{at_once}/quarantine").count() == sum(r["reason"] is not None for r in rows)

    # The later half comes first, and the run over the rest stops before its ledger is written.
    parts, half = str(tmp_path / "parts"), numbers[len(numbers) // 2]
    take_in(spark, feed.where(F.col("file_no") >= half), parts)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("cellwise.streaming.deliveries.what_files_brought", _stopped)
        take_in(spark, feed, parts)
    assert take_in(spark, feed, parts) == numbers.index(half)
    assert take_in(spark, feed, parts) == 0
    assert ledger(spark, parts) == plain_ledger(rows, [n for n in numbers if n >= half] + [n for n in numbers if n < half])
    assert rows_of(read_latest_readings(spark, parts).collect()) == latest


def _stopped(*_):
    raise KeyboardInterrupt


def test_files_without_good_rows(spark, small_dir, tmp_path):
    feed = tables.load(spark, small_dir, "weather_feed").limit(5).withColumns({"lat": F.lit(None), "file_no": F.lit(3)})
    store = str(tmp_path)
    assert take_in(spark, feed.limit(0), store) == 0
    assert take_in(spark, feed, store) == 1 and ledger(spark, store) == {3: (5, 5, 0, 0, 0)}
