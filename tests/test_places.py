"""Hotels as places and weather outlooks, against DuckDB statements and brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from cellwise.functions.geohash import with_geohash
from cellwise.plans import enrichment as en
from cellwise.plans import tables
from cellwise.plans.weather_queries import cell_daily_of
from cellwise.sources.files import HOTEL_COLUMNS


def km(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def plain_groups(places, radius, least):
    """Roles and groups by comparing every pair."""
    near = {i: [j for j in places if km(places[i], places[j]) <= radius] for i in places}
    core = {i for i in places if len(near[i]) >= least}
    group = {}
    for start in sorted(core):
        waiting = [] if start in group else [start]
        while waiting:
            i = waiting.pop()
            if i not in group:
                group[i] = start
                waiting += [j for j in near[i] if j in core]
    out = {}
    for i in places:
        close = [] if i in core else [(km(places[i], places[j]), j) for j in near[i] if j in core]
        out[i] = ("core", group[i]) if i in core else ("edge", group[min(close)[1]]) if close else ("alone", None)
    return out


def test_hotels_that_differ_in_text_only_count_once(spark, small_dir, tmp_path):
    # Made-up rows: one hotel typed with two cities, and one of another name.
    rows = [("1", "Inn", "IT", city, None, "45.1210", "9.70505") for city in ("Lodi", "LODI ")] + [("1", "Inn 2", "IT", "Lodi", None, "45.1210", "9.70505")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HOTEL_COLUMNS)).write.parquet(f"{tmp_path}/hotels.parquet")
    for name in ("weather", "gazetteer"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    daily = en.hotel_daily_weather(spark, str(tmp_path))
    per_day = daily.groupBy("year", "month", "day").count().select("count").distinct().collect()
    assert [r[0] for r in per_day] == [2]
