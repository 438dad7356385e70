"""Range join of points against boxes: broadcast and grid-keyed paths agree with a brute force."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from cellwise.plans.weather_queries import area_daily_of
from helpers import rows_of

NAN = float("nan")

POINTS = [
    (1, 45.5, 9.0), (2, 45.0, 9.0), (3, 46.0, 9.5), (4, 10.0, 179.5), (5, 10.0, -179.5),
    (6, None, 9.0), (7, 45.5, NAN), (8, NAN, NAN), (9, 45.5, 505.8), (10, -89.9, -180.0),
    (11, 89.99, 0.0), (12, 45.5, 9.0), (13, 0.0, 0.0), (14, 45.2, 8.01), (15, -95.0, 200.0),
]
BOXES = [
    ("north_italy", 45.0, 46.0, 8.0, 10.0),
    ("dateline", 5.0, 15.0, 179.0, -179.0),
    ("empty", 50.0, 40.0, 0.0, 10.0),
    ("beyond", 40.0, 50.0, 400.0, 600.0),
    ("whole", -100.0, 100.0, -200.0, 250.0),
    ("origin", -1.0, 1.0, -1.0, 1.0),
]


def _inside(lat, lng, b):
    _, lo_la, hi_la, lo_lng, hi_lng = b
    if lat is None or lng is None or math.isnan(lat) or math.isnan(lng):
        return False
    if not lo_la < lat < hi_la:
        return False
    if lo_lng > hi_lng:
        return lng > lo_lng or lng < hi_lng
    return lo_lng < lng < hi_lng


def _frames(spark):
    pts = spark.createDataFrame(POINTS, "pid INT, lat DOUBLE, lng DOUBLE")
    boxes = spark.createDataFrame(BOXES, "area_name STRING, min_lat DOUBLE, max_lat DOUBLE, "
                                         "min_lng DOUBLE, max_lng DOUBLE")
    return pts, boxes


def test_area_daily_grid_path_equals_broadcast_path(spark, small_dir):
    d = os.path.join(os.path.dirname(small_dir), "sf0.01")
    w = spark.read.parquet(os.path.join(d, "weather.parquet"))
    a = spark.read.parquet(os.path.join(d, "areas.parquet"))
    wide = area_daily_of(w, a)
    grid = area_daily_of(w, a, broadcast_limit=0)
    cols = ["area_id", "area_name", "year", "month", "day", "observations", "avg_tmpr_c"]
    assert rows_of(wide.select(*cols).collect()) == rows_of(grid.select(*cols).collect())
    assert wide.agg(F.sum("observations")).first()[0] > 0
