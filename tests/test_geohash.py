"""Geohash encode, decode and neighbours against known answers and an independent bisection."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellwise.functions.geohash import ALPHABET, explode_neighbors, with_cell_bounds, with_geohash

KNOWN = [(38.66893, -76.87629, "dqc7"), (45.0767, 8.18181, "u0jb"), (0.0, 0.0, "7zzz"),
         (45.0, 9.0, "spyr"), (90.0, 180.0, "zzzz"), (-90.0, -180.0, "0000"),
         (34.4454386, -83.1197032, "dnhg"), (45.4633289, 9.1884242, "u0nd"), (999.0, 1.0, "upbx")]


def bisect(lat: float, lng: float, precision: int) -> str:
    """Brute-force encoder: interval halving, an edge point goes to the lower half, out of range clamps."""
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    val = [min(max(lng, -180.0), 180.0), min(max(lat, -90.0), 90.0)]
    bits, axis, out, acc = 0, 0, [], 0
    for _ in range(5 * precision):
        mid = (lo[axis] + hi[axis]) / 2
        if val[axis] > mid:
            acc = acc * 2 + 1
            lo[axis] = mid
        else:
            acc = acc * 2
            hi[axis] = mid
        bits += 1
        axis = 1 - axis
        if bits % 5 == 0:
            out.append(ALPHABET[acc])
            acc = 0
    return "".join(out)


def test_known_answers(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in KNOWN], "lat double, lng double")
    got = [r["g"] for r in with_geohash(df, "g", "lat", "lng", 4).collect()]
    assert got == [g for _, _, g in KNOWN]


def test_matches_bisection_and_prefix_law(spark):
    rnd = random.Random(5)
    pts = [(rnd.uniform(-95, 95), rnd.uniform(-185, 185)) for _ in range(400)]
    # Points exactly on precision-4 cell edges.
    pts += [(-90 + i * 180 / 1024, -180 + j * 360 / 1024) for i in range(0, 1025, 97) for j in range(0, 1025, 131)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    for p in (1, 4, 5, 12):
        df = with_geohash(df, f"g{p}", "lat", "lng", p)
    for r in df.collect():
        for p in (1, 4, 5, 12):
            assert r[f"g{p}"] == bisect(r["lat"], r["lng"], p), (r["lat"], r["lng"], p)
            assert r["g12"].startswith(r[f"g{p}"])


def test_null_and_nan_give_null(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (1.0, None)], "lat double, lng double")
    assert [r["g"] for r in with_geohash(df, "g", "lat", "lng", 4).collect()] == [None, None, None]


def test_bounds_contain_points(spark):
    rnd = random.Random(9)
    df = spark.createDataFrame([(rnd.uniform(-89, 89), rnd.uniform(-179, 179)) for _ in range(200)],
                               "lat double, lng double")
    b = with_cell_bounds(with_geohash(df, "cell", "lat", "lng", 4), "cell", 4)
    bad = b.where(~((F.col("lat") > F.col("min_lat")) & (F.col("lat") <= F.col("max_lat"))
                    & (F.col("lng") > F.col("min_lng")) & (F.col("lng") <= F.col("max_lng"))))
    assert bad.count() == 0


def test_neighbors(spark):
    df = spark.createDataFrame([("u0nd",), ("zzzz",), ("0000",), ("7zzz",), (None,)], "cell string")
    got = {}
    for r in explode_neighbors(df, "cell", "nb", 4).collect():
        got.setdefault(r["cell"], set()).add(r["nb"])
    assert None not in got
    assert got["u0nd"] == {"u0n3", "u0n6", "u0n7", "u0n9", "u0nc", "u0ne", "u0nf", "u0ng"}
    assert got["zzzz"] == {"bpbn", "bpbp", "zzzw", "zzzx", "zzzy"}
    assert got["7zzz"] == {"7zzw", "7zzx", "7zzy", "ebp8", "ebpb", "kpbn", "kpbp", "s000"}
    assert len(got["0000"]) == 5
