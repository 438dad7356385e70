"""Duplicate groups and connected components against a brute-force union-find."""

from __future__ import annotations

import math
import os

from cellwise.operators.grouping import connected_components
from cellwise.plans import hotel_queries as hq


def _fold(s):
    return None if s is None else s.strip().lower()


def _parse(s):
    import re
    if s is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?\s*", s):
        return None
    v = float(s.strip().rstrip("dDfF"))
    return v if math.isfinite(v) and abs(v) < 2 ** 31 else None


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def brute_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        parent.setdefault(r["Id"], r["Id"])
    by_addr, named = {}, []
    for r in rows:
        if r["Address"] is not None and r["City"] is not None and r["Country"] is not None:
            by_addr.setdefault((_fold(r["Address"]), _fold(r["City"]), _fold(r["Country"])), []).append(r["Id"])
        la, lo = _parse(r["Latitude"]), _parse(r["Longitude"])
        if r["Name"] is not None and la is not None and lo is not None:
            named.append((_fold(r["Name"]), (la, lo), r["Id"]))
    for ids in by_addr.values():
        for i in ids[1:]:
            union(ids[0], i)
    for i in range(len(named)):
        for j in range(i + 1, len(named)):
            if named[i][0] == named[j][0] and _km(named[i][1], named[j][1]) <= 0.1:
                union(named[i][2], named[j][2])
    comp = {x: find(x) for x in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {x: (c, sizes[c]) for x, c in comp.items()}


def test_duplicate_groups_match_brute_force(spark, small_dir):
    tables_dir = os.path.join(os.path.dirname(small_dir), "sf0.01")
    rows = spark.read.parquet(os.path.join(tables_dir, "hotels.parquet")).collect()
    want = brute_groups([r.asDict() for r in rows])
    got = {r["Id"]: (r["group_id"], r["group_size"]) for r in hq.hotel_duplicate_groups(spark, tables_dir).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A chain 0-1-2-...-40 plus an isolated node: one component of 41 and one of 1.
    ids = [f"{i:03d}" for i in range(42)]
    nodes = spark.createDataFrame([(i,) for i in ids], "node string")
    edges = spark.createDataFrame([(ids[i + 1], ids[i]) for i in range(40)], "src string, dst string")
    comp = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert {comp[i] for i in ids[:41]} == {"000"} and comp["041"] == "041"


def test_duplicate_groups_made_up_rows(spark):
    # Made-up records: same folded address, same name 50 m apart, same name 5 km apart.
    schema = "Id string, Name string, Country string, City string, Address string, Latitude string, Longitude string"
    rows = [("10", "Alpha", "IT", "Milan", "1 Via Roma", "45.0", "9.0"),
            ("11", "Beta", " it", "MILAN ", "1 via roma ", "46.0", "9.0"),
            ("12", "alpha ", "IT", "Milan", None, "45.00045", "9.0"),
            ("13", "ALPHA", "IT", "Milan", None, "45.05", "9.0"),
            ("14", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    got = {r["Id"]: (r["group_id"], r["group_size"]) for r in hq.duplicate_groups(df).collect()}
    assert got == {"10": ("10", 3), "11": ("10", 3), "12": ("10", 3), "13": ("13", 1), "14": ("14", 1)}
