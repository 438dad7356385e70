"""Links between vectors against all cosines."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellwise.llm import embedding_dedup
from cellwise.llm.embedding_dedup import embedding_near_duplicates, linked_vectors


def by_brute_force(rows, least=0.98):
    ids = [r[0] for r in rows]
    sound = [r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])
             for r in rows]
    near = {i: set() for i in ids}
    for a, x, ok in zip(ids, rows, sound):
        for b, y, fine in zip(ids, rows, sound):
            if a < b and ok and fine and x[2] == y[2] and len(x[1]) == len(y[1]):
                u, v = (np.array(z[1], float) for z in (x, y))
                if u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= least:
                    near[a].add(b)
                    near[b].add(a)
    root = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            i = stack.pop()
            if i not in root:
                root[i] = start
                stack += near[i]
    return {i: (len(near[i]), root[i], root[i] == i) for i in ids}


def result(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("block", [2_000, 7])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "_BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = [None, [0.0] * 24, [math.nan] + [1.0] * 23, [None] + [1.0] * 23, [math.inf] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], []]
    for _ in range(8):
        base = rng.normal(size=24)
        vectors += [(base + rng.normal(size=24) * spread).tolist() for spread in rng.choice([0.03, 0.08, 0.15], 14)]
    vectors += vectors[-40:-20] + [vectors[-1]] * 9
    labels = [None if i % 29 == 0 else i % 2 for i in range(len(vectors))]
    rows = [(i, v, l, 1) for i, (v, l) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id int")
    assert result(linked_vectors(table)) == by_brute_force(rows)
    assert linked_vectors(table.limit(0)).count() == 0


def test_query_on_tables(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert result(embedding_near_duplicates(spark, odd_dir)) == by_brute_force([tuple(r) for r in rows])
