"""Ranked lexical search against a plain scoring of every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellwise.llm import lexical_search
from cellwise.llm.lexical_search import benchmark_search, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, results=20):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in counted:
            m = 75 + 25 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                found.append((-score, i))
        out += [(item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(found)[:results])]
    return sorted(out, key=str)


def test_equals_plain_scoring(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    got = sorted(map(tuple, benchmark_search(spark, small_dir).collect()), key=str)
    assert got == expected(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())


@pytest.mark.parametrize("bucket,in_a_pass", [(3, 10**6), (4096, 1)])
def test_odd_texts(spark, bucket, in_a_pass):
    # Texts made up for the test; 60 copies tie, one text is very long.
    texts = [None, "", "...", "red fox", "Red FOX fox", "ärger 12 fox", "a b " * 50_000 + "fox", *["the red fox ran"] * 60,
             *[f"word{i} word{i % 7} red" for i in range(80)]]
    items = [(1, "red fox"), (1, "red fox"), (2, None), (3, "..."), (None, "ärger word3 word3 FOX"), (5, "unknown"), (6, "the a b")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("other")).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = search(docs, queries, bucket=bucket, bytes_in_a_pass=in_a_pass)
    assert sorted(map(tuple, found.collect()), key=str) == expected(enumerate(texts), items)
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0


def test_buckets_are_skipped():
    # A query whose least score is out of reach reads no document of the bucket.
    import numpy as np
    import pyarrow as pa

    batch = pa.record_batch([pa.array([1, 2]), pa.array([[0, 1], [1]], pa.list_(pa.int32())),
                             pa.array([[3, 4], [5]], pa.list_(pa.int64())), pa.array([5.0, 5.0])], ["doc_id", "terms", "impacts", "length"])
    bucket = lexical_search.Bucket(batch, 2)
    reads = []
    bucket.holding = lambda term, f=bucket.holding: reads.append(term) or f(term)
    for least, read in ((51, 0), (39, 1), (1, 2)):
        reads.clear()
        query = lexical_search.Query(np.array([0, 1]), np.array([6, 8]), 2, 20, least)
        query.read(bucket)
        assert len(reads) == read
        assert query.ids.tolist() == [i for i, s in ((1, 50), (2, 40)) if s >= least]
