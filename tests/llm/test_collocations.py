"""Phrase mining against plain counting of every word sequence."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellwise.llm.collocations import document_collocations, frequent_phrases, scored_phrases, top_phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_counts(rows):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    return counts, words


def expected(rows, least=30, results=2000):
    counts, words = plain_counts(rows)
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        around = defaultdict(int)
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], a)
        found = []
        for p, a in frequent.items():
            if 100 * around[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:results])]
    return sorted(out)


def test_equals_plain_counting(spark, middle_dir):
    docs = spark.read.parquet(f"{middle_dir}/documents.parquet").select("lang", "text").collect()
    got = sorted(map(tuple, document_collocations(spark, middle_dir).collect()))
    assert got == expected(docs) and len(got) > 100


@pytest.mark.parametrize("sample,bits", [(0.0, 27), (0.3, 27), (1.0, 27), (0.3, 6)])
def test_result_is_free_of_the_sample(spark, sample, bits):
    # Texts made up for the test: repeats, odd white space, a long text and a phrase across pieces.
    texts = [("en", "New  York\tcity. New York, City new york city"), ("en", None), (None, "new york city"), ("en", ""), ("de", "x"),
             ("en", "a a a a a a"), ("en", "über new york\x0bcity hall"), ("fr", " . , "), ("en", "new york city hall " * 2000)]
    docs = spark.createDataFrame(texts * 5, "lang string, text string").withColumn("count", F.lit(1)).repartition(3)
    frequent = frequent_phrases(docs, least=10, sample=sample, bits=bits).where("size > 0").collect()
    counts, _ = plain_counts(texts * 5)
    assert {(r["lang"], r["phrase"]): r["count"] for r in frequent} == {
        (lang, " ".join(p)): a for lang, f in counts.items() for p, a in f.items() if a >= 10}
    got = top_phrases(frequent_phrases(docs, least=10, sample=sample, bits=bits), results=3).collect()
    assert sorted(map(tuple, got)) == expected(texts * 5, 10, 3)


def test_no_documents(spark):
    assert top_phrases(frequent_phrases(spark.createDataFrame([], "lang string, text string"))).count() == 0


def test_products_beyond_64_bits(spark):
    rows = [("en", 1, "a", 9 * 10**15), ("en", 1, "b", 9 * 10**15 + 1), ("en", 2, "a b", 9 * 10**15)]
    scored = scored_phrases(spark.createDataFrame(rows, "lang string, size int, phrase string, count long")).collect()
    assert [r["score"] for r in scored] == [2_000_000 * 9 * 10**15 // (18 * 10**15 + 1)]
