"""Removed passages against looking up every window of words."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cellwise.llm import substring_dedup
from cellwise.llm.substring_dedup import documents_without_repeats, drop_repeated_passages


def expected(rows, window=20):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        kept = [w for k, w in enumerate(words) if k not in gone]
        out[i] = (len(words), len(gone), " ".join(kept))
    return out


@pytest.mark.parametrize("at_once", [2_000_000, 40])
def test_repeats_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(substring_dedup, "_AT_ONCE", at_once)
    rng = random.Random(8)
    words = [f"W{i}ß" for i in range(300)] + ["same"]
    passages = [rng.choices(words, k=n) for n in (19, 20, 21, 35, 60, 140)]
    texts = [None, "", " \n", "same " * 70, "same " * 20, "same " * 19, "a\x85b\xa0c " * 30]
    for _ in range(60):
        parts = [rng.choices(words, k=rng.randint(0, 30)) for _ in range(3)]
        parts.insert(1, rng.choice(passages)[rng.randint(0, 3):])
        parts.insert(3, rng.choice(passages))
        texts.append("".join(w + rng.choice([" ", "\n", "\t "]) for p in parts for w in p))
    texts += texts[5:20] + [" ".join(words * 70)]
    rng.shuffle(texts)
    rows = [(i * 7, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int").repartition(5)
    assert {r.doc_id: tuple(r)[1:] for r in drop_repeated_passages(docs).collect()} == expected(rows)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_query_on_tables(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, small_dir).collect()}
    assert got == {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in expected(rows).items()}
