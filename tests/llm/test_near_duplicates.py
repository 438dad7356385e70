"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from cellwise.llm.near_duplicates import CirculantMinHash, document_near_duplicates, near_duplicate_groups, shared_counts


def shingle_set(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def groups_by_brute_force(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 3 * len(x) <= 4 * len(y) and 3 * len(y) <= 4 * len(x) and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_texts(seed, copies, edits):
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(900)]
    texts = [None, "", " \n ", "two words", "Two  WORDS", "two", "ÉÉ a b c d", "éé a b c d"]
    for _ in range(6):
        base = rng.choices(words, k=rng.randint(40, 160))
        texts.append(" ".join(base))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    texts += texts[-3:] + [" ".join(words * 12)]
    rng.shuffle(texts)
    return {3 * i: t for i, t in enumerate(texts)}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_groups_equal_brute_force(spark):
    texts = made_up_texts(1, copies=45, edits=7)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, id int, n int")
    assert result(near_duplicate_groups(docs)) == groups_by_brute_force(texts)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_query_on_tables(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert result(document_near_duplicates(spark, small_dir)) == groups_by_brute_force({r[0]: r[1] for r in rows})


def test_signature_estimates_similarity():
    minhash, rng = CirculantMinHash(250), np.random.default_rng(2)
    values = rng.integers(0, 2**64, 1300, np.uint64)
    estimate = np.mean(minhash(values[:1000]) == minhash(values[300:]))
    assert abs(estimate - 700 / 1300) < 0.12


def test_shared_counts_equal_set_intersections():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 3000, n, np.uint64)) for n in (0, 1, 500, 2500, 2500, 9000)]
    blocks = [pa.array([x.tobytes() for x in part], pa.binary()) for part in (sets[:4], sets[2:])]
    expected = [[len(np.intersect1d(a, b)) for b in sets[2:]] for a in sets[:4]]
    assert shared_counts(*blocks).tolist() == expected


def test_large_bucket_in_two_halves_is_joined_by_its_one_link(spark):
    """Two families of copies that share a bucket are linked only through a text between them."""
    words = [f"w{i}" for i in range(240)]
    near = [words[:200] + [f"a{i}"] for i in range(40)] + [words[:160] + words[200:] + [f"b{i}"] for i in range(40)]
    between = [words[:180] + words[200:220]]
    texts = {i: " ".join(t) for i, t in enumerate(near + between)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = result(near_duplicate_groups(docs))
    assert found == groups_by_brute_force(texts)
    assert {component for _, component, _ in found.values()} == {0}
