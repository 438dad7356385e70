"""Token ids, token counts and packing, against the tokenizer run on whole texts."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellwise.llm.packing import nonnegative_least_squares, pack, packed_documents, plan_windows, token_pieces
from cellwise.llm.token_counts import document_token_counts, frequent_pieces, token_count
from cellwise.llm.tokens import PieceEncoder

# Texts made up for the test.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n b", "x<|endoftext|> y", "x <|endoftext|>  z",
         "a  b", "don't 'll go", "é è\t \tx", "a\r\n b", "日本語 テキスト", "😀 a", "x" * 5000 + " y",
         "\x1c a \x1c b \x85 c", "word " * 9000, "the same text", "the same text"]


@pytest.fixture(scope="module")
def plain(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def frame(spark, texts):
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece string, n_tokens int").repartition(3)


def test_ids_equal_those_of_whole_texts(tokenizer_path, plain):
    encoder = PieceEncoder(tokenizer_path, capacity=3)
    for text in TEXTS:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == plain(text)


@pytest.mark.parametrize("share", [1.0, 1e-5])
def test_counts(spark, tokenizer_path, plain, share):
    docs = frame(spark, TEXTS)
    count = token_count(spark, frequent_pieces(docs, share=share), tokenizer_path)
    got = {r[0]: r[1] for r in docs.select("doc_id", count("text")).collect()}
    assert got == {i: len(plain(t)) for i, t in enumerate(TEXTS)}


def test_count_query_on_tables(spark, small_dir, plain):
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    for row in document_token_counts(spark, small_dir).collect():
        n = len(plain(texts[row.doc_id]))
        assert tuple(row)[1:] == (len((texts[row.doc_id] or "").encode()), n, n > 1024)


def test_counting_shuffles_nothing(spark, small_dir):
    plan = document_token_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_frequent_pieces(spark):
    docs = frame(spark, ["a the b", "c the d", None, "", "the the the"])
    assert set(frequent_pieces(docs, share=0.5)) == {"the"}
    assert frequent_pieces(docs.limit(0)) == []


def check_packing(rows, texts, plain, window):
    ids = {i: np.array([*plain(t), 1], "<u4") for i, t in texts.items()}
    seen, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == seen[r["doc_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(piece) == r["length"] > 0 and zlib.crc32(piece.tobytes()) == r["ids_crc32"]
        seen[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert dict(seen) == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= window
    return sum(map(len, ids.values())) / (window * len(sequences))


def test_packing_round_trip(spark, tokenizer_path, plain):
    docs = frame(spark, TEXTS)
    rows = pack(token_pieces(docs, tokenizer_path, window=64), window=64).collect()
    check_packing(rows, dict(enumerate(TEXTS)), plain, 64)
    assert pack(token_pieces(docs.limit(0), tokenizer_path)).count() == 0


def test_packing_query_on_tables(spark, small_dir, plain):
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    assert check_packing(packed_documents(spark, small_dir).collect(), texts, plain, 2048) > 0.97


def test_least_squares_meets_its_optimality_conditions():
    rng = np.random.default_rng(3)
    a, b = rng.random((12, 30)), rng.normal(size=12)
    x = nonnegative_least_squares(a, b)
    gradient = a.T @ (a @ x - b)
    assert (x >= 0).all() and (gradient > -1e-7).all() and abs(gradient @ x) < 1e-7


def test_plan_places_every_piece_with_little_padding():
    histogram = np.random.default_rng(5).poisson(300, 65)
    histogram[0] = 0
    plan = plan_windows(histogram)
    placed = np.zeros(65, int)
    for sizes, windows in plan:
        assert sum(sizes) <= 64
        np.add.at(placed, list(sizes), windows)
    assert (placed == histogram).all()
    assert (histogram @ np.arange(65)) / 64 > 0.99 * sum(t.windows for t in plan)
    assert plan_windows(np.zeros(65, int)) == []
