"""Document quality by the votes of similar labelled documents.

A bounded sample of labelled documents is described by how often each hashed
pair of bytes occurs and how much the text repeats itself.  A truncated
singular value decomposition turns this into short latent vectors, which are
broadcast with their labels.  Every document is then compared with all of
them, in blocks of exact cosine products, and its nearest neighbours vote,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.tables import load
from cellwise.llm.words import WHITE_SPACE, WordHasher, sequence_hashes

#: Labelled documents to learn from, at most; the broadcast model has as many short vectors.
SAMPLE = 4_000
DIMENSIONS = 32
NEIGHBOURS = 15
ACCEPTED_SCORE = 0.3

_PAIR_BITS = 10
_FEATURES = (1 << _PAIR_BITS) + 3
_BLOCK = 512
_words = WordHasher(WHITE_SPACE)


def features(text: str | None) -> np.ndarray:
    """Square roots of shares: of each hashed pair of bytes, and of words and triples of words that repeat."""
    out = np.zeros(_FEATURES, np.float32)
    raw = (text or "").encode()
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    if len(data) > 1:
        pairs = (data[:-1] * np.uint32(257) + data[1:]) * np.uint32(2654435761) >> np.uint32(32 - _PAIR_BITS)
        out[:-3] = np.bincount(pairs, minlength=_FEATURES - 3) / len(pairs)
    words = _words(raw)
    triples = sequence_hashes(words, 3)
    if len(words) > 1:
        out[-3], out[-2] = np.mean(words[1:] == words[:-1]), 1 - len(np.unique(words)) / len(words)
    if len(triples):
        out[-1] = 1 - len(np.unique(triples)) / len(triples)
    return np.sqrt(out)


class NeighbourVote:
    """Latent vectors of labelled texts; scores a text by its nearest ones."""

    def __init__(self, described: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS,
                 neighbours: int = NEIGHBOURS):
        _, directions = np.linalg.eigh(described.T @ described)
        self._directions = directions[:, ::-1][:, :dimensions].astype(np.float32)
        self._vectors, self._labels = self._latent(described), labels.astype(np.float64)
        self._neighbours = min(neighbours, len(labels))

    def _latent(self, described: np.ndarray) -> np.ndarray:
        vectors = described @ self._directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, described: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the neighbours, from 0 to 1; texts like no other get the share of all labels."""
        if not len(self._labels):
            return np.full(len(described), 0.5)
        cosines = self._latent(described) @ self._vectors.T
        nearest = np.argpartition(-cosines, self._neighbours - 1, axis=1)[:, :self._neighbours]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** 4
        total = weights.sum(axis=1)
        votes = (weights * self._labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-9, votes, self._labels.mean()), 0, 1)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text",
        sample: int = SAMPLE) -> NeighbourVote:
    """A model from ``sample`` labelled documents at most, chosen by a hash of their ids; held-out ones take no part."""
    @F.arrow_udf("array<float>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([features(value.as_py()) for value in texts], pa.list_(pa.float32()))

    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(id_column))
              .select(F.col(id_column).alias("__id"), F.col(label).alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(sample))
    known = docs.select(F.col(id_column).alias("__id"), F.col(text).alias("__text")).join(F.broadcast(chosen), "__id")
    rows = known.select("__label", described("__text").alias("x")).toArrow()
    vectors = np.asarray(rows["x"].combine_chunks().flatten(), np.float32).reshape(-1, _FEATURES)
    return NeighbourVote(vectors, np.asarray(rows["__label"], np.float64))


def with_scores(docs: DataFrame, model: NeighbourVote, text: str = "text", score: str = "score") -> DataFrame:
    """All ``docs`` with a column ``score``: how likely label 1 is, from the text alone; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.score(np.stack([features(value.as_py()) for value in texts[i:i + _BLOCK]]))
                     for i in range(0, len(texts), _BLOCK)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return docs.withColumn(score, scores(text))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents`` as learned from ``labels``: doc_id, held_out, score and predicted (0 or 1)."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, load(spark, tables_dir, "labels"))
    return with_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
