"""Token counts of whole documents, without moving a word between machines.

Two tiers answer the lookups inside each task.  The first is a broadcast table
with the token counts of pieces (words with their leading space) that are
frequent in a sample of the texts.  The second is a bounded cache in each worker
process, filled by the tokenizer itself when a piece is missing from both.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.tables import load
from cellwise.llm.tokens import default_tokenizer, encoder, pieces

#: A piece is frequent if it makes up this share of all pieces, so there are at most 50,000.
FREQUENT_SHARE = 1 / 50_000
#: A few million pieces, enough to tell the frequent ones; the number doesn't grow with the corpus.
SAMPLED_TEXTS = 10_000
_HELD_AT_ONCE = 400_000
_LONGEST_PIECE = 64


def frequent_pieces(docs: DataFrame, text: str = "text", share: float = FREQUENT_SHARE,
                    sampled: int = SAMPLED_TEXTS) -> list[str]:
    """The pieces that make up at least ``share`` of all pieces of about ``sampled`` random texts.

    Each task counts the pieces of its sampled texts, and the driver adds these
    counts up, so no piece is shuffled.  Where a task holds many, it hands on
    those that reach half the share.  A frequent piece that the sample misses
    costs time later, never a wrong count.
    """
    def summary(seen: Counter, total: int) -> pa.RecordBatch:
        kept = {k: n for k, n in seen.items() if 2 * n >= share * total and len(k) <= _LONGEST_PIECE}
        return pa.RecordBatch.from_pydict({"piece": [None, *kept], "n": [total, *kept.values()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        total = 0
        for batch in batches:
            for value in batch.column(0):
                parts = pieces(value.as_py())[1:]
                seen.update(parts)
                total += len(parts)
                if len(seen) > _HELD_AT_ONCE:
                    yield summary(seen, total)
                    seen, total = Counter(), 0
        if total:
            yield summary(seen, total)

    texts = docs.sample(min(1.0, sampled / max(1, docs.count())), seed=1).where(F.col(text).isNotNull())
    counts = texts.select(text).mapInArrow(count, "piece string, n long").toArrow().group_by("piece").aggregate([("n", "sum")])
    found = dict(zip(counts["piece"].to_pylist(), counts["n_sum"].to_pylist()))
    total = found.pop(None, 0)
    return [piece for piece, n in found.items() if n >= share * total]


class _Lengths(dict):
    """Token counts by piece: the broadcast table, then what this process has looked up."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self._encoder, self._frequent = encoder(path), frequent

    def __missing__(self, piece: str) -> int:
        n = len(self._encoder.encode(" " + piece)) // 4
        if len(piece) <= _LONGEST_PIECE:
            if len(self) >= _HELD_AT_ONCE + len(self._frequent):
                self.clear()
                self.update(self._frequent)
            self[piece] = n
        return n

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        first, *rest = pieces(text)
        return len(self._encoder.encode(first)) // 4 + sum(map(self.__getitem__, rest))


_held: dict[str, _Lengths] = {}


def _lengths(key: str, tokenizer: str, frequent: Broadcast) -> _Lengths:
    """The tables of this process; they outlive a task, but not the next broadcast."""
    if key not in _held:
        _held.clear()
        _held[key] = _Lengths(tokenizer, frequent.value)
    return _held[key]


def token_count(spark: SparkSession, frequent: list[str], tokenizer: str) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its number of tokens; null and empty texts have none.

    ``frequent`` may be any bounded list of pieces, also an empty one.
    """
    known = encoder(tokenizer)
    table = spark.sparkContext.broadcast({p: len(known.encode(" " + p)) // 4 for p in frequent})
    key = uuid.uuid4().hex

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = _lengths(key, tokenizer, table).of
        for batch in batches:
            yield pa.array([of(value.as_py()) for value in batch], pa.int64())

    return count


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Size of each of the ``documents``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``).

    A null text counts as empty.  Other columns of the table play no part.
    """
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = tokenizer or default_tokenizer()
    count = token_count(spark, frequent_pieces(docs), tokenizer)
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count("text").alias("n_tokens"))
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
