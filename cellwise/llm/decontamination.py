"""Finding benchmark passages in training documents by winnowing.

Both sides are reduced to fingerprints: of the hashes of all short word
sequences in a sliding window, the smallest is kept.  Two equal windows keep
the same one, so every shared span as long as a window shares a fingerprint.
Where a document's fingerprint is also a benchmark's, the whole window is
compared, and hits on neighbouring windows merge into longer ones.

Benchmark items shorter than a window have no full one.  They are found by
their first word, then compared as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.tables import load, saved
from cellwise.llm.words import NOT_ALPHANUMERIC, HashSet, WordHasher, sequence_hashes, sequence_hashes_at

WINDOW = 13
GRAM = 5
#: Benchmark text that one pass over the documents looks for; a longer benchmark takes more passes.
_BYTES_IN_A_PASS = 64_000_000
_FOUND = "struct<n_words:long,runs:array<struct<start:long,end:long>>,items:array<string>>"


def fingerprints(words: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> np.ndarray:
    """For each window of words the smallest hash among its sequences of ``gram`` words, by the window's start."""
    least = sequence_hashes(words, gram)
    width, done = window - gram + 1, 1
    if len(least) < width:
        return least[:0]
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


class BenchmarkIndex:
    """Windows of a bounded set of items, to be found in documents."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self._hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
        self._window = window
        self._names = [name for name, _ in items]
        hashes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        marks, firsts = [], []
        for k, (_, text) in enumerate(items):
            words = self._hasher((text or "").encode())
            if not len(words):
                continue
            length = min(window, len(words))
            found = np.unique(sequence_hashes(words, length))
            hashes.setdefault(length, []).append((found, np.full(len(found), k)))
            if length == window:
                marks.append(fingerprints(words, window))
            else:
                firsts.append(words[:1])
        self._fingerprints, self._first_words = (HashSet(np.concatenate([np.zeros(0, np.uint64), *x])) for x in (marks, firsts))
        self._windows = {}
        for length, parts in hashes.items():
            values, owners = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(values, kind="stable")
            self._windows[length] = (values[order], owners[order])

    def find(self, text: str | None) -> dict:
        """Number of words, merged runs of words that benchmark windows cover, and the names of their items."""
        words = self._hasher((text or "").encode())
        starts = {self._window: self._fingerprints.positions(fingerprints(words, self._window))}
        if len(self._first_words.values):
            short = self._first_words.positions(words)
            starts |= {n: short[short <= len(words) - n] for n in self._windows if n < self._window}
        covered, owners = np.zeros(len(words) + 1, np.int64), set()
        for length, at in starts.items():
            if length not in self._windows or not len(at):
                continue
            values, items = self._windows[length]
            hashes = sequence_hashes_at(words, length, at)
            low, high = np.searchsorted(values, hashes), np.searchsorted(values, hashes, side="right")
            hit = at[high > low]
            np.add.at(covered, hit, 1)
            np.add.at(covered, hit + length, -1)
            for a, b in set(zip(low[high > low].tolist(), high[high > low].tolist())):
                owners.update(items[a:b].tolist())
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]]).astype(np.int8)))
        return {"n_words": len(words), "runs": [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()],
                "items": sorted({self._names[k] for k in owners} - {None})}


def benchmark_passes(benchmark: DataFrame, item: str = "item_id", text: str = "text",
                     bytes_in_a_pass: int = _BYTES_IN_A_PASS) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's (name, text) rows in groups of bounded size."""
    rows, size = [], 0
    for name, value in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if rows and size + len(value or "") > bytes_in_a_pass:
            yield rows
            rows, size = [], 0
        rows.append((name, value))
        size += len(value or "")
    yield rows


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text", window: int = WINDOW, bytes_in_a_pass: int = _BYTES_IN_A_PASS,
                        out: str = "found") -> DataFrame:
    """All ``docs`` with a column ``out``: n_words, runs (start, end) of hit words, and the items they come from.

    Runs of one pass are merged; those of several passes may overlap.  Null
    and empty texts have no words.  Items without a name still hit, but aren't
    listed; an item without words hits nothing.  A column that is already
    named ``out`` is replaced.
    """
    spark = docs.sparkSession
    found = None
    for items in benchmark_passes(benchmark, item, item_text, bytes_in_a_pass):
        find = _finder(spark.sparkContext.broadcast(BenchmarkIndex(items, window)))
        if found is None:
            docs, found = docs.withColumn(out, find(text)), F.col(out)
            continue
        docs = saved(docs).withColumn("__more", find(text))
        docs = docs.withColumn(out, F.struct(
            found["n_words"].alias("n_words"), F.concat(found["runs"], "__more.runs").alias("runs"),
            F.array_distinct(F.concat(found["items"], "__more.items")).alias("items"))).drop("__more")
    return docs


def _finder(index: Broadcast) -> Callable[[Column | str], Column]:
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    found = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.find(value.as_py()) for value in texts], found)

    return find


def covered_words(runs: str) -> Column:
    """Number of words in the union of ``runs``."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(runs), start, lambda done, run: F.struct(
        F.greatest(done["end"], run["end"]).alias("end"),
        (done["total"] + F.greatest(F.lit(0), run["end"] - F.greatest(done["end"], run["start"]))).alias("total")),
        lambda done: done["total"])


def _notable(n_hit: Column, n_words: Column, share: int) -> Column:
    return (n_hit > 0) & (share * n_hit >= n_words)


def contaminated(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """``docs`` with n_words, n_hit, items and contaminated: one word in ``share`` or more is hit.

    Columns of ``docs`` with these names are replaced.
    """
    return (with_benchmark_hits(docs, benchmark, out="__found")
            .withColumns({"n_words": F.col("__found.n_words"), "n_hit": covered_words("__found.runs"),
                          "items": F.array_sort("__found.items")}).drop("__found")
            .withColumn("contaminated", _notable(F.col("n_hit"), F.col("n_words"), share)))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """The ``docs`` of which less than one word in ``share`` is hit, with the columns they came with."""
    found = with_benchmark_hits(docs, benchmark, out="__found")
    return found.where(~_notable(covered_words("__found.runs"), F.col("__found.n_words"), share)).drop("__found")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of the ``documents`` is in the ``benchmark``.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids,
    sorted as strings and joined by commas) and contaminated.
    """
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return contaminated(docs, load(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
