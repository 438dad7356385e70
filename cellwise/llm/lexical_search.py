"""Ranked lexical search of whole texts by impact vectors in order of length.

A document is a vector of integer impacts over the terms that queries use, a
query one of integer weights; the score is their product.  Documents are
stored in order of vector length.  Neighbours in this order form buckets, and
a query reads a bucket only as far as it must:

* By Cauchy-Schwarz, no score exceeds the product of both lengths.  If that is
  below the lowest score that still ranks, the bucket is skipped.
* Otherwise the query's heaviest terms are taken until the others alone can't
  reach that score.  Only documents with one of these terms are looked at, and
  their exact share plus the bound for the rest must reach it.
* What is left is scored exactly, in integers.

Bounds leave room for rounding, so no document that ranks is ever lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.tables import load, written
from cellwise.llm.words import NOT_ALPHANUMERIC, WordHasher

RESULTS = 20
#: Documents of similar length that are judged together.
BUCKET = 4096
_ROOM = 1 + 1e-9
#: Query text that one pass over the documents serves; longer query sets take more passes.
_BYTES_IN_A_PASS = 4_000_000
_VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


def query_groups(queries: DataFrame, item: str, text: str, bytes_in_a_pass: int) -> Iterator[list[tuple]]:
    """Rows (item, text) of the query table in groups of bounded size."""
    rows, size = [], 0
    for row in queries.select(item, text).toLocalIterator():
        rows.append(tuple(row))
        size += len((row[1] or "").encode()) + 16
        if size >= bytes_in_a_pass:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


class Terms:
    """The distinct terms of a group of queries; each gets a number."""

    def __init__(self, texts: list[str | None]):
        self._hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
        words = [self._hasher((text or "").encode()) for text in texts]
        self.values = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        self.queries = [self._counted(w) for w in words]

    def _counted(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.values):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.values, words), len(self.values) - 1)
        return np.unique(at[self.values[at] == words], return_counts=True)

    def count(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """All terms of a text, then the numbers of those in the queries and how often each occurs."""
        words = self._hasher((text or "").encode())
        return (len(words), *self._counted(words))


def term_counts(docs: DataFrame, terms: Terms, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, terms, counts) for every document with at least one term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows = [(i, *shared.value.count(value.as_py())) for i, value in zip(part[0].to_pylist(), part[1])]
                rows = [row for row in rows if row[1]]
                ends = np.cumsum([0] + [len(row[2]) for row in rows]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0), *(row[k] for row in rows)]), pa.int32()))
                         for k in (2, 3)]
                yield pa.record_batch([pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.int64()),
                                       *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col(doc).cast("long"), text).mapInArrow(count, _VECTORS)


def impact_vectors(counted: DataFrame, documents: int, terms: int) -> DataFrame:
    """(doc_id, terms, impacts, length), stored in falling order of length.

    ``documents`` and ``terms`` are totals of the corpus.
    """
    m = F.lit(75) + F.expr(f"(25 * n * {documents}L) div {terms}L")
    impacts = F.transform("counts", lambda c: F.call_function(
        "div", F.lit(1_000_000_000).cast("long") * c, F.lit(1000).cast("long") * c + 12 * F.col("m")))
    length = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    vectors = (counted.where(F.size("terms") > 0).withColumn("m", m).withColumn("impacts", impacts)
               .withColumn("length", length).select("doc_id", "terms", "impacts", "length"))
    # The id spreads equal texts, which have equal lengths.
    return written(vectors.repartitionByRange(F.col("length").desc(), "doc_id").sortWithinPartitions(F.col("length").desc()),
                   "impact-vectors")


class Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        terms, impacts = (batch.column(k) for k in ("terms", "impacts"))
        self.ids = batch.column("doc_id").to_numpy()
        self.lengths = batch.column("length").to_numpy()
        self.terms = terms.flatten().to_numpy().astype(np.int64)
        self.impacts = impacts.flatten().to_numpy().astype(np.int64)
        sizes = np.diff(terms.offsets.to_numpy())
        self._starts = np.concatenate([[0], np.cumsum(sizes)])
        order = np.argsort(self.terms, kind="stable")
        self._docs_by_term, self._impacts_by_term = np.repeat(np.arange(len(sizes)), sizes)[order], self.impacts[order]
        self._term_starts = np.searchsorted(self.terms[order], np.arange(n_terms + 1))

    def holding(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents that hold a term, and its impacts there."""
        a, b = self._term_starts[term], self._term_starts[term + 1]
        return self._docs_by_term[a:b], self._impacts_by_term[a:b]

    def scores(self, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``weights`` has one integer for each term."""
        sizes = self._starts[places + 1] - self._starts[places]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self._starts[places] - (ends - sizes), sizes)
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[at]] * self.impacts[at])])
        return sums[ends] - sums[ends - sizes]


class Query:
    """One query's weights, heaviest share first, and its best documents so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, n_terms: int, results: int, least: int):
        order = np.argsort(-weights, kind="stable")
        self.terms, self.weights = terms[order], weights[order]
        self.dense = np.zeros(n_terms, np.int64)
        self.dense[terms] = weights
        squares = self.weights.astype(np.float64) ** 2
        #: Length of the query without its first k terms.
        self.rest = np.sqrt(np.concatenate([np.cumsum(squares[::-1])[::-1], [0.0]]))
        self._results, self.least = results, max(1, least)
        self.ids, self.found = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def read(self, bucket: Bucket) -> None:
        """Take over the documents of a bucket that rank among the best."""
        longest = bucket.lengths.max()
        k = int(np.argmax(self.rest * longest * _ROOM < self.least))
        if k == 0:  # even the whole query can't reach the least score
            return
        share, squares = np.zeros(len(bucket.ids)), np.zeros(len(bucket.ids))
        for term, weight in zip(self.terms[:k], self.weights[:k]):
            places, impacts = bucket.holding(term)
            share[places] += float(weight) * impacts
            squares[places] += impacts.astype(np.float64) ** 2
        places = np.flatnonzero(share)
        others = np.sqrt(np.maximum(bucket.lengths[places] ** 2 * _ROOM - squares[places], 0))
        places = places[(share[places] + self.rest[k] * others) * _ROOM >= self.least]
        scores = bucket.scores(places, self.dense)
        good = scores >= self.least
        ids, found = (np.concatenate(x) for x in ((self.ids, bucket.ids[places[good]]), (self.found, scores[good])))
        best = np.lexsort((ids, -found))[:self._results]
        self.ids, self.found = ids[best], found[best]
        if len(best) == self._results:
            self.least = max(self.least, int(self.found[-1]))


def _searcher(queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, results: int, size: int, least: list[int]) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = [Query(*q, n_terms, results, low) for q, low in zip(queries, least)]
        for batch in batches:
            for start in range(0, len(batch), size):
                bucket = Bucket(batch.slice(start, size), n_terms)
                for query in running:
                    query.read(bucket)
        for k, query in enumerate(running):
            yield pa.record_batch([pa.array(np.full(len(query.ids), k), pa.int32()), pa.array(query.ids, pa.int64()),
                                   pa.array(query.found, pa.int64())], ["query", "doc_id", "score"])
    return search


def _ranked(found: DataFrame, results: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= results)


def search(docs: DataFrame, queries: DataFrame, results: int = RESULTS, doc: str = "doc_id", text: str = "text",
           item: str = "item_id", item_text: str = "text", bucket: int = BUCKET,
           bytes_in_a_pass: int = _BYTES_IN_A_PASS) -> DataFrame:
    """The ``results`` highest-scoring documents of every query: item_id, rank, doc_id, score.

    Scores are above 0; equal ones rank by rising ``doc_id``.  Each row of
    ``queries`` is answered, also if its id repeats or is null; one without
    words has no results, and null texts have no words.  Document ids are
    whole numbers; a repeated row counts as another document.
    """
    spark, kind, out = docs.sparkSession, queries.schema[item].dataType, None
    schema = "query int, doc_id long, score long"
    for group in query_groups(queries, item, item_text, bytes_in_a_pass):
        terms = Terms([row[1] for row in group])
        counted = written(term_counts(docs, terms, doc, text), "term-counts")
        total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        n_docs, n_words, n_terms = total[0], total[1] or 1, len(terms.values)
        holding = np.zeros(n_terms, np.int64)
        # One row for each term of this group of queries.
        for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
        asked = [(t, weights[t] * times) for t, times in terms.queries]
        vectors = impact_vectors(counted, n_docs, n_words)
        # The longest vectors give each query a least score, so that all other tasks start with one.
        share = 1 - min(1.0, bucket / max(1, n_docs))
        cut = vectors.agg(F.percentile_approx("length", share)).first()[0]
        first = vectors.where(F.col("length") >= F.lit(cut)).mapInArrow(_searcher(asked, n_terms, results, bucket, [1] * len(asked)), schema)
        least = [1] * len(asked)
        for row in _ranked(first, results).where(F.col("rank") == results).collect():
            least[row["query"]] = row["score"]
        names = spark.createDataFrame([(k, row[0]) for k, row in enumerate(group)], f"query int, item_id {kind.simpleString()}")
        found = _ranked(vectors.mapInArrow(_searcher(asked, n_terms, results, bucket, least), schema), results)
        found = found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    return out


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 ``documents`` that score highest for each ``benchmark`` item: item_id, rank, doc_id, score."""
    return search(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
