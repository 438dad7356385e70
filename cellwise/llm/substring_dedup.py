"""Removing passages that stand earlier in the corpus, by fixed-block anchors.

Every document is cut into blocks of 10 words, and every run of 10 words in
any document is looked up among these anchors.  Any 20 words in a row hold a
whole block, so a repeat of 20 words or more always hits one.  Hits are then
extended: the windows of 20 words around them are compared with each other.
All places but the very first are found, and words under such windows are
removed: neighbouring windows join to the longest exact repeat.

Both lookups work alike.  A task first settles repeats among its own documents
and sends on one place of each run of words, packed into arrays by hash range.
So a passage that any number of documents share reaches its range once from
each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.tables import load, rows_with_ids, saved
from cellwise.llm.words import WHITE_SPACE, WordHasher, sequence_hashes

WINDOW = 20
#: Windows that a task settles together, and about as many that meet in one hash range.
_AT_ONCE = 2_000_000
_BYTES_IN_A_WORD = 6
_PACKED = "part long, ids binary, sizes binary, hashes binary, starts binary"
_hasher = WordHasher(WHITE_SPACE)


class _Lookup:
    """One exchange of word runs by hash: which places are sent, and which turn out to be hits."""

    def __init__(self, length: int, anchored: bool):
        self.length, self._anchored = length, anchored
        #: Anchors only propose places, so half a hash is enough for them.
        self.hash_type = np.uint32 if anchored else np.uint64

    def places(self, text: str, hits: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of the runs of a text; with ``hits``, only of those that hold a block found there."""
        hashes = sequence_hashes(_hasher(text.encode()), self.length)
        if hits is None:
            return hashes, np.arange(len(hashes), dtype=np.int32)
        reach, at = np.zeros(len(hashes) + 1, np.int64), np.frombuffer(hits, np.int32)
        np.add.at(reach, np.clip(at - (self.length - _block(self.length)), 0, len(hashes)), 1)
        np.add.at(reach, np.minimum(at + 1, len(hashes)), -1)
        starts = np.flatnonzero(np.cumsum(reach)[:-1] > 0)
        return hashes[starts], starts.astype(np.int32)

    def settled_here(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the places to send, one for each run, and of those already known to be hits."""
        order = np.lexsort((starts % self.length != 0, hashes)) if self._anchored else np.argsort(hashes, kind="stable")
        again = hashes[order[1:]] == hashes[order[:-1]]
        later = np.concatenate([np.zeros(min(1, len(order)), np.bool_), again])
        known = later | np.concatenate([again, np.zeros(min(1, len(order)), np.bool_)]) if self._anchored else later
        return np.sort(order[~later]), np.sort(order[known])

    def hits(self, ids: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Indexes of runs that share an anchor with another place, or that stand earlier too."""
        order = np.argsort(hashes)
        equal = hashes[order[1:]] == hashes[order[:-1]]
        again = order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]
        if self._anchored:
            return again[np.isin(hashes[again], hashes[again][starts[again] % self.length == 0])]
        again = again[np.lexsort((starts[again], ids[again], hashes[again]))]
        return again[1:][hashes[again[1:]] == hashes[again[:-1]]]


def _block(window: int) -> int:
    """The longest block of which every window holds a whole one, wherever it starts."""
    return (window + 1) // 2


def _pack_places(texts: list[tuple[int, str, bytes | None]], lookup: _Lookup, parts: int) -> Iterator[tuple]:
    """Rows of ``_PACKED`` for some documents; those without hashes name places already known to be hits."""
    texts.sort(key=lambda row: row[0])
    found = [lookup.places(text, hits) for _, text, hits in texts]
    ids, sizes = np.array([row[0] for row in texts], np.int64), [len(x) for x, _ in found]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in found)])
    starts = np.concatenate([np.zeros(0, np.int32), *(x for _, x in found)])
    owner = np.repeat(np.arange(len(ids)), sizes)

    def row(part: int, at: np.ndarray, sent: bool) -> tuple:
        names, counts = np.unique(owner[at], return_counts=True)
        short = (hashes[at] >> np.uint64(64 - 8 * np.dtype(lookup.hash_type).itemsize)).astype(lookup.hash_type)
        return (part, ids[names].tobytes(), counts.astype(np.int32).tobytes(), short.tobytes() if sent else None, _planes(starts[at]))

    sent, known = lookup.settled_here(hashes, starts)
    if len(known):
        yield row(int(ids[owner[known[0]]] % parts), known, False)
    part = (hashes[sent] % np.uint64(parts)).astype(np.int64)
    by_part = np.argsort(part, kind="stable")
    for at in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1):
        if len(at):
            yield row(int(part[at[0]]), sent[at], True)


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte by byte of equal weight, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(id, starts) for documents (id, text): the places of windows whose words also start earlier.

    Earlier means in a document with a smaller id or before in the same one.
    ``starts`` holds 32-bit numbers.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // (_BYTES_IN_A_WORD * _AT_ONCE))
    anchored = saved(_looked_up(docs.withColumn("hits", F.lit(None).cast("binary")), _Lookup(_block(window), True), parts))
    near = rows_with_ids(docs, anchored.select("id"), "id").join(anchored.withColumnRenamed("starts", "hits"), "id")
    return _looked_up(near, _Lookup(window, False), parts)


def _looked_up(docs: DataFrame, lookup: _Lookup, parts: int) -> DataFrame:
    """(id, starts): the hits of ``lookup`` in documents (id, text, hits)."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            rows = list(_pack_places(held, lookup, parts))
            kinds = (pa.int64(), *[pa.binary()] * 4)
            columns = zip(*rows) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["part", "ids", "sizes", "hashes", "starts"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                held.append(tuple(value.as_py() for value in row))
                size += len(held[-1][1])
                if size > _BYTES_IN_A_WORD * _AT_ONCE:
                    yield packed()
                    held, size = [], 0
        yield packed()

    def settle(places: pa.Table) -> pa.Table:
        rows = [(np.frombuffer(r["ids"], np.int64).repeat(np.frombuffer(r["sizes"], np.int32)), r["hashes"], _numbers(r["starts"]))
                for r in places.select(["ids", "sizes", "hashes", "starts"]).to_pylist()]
        sent = [r for r in rows if r[1] is not None]
        out = [(ids, starts) for ids, hashes, starts in rows if hashes is None]
        if sent:
            ids, starts = (np.concatenate([r[k] for r in sent]) for k in (0, 2))
            found = lookup.hits(ids, np.concatenate([np.frombuffer(r[1], lookup.hash_type) for r in sent]), starts)
            out.append((ids[found], starts[found]))
        ids, starts = (np.concatenate(x) for x in zip(*out))
        slots = ids % parts
        order = np.argsort(slots, kind="stable")
        names, first = np.unique(slots[order], return_index=True)
        return pa.table({"slot": names, "ids": _split(ids[order], first), "starts": _split(starts[order], first)})

    def gather(places: pa.Table) -> pa.Table:
        ids, starts = (np.frombuffer(b"".join(places[c].to_pylist()), kind) for c, kind in (("ids", np.int64), ("starts", np.int32)))
        order = np.argsort(ids, kind="stable")
        names, first = np.unique(ids[order], return_index=True)
        return pa.table({"id": names, "starts": _split(starts[order], first)})

    return (docs.select("id", "text", "hits").mapInArrow(send, _PACKED)
            .groupBy("part").applyInArrow(settle, "slot long, ids binary, starts binary")
            .groupBy("slot").applyInArrow(gather, "id long, starts binary"))


def _split(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of each stretch of ``values`` that begins at ``first``."""
    return pa.array([x.tobytes() for x in np.split(values, first[1:])][:len(first)], pa.binary())


def without_repeats(text: str | None, repeats: bytes | None, copy: bool, window: int = WINDOW) -> tuple[int, list[bytes]]:
    """Number of words of a text, and the words that no repeated window covers."""
    words = (text or "").encode().split()
    if copy:
        return len(words), words if len(words) < window else []
    if not repeats:
        return len(words), words
    covered, starts = np.zeros(len(words) + 1, np.int64), np.frombuffer(repeats, np.int32)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return len(words), list(compress(words, (np.cumsum(covered)[:-1] == 0).tolist()))


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(id, n_words, n_removed, kept) for every document; ids are whole numbers, each used once.

    ``kept`` holds the words that stay, joined by single spaces.  A text that
    is null has no words.  Of equal texts only the first is searched; all
    windows of the others start earlier there.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    present = docs.where(F.col("text").isNotNull())
    same = [F.xxhash64("text"), F.crc32(F.col("text").cast("binary")), F.octet_length("text")]
    keyed = saved(present.select("id", F.struct(*same).alias("key")))
    firsts = keyed.groupBy("key").agg(F.min("id").alias("first"))
    copies = saved(keyed.join(firsts, "key").where(F.col("id") != F.col("first")).select("id"))
    repeats = repeated_windows(rows_with_ids(present, copies, "id", "left_anti"), window)
    result = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def clean(texts: pa.Array, starts: pa.Array, copies: pa.Array) -> pa.Array:
        out = []
        for value, repeated, copy in zip(texts, starts, copies):
            n, kept = without_repeats(value.as_py(), repeated.as_py(), copy.as_py(), window)
            out.append({"n_words": n, "n_removed": n - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(out, result)

    # Only texts with repeats move to where these are listed; the others are cleaned in place.
    repeats = saved(repeats)
    listed = saved(repeats.select("id").union(copies))
    none, no = F.lit(None).cast("binary"), F.lit(False)
    kinds = (rows_with_ids(docs, repeats.select("id"), "id").join(repeats, "id").withColumn("copy", no),
             rows_with_ids(docs, copies, "id").withColumns({"starts": none, "copy": F.lit(True)}),
             rows_with_ids(docs, listed, "id", "left_anti").withColumns({"starts": none, "copy": no}))
    cleaned = (x.select(F.col("id").alias(id_column), clean("text", "starts", "copy").alias("r")) for x in kinds)
    return reduce(DataFrame.union, cleaned).select(id_column, "r.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without repeated passages of 20 words or more: doc_id, n_words, n_removed, kept_sha256."""
    cleaned = drop_repeated_passages(load(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
