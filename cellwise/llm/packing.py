"""Packing tokenized documents into fixed windows by non-negative least squares.

Documents longer than a window are cut into full windows and a rest.  For the
rests the planner sees only a histogram of their lengths.  It lists every
combination of up to three lengths that fills a window, finds how often to use
each combination by non-negative least squares against the histogram, rounds
these counts, and packs what is left greedily.  The plan is a few thousand
numbers at most, whatever the size of the corpus; Spark then deals the pieces
out to the planned places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.tables import load, saved
from cellwise.llm.tokens import default_tokenizer, encoder

#: Lengths are planned in steps of this share of a window; a piece may waste less than one step.
STEPS = 256
_PIECES_IN_A_GROUP = 10_000
_PIECE_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                                  ("doc_tokens", pa.int64())]))


class Template(NamedTuple):
    """Sizes (in steps) that share a window, and how many windows are filled so."""

    sizes: tuple[int, ...]
    windows: int


def fitting_combinations(steps: int) -> np.ndarray:
    """All ways to write ``steps`` as a sum of one to three sizes, a row each, largest first, 0 for none."""
    a, b = np.meshgrid(np.arange(steps + 1), np.arange(steps + 1), indexing="ij")
    c = steps - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def nonnegative_least_squares(columns: np.ndarray, target: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """The x >= 0 that brings the sum of x[j] * columns[:, j] closest to ``target`` (active sets)."""
    n = columns.shape[1]
    x, active = np.zeros(n), np.zeros(n, bool)
    tolerance = 1e-9 * max(1.0, np.abs(target).max(initial=0))
    for _ in range(rounds):
        gain = columns.T @ (target - columns @ x)
        gain[active] = 0
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        active[best] = True
        while active.any():
            chosen = np.flatnonzero(active)
            solved = np.linalg.lstsq(columns[:, chosen], target, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[chosen] = solved
                break
            low = solved <= 0
            old = x[chosen]
            step = np.min(old[low] / np.maximum(old[low] - solved[low], 1e-300))
            x[chosen] = old + step * (solved - old)
            active[chosen[low & (x[chosen] <= tolerance)]] = False
            x[~active] = 0
    return x


def plan_windows(histogram: np.ndarray) -> list[Template]:
    """Templates that place every piece; ``histogram[s]`` counts the pieces of size s, of len - 1 steps at most."""
    left = histogram.astype(np.int64).copy()
    steps = len(left) - 1
    plan = [Template((steps,), int(left[steps]))] if left[steps] else []
    left[steps] = 0
    combinations = fitting_combinations(steps)
    present = np.concatenate([[True], left[1:] > 0])
    combinations = combinations[present[combinations].all(axis=1)]
    if len(combinations):
        use = np.zeros((steps + 1, len(combinations)))
        for part in combinations.T:
            np.add.at(use, (part, np.arange(len(combinations))), 1)
        use[0] = 0
        repeats = nonnegative_least_squares(use, left.astype(float))
        for j in np.argsort(-repeats, kind="stable"):
            sizes, times = np.unique(combinations[j][combinations[j] > 0], return_counts=True)
            windows = min(int(round(repeats[j])), int((left[sizes] // times).min()))
            if windows <= 0:
                continue
            left[sizes] -= times * windows
            plan.append(Template(tuple(int(s) for s in combinations[j] if s), windows))
    while left.any():
        sizes, room = [], steps
        rest = left.copy()
        while room and rest[1:room + 1].any():
            size = int(np.flatnonzero(rest[:room + 1])[-1])
            rest[size] -= 1
            sizes.append(size)
            room -= size
        used, times = np.unique(sizes, return_counts=True)
        windows = int((left[used] // times).min())
        left[used] -= times * windows
        plan.append(Template(tuple(sizes), windows))
    return plan


class _Places:
    """Where the k-th piece of each size goes: its window and its place there."""

    def __init__(self, plan: list[Template]):
        rows, first, taken = [], 0, {}
        for sizes, windows in plan:
            for place, size in enumerate(sizes):
                rows.append((size, taken.get(size, 0), first, place))
                taken[size] = taken.get(size, 0) + windows
            first += windows
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self._key, self._from, self._window, self._place = (table[:, 0] << 48) | table[:, 1], *table[:, 1:].T

    def __call__(self, sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = np.searchsorted(self._key, (sizes << 48) | ranks, side="right") - 1
        return self._window[k] + ranks - self._from[k], self._place[k]


def token_pieces(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per piece of a document: id, start, length, ids_crc32 and doc_tokens.

    A document is the ids of its whole text and ``end_id``, so that a null or
    empty one still has a token.  All its pieces but the last fill a window.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(ids: bytes) -> list[dict]:
        return [{"start": i // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": len(ids) // 4}
                for i in range(0, len(ids), 4 * window) for part in (ids[i:i + 4 * window],)]

    @F.arrow_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = encoder(tokenizer).ids
        for batch in batches:
            yield pa.array([cut(ids(value.as_py()) + end) for value in batch], _PIECE_TYPE)

    return docs.select(F.col(id_column), F.explode(split(text)).alias("piece")).select(id_column, "piece.*")


def pack(pieces: DataFrame, window: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """``pieces`` (id, start, length and more) with sequence_id and offset; sequences hold ``window`` tokens at most.

    Pieces of one length are told apart by their rank.  The ranks are counted
    in small groups of pieces first, so a length that most pieces have is no
    burden to any task.  An empty table gives an empty result.
    """
    steps = min(STEPS, window)
    size = F.ceil(F.col("length") * steps / F.lit(window))
    pieces = saved(pieces.withColumn("__size", size))
    groups = max(1, pieces.count() // _PIECES_IN_A_GROUP)
    pieces = pieces.withColumn("__group", F.pmod(F.xxhash64(id_column, "start"), F.lit(groups)))
    counts = pieces.groupBy("__size", "__group").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(steps + 1, np.int64)
    for row in counts.groupBy("__size").agg(F.sum("n").alias("n")).collect():
        histogram[row["__size"]] = row["n"]
    places = pieces.sparkSession.sparkContext.broadcast(_Places(plan_windows(histogram)))

    @F.arrow_udf("struct<sequence_id:long,place:long>")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        found = places.value(sizes.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "place"])

    before = Window.partitionBy("__size").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("__size", "__group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first"))
    within = Window.partitionBy("__size", "__group").orderBy(id_column, "start")
    ranked = pieces.withColumn("__rank", F.row_number().over(within) - 1).join(firsts, ["__size", "__group"])
    placed = ranked.withColumn("__to", place("__size", F.col("__rank") + F.col("__first")))
    earlier = Window.partitionBy("sequence_id").orderBy("__place").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumns({"sequence_id": F.col("__to.sequence_id"), "__place": F.col("__to.place")})
            .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
            .drop("__size", "__group", "__rank", "__first", "__to", "__place"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of up to 2048 tokens, one row per piece.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    return pack(token_pieces(load(spark, tables_dir, "documents"), tokenizer or default_tokenizer()))
