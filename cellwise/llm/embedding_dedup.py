"""Near-duplicate vectors by cross-polytope hashing.

Vectors are rotated at random by sign flips and fast Hadamard transforms.  The
axes that two rotated copies lie closest to name a bucket; second choices are
probed too.  Vectors that meet in a bucket are compared by exact cosine, in
blocks of bounded size.

Equal vectors are compared once and counted with their number.  Pairs are
never written out: each block gives one row for each linked vector, with its
number of links and one vector of its group, which is all that is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.tables import load, saved
from cellwise.operators.grouping import connected_components

LEAST_COSINE = 0.98
#: A pair at the least cosine misses all tables about once in 700,000 times (64 dimensions).
TABLES = 5
#: Choices of axes in the two rotations of a table: the nearest of each, or the second nearest of one.
_PROBES = ((0, 0), (1, 0), (0, 1))
_BLOCK = 2_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The two signed axes nearest to each vector after a random rotation, as numbers."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    rng, turned = np.random.default_rng(seed), np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    for _ in range(3):
        turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
    return 2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0)


def buckets(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """The buckets of each vector, one for each table and probe; numbers of different tables differ."""
    out = []
    for table in range(tables):
        first, second = (nearest_axes(vectors, 2 * table + k) for k in range(2))
        width = 2 << max(1, (vectors.shape[1] - 1).bit_length())
        out += [(table * width + first[:, i]) * width + second[:, j] for i, j in _PROBES]
    return np.stack(out, axis=1)


def links_in_block(ids: np.ndarray, weights: np.ndarray, units: np.ndarray, keys: np.ndarray, bucket: int,
                   parts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, links, roots) of the vectors that are linked in this block.

    A pair counts only in the smallest bucket that both vectors share, and
    only between different ``parts`` if the block has two.
    """
    close = np.triu(units @ units.T >= least, 1)
    if len(np.unique(parts)) > 1:
        close &= parts[:, None] != parts[None, :]
    a, b = np.nonzero(close)
    if not len(a):  # so it is in most buckets
        return (ids[:0],) * 3
    shared = np.full(len(a), np.iinfo(np.int64).max)
    for column in range(keys.shape[1]):
        same = (keys[a, column, None] == keys[b]).any(axis=1)
        shared[same] = np.minimum(shared[same], keys[a[same], column])
    a, b = a[shared == bucket], b[shared == bucket]
    links = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
    root = np.arange(len(ids))
    while True:
        least_root = root.copy()
        np.minimum.at(least_root, a, root[b])
        np.minimum.at(least_root, b, root[a])
        least_root = least_root[least_root]
        if (least_root == root).all():
            break
        root = least_root
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), ids[root[linked]]


def linked_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                   least: float = LEAST_COSINE) -> DataFrame:
    """(id, n_links, component_id, kept) for every row; ids are whole numbers, each used once.

    Vectors are linked if their labels are equal and their cosine is at least
    ``least``.  Vectors that are null, zero, or hold nulls or non-finite
    numbers are linked with nothing, as are those without a label; so are
    vectors of different lengths.
    """
    table = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                         F.col(label).alias("label"))
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull())
    classes = saved(table.where(sound).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")))

    @F.arrow_udf("array<long>")
    def hashed(vectors: pa.Array) -> pa.Array:
        sizes = np.asarray(pa.compute.list_value_length(vectors))
        out = np.zeros((len(vectors), TABLES * len(_PROBES)), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            out[rows] = buckets(_units(vectors.take(pa.array(rows)), int(size)))
        return pa.array(list(out), pa.list_(pa.int64()))

    members = (classes.withColumn("keys", hashed("vector")).withColumn("bucket", F.explode("keys"))
               .withColumn("kind", F.xxhash64("label", F.size("vector"))))
    sizes = members.groupBy("kind", "bucket").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    parts = F.ceil(F.col("members") / F.lit(_BLOCK))
    members = (members.join(sizes, ["kind", "bucket"]).withColumn("part", F.pmod(F.xxhash64("id"), parts))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
               .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))

    def compare(block: pa.Table) -> pa.Table:
        vectors = block["vector"].combine_chunks()
        ids, weights, part = (np.asarray(block[c]) for c in ("id", "weight", "part"))
        keys = np.asarray(block["keys"].combine_chunks().flatten()).reshape(len(ids), -1)
        found = (ids[:0],) * 3
        if block["low"][0] == block["high"][0] or len(np.unique(part)) > 1:
            found = links_in_block(ids, weights, _units(vectors, len(vectors[0])), keys, block["bucket"][0].as_py(), part, least)
        return pa.table(dict(zip(("id", "links", "root"), found)))

    blocks = members.select("kind", "bucket", "low", "high", "id", "weight", "vector", "keys", "part")
    found = saved(blocks.groupBy("kind", "bucket", "low", "high").applyInArrow(compare, "id long, links long, root long"))
    links = found.select(F.col("id").alias("src"), F.col("root").alias("dst")).where("src <> dst")
    components = connected_components(found.select(F.col("id").alias("node")), links).withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (classes.join(counts, "id", "left").join(components, "id", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (table.join(groups, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def _units(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one size as rows of length 1."""
    rows = np.asarray(vectors.flatten(), np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` with equal labels: vec_id, n_links, component_id, kept."""
    return linked_vectors(load(spark, tables_dir, "embeddings"))
