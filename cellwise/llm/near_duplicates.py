"""Near-duplicate documents by circulant MinHash and exact comparison.

A document is the set of its five-word shingles.  One permutation puts every
shingle at a place on a large ring; a second one, shifted by one place for
each coordinate, gives all coordinates of the signature.  Documents that agree
on a band of coordinates are candidates, and candidates are linked only if
their full sets are similar enough.

Documents with equal sets are represented by one of them.  In a bucket (the
documents that agree on one band) each member is first compared with one hub,
so a large group of near copies makes as many comparisons as it has members.
In buckets that stay split into several components every pair from different
components is then compared: pair by pair in small buckets, and in large ones
a block of members against another, which gives links and no rows for pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.tables import gathered, load, rows_with_ids, saved
from cellwise.llm.words import WHITE_SPACE, WordHasher, mixed, sequence_hashes
from cellwise.operators.grouping import connected_components

SHINGLE = 5
SIMILARITY_PERCENT = 75
#: A pair at the least similarity misses all bands once in 800,000 times.
BANDS, ROWS = 50, 5

_RING = 1 << 20
_AT_ONCE = 2_000
_SMALL_BUCKET = 32
#: Shingles that a block of members holds on average; each member counts as so many more.
_BLOCK_SHINGLES, _MEMBER_SHINGLES = 500_000, 200
_COLUMNS = 1024
_hasher = WordHasher(WHITE_SPACE, fold_case=True)


def shingles(text: str | None, length: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    words = _hasher((text or "").encode())
    return np.unique(sequence_hashes(words, min(length, max(1, len(words)))))


class CirculantMinHash:
    """Signatures whose coordinates all come from one permutation, shifted place by place."""

    def __init__(self, coordinates: int):
        order = np.argsort(mixed(np.arange(_RING, dtype=np.uint64))).astype(np.uint32)
        ring = np.concatenate([order, order[:coordinates]])
        self._shifted = np.lib.stride_tricks.sliding_window_view(ring, coordinates)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        places = (mixed(hashes) >> np.uint64(44)).astype(np.int64)
        parts = [self._shifted[places[i:i + _AT_ONCE]].min(axis=0) for i in range(0, len(places), _AT_ONCE)]
        return np.minimum.reduce(parts)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of the signature; equal keys mean the same band and coordinates."""
    table = signature.astype(np.uint64).reshape(bands, -1)
    key = mixed(np.arange(1, bands + 1, dtype=np.uint64))
    for column in table.T:
        key = mixed(key ^ column)
    return key.view(np.int64)


def _sketcher(bands: int, rows: int) -> Callable[[Column | str], Column]:
    kind = pa.struct([("n", pa.int64()), ("set_key", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:long,set_key:array<long>,bands:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        minhash = _minhash(bands * rows)
        out = []
        for value in texts:
            found = shingles(value.as_py())
            if not len(found):
                out.append({"n": 0, "set_key": None, "bands": None})
                continue
            key = [found.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(found))]
            out.append({"n": len(found), "set_key": np.array(key, np.uint64).view(np.int64),
                        "bands": band_keys(minhash(found), bands)})
        return pa.array(out, kind)

    return sketch


_minhashes: dict[int, CirculantMinHash] = {}


def _minhash(coordinates: int) -> CirculantMinHash:
    if coordinates not in _minhashes:
        _minhashes[coordinates] = CirculantMinHash(coordinates)
    return _minhashes[coordinates]


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, shingles) of the documents in ``ids``: the hashes of the whole set, sorted, 8 bytes each."""
    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(value.as_py()).tobytes() for value in texts], pa.binary())

    return rows_with_ids(docs, ids, "id").select("id", full_set("text").alias("shingles"))


def similar_pairs(pairs: DataFrame, docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The (src, dst) rows of ``pairs`` whose full shingle sets reach the similarity; ``docs`` has id, n and text."""
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out)

    asked = pairs.select(F.explode(F.array("src", "dst")).alias("id"))
    sets = saved(_full_sets(docs, asked))
    src, dst = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in ("src", "dst"))
    return pairs.join(src, "src").join(dst, "dst").where(similar("src_set", "dst_set")).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          percent: int = SIMILARITY_PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document; ids are whole numbers, each used once.

    Documents are linked if 100 * |shared shingles| >= percent * |all their
    shingles|.  component_id is the smallest id that links lead to, and kept
    marks that document.  Texts that are null or have no word are linked with
    nothing; equal texts always share a component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = saved(docs.select("id", _sketcher(bands, rows)("text").alias("s")).select("id", "s.*"))
    sets = saved(sketches.where(F.col("n") > 0).groupBy("set_key").agg(F.min("id").alias("id")))
    chosen = sketches.join(sets.select("id"), "id", "left_semi")

    members = chosen.select("id", "n", F.explode("bands").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b"))
              .where(F.col("a") < F.col("b")).select("bucket"))
    members = gathered(members.join(shared, "bucket"))
    # The member with most buckets in common with others is closest to the text they all come from.
    common = members.groupBy("id").agg(F.count(F.lit(1)).alias("common"))
    first = _with_hubs(members.join(common, "id").withColumn("component", F.col("id")), F.col("common"), percent)
    components = _components(gathered(similar_pairs(saved(first), docs, percent)))

    placed = (members.join(components.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    parts = placed.groupBy("bucket", "component").agg(
        F.count(F.lit(1)).alias("part"), F.sum(F.col("n") + _MEMBER_SHINGLES).alias("weight"))
    largest = F.max(F.struct("part", "component", "weight"))
    split = (parts.groupBy("bucket").agg(F.sum("part").alias("size"), F.sum("weight").alias("weight"), largest.alias("main"))
             .where(F.col("main.part") < F.col("size")))
    placed = gathered(placed.join(split, "bucket"))
    small, large = (placed.where(x) for x in (F.col("size") <= _SMALL_BUCKET, F.col("size") > _SMALL_BUCKET))
    found = similar_pairs(saved(_all_pairs(small, percent)), docs, percent).union(_links_in_blocks(large, docs, percent))
    # A component goes on as one link for each member, however many links have made it.
    known = components.where("node <> component").select(F.col("node").alias("src"), F.col("component").alias("dst"))
    components = _components(gathered(known.union(found)))

    groups = sets.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return (sketches.join(groups, "set_key", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), links)


def _near_in_size(percent: int) -> Column:
    """Sets can only be similar enough if their sizes are."""
    return 100 * F.least("src_n", "dst_n") >= percent * F.greatest("src_n", "dst_n")


def _with_hubs(members: DataFrame, rank: Column, percent: int) -> DataFrame:
    """(src, dst): each member and the highest ranked one of its bucket, unless they share a component."""
    ranked = members.withColumn("__rank", rank)
    hub = F.max_by(F.struct("id", "n", "component"), F.struct("__rank", "id")).alias("hub")
    return (ranked.join(ranked.groupBy("bucket").agg(hub), "bucket")
            .select(F.col("id").alias("src"), F.col("n").alias("src_n"), "component", F.col("hub.id").alias("dst"),
                    F.col("hub.n").alias("dst_n"), F.col("hub.component").alias("other"))
            .where((F.col("component") != F.col("other")) & _near_in_size(percent)).select("src", "dst").distinct())


def _all_pairs(members: DataFrame, percent: int) -> DataFrame:
    """(src, dst): every pair of members of one bucket in different components; for buckets of bounded size."""
    src, dst = (members.select("bucket", F.col("id").alias(x), F.col("n").alias(f"{x}_n"),
                               F.col("component").alias(f"{x}_component")) for x in ("src", "dst"))
    return (src.join(dst, "bucket").where((F.col("src") < F.col("dst")) & _near_in_size(percent)
                                          & (F.col("src_component") != F.col("dst_component")))
            .select("src", "dst").distinct())


def _links_in_blocks(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """(src, dst): links between the components of each bucket, at least one for a member and a component it is linked to.

    Members outside the largest component meet all members, a block of each at
    a time.  A task holds two blocks, however large the bucket is.
    """
    @F.arrow_udf("array<struct<src:long,dst:long>>")
    def links(strays: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for left, right in zip(strays, others):
            left, right = left.values, right.values
            shared, sizes = shared_counts(left.field("shingles"), right.field("shingles")), right.field("n").to_numpy()
            ids, components = right.field("id").to_numpy(), right.field("component").to_numpy()
            found = []
            for row, src, n, component in zip(shared, *(left.field(x).to_numpy() for x in ("id", "n", "component"))):
                linked = np.flatnonzero((100 * row >= percent * (n + sizes - row)) & (components != component))
                _, first = np.unique(components[linked], return_index=True)
                found += [{"src": src, "dst": dst} for dst in ids[linked[first]]]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())])))

    strays, others = (F.ceil(x / _BLOCK_SHINGLES) for x in (F.col("weight") - F.col("main.weight"), F.col("weight")))

    def place(stray: bool, a: Column, b: Column) -> Column:
        return F.struct(F.lit(stray).alias("stray"), a.alias("a"), b.alias("b"))

    own_a, own_b = (F.pmod(F.xxhash64("id"), x) for x in (strays, others))
    as_other = F.transform(F.sequence(F.lit(0), strays - 1), lambda a: place(False, a, own_b))
    as_stray = F.transform(F.sequence(F.lit(0), others - 1), lambda b: place(True, own_a, b))
    places = F.when(F.col("component") == F.col("main.component"), as_other).otherwise(F.concat(as_other, as_stray))
    rows = (members.select("bucket", "id", "n", "component", F.explode(places).alias("at"))
            .join(saved(_full_sets(docs, members.select("id"))), "id"))
    row = F.struct("id", "n", "component", "shingles")
    blocks = rows.groupBy("bucket", "at.a", "at.b").agg(F.collect_list(F.when(F.col("at.stray"), row)).alias("strays"),
                                                        F.collect_list(F.when(~F.col("at.stray"), row)).alias("others"))
    return blocks.select(F.explode(links("strays", "others")).alias("link")).select("link.*")


def shared_counts(left: pa.BinaryArray, right: pa.BinaryArray) -> np.ndarray:
    """How many hashes each set on the left has in common with each on the right."""
    sides = []
    for sets in (left, right):
        arrays = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets]
        owners = np.repeat(np.arange(len(arrays)), [len(x) for x in arrays])
        hashes = np.concatenate([np.zeros(0, np.uint64), *arrays])
        order = np.argsort(hashes)
        sides.append((hashes[order], owners[order]))
    common = np.intersect1d(sides[0][0], sides[1][0])
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS):
        columns = common[start:start + _COLUMNS]
        holds = []
        for (hashes, owners), sets in zip(sides, (left, right)):
            low, high = np.searchsorted(hashes, columns[0]), np.searchsorted(hashes, columns[-1], "right")
            column = np.minimum(np.searchsorted(columns, hashes[low:high]), len(columns) - 1)
            known = columns[column] == hashes[low:high]
            table = np.zeros((len(sets), len(columns)), np.float32)
            table[owners[low:high][known], column[known]] = 1
            holds.append(table)
        counts += (holds[0] @ holds[1].T).astype(np.int64)
    return counts


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: doc_id, n_shingles, component_id, kept."""
    return near_duplicate_groups(load(spark, tables_dir, "documents"))
