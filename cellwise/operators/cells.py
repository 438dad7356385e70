"""Joins and statistics keyed by geohash cell.

:func:`join_on_cell` pairs rows of two tables that share a cell.  The
preserved (left) side is the large one, the weather; the other side is the
hotel table.  Two physical strategies:

* **Broadcast hash join** when the right side's measured size is below a
  limit.  The left side is never shuffled, and a hot cell costs nothing
  extra because each task joins only its own slice of the left side.
* **Salted shuffle join** otherwise.  A cell's work is the product of its
  rows on both sides, so one busy cell can hold a large share of the output.
  Per-cell row counts (one pre-aggregated row per cell, at most ``32^p``
  cells) decide how many salts each cell gets; left rows of a cell are
  spread over its salts by a hash of the whole row, and right rows of that
  cell are copied once per salt.  Every (cell, salt) task then carries a
  bounded share of the cell's output.  Left rows without a partner (no cell,
  or a cell that the right side lacks) may go to any task, so the hash alone
  places them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest right side (bytes, as measured by :func:`measured_bytes`) that is
# broadcast to every executor.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
# Output rows a single (cell, salt) task should produce at most.
DEFAULT_ROWS_PER_TASK = 2_000_000
# Per-cell tables are broadcast only while the cell count is provably small:
# at precision 4 there are at most 32^4 = 1,048,576 cells.
MAX_BROADCAST_CELL_PRECISION = 4
_ROW_OVERHEAD_BYTES = 16
_COLUMN_BYTES = 8
# Largest right side (bytes) that :func:`pair_on_cell` broadcasts; beyond it, the order of the pairs decides how large they are stored.
PAIRS_BROADCAST_LIMIT = 16 * 1024 * 1024
# Left rows of a cell that follow one right row, and pairs of a partition, about.
_RUN_ROWS = 10_000
_PARTITION_PAIRS = 8_000_000
# Places for left rows that have no partner.
_FREE_SALTS = 1 << 20


def measured_bytes(df: DataFrame, extra_row_bytes: int = 0) -> int:
    """Bytes ``df`` occupies: text lengths plus 8 bytes per column and row overhead.

    This runs one aggregation over ``df`` (with a partial aggregate per task)
    and returns an exact measure rather than an estimate from file sizes.
    ``extra_row_bytes`` is added per row, for columns a later step appends.
    """
    parts = [F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)).cast("long")
             for field in df.schema.fields if isinstance(field.dataType, T.StringType)]
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _COLUMN_BYTES * len(df.columns) + extra_row_bytes).cast("long")
    for p in parts:
        row_bytes = row_bytes + p
    total = df.agg(F.sum(row_bytes).alias("bytes")).first()["bytes"]
    return int(total or 0)


def spread_out(df: DataFrame, always: bool = False) -> DataFrame:
    """``df`` spread round-robin over the cluster's task slots when it has fewer partitions.

    A large input already arrives in many splits and is left alone; a small
    input in one file (one split) would otherwise push a whole fan-out join
    through a single task.  ``always`` spreads unconditionally, for small
    aggregated inputs: adaptive execution would coalesce their shuffle
    output into very few partitions (it sizes partitions by input bytes and
    cannot see the fan-out that follows), while an explicit partition count
    is kept.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if always or df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def cell_salts(left: DataFrame, right: DataFrame, left_cell: str, right_cell: str,
               rows_per_task: int) -> DataFrame:
    """Cells that both sides have, with the tasks that share their work: (``__salt_cell``, ``__salts``).

    The salt count is ``ceil(left_rows * right_rows / rows_per_task)``,
    capped at the number of left rows of the cell.
    """
    # Null cells drop out at the inner join below (null never equals null).
    lstats = (left.groupBy(F.col(left_cell).alias("__salt_cell"))
              .agg(F.count(F.lit(1)).alias("__l_rows")))
    rstats = (right.groupBy(F.col(right_cell).alias("__salt_cell"))
              .agg(F.count(F.lit(1)).alias("__r_rows")))
    work = F.col("__l_rows") * F.col("__r_rows")
    salts = F.least(F.col("__l_rows"), F.ceil(work / F.lit(rows_per_task))).cast("int")
    return lstats.join(rstats, "__salt_cell").select("__salt_cell", salts.alias("__salts"))


def salted_join(left: DataFrame, right: DataFrame, left_cell: str, right_cell: str, salts: DataFrame,
                how: str = "left") -> DataFrame:
    """Shuffle join on the cell that spreads each cell over several tasks.

    ``salts`` holds every cell that both sides have, as :func:`cell_salts`
    gives them; it may hold more cells of the right side.
    """
    lsalts = salts.select(F.col("__salt_cell").alias("__lsalt_cell"), F.col("__salts").alias("__lsalts"))
    rsalts = salts.select(F.col("__salt_cell").alias("__rsalt_cell"), F.col("__salts").alias("__rsalts"))
    places = F.coalesce(F.col("__lsalts"), F.lit(_FREE_SALTS))
    lkeyed = (left.join(lsalts, left[left_cell] == lsalts["__lsalt_cell"], "left")
              .withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), places).cast("int"))
              .drop("__lsalt_cell", "__lsalts"))
    rkeyed = (right.join(rsalts, right[right_cell] == rsalts["__rsalt_cell"], "left")
              .withColumn("__rsalt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__rsalts"), F.lit(1)) - 1)))
              .drop("__rsalt_cell", "__rsalts"))
    cond = (lkeyed[left_cell] == rkeyed[right_cell]) & (lkeyed["__salt"] == rkeyed["__rsalt"])
    return lkeyed.join(rkeyed, cond, how).drop("__salt", "__rsalt")


def join_on_cell(left: DataFrame, right: DataFrame, left_cell: str, right_cell: str,
                 how: str = "left", precision: int = 4,
                 broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
                 right_bytes: int | None = None,
                 rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                 spread_left: bool = False) -> DataFrame:
    """Rows of ``left`` paired with every ``right`` row of the same non-null cell.

    ``how`` is ``"left"`` (unmatched left rows kept once with null right
    columns) or ``"inner"``.  ``right_bytes`` may be given when the caller
    already knows a bound on the right side's size (for example measured on
    its source); otherwise it is measured.  A ``broadcast_limit`` of 0
    forces the salted shuffle join.  ``spread_left`` always rebalances the
    left side before a broadcast join (see :func:`spread_out`).
    """
    if broadcast_limit > 0:
        size = measured_bytes(right) if right_bytes is None else right_bytes
        if size <= broadcast_limit:
            return spread_out(left, spread_left).join(F.broadcast(right), left[left_cell] == right[right_cell], how)

    salts = cell_salts(left, right, left_cell, right_cell, rows_per_task)
    if precision <= MAX_BROADCAST_CELL_PRECISION:
        salts = F.broadcast(salts)
    return salted_join(left, right, left_cell, right_cell, salts, how)


def pair_on_cell(left: DataFrame, right: DataFrame, left_cell: str, right_cell: str, precision: int = 4,
                 broadcast_limit: int = PAIRS_BROADCAST_LIMIT, right_bytes: int | None = None,
                 rows_per_piece: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The left join of :func:`join_on_cell`, in an order that Parquet stores well.

    Beyond ``broadcast_limit`` each right row is followed by the left rows of
    its cell, so the wide right columns stay the same over long runs.  A cell is
    cut into pieces of about ``rows_per_piece`` pairs: its left rows into shares
    of about :data:`_RUN_ROWS`, its right rows into as many as that leaves, and
    each left share meets each right share once.  A task's pairs are sorted by
    ``left_cell`` if that column is never null and nothing is broadcast, so they can
    be written by cell without another sort.
    """
    if broadcast_limit > 0 and (measured_bytes(right) if right_bytes is None else right_bytes) <= broadcast_limit:
        return join_on_cell(left, right, left_cell, right_cell, precision=precision, broadcast_limit=broadcast_limit, right_bytes=0)

    keyed = left.withColumn("__cell", F.coalesce(left_cell, F.lit("")))
    rights = right.groupBy(F.col(right_cell).alias("__cell")).agg(F.count(F.lit(1)).alias("__r"))
    pairs = F.col("__l") * F.coalesce("__r", F.lit(1))
    left_shares = F.ceil(F.col("__l") / _RUN_ROWS)
    cells = (keyed.groupBy("__cell").agg(F.count(F.lit(1)).alias("__l")).join(rights, "__cell", "left")
             .select("__cell", F.col("__r").isNull().alias("__alone"), pairs.alias("__pairs"), left_shares.alias("__ls"),
                     F.ceil(pairs / left_shares / rows_per_piece).alias("__rs")).checkpoint())
    total = cells.agg(F.sum("__pairs")).first()[0] or 0
    partitions = left.sparkSession.sparkContext.defaultParallelism + total // _PARTITION_PAIRS
    shares = cells.select("__cell", "__ls", "__rs")
    if precision <= MAX_BROADCAST_CELL_PRECISION:
        shares = F.broadcast(shares)

    def own(df: DataFrame, count: str) -> Column:
        return F.pmod(F.xxhash64(*df.columns), F.col(count))

    def each(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    lefts = (keyed.join(shares, "__cell").select("*", each(F.col("__rs")).alias("__other"))
             .select(*left.columns, "__cell", (own(left, "__ls") * F.col("__rs") + F.col("__other")).alias("__piece")))
    rights = (right.withColumn("__cell", F.col(right_cell)).join(shares, "__cell").select("*", each(F.col("__ls")).alias("__other"))
              .select(*right.columns, "__cell", (F.col("__other") * F.col("__rs") + own(right, "__rs")).alias("__piece")))
    # Where a cell has no right row, a row of nulls stands for it.
    alone = cells.where("__alone").select("__cell", each(F.col("__ls") * F.col("__rs")).alias("__piece"))
    rights = rights.unionByName(alone, allowMissingColumns=True)
    # A merge join takes the rows of its first table in turn, each with all its matches.
    key = ["__cell", "__piece"]
    joined = rights.repartition(partitions, *key).hint("merge").join(lefts.repartition(partitions, *key), key)
    kept = [F.col("__cell").alias(c) if c == left_cell and not left.schema[c].nullable else F.col(c) for c in left.columns]
    return joined.select(*kept, *right.columns)
