"""Taking arriving weather files into a store of the latest readings.

A store is a folder of four tables: ``accepted`` holds the good rows by day and
file, ``quarantine`` the bad ones with their reason, ``latest`` one reading for
each point and day, and ``ledger`` what each file brought.

A file counts as taken in once the ledger lists it, which happens last and for
all files of a run at once.  What a stopped run left is written again by the
next one, so nothing is lost or counted twice.  ``latest`` follows from
``accepted`` alone, so a day that was being replaced at the stop comes back too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.plans.weather_queries import arrival_order, clean, latest_per_point_day, weather_reason
from cellwise.sources.files import (DAY_COLUMNS, WEATHER_COLUMNS, WEATHER_SCHEMA, path_exists, read_weather, stored_days,
                                    write_by_day, write_parquet_by)

_POINT_DAY = ["lat", "lng", *DAY_COLUMNS]


def _with_file(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("file_no").cast("long").alias("file_no"),
                       *[F.col(f.name).cast(f.dataType).alias(f.name) for f in WEATHER_SCHEMA])


def what_files_brought(rows: DataFrame) -> DataFrame:
    """(file_no, unseen, added, replaced) of each new file, as if taken in one by one by rising number.

    ``rows`` are good rows with ``file_no`` and ``new``, false for files taken in
    before.  ``unseen`` counts the different rows that no earlier file held,
    ``added`` the points and days without an earlier reading, and ``replaced``
    those whose latest reading the file changed in any column.  Null and NaN
    readings are the same.
    """
    turn = F.struct("new", F.when(F.col("new"), F.col("file_no")).alias("file_no"))
    rows = rows.withColumns({"avg_tmpr_c": clean("avg_tmpr_c"), "avg_tmpr_f": clean("avg_tmpr_f"), "turn": turn})
    first = rows.groupBy(*WEATHER_COLUMNS).agg(F.min("turn").alias("turn"))
    unseen = first.where("turn.new").groupBy("turn.file_no").agg(F.count(F.lit(1)).alias("unseen"))
    # A file has one best reading for each point and day, so a busy point leaves few rows to compare.
    best = rows.groupBy(*_POINT_DAY, "turn").agg(F.min(arrival_order()).alias("best"))
    earlier = Window.partitionBy(*_POINT_DAY).orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    changes = (best.withColumn("held", F.min("best").over(earlier)).where("turn.new").groupBy("turn.file_no")
               .agg(F.count_if(F.col("held").isNull()).alias("added"), F.count_if(F.col("best") < F.col("held")).alias("replaced")))
    return unseen.join(changes, "file_no")


def take_in(spark: SparkSession, feed: DataFrame, store: str) -> int:
    """Take the files of ``feed`` that the ledger lacks into ``store``; return their number.

    ``feed`` has the weather columns and ``file_no``, which must not be null.
    Files of one call count by rising number.  The order of files changes the
    ledger, but not the latest readings.
    """
    ledger, accepted = f"{store}/ledger", f"{store}/accepted"
    taken = read_ledger(spark, store).select("file_no") if path_exists(spark, ledger) else spark.createDataFrame([], "file_no long")
    new = _with_file(feed).join(taken, "file_no", "left_anti").withColumn("reason", weather_reason())
    files = new.groupBy("file_no").agg(F.count(F.lit(1)).alias("rows"), F.count("reason").alias("quarantined")).checkpoint()
    if files.isEmpty():
        return 0
    good = new.where(F.col("reason").isNull()).drop("reason")
    write_parquet_by(new.where(F.col("reason").isNotNull()).hint("rebalance", "file_no"), f"{store}/quarantine", "file_no", keep_others=True)
    write_parquet_by(good.hint("rebalance", *DAY_COLUMNS), accepted, [*DAY_COLUMNS, "file_no"], keep_others=True)

    turns = taken.withColumn("new", F.lit(False)).unionByName(files.select("file_no", F.lit(True).alias("new")))
    stored = stored_days(spark, accepted, good)
    rows = (good if stored is None else _with_file(stored)).join(turns, "file_no")
    write_by_day(latest_per_point_day(rows), f"{store}/latest")
    brought = files.join(what_files_brought(rows), "file_no", "left").na.fill(0)
    # One file, so that the ledger gets all of these rows or none.
    (brought.select("file_no", "rows", "quarantined", (F.col("rows") - F.col("quarantined") - F.col("unseen")).alias("redelivered"),
                    "added", "replaced").repartition(1).write.mode("append").parquet(ledger))
    return files.count()


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """What each file brought: file_no, rows, quarantined, redelivered, added, replaced."""
    return spark.read.parquet(f"{store}/ledger")


def read_latest_readings(spark: SparkSession, store: str) -> DataFrame:
    """The latest good reading of each point and day."""
    return read_weather(spark, f"{store}/latest")
