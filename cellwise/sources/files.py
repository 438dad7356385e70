"""Readers and writers for the job inputs and outputs.

Hotels arrive as headered CSV with every column read as text; weather and
gazetteer as Parquet, either flat or laid out in ``year=/month=/day=``
folders.  Writers replace their target and report how many rows they wrote,
counted with an :class:`~pyspark.sql.Observation` during the write itself, so
no second pass over the input is needed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOTEL_COLUMNS = ["Id", "Name", "Country", "City", "Address", "Latitude", "Longitude"]
WEATHER_COLUMNS = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date",
                   "year", "month", "day", "received_at"]
DAY_COLUMNS = ["year", "month", "day"]

HOTEL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HOTEL_COLUMNS])
WEATHER_SCHEMA = T.StructType([
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("avg_tmpr_f", T.DoubleType()),
    T.StructField("avg_tmpr_c", T.DoubleType()),
    T.StructField("wthr_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])
GAZETTEER_SCHEMA = T.StructType([
    T.StructField("address_key", T.StringType()),
    T.StructField("match_rank", T.IntegerType()),
    T.StructField("geo_lat", T.DoubleType()),
    T.StructField("geo_lng", T.DoubleType()),
])

# CSV dialect: comma separated, double-quote quoting with doubled quotes
# inside a field (RFC 4180).  A null is written as an empty unquoted field
# and an empty string as "".  On reading, the null marker is a NUL character
# that never occurs in text, so an empty unquoted field (which the parser
# reports as absent) becomes null while a quoted "" stays an empty string.
_CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                     "nullValue": "\u0000", "mode": "PERMISSIVE"}
_CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                      "ignoreLeadingWhiteSpace": "false",
                      "ignoreTrailingWhiteSpace": "false"}


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Headered CSV with every column as STRING, text kept exactly as written.

    ``multi_line`` is only needed when quoted fields contain line breaks; it
    makes each file a single split, so leave it off for large inputs.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_hotels_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The hotel directory from headered CSV files, all seven columns as text."""
    df = read_csv_text(spark, path, multi_line)
    return df.select(*HOTEL_COLUMNS)


def conform_weather(df: DataFrame) -> DataFrame:
    """Weather columns in their canonical order and types.

    Partition discovery appends year/month/day at the end and may type them
    differently from the file columns; this puts every column back.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WEATHER_SCHEMA])


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Weather Parquet, flat or in year=/month=/day= folders, canonical columns.

    Filters on year, month and day prune partition folders when the layout
    has them, and reach the Parquet reader as pushed filters otherwise.
    """
    return conform_weather(spark.read.parquet(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table; any error but a missing one is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def stored_days(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame | None:
    """The part of a table laid out by day that covers the days of ``rows``; None if there is no table yet.

    The days are listed first, so that only their folders are read.  Days with
    a missing part count as one.
    """
    if not path_exists(spark, path):
        return None
    number = F.coalesce(F.col("year") * 10000 + F.col("month") * 100 + F.col("day"), F.lit(-1))
    days = [r[0] for r in rows.select(number).distinct().collect()]
    return spark.read.parquet(path).where(number.isin(days))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet (replacing ``path`` by default); return rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> int:
    """Write headered CSV part files (one file when ``single_file``); return rows written.

    For a single file the rows are shuffled into one partition right before
    the write, so every upstream stage keeps its parallelism (unlike
    ``coalesce(1)``, which would pull the whole plan into one task).
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).options(**_CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def write_csv_by(df: DataFrame, path: str, column: str) -> int:
    """Write headered CSV under one ``column=value`` folder per value, without that column; replace ``path``.

    Each task writes at most one file per value it holds, so a value holding
    a large share of the rows is still written by many tasks in parallel.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").partitionBy(column).options(**_CSV_WRITE_OPTIONS).csv(path))
    return int(obs.get["rows"])


def write_parquet_by(df: DataFrame, path: str, column: str | list[str], keep_others: bool = False,
                     open_files: int | None = None) -> int:
    """Write Parquet under one ``column=value`` folder per value (nested for several columns); replace ``path``.

    With ``keep_others`` only the folders of values in ``df`` are replaced.
    Tasks sort their rows by ``column`` first, unless ``open_files`` allows a
    file for each value at once, which suits a column of few values.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    spark, key = df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(open_files or before))
    try:
        (df.observe(obs, F.count(F.lit(1)).alias("rows"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static")
           .partitionBy(column).parquet(path))
    finally:
        spark.conf.set(key, before)
    return int(obs.get["rows"])


def write_day(df: DataFrame, path: str, day: dt.date) -> int:
    """Replace one day of a table laid out by day with ``df``, also if ``df`` is empty; return rows written."""
    folder = f"{path.rstrip('/')}/year={day.year}/month={day.month}/day={day.day}"
    return write_parquet(df.drop(*DAY_COLUMNS), folder)


def write_by_day(df: DataFrame, path: str) -> int:
    """Write Parquet in year=/month=/day= folders, replacing only the days present.

    Dynamic partition overwrite makes the write idempotent: rerunning a day,
    or rerunning after a stop midway, leaves exactly one copy of that day,
    and days absent from ``df`` keep whatever they held.  Rows meet by day
    first, as each task writes a file for every day it holds; adaptive
    execution splits large days.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    (df.hint("rebalance", *DAY_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*DAY_COLUMNS).parquet(path))
    return int(obs.get["rows"])
