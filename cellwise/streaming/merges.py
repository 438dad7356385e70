"""Upserting weather increments into a stored latest-reading table.

The stored table holds one row per (lat, lng, year, month, day): the reading
that arrived last (ties on ``received_at`` to the smaller Celsius, then
Fahrenheit reading).  It is laid out by day, and a merge rewrites only the
days the increment touches.  Because the rule picks a winner from the union
of stored and incoming rows, merging the same increment again changes
nothing, and increments may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.plans.weather_queries import latest_per_point_day
from cellwise.session import work_path
from cellwise.sources.files import WEATHER_COLUMNS, conform_weather, stored_days, write_by_day, write_parquet


def merge_latest(spark: SparkSession, increment: DataFrame, table: str) -> int:
    """Merge ``increment`` into the latest-reading table at ``table``; return rows rewritten.

    The merged days are first written to a fresh folder under the
    checkpoint folder (a table cannot be overwritten while it is being
    read), then swapped into ``table`` with dynamic partition overwrite.
    """
    inc = conform_weather(increment).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    if (stored := stored_days(spark, table, inc)) is not None:
        inc = inc.unionByName(conform_weather(stored))
    staged = work_path(spark, "merge-latest")
    write_parquet(latest_per_point_day(inc), staged)
    return write_by_day(spark.read.parquet(staged).select(*WEATHER_COLUMNS), table)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    return conform_weather(spark.read.parquet(table))
