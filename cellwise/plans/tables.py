"""Loading the named input tables from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.sources.files import HOTEL_COLUMNS, conform_weather


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotel directory: seven text columns."""
    return load(spark, tables_dir, "hotels").select(*HOTEL_COLUMNS)


def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather observations in canonical column order and types."""
    return conform_weather(load(spark, tables_dir, "weather"))


def gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "gazetteer")


def areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "areas")
