"""Refreshing a stored enrichment, against enriching everything anew."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.operators.cells import pair_on_cell
from cellwise.plans import tables
from cellwise.plans.enrichment import enrich


def files(folder) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def assert_equal(a: DataFrame, b: DataFrame):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(params=["small_dir", "odd_dir"])
def inputs(spark, request):
    folder = request.getfixturevalue(request.param)
    return tables.hotels(spark, folder), tables.weather(spark, folder), tables.gazetteer(spark, folder)


def _second_call_stops(stopped):
    from pyspark.sql import DataFrameWriter
    plain, calls = DataFrameWriter.partitionBy, []

    def partition_by(self, *columns):
        calls.append(columns)
        return plain(self, *columns) if len(calls) == 1 else stopped()
    return partition_by


def test_pairs_come_sorted_by_folder(spark):
    hotels = spark.range(20).select(F.col("id").alias("hotel"), F.concat(F.lit("cell-"), F.col("id") % 5).alias("h_folder"))
    rows = spark.range(100).select("id", F.coalesce(F.concat(F.lit("cell-"), F.col("id") % 10), F.lit("none")).alias("folder"))
    pairs = pair_on_cell(rows, hotels, "folder", "h_folder", broadcast_limit=0)
    assert pairs.count() == 50 * 4 + 50 and pairs.where("folder != h_folder").isEmpty()
    # Writing by folder asks for this order, which the join leaves already.
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (pairs, pairs.sortWithinPartitions("folder"))]
    assert plans[0].count("Sort [") == plans[1].count("Sort [") == 2
