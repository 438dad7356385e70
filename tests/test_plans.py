"""Physical-plan properties and the salted join strategy."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from cellwise.operators.cells import join_on_cell, pair_on_cell
from cellwise.plans import enrichment as en
from cellwise.plans import tables
from cellwise.sources.files import GAZETTEER_SCHEMA, HOTEL_SCHEMA, WEATHER_SCHEMA


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_enrichment_plan_is_broadcast_without_python(spark, small_dir):
    df = en.enrich_weather(spark, small_dir)
    df.count()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_salted_join_equals_broadcast_join(spark, odd_dir):
    w = tables.weather(spark, odd_dir)
    h = tables.hotels(spark, odd_dir)
    g = tables.gazetteer(spark, odd_dir)
    broadcast = en.enrich(w, h, g)
    # A tiny per-task budget salts every busy cell into many pieces.
    salted = en.enrich(w, h, g, broadcast_limit=0)
    assert broadcast.exceptAll(salted).count() == 0 and salted.exceptAll(broadcast).count() == 0


def test_salted_join_spreads_a_hot_cell(spark):
    # Made-up rows: one cell holds most of the left side and several right rows.
    left = spark.range(3000).select(F.when(F.col("id") < 2500, F.lit("hot")).otherwise(
        F.concat(F.lit("c"), (F.col("id") % 7).cast("string"))).alias("lc"), F.col("id").alias("lid"))
    left = left.unionByName(spark.createDataFrame([(None, -1)], "lc string, lid long"))
    right = spark.createDataFrame([("hot", i) for i in range(4)] + [("c1", 9)], "rc string, rid long")
    out = join_on_cell(left, right, "lc", "rc", how="left", broadcast_limit=0, rows_per_task=500)
    want = left.join(right, left["lc"] == right["rc"], "left")
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        parts = out.where(F.col("lc") == "hot").groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set(key, "true")
    assert parts > 1


def test_salted_join_spreads_rows_without_a_partner(spark):
    # Made-up rows: no cell, or one that the right side lacks.
    left = spark.range(2000).select(F.when(F.col("id") % 2 == 0, F.lit("far")).alias("lc"), F.col("id").alias("lid"))
    right = spark.createDataFrame([("near", 1)], "rc string, rid long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = join_on_cell(left, right, "lc", "rc", broadcast_limit=0)
        parts = out.groupBy("lc", F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in parts) == 2000
    for cell in ("far", None):
        assert max(r["count"] for r in parts if r["lc"] == cell) < 500


def test_pairs_keep_a_right_row_over_a_run(spark):
    # Made-up rows: a busy cell, one without partners, and rows without a cell.
    left = spark.range(1000).select(F.when(F.col("id") < 900, F.lit("hot")).when(F.col("id") < 950, F.lit("far")).alias("lc"),
                                    F.col("id").alias("lid"))
    right = spark.createDataFrame([("hot", i) for i in range(20)] + [("near", 20), (None, 21)], "rc string, rid long")
    want = left.join(right, left["lc"] == right["rc"], "left")
    for rows_per_piece in (1_000_000, 5_000):
        out = pair_on_cell(left, right, "lc", "rc", broadcast_limit=0, rows_per_piece=rows_per_piece)
        assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
        order = [r["rid"] for r in out.where(F.col("lc") == "hot").collect()]
        assert len(order) == 18_000 and sum(a != b for a, b in zip(order, order[1:])) == 19


def test_day_filter_prunes_partition_folders(spark, small_dir, tmp_path):
    from cellwise.operators.filters import SAMPLE_DAY, on_day
    from cellwise.sources.files import read_weather, write_by_day

    target = str(tmp_path / "by_day")
    write_by_day(tables.weather(spark, small_dir), target)
    df = on_day(read_weather(spark, target), SAMPLE_DAY)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(day#" in plan
    want = on_day(tables.weather(spark, small_dir), SAMPLE_DAY)
    assert df.exceptAll(want).count() == 0 and want.exceptAll(df).count() == 0


def test_box_filter_reaches_parquet(spark, small_dir):
    from cellwise.plans import weather_queries as wq

    plan = _plan(wq.extract_weather(spark, small_dir))
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lng)" in plan and "GreaterThan(lat,45.0)" in plan
    assert "EqualTo(year,2017)" in plan


def test_area_join_tests_weather_in_place_and_prunes_columns(spark, small_dir):
    from cellwise.plans import weather_queries as wq

    plan = _plan(wq.area_daily_temperature(spark, small_dir))
    # The areas are the broadcast build side; the weather is not shuffled before the join.
    assert "BroadcastNestedLoopJoin" in plan and "BuildRight" in plan
    assert "CartesianProduct" not in plan
    weather_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "avg_tmpr_c" in line]
    assert weather_scan and all("avg_tmpr_f" not in line and "wthr_date" not in line for line in weather_scan)


def test_fuzzy_geocoding_has_no_all_pairs_join(spark, small_dir):
    from cellwise.operators.geocoding import fuzzy_geocode

    plan = _plan(fuzzy_geocode(tables.hotels(spark, small_dir), tables.gazetteer(spark, small_dir)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.fixture(scope="module")
def one_hotel_dir(spark, tmp_path_factory):
    """Tables with one made-up hotel, one reading in its cell and one elsewhere."""
    folder = tmp_path_factory.mktemp("one-hotel")
    at = dt.datetime(2017, 8, 5, 12)
    rows = {"hotels": ([("1", "Inn", "IT", "Milan", "Via A 1", "45.46", "9.19")], HOTEL_SCHEMA),
            "weather": ([(lng, 45.46, 77.0, 25.0, "2017-08-05", 2017, 8, 5, at) for lng in (9.19, 50.0)], WEATHER_SCHEMA),
            "gazetteer": ([("Via A 1, Milan, IT", 1, 45.46, 9.19)], GAZETTEER_SCHEMA)}
    for name, (made_up, schema) in rows.items():
        spark.createDataFrame(made_up, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [en.hotel_daily_weather, en.hotel_monthly_weather, en.weather_with_hotels])
def test_joins_on_cells_run_as_compiled_code(spark, one_hotel_dir, query):
    df, out = query(spark, one_hotel_dir), io.StringIO()
    assert df.count() == 1
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(out):
            query(spark, one_hotel_dir).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    assert sizes and max(sizes) <= 8000  # Java only interprets longer methods
