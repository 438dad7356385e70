"""Streams that stop and start again, day reruns, merges and samples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellwise.plans import jobs, tables
from cellwise.plans import weather_queries as wq
from cellwise.sources.files import path_exists, write_day


@pytest.fixture
def weather(spark, small_dir):
    return tables.weather(spark, small_dir).where("year = 2016 and month = 8")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_rerun_of_a_day_without_weather_leaves_no_rows(spark, weather, tmp_path):
    out, day = str(tmp_path / "days"), dt.date(2016, 8, 5)
    for kept in (weather, weather.where("day <> 5")):
        write_day(kept.where("day = 5"), out, day)
        write_day(weather.where("day = 6"), out, dt.date(2016, 8, 6))
    assert [r.day for r in spark.read.parquet(out).select("day").distinct().collect()] == [6]


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_bytes(b"not a parquet file")
    assert not path_exists(spark, str(tmp_path / "none"))
    with pytest.raises(Exception):
        path_exists(spark, str(tmp_path / "broken"))


def test_sample_does_not_depend_on_splits(spark, small_dir):
    before, rows = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    for size in ("64k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows.append(sorted(map(str, wq.sample_weather(spark, small_dir, 0.1).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows[0] == rows[1] and 0.05 < len(rows[0]) / tables.weather(spark, small_dir).count() < 0.15


def test_country_export_keeps_all_columns(spark, small_dir, tmp_path):
    source, out = str(tmp_path / "hotels"), str(tmp_path / "out")
    tables.hotels(spark, small_dir).write.options(header=True, escape='"').csv(source)
    jobs.export_by_country_job(spark, source, out)
    assert "Country" in spark.read.options(header=True).csv(f"{out}/code=US").columns


def test_days_without_positions_have_no_points(spark, weather, tmp_path):
    weather.withColumn("lat", F.when(F.col("day") != 5, F.col("lat"))).write.parquet(str(tmp_path / "weather.parquet"))
    found = {r.day: r.points_est for r in wq.approx_distinct_points_per_day(spark, str(tmp_path)).collect()}
    assert found[5] == 0 and found[6] > 0
