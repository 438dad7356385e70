"""Helpers shared by the tests: a local Spark session, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

TABLES = ["hotels", "weather", "gazetteer", "areas"]


def make_spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="cellwise-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("cellwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        ts = v if v.tzinfo is not None else v.replace(tzinfo=dt.timezone.utc)
        return round(ts.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    out = Counter()
    for rec in records:
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def assert_same_rows(spark_df, duck_rel, columns=None):
    """Same multiset of rows (floats to 9 significant digits; NaN and null kept apart)."""
    got = spark_df.collect()
    names = list(spark_df.columns)
    if columns is not None:
        assert names == list(columns)
    duck_cols = list(duck_rel.columns)
    idx = [duck_cols.index(c) for c in names]
    expected = [tuple(r[i] for i in idx) for r in duck_rel.fetchall()]
    a, b = rows_of(got), rows_of(expected)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in Spark: {only_spark}; only in DuckDB: {only_duck}")


def broadcasts_after_explode(df) -> int:
    """Broadcasts in the plan of ``df`` that hold rows multiplied by an explode."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = 0
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            found += any("Generate explode" in below for below in lines[i + 1:end])
    return found


def stored(df, path):
    """``df`` read back from Parquet files, whose size the planner knows."""
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))
