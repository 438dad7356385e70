"""Queries over weather observations: cells, extracts, quality and statistics.

Each ``name(spark, tables_dir)`` function reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame; ``NAME_SQL`` constants state the
same result in DuckDB SQL where it can be stated exactly.

Temperature means skip null and NaN readings.  Day boundaries are 00:00 UTC
and are computed from epoch arithmetic, so the session time zone does not
matter.  Aggregations group first and shuffle partial results, so a point or
cell holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.functions.geohash import geohash_sql, with_cell_bounds, with_geohash
from cellwise.operators.filters import NORTH_ITALY, SAMPLE_DAY, Box, in_box, on_day
from cellwise.operators.cells import DEFAULT_BROADCAST_LIMIT
from cellwise.plans import tables
from cellwise.sources.files import WEATHER_COLUMNS, conform_weather

_W_COLS = ", ".join(WEATHER_COLUMNS)
_W_CELL = geohash_sql("lat", "lng", 4)
_US_PER_HOUR = 3_600_000_000


def clean(c: str) -> Column:
    """The reading, with NaN turned into null so aggregates skip it."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def day_number(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Days since 1970-01-01 of the (year, month, day) columns."""
    return F.unix_date(F.make_date(F.col(year), F.col(month), F.col(day)))


def delay_hours() -> Column:
    """Hours from 00:00 UTC of the observation day to ``received_at``."""
    start_us = day_number().cast("long") * F.lit(86_400_000_000)
    return (F.unix_micros(F.col("received_at")) - start_us) / F.lit(float(_US_PER_HOUR))


# -------------------------------------------------------------------- cells

def geohash_cells(spark: SparkSession, tables_dir: str, precision: int = 4) -> DataFrame:
    """Every weather row with its geohash cell ``w_geohash`` at ``precision``."""
    return with_geohash(tables.weather(spark, tables_dir), "w_geohash", "lat", "lng", precision)


GEOHASH_CELLS_SQL = f"SELECT {_W_COLS}, {_W_CELL} AS w_geohash FROM weather"


def geohash_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct precision-12 weather cells with their parents at precisions 4 to 1."""
    w = tables.weather(spark, tables_dir).select("lat", "lng")
    cells = with_geohash(w, "cell12", "lat", "lng", 12, drop_null=True).select("cell12").distinct()
    return cells.select("cell12", *[F.substring("cell12", 1, p).alias(f"cell{p}") for p in (4, 3, 2, 1)])


GEOHASH_PREFIX_SQL = f"""
SELECT cell12, substr(cell12, 1, 4) AS cell4, substr(cell12, 1, 3) AS cell3,
       substr(cell12, 1, 2) AS cell2, substr(cell12, 1, 1) AS cell1
FROM (SELECT DISTINCT {geohash_sql('lat', 'lng', 12)} AS cell12 FROM weather) WHERE cell12 IS NOT NULL
"""


def cell_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct precision-4 weather cell with its edges and centre."""
    w = tables.weather(spark, tables_dir).select("lat", "lng")
    cells = with_geohash(w, "cell", "lat", "lng", 4, drop_null=True).select("cell").distinct()
    return with_cell_bounds(cells, "cell", 4)


CELL_BOUNDS_SQL = f"""
WITH c AS (SELECT DISTINCT {_W_CELL} AS cell, lat, lng FROM weather),
k AS (SELECT cell, any_value(lat) AS lat, any_value(lng) AS lng FROM c WHERE cell IS NOT NULL GROUP BY cell),
i AS (SELECT cell,
        least(greatest(CAST(ceil(least(greatest(lat, -180.0), 180.0) / (180.0 / 1024)) AS BIGINT) - 1 + 512, 0), 1023) AS la,
        least(greatest(CAST(ceil(least(greatest(lng, -360.0), 360.0) / (360.0 / 1024)) AS BIGINT) - 1 + 512, 0), 1023) AS lo
      FROM k)
SELECT cell, la * (180.0 / 1024) - 90 AS min_lat, (la + 1) * (180.0 / 1024) - 90 AS max_lat,
       lo * (360.0 / 1024) - 180 AS min_lng, (lo + 1) * (360.0 / 1024) - 180 AS max_lng,
       (la + 0.5) * (180.0 / 1024) - 90 AS center_lat, (lo + 0.5) * (360.0 / 1024) - 180 AS center_lng
FROM i
"""


# ----------------------------------------------------------------- extracts

def filter_bbox(spark: SparkSession, tables_dir: str, box: Box = NORTH_ITALY) -> DataFrame:
    """Weather rows strictly inside ``box``."""
    return in_box(tables.weather(spark, tables_dir), box)


FILTER_BBOX_SQL = (f"SELECT {_W_COLS} FROM weather WHERE lat > 45 AND lat < 46 AND lng > 8 AND lng < 10 "
                   f"AND NOT isnan(lat) AND NOT isnan(lng)")


def filter_day(spark: SparkSession, tables_dir: str, day: dt.date = SAMPLE_DAY) -> DataFrame:
    """Weather rows of one calendar day (by the year, month and day columns)."""
    return on_day(tables.weather(spark, tables_dir), day)


FILTER_DAY_SQL = f"SELECT {_W_COLS} FROM weather WHERE year = 2017 AND month = 8 AND day = 5"


def extract_weather(spark: SparkSession, tables_dir: str, box: Box = NORTH_ITALY,
                    day: dt.date = SAMPLE_DAY) -> DataFrame:
    """The weather sample: rows inside ``box`` on ``day``, repeats kept."""
    return on_day(in_box(tables.weather(spark, tables_dir), box), day)


EXTRACT_WEATHER_SQL = f"{FILTER_BBOX_SQL} AND year = 2017 AND month = 8 AND day = 5"


def sample_weather(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept independently with ``fraction``.

    A row is judged by a hash of the seed and its place in its file, so the
    sample doesn't depend on how the files are split among tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    kept = F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40)))
    return conform_weather(tables.load(spark, tables_dir, "weather").where(kept))


# ------------------------------------------------------------------ quality

def weather_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows with exact repeats (all nine columns) removed."""
    return tables.weather(spark, tables_dir).distinct()


WEATHER_DEDUP_SQL = f"SELECT DISTINCT {_W_COLS} FROM weather"


def arrival_order() -> Column:
    """A row's place among the readings of its point and day: the last to arrive is the least.

    Ties on ``received_at`` go to the smaller Celsius, then Fahrenheit
    reading, with null and NaN after numbers.
    """
    def bad(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(F.col(c))

    return F.struct(
        (-F.unix_micros("received_at")).alias("k0"),
        bad("avg_tmpr_c").alias("k1"), F.col("avg_tmpr_c").alias("k2"),
        bad("avg_tmpr_f").alias("k3"), F.col("avg_tmpr_f").alias("k4"),
        *[F.col(c) for c in WEATHER_COLUMNS if c not in ("lat", "lng", "year", "month", "day")],
    )


def latest_per_point_day(weather: DataFrame) -> DataFrame:
    """One row per (lat, lng, year, month, day): the last to arrive (see :func:`arrival_order`).

    The winner is a ``min`` over a struct, so it is found with partial
    aggregation; a point reporting many times a day costs one row per task.
    """
    w = weather.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    best = w.groupBy("lat", "lng", "year", "month", "day").agg(F.min(arrival_order()).alias("__w"))
    return best.select(*[F.col(c) if c in ("lat", "lng", "year", "month", "day") else F.col(f"__w.{c}")
                         for c in WEATHER_COLUMNS])


def weather_latest_per_point_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-arriving reading per observation point and day."""
    return latest_per_point_day(tables.weather(spark, tables_dir))


WEATHER_LATEST_PER_POINT_DAY_SQL = f"""
SELECT {_W_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lng, year, month, day
    ORDER BY received_at DESC, (avg_tmpr_c IS NULL OR isnan(avg_tmpr_c)), avg_tmpr_c,
             (avg_tmpr_f IS NULL OR isnan(avg_tmpr_f)), avg_tmpr_f, wthr_date) AS rn
  FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL) WHERE rn = 1
"""


def temperature_unit_mismatch(spark: SparkSession, tables_dir: str, tolerance: float = 0.2) -> DataFrame:
    """Rows whose Fahrenheit and Celsius readings disagree by more than ``tolerance`` °F."""
    w = tables.weather(spark, tables_dir)
    diff = F.col("avg_tmpr_f") - (F.col("avg_tmpr_c") * 1.8 + 32)
    both = clean("avg_tmpr_f").isNotNull() & clean("avg_tmpr_c").isNotNull()
    return (w.where(both & (F.abs(diff) > tolerance))
            .select("lat", "lng", "wthr_date", "avg_tmpr_f", "avg_tmpr_c", diff.alias("diff_f")))


TEMPERATURE_UNIT_MISMATCH_SQL = """
SELECT lat, lng, wthr_date, avg_tmpr_f, avg_tmpr_c, avg_tmpr_f - (avg_tmpr_c * 1.8 + 32) AS diff_f
FROM weather WHERE avg_tmpr_f IS NOT NULL AND avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_f)
  AND NOT isnan(avg_tmpr_c) AND abs(avg_tmpr_f - (avg_tmpr_c * 1.8 + 32)) > 0.2
"""


def late_arrivals(spark: SparkSession, tables_dir: str, bound_hours: float = 48.0) -> DataFrame:
    """Rows received more than ``bound_hours`` after 00:00 UTC of their day."""
    w = tables.weather(spark, tables_dir).withColumn("delay_hours", delay_hours())
    return (w.where(F.col("delay_hours") > bound_hours)
            .select("lat", "lng", "year", "month", "day", "received_at", "delay_hours"))


_DELAY_SQL = ("(epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', make_date(year, month, day)) "
              "AS BIGINT) * 86400000000) / 3600000000.0")
LATE_ARRIVALS_SQL = f"""
SELECT lat, lng, year, month, day, received_at, {_DELAY_SQL} AS delay_hours
FROM weather WHERE {_DELAY_SQL} > 48
"""


def weather_reason(tolerance: float = 0.2) -> Column:
    """First failing check of a raw weather row, or null for a usable row."""
    lat, lng = F.col("lat"), F.col("lng")
    iso = F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day"))
    c, f = clean("avg_tmpr_c"), clean("avg_tmpr_f")
    mismatch = F.abs(f - (c * 1.8 + 32)) > tolerance
    return (F.when(lat.isNull() | lng.isNull() | F.isnan(lat) | F.isnan(lng), F.lit("no_position"))
            .when(~lat.between(-90.0, 90.0) | ~lng.between(-180.0, 180.0), F.lit("out_of_range"))
            .when(F.col("wthr_date") != iso, F.lit("bad_date"))
            .when(c.isNull() & f.isNull(), F.lit("no_temperature"))
            .when(c.isNotNull() & f.isNotNull() & mismatch, F.lit("unit_mismatch")))


def validate_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather row with the reason it is quarantined (null when usable)."""
    w = tables.weather(spark, tables_dir)
    return w.withColumn("reason", weather_reason()).withColumn("quarantined", F.col("reason").isNotNull())


VALIDATE_WEATHER_SQL = f"""
SELECT *, reason IS NOT NULL AS quarantined FROM (
SELECT {_W_COLS},
  CASE WHEN lat IS NULL OR lng IS NULL OR isnan(lat) OR isnan(lng) THEN 'no_position'
       WHEN lat NOT BETWEEN -90 AND 90 OR lng NOT BETWEEN -180 AND 180 THEN 'out_of_range'
       WHEN wthr_date <> printf('%04d-%02d-%02d', year, month, day) THEN 'bad_date'
       WHEN (avg_tmpr_c IS NULL OR isnan(avg_tmpr_c)) AND (avg_tmpr_f IS NULL OR isnan(avg_tmpr_f))
         THEN 'no_temperature'
       WHEN avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c) AND avg_tmpr_f IS NOT NULL
         AND NOT isnan(avg_tmpr_f) AND abs(avg_tmpr_f - (avg_tmpr_c * 1.8 + 32)) > 0.2 THEN 'unit_mismatch'
  END AS reason FROM weather)
"""


def daily_coverage_of(w: DataFrame, bound_hours: float = 48.0) -> DataFrame:
    """Per day: rows, distinct points, late rows and rows without a Celsius reading."""
    return w.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("lat", "lng").alias("points"),
        F.count(F.when(delay_hours() > bound_hours, 1)).alias("late_rows"),
        F.count(F.when(clean("avg_tmpr_c").isNull(), 1)).alias("null_temperature_rows"))


def daily_coverage(spark: SparkSession, tables_dir: str, bound_hours: float = 48.0) -> DataFrame:
    """Per day: how many rows and points reported and how many rows came late."""
    return daily_coverage_of(tables.weather(spark, tables_dir), bound_hours)


DAILY_COVERAGE_SQL = f"""
SELECT year, month, day, count(*) AS rows,
       count(DISTINCT (lat, lng)) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS points,
       count(*) FILTER (WHERE {_DELAY_SQL} > 48) AS late_rows,
       count(*) FILTER (WHERE avg_tmpr_c IS NULL OR isnan(avg_tmpr_c)) AS null_temperature_rows
FROM weather GROUP BY year, month, day
"""


def approx_distinct_points_per_day(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reporting points per day, from one HLL sketch per day.

    A sketch of 2^lg_k registers (a few KB) per day; small days stay in the
    sketch's exact list mode.
    """
    point = F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.xxhash64(F.col("lat"), F.col("lng")))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(point, lg_k))
    return tables.weather(spark, tables_dir).groupBy("year", "month", "day").agg(
        F.coalesce(estimate, F.lit(0)).alias("points_est"))


# --------------------------------------------------------- cell statistics

def cell_daily_of(w: DataFrame, precision: int = 4) -> DataFrame:
    """Per (cell, day): observations, distinct points and mean temperatures."""
    keyed = with_geohash(w, "cell", "lat", "lng", precision, drop_null=True)
    return keyed.groupBy("cell", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("lat", "lng").alias("points"),
        F.avg(clean("avg_tmpr_c")).alias("avg_tmpr_c"),
        F.avg(clean("avg_tmpr_f")).alias("avg_tmpr_f"))


def cell_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature per 4-character cell."""
    return cell_daily_of(tables.weather(spark, tables_dir))


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


CELL_DAILY_TEMPERATURE_SQL = f"""
SELECT cell, year, month, day, count(*) AS observations, count(DISTINCT (lat, lng)) AS points,
       avg({_nan_null('avg_tmpr_c')}) AS avg_tmpr_c, avg({_nan_null('avg_tmpr_f')}) AS avg_tmpr_f
FROM (SELECT *, {_W_CELL} AS cell FROM weather) WHERE cell IS NOT NULL GROUP BY cell, year, month, day
"""


def cell_monthly_temperature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and month: count, mean, sample deviation and extremes of readings."""
    keyed = with_geohash(tables.weather(spark, tables_dir), "cell", "lat", "lng", 4, drop_null=True) \
        .withColumn("v", clean("avg_tmpr_c")).where(F.col("v").isNotNull())
    return keyed.groupBy("cell", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("v").alias("mean_c"),
        F.stddev_samp("v").alias("stddev_c"), F.min("v").alias("min_c"), F.max("v").alias("max_c"))


CELL_MONTHLY_TEMPERATURE_STATS_SQL = f"""
SELECT cell, year, month, count(*) AS readings, avg(v) AS mean_c, stddev_samp(v) AS stddev_c,
       min(v) AS min_c, max(v) AS max_c
FROM (SELECT {_W_CELL} AS cell, year, month, avg_tmpr_c AS v FROM weather)
WHERE cell IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) GROUP BY cell, year, month
"""


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per cell and month: reading count and approximate 10th, 50th and 90th percentiles.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy of the group size).
    """
    keyed = with_geohash(tables.weather(spark, tables_dir), "cell", "lat", "lng", 4, drop_null=True) \
        .withColumn("v", clean("avg_tmpr_c")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy)
    return (keyed.groupBy("cell", "year", "month")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("cell", "year", "month", "readings", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def approx_heavy_cells(spark: SparkSession, tables_dir: str, share: float = 0.0075) -> DataFrame:
    """Cells holding more than ``share`` of all weather rows with a cell.

    Counts per cell are exact: precision-4 cells number at most 32^4, so the
    per-cell table stays small however large the weather grows, and the
    threshold sits between the must-list (1%) and must-not-list (0.5%) shares.
    """
    keyed = with_geohash(tables.weather(spark, tables_dir).select("lat", "lng"), "cell", "lat", "lng", 4,
                         drop_null=True)
    per_cell = keyed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows_est"))
    total = per_cell.agg(F.sum("rows_est")).first()[0] or 0
    return per_cell.where(F.col("rows_est") > F.lit(share * total))


def top_hot_cells_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` warmest cells of each day by mean Celsius (ties share a rank)."""
    daily = cell_daily_of(tables.weather(spark, tables_dir)).where(F.col("avg_tmpr_c").isNotNull())
    # Means are ranked at 9 decimals so that equal means computed in a
    # different summation order still tie.
    win = Window.partitionBy("year", "month", "day").orderBy(F.round("avg_tmpr_c", 9).desc())
    return (daily.withColumn("rank", F.rank().over(win).cast("int")).where(F.col("rank") <= k)
            .select("year", "month", "day", "cell", "avg_tmpr_c", "rank"))


TOP_HOT_CELLS_PER_DAY_SQL = f"""
SELECT year, month, day, cell, avg_tmpr_c, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year, month, day ORDER BY round(avg_tmpr_c, 9) DESC) AS rnk
  FROM ({CELL_DAILY_TEMPERATURE_SQL}) WHERE avg_tmpr_c IS NOT NULL) WHERE rnk <= 10
"""


# ------------------------------------------------------- point time series

def point_daily_of(w: DataFrame) -> DataFrame:
    """Per point and day: mean Celsius of the non-null readings (days without one are left out)."""
    return (w.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .groupBy("lat", "lng", "year", "month", "day")
            .agg(F.avg(clean("avg_tmpr_c")).alias("daily_c"))
            .where(F.col("daily_c").isNotNull())
            .withColumn("__dn", day_number()))


_POINT_DAILY_SQL = f"""
SELECT lat, lng, year, month, day, avg({_nan_null('avg_tmpr_c')}) AS daily_c,
       date_diff('day', DATE '1970-01-01', make_date(year, month, day)) AS dn
FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY lat, lng, year, month, day
HAVING avg({_nan_null('avg_tmpr_c')}) IS NOT NULL
"""


def point_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing mean of each point's daily values (missing days skipped)."""
    daily = point_daily_of(tables.weather(spark, tables_dir))
    win = Window.partitionBy("lat", "lng").orderBy("__dn").rangeBetween(-6, 0)
    return daily.select("lat", "lng", "year", "month", "day", "daily_c",
                        F.avg("daily_c").over(win).alias("rolling_c"),
                        F.count("daily_c").over(win).cast("int").alias("days_used"))


POINT_ROLLING_7DAY_SQL = f"""
SELECT lat, lng, year, month, day, daily_c,
       avg(daily_c) OVER w AS rolling_c, CAST(count(daily_c) OVER w AS INTEGER) AS days_used
FROM ({_POINT_DAILY_SQL})
WINDOW w AS (PARTITION BY lat, lng ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def point_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's daily value against its previous reported day."""
    daily = point_daily_of(tables.weather(spark, tables_dir))
    win = Window.partitionBy("lat", "lng").orderBy("__dn")
    prev = F.lag(F.struct("year", "month", "day", "daily_c", "__dn")).over(win)
    return (daily.withColumn("__p", prev)
            .select("lat", "lng", "year", "month", "day", "daily_c",
                    F.col("__p.year").alias("prev_year"), F.col("__p.month").alias("prev_month"),
                    F.col("__p.day").alias("prev_day"),
                    (F.col("daily_c") - F.col("__p.daily_c")).alias("change_c"),
                    (F.col("__dn") - F.col("__p.__dn")).cast("int").alias("gap_days")))


POINT_DAY_OVER_DAY_SQL = f"""
SELECT lat, lng, year, month, day, daily_c,
       lag(year) OVER w AS prev_year, lag(month) OVER w AS prev_month, lag(day) OVER w AS prev_day,
       daily_c - lag(daily_c) OVER w AS change_c, CAST(dn - lag(dn) OVER w AS INTEGER) AS gap_days
FROM ({_POINT_DAILY_SQL}) WINDOW w AS (PARTITION BY lat, lng ORDER BY dn)
"""


def point_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days a point failed to report between its first and last day of each year.

    Reported days are reduced to one row per (point, day); a window over each
    point's days finds the next reported day, and only the gaps between them
    are expanded, so no calendar is joined against the data.
    """
    w = tables.weather(spark, tables_dir).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    days = w.select("lat", "lng", "year", day_number().alias("__dn")).distinct()
    win = Window.partitionBy("lat", "lng", "year").orderBy("__dn")
    gaps = days.withColumn("__next", F.lead("__dn").over(win)).where(F.col("__next") > F.col("__dn") + 1)
    missing = gaps.select("lat", "lng", F.explode(F.sequence(F.col("__dn") + 1, F.col("__next") - 1)).alias("__m"))
    date = F.date_from_unix_date(F.col("__m"))
    return missing.select("lat", "lng", F.year(date).alias("year"), F.month(date).alias("month"),
                          F.dayofmonth(date).alias("day"))


POINT_DAY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT lat, lng, year, make_date(year, month, day) AS dt FROM weather
           WHERE lat IS NOT NULL AND lng IS NOT NULL),
s AS (SELECT lat, lng, year, min(dt) AS lo, max(dt) AS hi FROM d GROUP BY lat, lng, year),
c AS (SELECT lat, lng, year, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS dt FROM s)
SELECT c.lat, c.lng, CAST(year(c.dt) AS INTEGER) AS year, CAST(month(c.dt) AS INTEGER) AS month,
       CAST(day(c.dt) AS INTEGER) AS day
FROM c ANTI JOIN d ON c.lat = d.lat AND c.lng = d.lng AND c.dt = d.dt
"""


def daily_temperature_anomalies(spark: SparkSession, tables_dir: str, min_days: int = 5,
                                threshold: float = 3.0) -> DataFrame:
    """Point-days whose daily value lies more than ``threshold`` deviations from the point's month."""
    daily = point_daily_of(tables.weather(spark, tables_dir))
    win = Window.partitionBy("lat", "lng", "year", "month")
    stats = daily.withColumns({"mean_c": F.avg("daily_c").over(win),
                               "stddev_c": F.stddev_samp("daily_c").over(win),
                               "__n": F.count("daily_c").over(win)})
    z = (F.col("daily_c") - F.col("mean_c")) / F.col("stddev_c")
    return (stats.where((F.col("__n") >= min_days) & (F.col("stddev_c") > 0))
            .withColumn("z", z).where(F.abs(F.col("z")) > threshold)
            .select("lat", "lng", "year", "month", "day", "daily_c", "mean_c", "stddev_c", "z"))


DAILY_TEMPERATURE_ANOMALIES_SQL = f"""
SELECT lat, lng, year, month, day, daily_c, mean_c, stddev_c, (daily_c - mean_c) / stddev_c AS z FROM (
  SELECT *, avg(daily_c) OVER w AS mean_c, stddev_samp(daily_c) OVER w AS stddev_c, count(*) OVER w AS n
  FROM ({_POINT_DAILY_SQL}) WINDOW w AS (PARTITION BY lat, lng, year, month))
WHERE n >= 5 AND stddev_c > 0 AND abs(daily_c - mean_c) / stddev_c > 3
"""


# ------------------------------------------------------------- named areas

def area_daily_of(weather: DataFrame, areas: DataFrame,
                  broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Per (area, day): observations inside the area and their mean Celsius.

    A range join (:func:`~cellwise.operators.ranges.box_join`): the areas
    are broadcast while their measured size is under ``broadcast_limit``,
    so the weather is tested in place without a shuffle; a larger areas
    table meets the weather on a coarse grid key instead.  Partial
    aggregates per (area, day) run before the shuffle of the group-by.
    """
    from cellwise.operators.ranges import box_join

    a = areas.select("area_id", "area_name", "min_lat", "max_lat", "min_lng", "max_lng")
    w = weather.select("lat", "lng", "year", "month", "day", "avg_tmpr_c")
    inside = box_join(w, a, "lat", "lng", broadcast_limit)
    return inside.groupBy("area_id", "area_name", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("observations"), F.avg(clean("avg_tmpr_c")).alias("avg_tmpr_c"))


def area_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily observation count and mean temperature inside each named area."""
    return area_daily_of(tables.weather(spark, tables_dir), tables.areas(spark, tables_dir))


AREA_DAILY_TEMPERATURE_SQL = f"""
SELECT a.area_id, a.area_name, w.year, w.month, w.day, count(*) AS observations,
       avg({_nan_null('w.avg_tmpr_c')}) AS avg_tmpr_c
FROM weather w JOIN areas a ON w.lat > a.min_lat AND w.lat < a.max_lat
 AND NOT isnan(w.lat) AND NOT isnan(w.lng)
 AND ((a.min_lng <= a.max_lng AND w.lng > a.min_lng AND w.lng < a.max_lng)
   OR (a.min_lng > a.max_lng AND (w.lng > a.min_lng OR w.lng < a.max_lng)))
GROUP BY a.area_id, a.area_name, w.year, w.month, w.day
"""


def temperature_gap_fill_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted Celsius for weather rows whose reading is missing (neighbourhood-mean model)."""
    from cellwise.operators.gapfill import fill_missing_celsius

    return fill_missing_celsius(tables.weather(spark, tables_dir))
