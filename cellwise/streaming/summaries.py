"""Daily temperature summaries of each cell, from which any period is answered.

One summary stands for the readings of a cell on a day: their number, sum and
bounds, and two sketches, one of their order and one of their points.  Summaries
merge, so readings may arrive in any number of deliveries, in any order.  The
store is laid out by day, and a delivery changes only the days it has rows for.

Each summary lists the deliveries in it.  So a delivery that is added again,
for instance after a stop midway, only reaches the summaries that lack it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.geohash import with_geohash
from cellwise.plans.weather_queries import clean
from cellwise.session import work_path
from cellwise.sources.files import DAY_COLUMNS, stored_days, write_by_day, write_parquet

#: Ranks are off by about 0.1 % of the readings; up to some 2,000 readings are kept as they are.
ORDER_SIZE = 2000
#: The number of points is off by about 1.6 %.
POINT_BITS = 12
_KEY = ["cell", *DAY_COLUMNS]


def _merged() -> list[Column]:
    """The summaries of a group as one."""
    return [F.sum("readings").alias("readings"), F.sum("total_c").alias("total_c"), F.min("min_c").alias("min_c"),
            F.max("max_c").alias("max_c"), F.kll_merge_agg_double("ordered", ORDER_SIZE).alias("ordered"),
            F.hll_union_agg("points").alias("points")]


def summarize(weather: DataFrame) -> DataFrame:
    """One summary for each cell and calendar day with a reading; readings without a cell or with an impossible day don't count."""
    day = F.format_string("%04d-%d-%d", *DAY_COLUMNS).try_cast("date")
    readings = (with_geohash(weather, "cell", "lat", "lng", 4, drop_null=True)
                .withColumn("reading", clean("avg_tmpr_c")).where(F.col("reading").isNotNull() & day.isNotNull()))
    # Adding zero makes -0.0 and 0.0 the same point.
    point = F.xxhash64(F.col("lat") + 0.0, F.col("lng") + 0.0)
    return readings.groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("reading").alias("total_c"), F.min("reading").alias("min_c"),
        F.max("reading").alias("max_c"), F.kll_sketch_agg_double("reading", ORDER_SIZE).alias("ordered"),
        F.hll_sketch_agg(point, POINT_BITS).alias("points"))


def add_delivery(spark: SparkSession, weather: DataFrame, store: str, delivery: str) -> int:
    """Add the readings of a ``delivery``, named by the caller, to the summaries in ``store``; return summaries written."""
    new = summarize(weather).withColumn("deliveries", F.array(F.lit(delivery))).checkpoint()
    if (stored := stored_days(spark, store, new)) is not None:
        known = stored.where(F.array_contains("deliveries", delivery)).select(*_KEY)
        new = new.join(known, _KEY, "left_anti")
        if new.isEmpty():
            return 0
        new = new.unionByName(stored).groupBy(*_KEY).agg(
            *_merged(), F.array_sort(F.flatten(F.collect_list("deliveries"))).alias("deliveries"))
    # A table can't be replaced while it is read.
    staged = work_path(spark, "summaries")
    write_parquet(new, staged)
    return write_by_day(spark.read.parquet(staged), store)


def period_summary(spark: SparkSession, store: str, periods: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Temperature statistics of each cell over the last ``periods`` days up to the latest one with a reading.

    Columns: period_days, cell, readings, avg_c, min_c, max_c, the percentiles
    p10_c, p50_c and p90_c, and points_est, the estimated number of points.
    """
    day = F.make_date(*DAY_COLUMNS)
    stored = spark.read.parquet(store)
    latest = stored.agg(F.max(day)).first()[0]
    age = F.date_diff(F.lit(latest).cast("date"), day)
    within = F.filter(F.array(*[F.lit(p).cast("int") for p in periods]), lambda p: p > age)
    merged = (stored.where(age < max(periods)).withColumn("period_days", F.explode(within))
              .groupBy("period_days", "cell").agg(*_merged()))
    percentiles = [F.kll_sketch_get_quantile_double("ordered", F.lit(p / 100)).alias(f"p{p}_c") for p in (10, 50, 90)]
    return merged.select("period_days", "cell", "readings", (F.col("total_c") / F.col("readings")).alias("avg_c"),
                         "min_c", "max_c", *percentiles, F.hll_sketch_estimate("points").alias("points_est"))
