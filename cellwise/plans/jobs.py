"""Path-to-path jobs: read the inputs, compute, write the outputs, report row counts.

Every job replaces its output, so a rerun after a failure leaves one clean
copy; counts are observed while writing, never by a second pass.

``JOBS`` maps the job names accepted by ``python -m cellwise --job NAME`` to
these functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators.filters import NORTH_ITALY, SAMPLE_DAY, Box, in_box, matches, on_day, text_box_condition
from cellwise.plans.enrichment import enrich
from cellwise.plans.hotel_queries import hotel_reason, hotels_in_areas
from cellwise.plans.place_queries import clean_directory
from cellwise.plans.upkeep import refresh_enrichment
from cellwise.plans.weather_queries import weather_reason
from cellwise.sources.files import (read_hotels_csv, read_parquet, read_weather, write_by_day, write_csv,
                                    write_csv_by, write_day, write_parquet, write_parquet_by)
from cellwise.streaming.deliveries import take_in
from cellwise.streaming.summaries import add_delivery


def enrich_weather_job(spark: SparkSession, hotels: str, weather: str, gazetteer: str, output: str,
                       keep_text: bool = False, default: float | None = 0.0) -> int:
    """Enrich weather with the hotels of its cell; write Parquet to ``output``; return rows written.

    Hotels of unknown position lie at ``default`` on the missing axis; with None they join no weather.
    """
    result = enrich(read_weather(spark, weather), read_hotels_csv(spark, hotels),
                    read_parquet(spark, gazetteer), keep_text=keep_text, default=default)
    return write_parquet(result, output)


def enrich_weather_by_day_job(spark: SparkSession, hotels: str, weather: str, gazetteer: str, output: str,
                              day: dt.date) -> int:
    """Recompute enrichment for one observation day and replace only that day in ``output``.

    The stored result is laid out in year=/month=/day= folders, and the day's
    folder is written anew, also if no weather is left for it.  So reruns and
    restarts leave exactly one copy of it and every other day untouched.  The day
    filter reaches the weather scan (and prunes its folders when the input
    is laid out by day).
    """
    w = on_day(read_weather(spark, weather), day)
    result = enrich(w, read_hotels_csv(spark, hotels), read_parquet(spark, gazetteer))
    return write_day(result, output, day)


def refresh_enriched_weather_job(spark: SparkSession, hotels: str, weather: str, gazetteer: str, output: str,
                                 record: str) -> int:
    """Bring a stored enrichment up to date after the hotels changed, joining only the cells concerned.

    ``record`` is a folder of its own, in which the job notes the hotels that ``output`` was made from.
    """
    return refresh_enrichment(spark, read_hotels_csv(spark, hotels), read_weather(spark, weather),
                              read_parquet(spark, gazetteer), output, record)


def extract_hotels_job(spark: SparkSession, hotels: str, samples: str, box: Box = NORTH_ITALY,
                       country: str = "US", city: str = "Washington") -> int:
    """Distinct hotels in ``box`` or in (country, city) as one headered CSV in ``<samples>/hotels``."""
    h = read_hotels_csv(spark, hotels)
    cut = h.where(text_box_condition(box) | F.coalesce(matches(Country=country, City=city), F.lit(False)))
    return write_csv(cut.distinct(), f"{samples.rstrip('/')}/hotels", single_file=True)


def extract_weather_job(spark: SparkSession, weather: str, samples: str, box: Box = NORTH_ITALY,
                        day: dt.date = SAMPLE_DAY) -> int:
    """Weather inside ``box`` on ``day`` as Parquet in ``<samples>/weather``."""
    cut = on_day(in_box(read_weather(spark, weather), box), day)
    return write_parquet(cut, f"{samples.rstrip('/')}/weather")


def export_country_job(spark: SparkSession, hotels: str, output: str, country: str = "US") -> int:
    """One country's hotels (repeats kept) as headered CSV parts in ``output``."""
    return write_csv(read_hotels_csv(spark, hotels).where(matches(Country=country)), output)


def export_by_country_job(spark: SparkSession, hotels: str, output: str) -> int:
    """Every country's hotels at once, all columns, under ``code=<Country>`` folders of ``output``."""
    h = read_hotels_csv(spark, hotels).where(F.col("Country").isNotNull())
    return write_csv_by(h.withColumn("code", F.col("Country")), output, "code")


def extract_by_area_job(spark: SparkSession, hotels: str, areas: str, output: str) -> int:
    """One hotel extract per named area, under ``area_name=<name>`` folders of ``output``."""
    pairs = hotels_in_areas(read_hotels_csv(spark, hotels), read_parquet(spark, areas))
    return write_csv_by(pairs, output, "area_name")


def clean_hotels_job(spark: SparkSession, hotels: str, gazetteer: str, output: str) -> int:
    """The hotel directory with one clean, located row for each Id, as headered CSV in ``output``."""
    return write_csv(clean_directory(read_hotels_csv(spark, hotels), read_parquet(spark, gazetteer)), output)


def _write_split(df: DataFrame, output: str) -> int:
    """Usable rows to ``quarantined=false``, quarantined rows to ``quarantined=true``, in one pass."""
    return write_parquet_by(df.withColumn("quarantined", F.col("reason").isNotNull()), output, "quarantined", open_files=2)


def validate_hotels_job(spark: SparkSession, hotels: str, output: str) -> int:
    """Split raw hotels into ``<output>/quarantined=false`` and ``quarantined=true`` (with reason)."""
    return _write_split(read_hotels_csv(spark, hotels).withColumn("reason", hotel_reason()), output)


def validate_weather_job(spark: SparkSession, weather: str, output: str) -> int:
    """Split raw weather into ``<output>/quarantined=false`` and ``quarantined=true`` (with reason)."""
    return _write_split(read_weather(spark, weather).withColumn("reason", weather_reason()), output)


def weather_by_day_job(spark: SparkSession, weather: str, output: str) -> int:
    """Store weather in year=/month=/day= folders, replacing only the days present."""
    return write_by_day(read_weather(spark, weather), output)


def summarize_weather_job(spark: SparkSession, weather: str, store: str, delivery: str) -> int:
    """Add a delivery of weather to the daily summaries in ``store``; the same name again adds nothing twice."""
    return add_delivery(spark, read_weather(spark, weather), store, delivery)


def ingest_weather_job(spark: SparkSession, feed: str, store: str) -> int:
    """Take the files of a feed that ``store`` lacks into its tables of latest readings, bad rows and files."""
    return take_in(spark, read_parquet(spark, feed), store)


JOBS = {
    "enrich_weather": enrich_weather_job,
    "enrich_weather_by_day": enrich_weather_by_day_job,
    "refresh_enriched_weather": refresh_enriched_weather_job,
    "extract_hotels": extract_hotels_job,
    "extract_weather": extract_weather_job,
    "export_country": export_country_job,
    "export_by_country": export_by_country_job,
    "extract_by_area": extract_by_area_job,
    "clean_hotels": clean_hotels_job,
    "validate_hotels": validate_hotels_job,
    "validate_weather": validate_weather_job,
    "weather_by_day": weather_by_day_job,
    "summarize_weather": summarize_weather_job,
    "ingest_weather": ingest_weather_job,
}
