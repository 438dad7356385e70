"""Row filters for extracts: attribute matches, boxes, days and named areas.

Bounds are exclusive everywhere.  Numeric box tests run on bare columns so
Parquet receives them as pushed filters; text coordinates are read with the
coordinate parse first (never raising, with ANSI on or off).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.functions.coordinates import readable_number


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box with exclusive bounds.

    ``min_lng > max_lng`` means the box crosses the 180th meridian.
    """
    min_lat: float
    max_lat: float
    min_lng: float
    max_lng: float


# The north Italy sample box used by the extract jobs.
NORTH_ITALY = Box(45.0, 46.0, 8.0, 10.0)
# The sample day used by the weather extract.
SAMPLE_DAY = dt.date(2017, 8, 5)


def matches(**equals: str) -> Column:
    """Exact, case-sensitive equality on every given column; null never matches."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def box_condition(lat: Column, lng: Column, box: Box) -> Column:
    """Strictly inside ``box``; a box with min_lng > max_lng wraps at 180 degrees."""
    lat_ok = (lat > F.lit(box.min_lat)) & (lat < F.lit(box.max_lat))
    if box.min_lng > box.max_lng:
        lng_ok = (lng > F.lit(box.min_lng)) | (lng < F.lit(box.max_lng))
    else:
        lng_ok = (lng > F.lit(box.min_lng)) & (lng < F.lit(box.max_lng))
    return lat_ok & lng_ok


def column_box_condition(lat: Column, lng: Column, min_lat: Column, max_lat: Column,
                         min_lng: Column, max_lng: Column) -> Column:
    """:func:`box_condition` with bounds taken from columns (range joins)."""
    lat_ok = (lat > min_lat) & (lat < max_lat)
    lng_ok = F.when(min_lng > max_lng, (lng > min_lng) | (lng < max_lng)) \
              .otherwise((lng > min_lng) & (lng < max_lng))
    # NaN compares above every number in Spark; keep it out explicitly.
    return lat_ok & lng_ok & ~F.isnan(lat) & ~F.isnan(lng)


def in_box(df: DataFrame, box: Box = NORTH_ITALY, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Rows with numeric (lat, lng) strictly inside ``box``; nulls and NaN are out."""
    return df.where(box_condition(F.col(lat), F.col(lng), box)
                    & ~F.isnan(F.col(lat)) & ~F.isnan(F.col(lng)))


def text_box_condition(box: Box, lat: str = "Latitude", lng: str = "Longitude") -> Column:
    """Text coordinates that read as numbers and lie strictly inside ``box``."""
    la, lo = readable_number(lat), readable_number(lng)
    return F.coalesce(box_condition(la, lo, box) & ~F.isnan(la) & ~F.isnan(lo), F.lit(False))


def in_box_text(df: DataFrame, box: Box = NORTH_ITALY,
                lat: str = "Latitude", lng: str = "Longitude") -> DataFrame:
    """Rows whose text coordinates read as numbers strictly inside ``box``."""
    return df.where(text_box_condition(box, lat, lng))


def on_day(df: DataFrame, day: dt.date = SAMPLE_DAY) -> DataFrame:
    """Rows of one calendar day by the year, month and day columns.

    On a year=/month=/day= layout these become partition filters, so only
    that day's folder is listed and read.
    """
    return df.where((F.col("year") == day.year) & (F.col("month") == day.month)
                    & (F.col("day") == day.day))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append by column name, keeping every row of every input."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal to another in every column (nulls equal nulls)."""
    return df.distinct()
