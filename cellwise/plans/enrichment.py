"""The enrichment pipeline and the queries built on its cells.

Enrichment repairs missing hotel coordinates from the gazetteer, keys hotels
and weather observations by 4-character geohash, and pairs every weather row
with every hotel of its cell (a weather row with no hotel is kept once with
null hotel columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.coordinates import parse_coordinate
from cellwise.functions.geohash import geohash_sql, with_geohash
from cellwise.functions.coordinates import parse_coordinate_sql
from cellwise.operators.cells import DEFAULT_BROADCAST_LIMIT, PAIRS_BROADCAST_LIMIT, join_on_cell, measured_bytes, pair_on_cell
from cellwise.operators.geocoding import backfill_coordinates
from cellwise.plans import tables
from cellwise.sources.files import HOTEL_COLUMNS, WEATHER_COLUMNS

# Extra bytes a repaired hotel row may need over its source row: two doubles
# for the coordinates and the 4-character cell.
_REPAIR_EXTRA_BYTES = 8 + 8 + 4 + 16

ENRICHED_COLUMNS = [*WEATHER_COLUMNS, "w_geohash", *HOTEL_COLUMNS, "h_geohash"]


def weather_cells(weather: DataFrame, precision: int = 4, drop_null: bool = False) -> DataFrame:
    """Weather rows with their cell in ``w_geohash`` (``drop_null``: only rows with a position)."""
    return with_geohash(weather, "w_geohash", "lat", "lng", precision, drop_null=drop_null)


def hotel_cells(hotels: DataFrame, gazetteer: DataFrame, keep_text: bool = False,
                precision: int = 4, default: float | None = 0.0) -> DataFrame:
    """Repaired hotels (missing axes from the gazetteer, else ``default``) with ``h_geohash``."""
    repaired = backfill_coordinates(hotels, gazetteer, keep_text=keep_text, default=default)
    if keep_text:
        staged = repaired.withColumns({"__hlat": parse_coordinate("Latitude"),
                                       "__hlng": parse_coordinate("Longitude")})
        return with_geohash(staged, "h_geohash", "__hlat", "__hlng", precision).drop("__hlat", "__hlng")
    return with_geohash(repaired, "h_geohash", "Latitude", "Longitude", precision)


def given_hotel_cells(hotels: DataFrame, precision: int = 4) -> DataFrame:
    """Hotels keyed by the cell of their coordinates as given (null if an axis is missing)."""
    staged = hotels.withColumns({"__hlat": parse_coordinate("Latitude"),
                                 "__hlng": parse_coordinate("Longitude")})
    return with_geohash(staged, "h_geohash", "__hlat", "__hlng", precision).drop("__hlat", "__hlng")


def hotel_side_bytes(hotels: DataFrame) -> int:
    """Upper bound on the size of the repaired, keyed hotel table, measured on its source."""
    return measured_bytes(hotels.select(*HOTEL_COLUMNS), extra_row_bytes=_REPAIR_EXTRA_BYTES)


def enrich(weather: DataFrame, hotels: DataFrame, gazetteer: DataFrame, keep_text: bool = False,
           broadcast_limit: int = PAIRS_BROADCAST_LIMIT, precision: int = 4,
           default: float | None = 0.0) -> DataFrame:
    """Weather rows paired with the repaired hotels of their cell (left join).

    An axis that stays unknown becomes ``default``; with None such hotels have no cell and join nothing.
    """
    w = weather_cells(weather, precision)
    h = hotel_cells(hotels, gazetteer, keep_text=keep_text, precision=precision, default=default)
    h_bytes = hotel_side_bytes(hotels) if broadcast_limit > 0 else None
    joined = pair_on_cell(w, h, "w_geohash", "h_geohash", precision=precision, broadcast_limit=broadcast_limit, right_bytes=h_bytes)
    return joined.select(*ENRICHED_COLUMNS)


def enrich_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment over the tables in ``tables_dir`` (coordinates repaired as DOUBLE)."""
    return enrich(tables.weather(spark, tables_dir), tables.hotels(spark, tables_dir),
                  tables.gazetteer(spark, tables_dir))


def enrich_weather_keep_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment keeping the coordinate columns as text (given text as written)."""
    return enrich(tables.weather(spark, tables_dir), tables.hotels(spark, tables_dir),
                  tables.gazetteer(spark, tables_dir), keep_text=True)


def geohash_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather paired with hotels of the same cell, hotels keyed as given (not repaired)."""
    w = weather_cells(tables.weather(spark, tables_dir))
    raw = tables.hotels(spark, tables_dir)
    h = given_hotel_cells(raw).select("Id", "h_geohash")
    joined = join_on_cell(w, h, "w_geohash", "h_geohash", how="left",
                          right_bytes=hotel_side_bytes(raw))
    return joined.select("lng", "lat", "wthr_date", "avg_tmpr_c", "w_geohash", "Id", "h_geohash")


# ---------------------------------------------------------------- SQL checks
# Shared DuckDB building blocks for the checks below: the parse, the key and
# the best candidate, and the repaired, keyed hotels.
_H_LAT = parse_coordinate_sql("Latitude")
_H_LNG = parse_coordinate_sql("Longitude")
_W_CELL = geohash_sql("lat", "lng", 4)

REPAIRED_HOTELS_SQL = f"""
WITH best AS (
  SELECT address_key, arg_min(geo_lat, (match_rank, geo_lat, geo_lng)) AS geo_lat,
         arg_min(geo_lng, (match_rank, geo_lat, geo_lng)) AS geo_lng
  FROM gazetteer GROUP BY address_key
), parsed AS (
  SELECT *, {_H_LAT} AS lat_value, {_H_LNG} AS lng_value,
         coalesce(Address, '') || ', ' || City || ', ' || Country AS k
  FROM hotels
), repaired AS (
  SELECT p.Id, p.Name, p.Country, p.City, p.Address,
         coalesce(p.lat_value, b.geo_lat, 0.0) AS Latitude,
         coalesce(p.lng_value, b.geo_lng, 0.0) AS Longitude
  FROM parsed p LEFT JOIN best b ON p.k = b.address_key
)
SELECT *, {geohash_sql('Latitude', 'Longitude', 4)} AS h_geohash FROM repaired
"""

ENRICH_WEATHER_SQL = f"""
WITH h AS ({REPAIRED_HOTELS_SQL}),
w AS (SELECT *, {_W_CELL} AS w_geohash FROM weather)
SELECT w.lng, w.lat, w.avg_tmpr_f, w.avg_tmpr_c, w.wthr_date, w.year, w.month, w.day,
       w.received_at, w.w_geohash, h.Id, h.Name, h.Country, h.City, h.Address,
       h.Latitude, h.Longitude, h.h_geohash
FROM w LEFT JOIN h ON w.w_geohash = h.h_geohash
"""

GEOHASH_LEFT_JOIN_SQL = f"""
WITH p AS (SELECT Id, {_H_LAT} AS la, {_H_LNG} AS lo FROM hotels),
h AS (SELECT Id, {geohash_sql('la', 'lo', 4)} AS h_geohash FROM p),
w AS (SELECT lng, lat, wthr_date, avg_tmpr_c, {_W_CELL} AS w_geohash FROM weather)
SELECT w.lng, w.lat, w.wthr_date, w.avg_tmpr_c, w.w_geohash, h.Id, h.h_geohash
FROM w LEFT JOIN h ON w.w_geohash = h.h_geohash
"""


# ------------------------------------------------- queries on enrichment cells
# Precision-4 cells number at most 32^4 = 1,048,576, so a distinct-cell list
# or a per-cell count table has a proven size bound and may be broadcast.

def _repaired_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotel_cells(tables.hotels(spark, tables_dir), tables.gazetteer(spark, tables_dir))


def weather_with_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows whose cell holds at least one (repaired) hotel, each row once."""
    w = weather_cells(tables.weather(spark, tables_dir))
    cells = _repaired_cells(spark, tables_dir).select(F.col("h_geohash").alias("__cell")).distinct()
    return w.join(F.broadcast(cells), w["w_geohash"] == cells["__cell"], "left_semi")


WEATHER_WITH_HOTELS_SQL = f"""
SELECT {', '.join(WEATHER_COLUMNS)}, w_geohash FROM (SELECT *, {_W_CELL} AS w_geohash FROM weather) w
WHERE w_geohash IN (SELECT h_geohash FROM ({REPAIRED_HOTELS_SQL}))
"""


def hotels_without_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired hotel rows whose cell holds no weather observation."""
    h = _repaired_cells(spark, tables_dir)
    cells = weather_cells(tables.weather(spark, tables_dir).select("lat", "lng"), drop_null=True) \
        .select(F.col("w_geohash").alias("__cell")).distinct()
    return (h.join(F.broadcast(cells), h["h_geohash"] == cells["__cell"], "left_anti")
            .select("Id", "Latitude", "Longitude", "h_geohash"))


HOTELS_WITHOUT_WEATHER_SQL = f"""
SELECT Id, Latitude, Longitude, h_geohash FROM ({REPAIRED_HOTELS_SQL}) h
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE {_W_CELL} = h.h_geohash)
"""


def hotels_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel rows and distinct ids per repaired 4-character cell."""
    h = _repaired_cells(spark, tables_dir)
    return h.groupBy("h_geohash").agg(F.count(F.lit(1)).alias("hotel_rows"),
                                      F.count_distinct("Id").alias("distinct_ids"))


HOTELS_PER_CELL_SQL = f"""
SELECT h_geohash, count(*) AS hotel_rows, count(DISTINCT Id) AS distinct_ids
FROM ({REPAIRED_HOTELS_SQL}) GROUP BY h_geohash
"""


def join_fanout_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather cell: weather rows, hotel rows and the enrichment rows they produce."""
    w = weather_cells(tables.weather(spark, tables_dir).select("lat", "lng"), drop_null=True)
    wc = w.groupBy(F.col("w_geohash").alias("cell")) \
        .agg(F.count(F.lit(1)).alias("weather_rows"))
    hc = _repaired_cells(spark, tables_dir).groupBy(F.col("h_geohash").alias("cell")) \
        .agg(F.count(F.lit(1)).alias("hotel_rows"))
    out = wc.join(F.broadcast(hc), "cell", "left").fillna(0, ["hotel_rows"])
    return out.select("cell", "weather_rows", "hotel_rows",
                      (F.col("weather_rows") * F.greatest(F.col("hotel_rows"), F.lit(1))).alias("output_rows"))


JOIN_FANOUT_BY_CELL_SQL = f"""
WITH wc AS (SELECT {_W_CELL} AS cell, count(*) AS weather_rows FROM weather GROUP BY 1),
hc AS (SELECT h_geohash AS cell, count(*) AS hotel_rows FROM ({REPAIRED_HOTELS_SQL}) GROUP BY 1)
SELECT wc.cell, weather_rows, coalesce(hotel_rows, 0) AS hotel_rows,
       weather_rows * greatest(coalesce(hotel_rows, 0), 1) AS output_rows
FROM wc LEFT JOIN hc ON wc.cell = hc.cell WHERE wc.cell IS NOT NULL
"""


def hotel_daily_weather(spark: SparkSession, tables_dir: str,
                        broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """One row per (hotel, day with weather in its cell).

    Hotel rows that agree in Id, Name and repaired position count once.
    Weather is first reduced to one row per (cell, day) with counts and
    sums, so the join pairs hotels with days, not with every observation.
    """
    from cellwise.plans.weather_queries import clean

    w = weather_cells(tables.weather(spark, tables_dir), drop_null=True)
    per_day = w.groupBy("w_geohash", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(clean("avg_tmpr_c")).alias("avg_tmpr_c"), F.avg(clean("avg_tmpr_f")).alias("avg_tmpr_f"))
    raw = tables.hotels(spark, tables_dir)
    h = (hotel_cells(raw, tables.gazetteer(spark, tables_dir))
         .select("Id", "Name", "Latitude", "Longitude", "h_geohash").distinct())
    joined = join_on_cell(per_day, h, "w_geohash", "h_geohash", how="inner",
                          broadcast_limit=broadcast_limit, spread_left=True,
                          right_bytes=hotel_side_bytes(raw) if broadcast_limit > 0 else None)
    return joined.select("Id", "Name", "Latitude", "Longitude", "h_geohash", "year", "month", "day",
                         "observations", "avg_tmpr_c", "avg_tmpr_f")


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


HOTEL_DAILY_WEATHER_SQL = f"""
WITH h AS (SELECT DISTINCT Id, Name, Latitude, Longitude, h_geohash FROM ({REPAIRED_HOTELS_SQL})),
d AS (SELECT {_W_CELL} AS cell, year, month, day, count(*) AS observations,
             avg({_nan_null('avg_tmpr_c')}) AS avg_tmpr_c, avg({_nan_null('avg_tmpr_f')}) AS avg_tmpr_f
      FROM weather GROUP BY ALL)
SELECT h.Id, h.Name, h.Latitude, h.Longitude, h.h_geohash, d.year, d.month, d.day, d.observations,
       d.avg_tmpr_c, d.avg_tmpr_f
FROM d JOIN h ON d.cell = h.h_geohash
"""


def hotel_monthly_weather(spark: SparkSession, tables_dir: str,
                          broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Per (hotel Id, cell, month): days observed and Celsius extremes and mean."""
    from cellwise.plans.weather_queries import clean

    w = weather_cells(tables.weather(spark, tables_dir), drop_null=True).withColumn("__v", clean("avg_tmpr_c"))
    per_month = w.groupBy("w_geohash", "year", "month").agg(
        F.count_distinct("day").alias("days"), F.min("__v").alias("min_tmpr_c"),
        F.max("__v").alias("max_tmpr_c"), F.avg("__v").alias("avg_tmpr_c"))
    raw = tables.hotels(spark, tables_dir)
    h = hotel_cells(raw, tables.gazetteer(spark, tables_dir)).select("Id", "h_geohash").distinct()
    joined = join_on_cell(per_month, h, "w_geohash", "h_geohash", how="inner",
                          broadcast_limit=broadcast_limit, spread_left=True,
                          right_bytes=hotel_side_bytes(raw) if broadcast_limit > 0 else None)
    return joined.select("Id", "h_geohash", "year", "month", "days", "min_tmpr_c", "max_tmpr_c", "avg_tmpr_c")


HOTEL_MONTHLY_WEATHER_SQL = f"""
WITH h AS (SELECT DISTINCT Id, h_geohash FROM ({REPAIRED_HOTELS_SQL})),
m AS (SELECT {_W_CELL} AS cell, year, month, count(DISTINCT day) AS days,
             min({_nan_null('avg_tmpr_c')}) AS min_tmpr_c, max({_nan_null('avg_tmpr_c')}) AS max_tmpr_c,
             avg({_nan_null('avg_tmpr_c')}) AS avg_tmpr_c
      FROM weather GROUP BY ALL)
SELECT h.Id, h.h_geohash, m.year, m.month, m.days, m.min_tmpr_c, m.max_tmpr_c, m.avg_tmpr_c
FROM m JOIN h ON m.cell = h.h_geohash
"""
