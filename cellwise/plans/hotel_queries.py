"""Queries over the hotel directory (and the gazetteer it is geocoded with).

Each ``name(spark, tables_dir)`` function reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame.  The ``NAME_SQL`` constants state
the same results in DuckDB SQL over views named after the tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.coordinates import (coordinate_form, in_range, parse_coordinate,
                                            parse_coordinate_sql, readable_number_sql)
from cellwise.functions.geohash import geohash_sql, with_geohash, explode_neighbors
from cellwise.operators.filters import (NORTH_ITALY, Box, distinct_rows as _distinct, in_box_text,
                                        matches, text_box_condition, union_all as _union_all)
from cellwise.operators.geocoding import (address_key as _address_key, backfill_coordinates as _backfill,
                                          best_candidates, city_key, geocode)
from cellwise.operators.cells import DEFAULT_BROADCAST_LIMIT
from cellwise.plans import tables
from cellwise.sources.files import HOTEL_COLUMNS

_H_LAT = parse_coordinate_sql("Latitude")
_H_LNG = parse_coordinate_sql("Longitude")
_H_COLS = ", ".join(HOTEL_COLUMNS)


# ------------------------------------------------------------------ filters

def filter_country(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    """Hotel rows whose Country equals ``country`` exactly (repeats kept)."""
    return tables.hotels(spark, tables_dir).where(matches(Country=country))


FILTER_COUNTRY_SQL = f"SELECT {_H_COLS} FROM hotels WHERE Country = 'US'"


def export_country(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    """The rows the country export writes: one country's hotels, repeats kept."""
    return filter_country(spark, tables_dir, country)


EXPORT_COUNTRY_SQL = FILTER_COUNTRY_SQL


def filter_city(spark: SparkSession, tables_dir: str, country: str = "US",
                city: str = "Washington") -> DataFrame:
    """Hotel rows of one city in one country, both matched exactly."""
    return tables.hotels(spark, tables_dir).where(matches(Country=country, City=city))


FILTER_CITY_SQL = f"SELECT {_H_COLS} FROM hotels WHERE Country = 'US' AND City = 'Washington'"


def filter_bbox_text(spark: SparkSession, tables_dir: str, box: Box = NORTH_ITALY) -> DataFrame:
    """Hotel rows whose text coordinates read as numbers strictly inside ``box``."""
    return in_box_text(tables.hotels(spark, tables_dir), box)


_BOX_TEXT_WHERE = (f"{readable_number_sql('Latitude')} > 45 AND {readable_number_sql('Latitude')} < 46 "
                   f"AND {readable_number_sql('Longitude')} > 8 AND {readable_number_sql('Longitude')} < 10")
FILTER_BBOX_TEXT_SQL = f"SELECT {_H_COLS} FROM hotels WHERE {_BOX_TEXT_WHERE}"


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel rows with exact repeats removed."""
    return _distinct(tables.hotels(spark, tables_dir))


DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_H_COLS} FROM hotels"


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The box extract and the city extract appended, every row of both kept."""
    return _union_all(filter_bbox_text(spark, tables_dir), filter_city(spark, tables_dir))


UNION_ALL_SQL = f"{FILTER_BBOX_TEXT_SQL} UNION ALL {FILTER_CITY_SQL}"


def extract_hotels(spark: SparkSession, tables_dir: str, box: Box = NORTH_ITALY,
                   country: str = "US", city: str = "Washington") -> DataFrame:
    """Distinct hotels inside ``box`` (text coordinates) or in (country, city).

    One scan with an OR of the two conditions replaces a union of two
    filtered scans; the distinct still removes repeats from the source.
    """
    h = tables.hotels(spark, tables_dir)
    return h.where(text_box_condition(box) | F.coalesce(matches(Country=country, City=city), F.lit(False))) \
            .distinct()


EXTRACT_HOTELS_SQL = (f"SELECT DISTINCT {_H_COLS} FROM hotels WHERE ({_BOX_TEXT_WHERE}) "
                      f"OR (Country = 'US' AND City = 'Washington')")


# ------------------------------------------------------------- coordinates

def parse_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id with Latitude/Longitude parsed to numbers (null when unusable)."""
    h = tables.hotels(spark, tables_dir)
    return h.select("Id", parse_coordinate("Latitude").alias("lat_value"),
                    parse_coordinate("Longitude").alias("lng_value"))


PARSE_COORDINATES_SQL = f"SELECT Id, {_H_LAT} AS lat_value, {_H_LNG} AS lng_value FROM hotels"


def missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel rows missing a latitude or a longitude, with a flag per axis."""
    h = tables.hotels(spark, tables_dir)
    flagged = h.withColumns({"lat_missing": parse_coordinate("Latitude").isNull(),
                             "lng_missing": parse_coordinate("Longitude").isNull()})
    return flagged.where(F.col("lat_missing") | F.col("lng_missing"))


MISSING_COORDINATES_SQL = f"""
SELECT * FROM (SELECT {_H_COLS}, {_H_LAT} IS NULL AS lat_missing, {_H_LNG} IS NULL AS lng_missing
               FROM hotels) WHERE lat_missing OR lng_missing
"""


def coordinate_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many coordinate values are written in each form, per axis."""
    h = tables.hotels(spark, tables_dir)
    pairs = F.array(F.struct(F.lit("lat").alias("axis"), coordinate_form("Latitude").alias("form")),
                    F.struct(F.lit("lng").alias("axis"), coordinate_form("Longitude").alias("form")))
    return (h.select(F.explode(pairs).alias("p")).groupBy("p.axis", "p.form")
            .agg(F.count(F.lit(1)).alias("values")))


def _form_sql(x: str) -> str:
    num = readable_number_sql(x)
    return f"""CASE WHEN {x} IS NULL THEN 'null'
  WHEN regexp_full_match({x}, '\\s*') THEN 'empty'
  WHEN abs({num}) < 2147483648.0 THEN
       CASE WHEN regexp_matches({x}, '[eE]') THEN 'exponent' ELSE 'decimal' END
  WHEN regexp_full_match({x}, '\\s*[+-]?\\d+,\\d+\\s*') THEN 'comma_decimal'
  WHEN regexp_full_match({x}, '\\s*[+-]?(NaN|Infinity)\\s*') THEN 'non_finite'
  WHEN {num} IS NOT NULL AND NOT isnan({num}) THEN 'too_large'
  ELSE 'other' END"""


COORDINATE_TEXT_PROFILE_SQL = f"""
SELECT axis, form, count(*) AS "values" FROM (
  SELECT 'lat' AS axis, {_form_sql('Latitude')} AS form FROM hotels
  UNION ALL SELECT 'lng', {_form_sql('Longitude')} FROM hotels) GROUP BY axis, form
"""


def geohash_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and the 4-character cell of the coordinates as given (null if an axis is missing)."""
    h = tables.hotels(spark, tables_dir)
    staged = h.select("Id", parse_coordinate("Latitude").alias("__la"),
                      parse_coordinate("Longitude").alias("__lo"))
    return with_geohash(staged, "h_geohash", "__la", "__lo", 4).select("Id", "h_geohash")


GEOHASH_HOTELS_SQL = f"""
WITH p AS (SELECT Id, {_H_LAT} AS la, {_H_LNG} AS lo FROM hotels)
SELECT Id, {geohash_sql('la', 'lo', 4)} AS h_geohash FROM p
"""


def cell_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct hotel cell (as given) with the up to eight cells touching it."""
    cells = geohash_hotels(spark, tables_dir).select(F.col("h_geohash").alias("cell")).distinct()
    return explode_neighbors(cells, "cell", "neighbor", 4).select("cell", "neighbor")


# ---------------------------------------------------------------- geocoding

def address_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and the lookup text ``<Address>, <City>, <Country>`` of each hotel row."""
    return tables.hotels(spark, tables_dir).select("Id", _address_key().alias("address_key"))


ADDRESS_KEY_SQL = "SELECT Id, coalesce(Address, '') || ', ' || City || ', ' || Country AS address_key FROM hotels"


def best_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gazetteer answer per lookup key: the first candidate."""
    return best_candidates(tables.gazetteer(spark, tables_dir))


BEST_CANDIDATE_SQL = """
SELECT address_key, arg_min(geo_lat, (match_rank, geo_lat, geo_lng)) AS geo_lat,
       arg_min(geo_lng, (match_rank, geo_lat, geo_lng)) AS geo_lng
FROM gazetteer GROUP BY address_key
"""


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hotel row's gazetteer position (0, 0 and found=false when unknown)."""
    h = tables.hotels(spark, tables_dir).select("Id", "Address", "City", "Country")
    return geocode(h, tables.gazetteer(spark, tables_dir)).select(
        "Id", "address_key", "geo_lat", "geo_lng", "found")


GEOCODE_ADDRESSES_SQL = f"""
WITH best AS ({BEST_CANDIDATE_SQL}),
k AS (SELECT Id, coalesce(Address, '') || ', ' || City || ', ' || Country AS address_key FROM hotels)
SELECT k.Id, k.address_key, coalesce(b.geo_lat, 0.0) AS geo_lat, coalesce(b.geo_lng, 0.0) AS geo_lng,
       b.address_key IS NOT NULL AS found
FROM k LEFT JOIN best b ON k.address_key = b.address_key
"""


def geocode_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-level positions for hotel rows that give no street."""
    h = (tables.hotels(spark, tables_dir).select("Id", "Address", "City", "Country")
         .where(F.col("Address").isNull() & F.col("City").isNotNull() & F.col("Country").isNotNull()))
    return geocode(h, tables.gazetteer(spark, tables_dir), key=city_key()).select(
        "Id", "City", "Country", "geo_lat", "geo_lng", "found")


GEOCODE_CITIES_SQL = f"""
WITH best AS ({BEST_CANDIDATE_SQL}),
k AS (SELECT Id, City, Country, ', ' || City || ', ' || Country AS address_key FROM hotels
      WHERE Address IS NULL AND City IS NOT NULL AND Country IS NOT NULL)
SELECT k.Id, k.City, k.Country, coalesce(b.geo_lat, 0.0) AS geo_lat, coalesce(b.geo_lng, 0.0) AS geo_lng,
       b.address_key IS NOT NULL AS found
FROM k LEFT JOIN best b ON k.address_key = b.address_key
"""


def backfill_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hotel row with missing axes repaired, and where each axis came from."""
    return _backfill(tables.hotels(spark, tables_dir), tables.gazetteer(spark, tables_dir),
                     with_source=True)


BACKFILL_COORDINATES_SQL = f"""
WITH best AS ({BEST_CANDIDATE_SQL}),
p AS (SELECT *, {_H_LAT} AS lv, {_H_LNG} AS gv,
             coalesce(Address, '') || ', ' || City || ', ' || Country AS k FROM hotels)
SELECT p.Id, p.Name, p.Country, p.City, p.Address,
       coalesce(p.lv, b.geo_lat, 0.0) AS Latitude, coalesce(p.gv, b.geo_lng, 0.0) AS Longitude,
       CASE WHEN p.lv IS NOT NULL THEN 'given' WHEN b.address_key IS NOT NULL THEN 'gazetteer'
            ELSE 'default' END AS lat_source,
       CASE WHEN p.gv IS NOT NULL THEN 'given' WHEN b.address_key IS NOT NULL THEN 'gazetteer'
            ELSE 'default' END AS lng_source
FROM p LEFT JOIN best b ON p.k = b.address_key
"""


def geocode_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys of rows needing repair that the gazetteer cannot answer, with row counts."""
    h = tables.hotels(spark, tables_dir)
    needing = h.where(parse_coordinate("Latitude").isNull() | parse_coordinate("Longitude").isNull())
    keyed = (needing.select(_address_key().alias("address_key")).where(F.col("address_key").isNotNull())
             .groupBy("address_key").agg(F.count(F.lit(1)).alias("hotel_rows")))
    known = tables.gazetteer(spark, tables_dir).select("address_key")
    return keyed.join(known, "address_key", "left_anti")


GEOCODE_BACKLOG_SQL = f"""
SELECT address_key, count(*) AS hotel_rows FROM (
  SELECT coalesce(Address, '') || ', ' || City || ', ' || Country AS address_key FROM hotels
  WHERE {_H_LAT} IS NULL OR {_H_LNG} IS NULL) t
WHERE address_key IS NOT NULL AND address_key NOT IN (SELECT address_key FROM gazetteer)
GROUP BY address_key
"""


def geocode_coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Country as written: rows, rows needing repair, and how many the gazetteer resolved."""
    rep = _backfill(tables.hotels(spark, tables_dir), tables.gazetteer(spark, tables_dir),
                    with_source=True)
    needing = (F.col("lat_source") != "given") | (F.col("lng_source") != "given")
    resolved = (F.col("lat_source") == "gazetteer") | (F.col("lng_source") == "gazetteer")
    out = rep.groupBy("Country").agg(
        F.count(F.lit(1)).alias("hotel_rows"),
        F.count(F.when(needing, 1)).alias("needing"),
        F.count(F.when(resolved, 1)).alias("resolved"))
    return out.withColumn("defaulted", F.col("needing") - F.col("resolved"))


GEOCODE_COVERAGE_BY_COUNTRY_SQL = f"""
WITH r AS ({BACKFILL_COORDINATES_SQL})
SELECT Country, count(*) AS hotel_rows,
       count(*) FILTER (WHERE lat_source <> 'given' OR lng_source <> 'given') AS needing,
       count(*) FILTER (WHERE lat_source = 'gazetteer' OR lng_source = 'gazetteer') AS resolved,
       count(*) FILTER (WHERE lat_source <> 'given' OR lng_source <> 'given')
         - count(*) FILTER (WHERE lat_source = 'gazetteer' OR lng_source = 'gazetteer') AS defaulted
FROM r GROUP BY Country
"""


# ------------------------------------------------------------------ quality

def hotel_reason() -> Column:
    """First failing check of a raw hotel row, or null for a usable row."""
    lat_text, lng_text = F.col("Latitude"), F.col("Longitude")
    lat, lng = parse_coordinate("Latitude"), parse_coordinate("Longitude")

    def unreadable(text: Column, value: Column) -> Column:
        return text.isNotNull() & ~text.rlike(r"^\s*$") & value.isNull()

    return (F.when(F.col("Id").isNull() | ~F.col("Id").rlike("^[0-9]+$"), F.lit("no_id"))
            .when(F.col("Country").isNull(), F.lit("no_country"))
            .when(F.col("City").isNull(), F.lit("no_city"))
            .when(unreadable(lat_text, lat) | unreadable(lng_text, lng), F.lit("unreadable_coordinate"))
            .when(~F.coalesce(lat.between(-90.0, 90.0), F.lit(True))
                  | ~F.coalesce(lng.between(-180.0, 180.0), F.lit(True)), F.lit("out_of_range")))


def validate_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hotel row with the reason it is quarantined (null when usable)."""
    h = tables.hotels(spark, tables_dir)
    return h.withColumn("reason", hotel_reason()).withColumn("quarantined", F.col("reason").isNotNull())


VALIDATE_HOTELS_SQL = f"""
SELECT *, reason IS NOT NULL AS quarantined FROM (
SELECT {_H_COLS},
  CASE WHEN Id IS NULL OR NOT regexp_full_match(Id, '[0-9]+') THEN 'no_id'
       WHEN Country IS NULL THEN 'no_country'
       WHEN City IS NULL THEN 'no_city'
       WHEN (Latitude IS NOT NULL AND NOT regexp_full_match(Latitude, '\\s*') AND {_H_LAT} IS NULL)
         OR (Longitude IS NOT NULL AND NOT regexp_full_match(Longitude, '\\s*') AND {_H_LNG} IS NULL)
         THEN 'unreadable_coordinate'
       WHEN {_H_LAT} NOT BETWEEN -90 AND 90 OR {_H_LNG} NOT BETWEEN -180 AND 180 THEN 'out_of_range'
  END AS reason FROM hotels)
"""


def hotel_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carrying more than one distinct version of the row, and which columns differ.

    Versions are counted after a per-row pre-aggregation; a column differs
    when its minimum and maximum differ, or when it is null in some versions
    only — all bounded aggregates, no list of values is collected.
    """
    h = tables.hotels(spark, tables_dir)
    versions = h.groupBy(*HOTEL_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    compared = sorted(c for c in HOTEL_COLUMNS if c != "Id")
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("__n").alias("rows")]
    for c in compared:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
                 F.count(c).alias(f"__cnt_{c}")]
    per_id = versions.groupBy("Id").agg(*aggs).where(F.col("versions") >= 2)

    def differs(c: str) -> Column:
        return ((F.col(f"__min_{c}") != F.col(f"__max_{c}"))
                | ((F.col(f"__cnt_{c}") > 0) & (F.col(f"__cnt_{c}") < F.col("versions"))))

    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in compared]))
    return per_id.select("Id", "versions", "rows", differing.alias("differing"))


def _fold(c: str) -> Column:
    """Outer white space (Unicode) removed and case folded, so that ``ß`` equals ``SS`` and both small sigmas are one."""
    return F.translate(F.lower(F.upper(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))), "ς", "σ")


def hotels_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel rows and distinct ids per (country, city), spelling variants folded."""
    h = tables.hotels(spark, tables_dir)
    norm = h.select(F.upper(_fold("Country")).alias("country"), _fold("City").alias("city"), "Id") \
        .where(F.col("country").isNotNull() & F.col("city").isNotNull())
    return norm.groupBy("country", "city").agg(F.count(F.lit(1)).alias("hotel_rows"),
                                              F.count_distinct("Id").alias("distinct_ids"))


def approx_distinct_hotels_per_country(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct Ids per Country as written (HyperLogLog++, fixed memory per group)."""
    h = tables.hotels(spark, tables_dir)
    return h.groupBy("Country").agg(F.approx_count_distinct("Id", rsd).alias("ids_est"))


# ------------------------------------------------------------------- exports

def export_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the per-country export writes: every row with a Country."""
    return tables.hotels(spark, tables_dir).where(F.col("Country").isNotNull())


EXPORT_BY_COUNTRY_SQL = f"SELECT {_H_COLS} FROM hotels WHERE Country IS NOT NULL"


def hotels_in_areas(hotels: DataFrame, areas: DataFrame,
                    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """(area_name, hotel columns) for each hotel whose given coordinates lie in an area.

    A range join (:func:`~cellwise.operators.ranges.box_join`): the areas
    are broadcast while their measured size is under ``broadcast_limit``,
    otherwise both sides meet on a coarse grid key.
    """
    from cellwise.functions.coordinates import readable_number
    from cellwise.operators.ranges import box_join

    staged = hotels.withColumns({"__la": readable_number("Latitude"), "__lo": readable_number("Longitude")})
    a = areas.select("area_name", "min_lat", "max_lat", "min_lng", "max_lng")
    return box_join(staged, a, "__la", "__lo", broadcast_limit).select("area_name", *HOTEL_COLUMNS)


def extract_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(area, hotel row) pairs for every named area the hotel's given position lies in."""
    return hotels_in_areas(tables.hotels(spark, tables_dir), tables.areas(spark, tables_dir))


EXTRACT_BY_AREA_SQL = f"""
WITH h AS (SELECT *, {readable_number_sql('Latitude')} AS la, {readable_number_sql('Longitude')} AS lo
           FROM hotels)
SELECT a.area_name, h.Id, h.Name, h.Country, h.City, h.Address, h.Latitude, h.Longitude
FROM h JOIN areas a ON h.la > a.min_lat AND h.la < a.max_lat
 AND NOT isnan(h.la) AND NOT isnan(h.lo)
 AND ((a.min_lng <= a.max_lng AND h.lo > a.min_lng AND h.lo < a.max_lng)
   OR (a.min_lng > a.max_lng AND (h.lo > a.min_lng OR h.lo < a.max_lng)))
"""


# --------------------------------------------------------- spatial balance

def adaptive_cells(hotels: DataFrame, max_hotels: int = 1000) -> DataFrame:
    """Each hotel's coarsest geohash cell holding at most ``max_hotels`` hotel rows.

    Counts per precision-12 cell are rolled up to every prefix length; a
    cell's choice is then made once per distinct precision-12 cell and
    joined back to the rows.  Prefix counts at precisions 1 to 4 have at most
    32^4 rows and are broadcast; the finer ones are joined by shuffle.
    """
    valid = hotels.withColumns({"__la": parse_coordinate("Latitude"), "__lo": parse_coordinate("Longitude")}) \
        .where(in_range("__la", "__lo"))
    keyed = with_geohash(valid, "__g12", "__la", "__lo", 12).select("Id", "__g12")
    per12 = keyed.groupBy("__g12").agg(F.count(F.lit(1)).alias("__n"))
    prefixes = per12.select("__g12", "__n", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("precision")) \
        .withColumn("cell", F.substring("__g12", 1, 12).substr(F.lit(1), F.col("precision")))
    counts = prefixes.groupBy("precision", "cell").agg(F.sum("__n").alias("cell_hotels"))
    eligible = counts.where(F.col("cell_hotels") <= max_hotels)
    coarse = F.broadcast(eligible.where(F.col("precision") <= 4))
    fine = eligible.where(F.col("precision") > 4)
    cand = prefixes.select("__g12", "precision", "cell")
    matched = (cand.join(coarse, ["precision", "cell"])
               .unionByName(cand.join(fine, ["precision", "cell"])))
    chosen = matched.groupBy("__g12").agg(F.min(F.struct("precision", "cell", "cell_hotels")).alias("c"))
    fallback = per12.select("__g12", F.struct(F.lit(12).alias("precision"), F.col("__g12").alias("cell"),
                                              F.col("__n").alias("cell_hotels")).alias("f"))
    mapping = fallback.join(chosen, "__g12", "left").select(
        "__g12", F.coalesce(F.col("c"), F.col("f")).alias("c"))
    return keyed.join(mapping, "__g12").select(
        "Id", "c.cell", F.col("c.precision").cast("int").alias("precision"), "c.cell_hotels")


def adaptive_hotel_cells(spark: SparkSession, tables_dir: str, max_hotels: int = 1000) -> DataFrame:
    """Hotels with their balanced spatial cell (at most ``max_hotels`` hotel rows per cell)."""
    return adaptive_cells(tables.hotels(spark, tables_dir), max_hotels)


# -------------------------------------------------------- duplicate groups

# Great-circle distance under which two same-name records count as one property.
SAME_PLACE_KM = 0.1


def duplicate_groups(hotels: DataFrame, same_place_km: float = SAME_PLACE_KM) -> DataFrame:
    """(Id, group_id, group_size): hotel Ids linked by address, or by name and position.

    Links: the same address (Address, City and Country all present and equal
    after trimming and case-folding), or the same folded name with parsed
    positions within ``same_place_km``.  Address groups and same-name rows at
    one exact position become star edges to their smallest Id; distinct
    same-name positions are paired by a grid distance join.
    """
    from cellwise.operators.grouping import connected_components, star_edges
    from cellwise.operators.proximity import within_radius

    addr = F.when(F.col("Address").isNotNull() & F.col("City").isNotNull() & F.col("Country").isNotNull(),
                  F.concat_ws("\u0001", _fold("Address"), _fold("City"), _fold("Country")))
    address_edges = star_edges(hotels, "Id", addr)

    named = hotels.select("Id", _fold("Name").alias("__name"), parse_coordinate("Latitude").alias("__la"),
                          parse_coordinate("Longitude").alias("__lo")) \
        .where(F.col("__name").isNotNull() & F.col("__la").isNotNull() & F.col("__lo").isNotNull())
    place = F.concat_ws("\u0001", F.col("__name"), F.col("__la").cast("string"), F.col("__lo").cast("string"))
    same_spot_edges = star_edges(named, "Id", place)
    reps = named.groupBy("__name", "__la", "__lo").agg(F.min("Id").alias("Id"))
    q = reps.select(F.col("Id").alias("q_id"), F.col("__name").alias("q_name"),
                    F.col("__la").alias("q_lat"), F.col("__lo").alias("q_lng"))
    p = reps.select(F.col("Id").alias("p_id"), F.col("__name").alias("p_name"),
                    F.col("__la").alias("p_lat"), F.col("__lo").alias("p_lng"))
    near = within_radius(q, p, same_place_km, ["q_id"], same=(("q_name", "p_name"),), cube_radii=8.0)
    near_edges = near.where(F.col("q_id") < F.col("p_id")).select(F.col("q_id").alias("src"),
                                                                  F.col("p_id").alias("dst"))

    edges = address_edges.unionByName(same_spot_edges).unionByName(near_edges)
    nodes = hotels.select(F.col("Id").alias("node")).where(F.col("node").isNotNull()).distinct()
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("Id"), F.col("component").alias("group_id"),
                                                 "group_size")


def hotel_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel Ids grouped into properties: shared address, or same name within 100 metres."""
    return duplicate_groups(tables.hotels(spark, tables_dir))


def fuzzy_address_geocoding(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """Hotel addresses matched to gazetteer keys despite case, spacing and small misspellings."""
    from cellwise.operators.geocoding import fuzzy_geocode

    return fuzzy_geocode(tables.hotels(spark, tables_dir), tables.gazetteer(spark, tables_dir), max_edits)


HOTEL_ID_CONFLICTS_SQL = f"""
WITH v AS (SELECT {_H_COLS}, count(*) AS n FROM hotels GROUP BY ALL)
SELECT Id, count(*) AS versions, sum(n) AS rows,
  list_filter([
    CASE WHEN count(DISTINCT Address) > 1 OR (count(Address) > 0 AND count(Address) < count(*)) THEN 'Address' END,
    CASE WHEN count(DISTINCT City) > 1 OR (count(City) > 0 AND count(City) < count(*)) THEN 'City' END,
    CASE WHEN count(DISTINCT Country) > 1 OR (count(Country) > 0 AND count(Country) < count(*)) THEN 'Country' END,
    CASE WHEN count(DISTINCT Latitude) > 1 OR (count(Latitude) > 0 AND count(Latitude) < count(*)) THEN 'Latitude' END,
    CASE WHEN count(DISTINCT Longitude) > 1 OR (count(Longitude) > 0 AND count(Longitude) < count(*)) THEN 'Longitude' END,
    CASE WHEN count(DISTINCT Name) > 1 OR (count(Name) > 0 AND count(Name) < count(*)) THEN 'Name' END
  ], lambda x: x IS NOT NULL) AS differing
FROM v GROUP BY Id HAVING count(*) >= 2
"""

HOTELS_PER_CITY_SQL = r"""
SELECT country, city, count(*) AS hotel_rows, count(DISTINCT Id) AS distinct_ids FROM (
  SELECT upper(lower(regexp_replace(Country, '^\s+|\s+$', '', 'g'))) AS country,
         lower(regexp_replace(City, '^\s+|\s+$', '', 'g')) AS city, Id FROM hotels)
WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY country, city
"""
