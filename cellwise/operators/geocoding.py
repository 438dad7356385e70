"""Geocoding as a join against a gazetteer of ranked candidates.

A lookup key is ``<Address>, <City>, <Country>`` exactly as the hotel row
spells it; an absent street gives ``, <City>, <Country>`` (the city-level
answer) and an absent city or country gives no key.  The gazetteer holds one
row per candidate answer; the best one per key has the lowest
``match_rank``, ties going to the lower latitude and then longitude.

Only rows that actually miss a coordinate take part in the lookup join: the
rest bypass it, so the shuffle carries a small fraction of the hotels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.functions.coordinates import parse_coordinate
from cellwise.operators.cells import spread_out


def address_key(address: str = "Address", city: str = "City", country: str = "Country") -> Column:
    """Lookup text ``<Address>, <City>, <Country>``; null street counts as empty.

    ``concat`` yields null when the city or the country is null, which is the
    intended "no key".
    """
    return F.concat(F.coalesce(F.col(address), F.lit("")), F.lit(", "),
                    F.col(city), F.lit(", "), F.col(country))


def city_key(city: str = "City", country: str = "Country") -> Column:
    """City-level lookup text ``, <City>, <Country>``."""
    return F.concat(F.lit(", "), F.col(city), F.lit(", "), F.col(country))


def best_candidates(gazetteer: DataFrame) -> DataFrame:
    """One row per ``address_key``: the first candidate (address_key, geo_lat, geo_lng).

    ``min`` over a struct orders by rank, then latitude, then longitude, and
    is computed with a partial aggregate before the shuffle, so a key with
    many candidates costs one row per task, not one row per candidate.
    """
    best = F.min(F.struct("match_rank", "geo_lat", "geo_lng")).alias("best")
    return (gazetteer.groupBy("address_key").agg(best)
            .select("address_key", "best.geo_lat", "best.geo_lng"))


def geocode(df: DataFrame, gazetteer: DataFrame, key: Column | None = None,
            default: float | None = 0.0) -> DataFrame:
    """Append address_key, geo_lat, geo_lng and found to every row of ``df``.

    Rows without a key or without a gazetteer answer get ``default`` and
    ``found = false``.
    """
    key = address_key() if key is None else key
    best = best_candidates(gazetteer).withColumnRenamed("address_key", "__key")
    keyed = df.withColumn("address_key", key)
    joined = keyed.join(best, keyed["address_key"] == best["__key"], "left")
    found = F.col("__key").isNotNull()
    dflt = F.lit(default).cast("double")
    return (joined.withColumns({
        "geo_lat": F.when(found, F.col("geo_lat")).otherwise(dflt),
        "geo_lng": F.when(found, F.col("geo_lng")).otherwise(dflt),
        "found": found,
    }).drop("__key"))


def with_parsed_coordinates(df: DataFrame, lat: str = "Latitude", lng: str = "Longitude") -> DataFrame:
    return df.withColumns({"lat_value": parse_coordinate(lat), "lng_value": parse_coordinate(lng)})


def backfill_coordinates(hotels: DataFrame, gazetteer: DataFrame, default: float | None = 0.0,
                         keep_text: bool = False, with_source: bool = False) -> DataFrame:
    """Repair each missing Latitude/Longitude from the gazetteer, keeping every row.

    Each axis separately: the parsed given value when present, else that
    axis of the best candidate for the row's key, else ``default``.  With
    ``keep_text`` the two columns stay text: a given axis keeps its text as
    written and a repaired one holds the shortest decimal text of the double
    (``'0'`` for the default).  ``with_source`` adds lat_source/lng_source
    ('given', 'gazetteer' or 'default').

    Rows with both axes present never reach the lookup join.
    """
    parsed = with_parsed_coordinates(hotels)
    complete = parsed.where(F.col("lat_value").isNotNull() & F.col("lng_value").isNotNull())
    needing = parsed.where(F.col("lat_value").isNull() | F.col("lng_value").isNull())

    given_cols = {
        "__lat": F.col("lat_value"), "__lng": F.col("lng_value"),
        "lat_source": F.lit("given"), "lng_source": F.lit("given"),
    }
    complete = complete.withColumns(given_cols)

    looked = geocode(needing, gazetteer, default=None)
    dflt = F.lit(default).cast("double")

    def repaired(axis_value: str, geo: str) -> Column:
        return F.coalesce(F.col(axis_value), F.col(geo), dflt)

    def source(axis_value: str) -> Column:
        return (F.when(F.col(axis_value).isNotNull(), F.lit("given"))
                .when(F.col("found"), F.lit("gazetteer")).otherwise(F.lit("default")))

    looked = looked.withColumns({
        "__lat": repaired("lat_value", "geo_lat"), "__lng": repaired("lng_value", "geo_lng"),
        "lat_source": source("lat_value"), "lng_source": source("lng_value"),
    })
    cols = hotels.columns
    keep = [c for c in cols if c not in ("Latitude", "Longitude")]
    out_cols = [*keep, "__lat", "__lng", "lat_source", "lng_source", "Latitude", "Longitude"]
    both = complete.select(*out_cols).unionByName(looked.select(*out_cols))

    if keep_text:
        def text(axis_text: str, value: str, src: str) -> Column:
            default_text = None if default is None else format(default, "g")
            return (F.when(F.col(src) == "given", F.col(axis_text))
                    .when(F.col(src) == "default", F.lit(default_text))
                    .otherwise(F.col(value).cast("string")))
        lat_col, lng_col = text("Latitude", "__lat", "lat_source"), text("Longitude", "__lng", "lng_source")
    else:
        lat_col, lng_col = F.col("__lat"), F.col("__lng")
    selected = [lat_col.alias(c) if c == "Latitude" else lng_col.alias(c) if c == "Longitude"
                else F.col(c) for c in cols]
    if with_source:
        selected += [F.col("lat_source"), F.col("lng_source")]
    return both.select(*selected)


# ------------------------------------------------------------ fuzzy lookup

def normalize_text(c: Column) -> Column:
    """Lower-cased, punctuation turned into spaces, runs of white space collapsed, trimmed."""
    lowered = F.lower(c)
    spaced = F.regexp_replace(lowered, r"(?U)[^\w]+", " ")
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))


_KEY_PARTS = r"^(.*), ([^,]*), ([^,]*)$"


def deletion_variants(text: Column, edits: int) -> Column:
    """Distinct strings left after deleting at most ``edits`` characters of ``text``.

    If two strings are at most ``edits`` Levenshtein edits apart, some
    variant of one equals some variant of the other, so an equi-join on
    variants finds every such pair (plus some farther ones, which a distance
    check then drops).  A string of length n has at most about
    n^edits / edits! variants.
    """
    def drop_one(v: Column) -> Column:
        n = F.length(v)
        return F.when(n > 0, F.transform(F.sequence(F.lit(1), n),
                                         lambda i: F.concat(v.substr(F.lit(1), i - 1), v.substr(i + 1, n - i)))) \
            .otherwise(F.array().cast("array<string>"))

    variants = F.array(text)
    for _ in range(edits):
        variants = F.array_distinct(F.flatten(F.transform(variants, lambda v: F.concat(F.array(v), drop_one(v)))))
    return variants


def _with_variants(streets: DataFrame, side: str, edits: int) -> DataFrame:
    """A row for each deletion variant of a street, with the hash of the variant and its block in ``__v``."""
    block = [F.col(f"{side}_{part}") for part in ("city", "country", "number")]
    return (spread_out(streets).withColumn("__v", F.explode(deletion_variants(F.col(f"{side}_street"), edits)))
            .withColumn("__v", F.xxhash64(*block, "__v")))


def fuzzy_geocode(hotels: DataFrame, gazetteer: DataFrame, max_edits: int = 2) -> DataFrame:
    """Match every hotel row to a gazetteer key, tolerating case, spacing and small misspellings.

    Tiers, best first: the exact key; the same key after normalising case,
    punctuation and spacing of street, city and country; and, within the
    same normalised city, country and house number, a street whose
    normalised text is at most ``max_edits`` edits away (Levenshtein).
    Within a tier the closest street wins, then the better candidate (rank,
    latitude, longitude).

    The fuzzy tier runs only for rows the first two tiers left unmatched,
    once per distinct address, and never compares every key of a block with
    every address of it: both sides are keyed by their deletion variants
    (see :func:`deletion_variants`), and only pairs sharing a variant within
    the block are measured.  Keys of blocks without such an address get none.  Two streets at most ``k`` edits apart always
    share a variant with at most ``k`` deletions from each, so no match is
    missed.

    Columns: Id, address_key, matched_key, geo_lat, geo_lng, match_kind
    ('exact', 'normalized', 'fuzzy' or 'none'), edit_distance.
    """
    best = best_candidates(gazetteer)
    g = best.select(
        "address_key", "geo_lat", "geo_lng",
        normalize_text(F.regexp_extract("address_key", _KEY_PARTS, 1)).alias("g_street"),
        normalize_text(F.regexp_extract("address_key", _KEY_PARTS, 2)).alias("g_city"),
        normalize_text(F.regexp_extract("address_key", _KEY_PARTS, 3)).alias("g_country"))
    g = g.withColumn("g_number", F.regexp_extract("g_street", r"^(\d+)\b", 1))
    g = g.withColumn("g_norm", F.concat_ws("|", "g_street", "g_city", "g_country"))

    h = hotels.select("Id", address_key().alias("address_key"),
                      normalize_text(F.coalesce(F.col("Address"), F.lit(""))).alias("h_street"),
                      normalize_text(F.col("City")).alias("h_city"),
                      normalize_text(F.col("Country")).alias("h_country"))
    h = h.withColumns({"h_number": F.regexp_extract("h_street", r"^(\d+)\b", 1),
                       "h_norm": F.when(F.col("address_key").isNotNull(),
                                        F.concat_ws("|", "h_street", "h_city", "h_country")),
                       "__row": F.monotonically_increasing_id()}).checkpoint()

    cand_cols = ["__row", "matched_key", "geo_lat", "geo_lng", "__tier", "edit_distance"]
    exact = h.join(g, h["address_key"] == g["address_key"]).select(
        "__row", g["address_key"].alias("matched_key"), "geo_lat", "geo_lng",
        F.lit(0).alias("__tier"), F.lit(0).alias("edit_distance"))
    normalized = h.join(g, h["h_norm"] == g["g_norm"]).select(
        "__row", g["address_key"].alias("matched_key"), "geo_lat", "geo_lng",
        F.lit(1).alias("__tier"), F.lit(0).alias("edit_distance"))
    matched = exact.select("__row").unionByName(normalized.select("__row"))
    probe_cols = ["h_street", "h_city", "h_country", "h_number"]
    probes = (h.where(F.col("h_number") != "").join(matched, "__row", "left_anti")
              .select(*probe_cols).distinct().checkpoint())
    asked = probes.select(F.col("h_city").alias("g_city"), F.col("h_country").alias("g_country"),
                          F.col("h_number").alias("g_number")).distinct()
    keys = (g.where(F.col("g_number") != "")
            .select("address_key", "geo_lat", "geo_lng", "g_street", "g_city", "g_country", "g_number")
            .join(asked, ["g_city", "g_country", "g_number"], "left_semi").checkpoint())
    block = ((F.col("h_city") == F.col("g_city")) & (F.col("h_country") == F.col("g_country"))
             & (F.col("h_number") == F.col("g_number")))
    # A row becomes hundreds of variants, which size estimates don't see: such a side must never be broadcast.
    pairs = (_with_variants(probes, "h", max_edits).hint("merge")
             .join(_with_variants(keys, "g", max_edits), "__v").where(block)
             .select(*probe_cols, F.col("address_key").alias("matched_key"), "geo_lat", "geo_lng", "g_street")
             .distinct()
             .withColumn("edit_distance", F.levenshtein(F.col("h_street"), F.col("g_street"), max_edits))
             .where((F.col("edit_distance") >= 0) & (F.col("edit_distance") <= max_edits)))
    fuzzy = h.join(matched, "__row", "left_anti").join(pairs, probe_cols).select(
        "__row", "matched_key", "geo_lat", "geo_lng",
        F.lit(2).alias("__tier"), "edit_distance")
    cands = exact.select(*cand_cols).unionByName(normalized.select(*cand_cols)).unionByName(fuzzy.select(*cand_cols))
    order = F.struct("__tier", "edit_distance", "geo_lat", "geo_lng", "matched_key")
    chosen = cands.groupBy("__row").agg(F.min(order).alias("__c"))
    tier = F.col("__c.__tier")
    kinds = (F.when(tier == 0, F.lit("exact")).when(tier == 1, F.lit("normalized"))
             .when(tier == 2, F.lit("fuzzy")))
    return (h.join(chosen, "__row", "left")
            .select("Id", "address_key", F.col("__c.matched_key").alias("matched_key"),
                    F.col("__c.geo_lat").alias("geo_lat"), F.col("__c.geo_lng").alias("geo_lng"),
                    F.coalesce(kinds, F.lit("none")).alias("match_kind"),
                    F.col("__c.edit_distance").alias("edit_distance")))
