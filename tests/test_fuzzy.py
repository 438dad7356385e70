"""Fuzzy geocoding tiers on made-up hotel and gazetteer rows."""

from __future__ import annotations

from collections import Counter

from helpers import broadcasts_after_explode, stored

from cellwise.operators.geocoding import fuzzy_geocode

HOTELS = "Id string, Name string, Country string, City string, Address string, Latitude string, Longitude string"
GAZ = "address_key string, match_rank int, geo_lat double, geo_lng double"


def test_tiers(spark):
    # Made-up addresses: an exact key, a case/spacing variant, a misspelling, a different number, no city.
    hotels = spark.createDataFrame([
        ("1", "A", "IT", "Milan", "10 Via Roma", None, None),
        ("2", "B", "it", "MILAN ", "10  via roma", None, None),
        ("3", "C", "IT", "Milan", "10 Via Rima", None, None),
        ("4", "D", "IT", "Milan", "11 Via Rima", None, None),
        ("5", "E", "IT", None, "10 Via Roma", None, None),
        ("1", "A", "IT", "Milan", "10 Via Roma", None, None),
    ], HOTELS)
    gaz = spark.createDataFrame([
        ("10 Via Roma, Milan, IT", 0, 45.1, 9.1),
        ("10 Via Roma, Milan, IT", 1, 46.0, 9.9),
        ("10 Via Torino, Milan, IT", 0, 45.2, 9.2),
    ], GAZ)
    got = sorted((r["Id"], r["match_kind"], r["matched_key"], r["geo_lat"], r["edit_distance"])
                 for r in fuzzy_geocode(hotels, gaz).collect())
    assert got == [
        ("1", "exact", "10 Via Roma, Milan, IT", 45.1, 0),
        ("1", "exact", "10 Via Roma, Milan, IT", 45.1, 0),
        ("2", "normalized", "10 Via Roma, Milan, IT", 45.1, 0),
        ("3", "fuzzy", "10 Via Roma, Milan, IT", 45.1, 1),
        ("4", "none", None, None, None),
        ("5", "none", None, None, None),
    ]


def _brute_force_fuzzy(hotels, gazetteer, max_edits):
    """Every address compared with every key of its (city, country, number) block."""
    from pyspark.sql import functions as F

    from cellwise.operators.geocoding import _KEY_PARTS, address_key, best_candidates, normalize_text

    g = best_candidates(gazetteer).select(
        "address_key", "geo_lat", "geo_lng",
        normalize_text(F.regexp_extract("address_key", _KEY_PARTS, 1)).alias("g_street"),
        normalize_text(F.regexp_extract("address_key", _KEY_PARTS, 2)).alias("g_city"),
        normalize_text(F.regexp_extract("address_key", _KEY_PARTS, 3)).alias("g_country"))
    g = g.withColumns({"g_number": F.regexp_extract("g_street", r"^(\d+)\b", 1),
                       "g_norm": F.concat_ws("|", "g_street", "g_city", "g_country")})
    h = hotels.select("Id", address_key().alias("address_key"),
                      normalize_text(F.coalesce(F.col("Address"), F.lit(""))).alias("h_street"),
                      normalize_text(F.col("City")).alias("h_city"),
                      normalize_text(F.col("Country")).alias("h_country"))
    h = h.withColumns({"h_number": F.regexp_extract("h_street", r"^(\d+)\b", 1),
                       "h_norm": F.when(F.col("address_key").isNotNull(),
                                        F.concat_ws("|", "h_street", "h_city", "h_country")),
                       "__row": F.monotonically_increasing_id()}).cache()
    cols = ["__row", F.col("g.address_key").alias("m"), "geo_lat", "geo_lng"]
    exact = h.alias("h").join(g.alias("g"), F.col("h.address_key") == F.col("g.address_key")) \
        .select(*cols, F.lit(0).alias("t"), F.lit(0).alias("d"))
    norm = h.alias("h").join(g.alias("g"), F.col("h_norm") == F.col("g_norm")) \
        .select(*cols, F.lit(1).alias("t"), F.lit(0).alias("d"))
    block = ((F.col("h_city") == F.col("g_city")) & (F.col("h_country") == F.col("g_country"))
             & (F.col("h_number") == F.col("g_number")) & (F.col("h_number") != ""))
    dist = F.levenshtein(F.col("h_street"), F.col("g_street"))
    fuzzy = h.alias("h").join(g.alias("g"), block).where(dist <= max_edits) \
        .select(*cols, F.lit(2).alias("t"), dist.alias("d"))
    best = exact.unionByName(norm).unionByName(fuzzy).groupBy("__row").agg(
        F.min(F.struct("t", "d", "geo_lat", "geo_lng", "m")).alias("c"))
    return h.join(best, "__row", "left").select(
        "Id", F.col("c.m").alias("matched_key"), F.col("c.t").alias("tier"), F.col("c.d").alias("edit_distance"))


def test_fuzzy_tier_equals_brute_force(spark):
    import random

    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyzéü "
    streets = ["Via Roma", "Via Torino", "Main St", "Main Street", "Rue de la Paix", "Calle Mayor", "Ring", "A"]
    cities = [("Milan", "IT"), ("Paris", "FR"), ("Springfield", "US")]

    def mutate(s, n):
        s = list(s)
        for _ in range(n):
            op, i = rng.randrange(3), rng.randrange(len(s) + 1)
            if op == 0 and i < len(s):
                del s[i]
            elif op == 1:
                s.insert(i, rng.choice(letters))
            elif i < len(s):
                s[i] = rng.choice(letters)
        return "".join(s)

    gaz, hotels = [], []
    for city, country in cities:
        for street in streets:
            for number in ("1", "2", "12"):
                gaz.append((f"{number} {street}, {city}, {country}", rng.randrange(3),
                            rng.uniform(-50, 50), rng.uniform(-50, 50)))
    for i in range(400):
        city, country = rng.choice(cities)
        number = rng.choice(["1", "2", "12", "3", ""])
        street = mutate(rng.choice(streets), rng.randrange(4))
        address = f"{number} {street}".strip() if rng.random() > 0.05 else None
        hotels.append((str(i % 350), "made-up", country, city, address, None, None))
    hotels += hotels[:10]
    h = spark.createDataFrame(hotels, HOTELS)
    g = spark.createDataFrame(gaz, GAZ)
    expected = Counter(tuple(r) for r in _brute_force_fuzzy(h, g, 2).collect())
    got = Counter((r["Id"], r["matched_key"],
                   {"exact": 0, "normalized": 1, "fuzzy": 2}.get(r["match_kind"]), r["edit_distance"])
                  for r in fuzzy_geocode(h, g, 2).collect())
    assert got == expected
    assert any(t == 2 for _, _, t, _ in got)


def test_variants_are_never_broadcast(spark, tmp_path):
    # Made-up addresses, one of them misspelled.
    hotels = spark.createDataFrame([("1", "A", "IT", "Milan", "10 Via Rima", None, None)], HOTELS)
    gaz = spark.createDataFrame([("10 Via Roma, Milan, IT", 0, 45.1, 9.1)], GAZ)
    found = fuzzy_geocode(stored(hotels, tmp_path / "hotels"), stored(gaz, tmp_path / "gazetteer"))
    assert broadcasts_after_explode(found) == 0
    assert found.first()["match_kind"] == "fuzzy"
