"""Probabilistic linkage of addresses that were typed twice.

Two addresses are compared by street, city and country, each with a few levels
of agreement.  How much a level says is learned from the tables alone.  Pairs
drawn at random show how often different addresses agree by chance.  From that,
expectation maximisation finds how often equal ones agree.  It works on the
counts of a few dozen agreement patterns, however many pairs there are.

Another house number is another address, however alike the rest is.  So only
addresses with equal numbers are compared, and of these only such that share
their city, or an end of the city's and an end of the street's name.  Repeats of
an address are compared once.
"""

from __future__ import annotations

from itertools import product
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = ["number", "street", "city", "country"]
#: Levels of agreement for street, city and country, from equal to different; the last one of a city or country is an unknown text.
LEVELS = (4, 4, 3)
Pattern = tuple[int, ...]
PATTERNS: list[Pattern] = list(product(*map(range, LEVELS)))
#: Random pairs that show how often different addresses agree; a million tell a chance of 1 in 10,000 to a tenth.
SAMPLED_PAIRS = 1_000_000
_END = 3
_ROUNDS = 500


def folded(text: Column) -> Column:
    """Lower case without any white space; null if nothing is left."""
    bare = F.regexp_replace(F.lower(text), r"(?U)\s+", "")
    return F.when(bare != "", bare)


def address_parts() -> Column:
    """House number, street, city and country of the Address, City and Country columns; null without an address."""
    start = r"(?U)^\s*(\d*)"
    parts = F.struct(F.regexp_extract("Address", start, 1).alias("number"),
                     F.coalesce(folded(F.regexp_replace("Address", start, "")), F.lit("")).alias("street"),
                     folded(F.col("City")).alias("city"), folded(F.col("Country")).alias("country"))
    return F.when(folded(F.col("Address")).isNotNull(), parts)


def _shared_keys(at: str, any_city: bool) -> Column:
    """Keys of which two addresses need one in common to be compared.

    Where one side doesn't know its city, number, street and country must be
    equal; ``any_city`` tells the two sides of that rule apart.
    """
    number, street, city, country = (F.col(f"{at}.{p}") for p in PARTS)
    ends = [F.concat_ws("|", F.lit(f"ends{i}{j}"), number, c, s)
            for (i, c), (j, s) in product(enumerate((F.left(city, F.lit(_END)), F.right(city, F.lit(_END)))),
                                          enumerate((F.left(street, F.lit(_END)), F.right(street, F.lit(_END)))))]
    known = F.array(F.concat_ws("|", F.lit("city"), number, city), *ends)
    whole = [F.concat_ws("|", F.lit(side), number, street, F.coalesce(country, F.lit(""))) for side in ("left", "right")]
    always, unknown = whole if any_city else whole[::-1]
    return F.when(city.isNull(), F.array(always, unknown)).otherwise(F.concat(known, F.array(always)))


def _likeness(a: Column, b: Column) -> tuple[Column, Column]:
    """Edits between two texts, and their level: equal, one edit, a few for their length, or different."""
    edits = F.levenshtein(a, b)
    near = edits * 3 <= F.greatest(F.length(a), F.length(b))
    return edits, F.when(edits == 0, 0).when(near & (edits == 1), 1).when(near & (edits <= 4), 2).otherwise(3)


def _with_agreement(pairs: DataFrame) -> DataFrame:
    """``pairs`` of addresses ``l`` and ``r`` with the number of their agreement ``pattern`` and of ``edits``."""
    street_edits, street = _likeness(F.col("l.street"), F.col("r.street"))
    city_edits, near_city = _likeness(F.col("l.city"), F.col("r.city"))
    city = F.when(city_edits.isNull(), 3).when(near_city == 0, 0).when(near_city < 3, 1).otherwise(2)
    country = F.when(F.col("l.country") == F.col("r.country"), 0).when(F.col("l.country") != F.col("r.country"), 1).otherwise(2)
    return pairs.withColumns({"pattern": (street * LEVELS[1] + city) * LEVELS[2] + country,
                              "edits": street_edits + F.coalesce(city_edits, F.lit(0))})


def _pattern_counts(pairs: DataFrame) -> dict[Pattern, int]:
    return {PATTERNS[r["pattern"]]: r["count"] for r in pairs.groupBy("pattern").count().collect()}


def candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of addresses (``l`` of ``left``, ``r`` of ``right``) that may be the same, with their agreement."""
    a = left.withColumn("l_keys", _shared_keys("l", False)).withColumn("key", F.explode("l_keys"))
    b = right.withColumn("r_keys", _shared_keys("r", True)).withColumn("key", F.explode("r_keys"))
    # A pair with several common keys counts at the first.
    pairs = a.join(b, "key").where(F.element_at(F.array_intersect("l_keys", "r_keys"), 1) == F.col("key"))
    return _with_agreement(pairs.drop("key", "l_keys", "r_keys"))


def random_pairs(left: DataFrame, right: DataFrame, pairs: int = SAMPLED_PAIRS) -> DataFrame:
    """About ``pairs`` random pairs of surely different addresses, or all of them if there are fewer.

    Both sides fall into as many random groups as leave that many pairs in them.
    """
    groups = 1 + left.count() * right.count() // pairs
    group = lambda side: F.pmod(F.xxhash64(side, F.lit(side)), F.lit(groups)).alias("group")
    drawn = left.select("l", group("l")).join(right.select("r", group("r")), "group")
    return _with_agreement(drawn.where(F.col("l.number") != F.col("r.number")))


def match_probabilities(counts: dict[Pattern, int], by_chance: dict[Pattern, int], compared: int) -> dict[Pattern, float]:
    """How likely pairs of each agreement pattern are the same.

    ``counts`` holds the candidates of each pattern, among ``compared`` pairs in
    all; those that are no candidates are different.  ``by_chance`` holds the
    patterns of different addresses.  Streets agree by chance whatever the
    place, but a city and its country go together.  Every level counts as seen
    once more than it was, so none settles a match alone.
    """
    drawn = sum(by_chance.values())
    streets, places = [1.0] * LEVELS[0], {p[1:]: 1.0 for p in PATTERNS}
    for (street, *place), n in by_chance.items():
        streets[street] += n
        places[tuple(place)] += n
    chance = {p: streets[p[0]] / (drawn + len(streets)) * places[p[1:]] / (drawn + len(places)) for p in PATTERNS}
    same = [[2.0 ** -(i + 1) for i in range(n)] for n in LEVELS]
    share = 0.1

    def likely(pattern: Pattern) -> float:
        yes = share * prod(t[i] for t, i in zip(same, pattern))
        return yes / (yes + (1 - share) * chance[pattern])

    for _ in range(_ROUNDS):
        matches = {p: n * likely(p) for p, n in counts.items()}
        for column, n in enumerate(LEVELS):
            seen = [1.0 + sum(m for p, m in matches.items() if p[column] == i) for i in range(n)]
            same[column] = [s / sum(seen) for s in seen]
        before, share = share, (1 + sum(matches.values())) / (compared + 2)
        if abs(share - before) < 1e-9 * before:
            break
    return {p: likely(p) for p in PATTERNS}


def link_addresses(rows: DataFrame, known: DataFrame, least: float = 0.5) -> DataFrame:
    """For each distinct Id of ``rows``, the Id of ``known`` most probably at the same address: Id, match_id, probability.

    Both tables have text columns Id, Address, City and Country.  If an Id has
    differing rows, the one with the first texts in order counts, known
    texts first.  Among equally probable addresses the one with fewer edits
    is taken, then the smaller Id.  Below ``least``, or without an address,
    match_id and probability are null.
    """
    texts = ["Address", "City", "Country"]
    order = F.struct(*[c for t in texts for c in (F.col(t).isNull().alias(f"no_{t}"), F.col(t))])
    wanted = (rows.groupBy("Id").agg(F.min(order).alias("best")).select("Id", *[f"best.{t}" for t in texts])
              .select("Id", address_parts().alias("l"))).checkpoint()
    left = wanted.where("l IS NOT NULL").select("l").distinct().checkpoint()
    right = (known.select("Id", address_parts().alias("r")).where("r IS NOT NULL")
             .groupBy("r").agg(F.min("Id").alias("match_id")).checkpoint())
    pairs = candidates(left, right).select("l", "match_id", "pattern", "edits").checkpoint()
    numbers = left.groupBy("l.number").agg(F.count(F.lit(1)).alias("n")).join(
        right.groupBy("r.number").agg(F.count(F.lit(1)).alias("m")), "number")
    compared = numbers.agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0
    learned = match_probabilities(_pattern_counts(pairs), _pattern_counts(random_pairs(left, right)), compared)
    probability = F.element_at(F.array(*[F.lit(learned[p]) for p in PATTERNS]), F.col("pattern") + 1)
    best = (pairs.withColumn("probability", probability).where(F.col("probability") >= least)
            .groupBy("l").agg(F.min(F.struct(-F.col("probability"), "edits", "match_id", "probability")).alias("best")))
    return wanted.join(best, "l", "left").select("Id", "best.match_id", "best.probability")
