"""Dropping boilerplate lines by how common they are on their own site.

A navigation bar or a licence note stands on a large share of a site's pages,
while ordinary text does not.  For every site, the pages that contain a line
are divided by the pages of the site; lines above a ratio go from all pages.
Copies of one article share their lines too, and pages may consist of little
but a menu.  So among pages that would lose nearly all their text, and lose the
same lines, one stays whole.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.tables import load, saved

BOILERPLATE_RATIO = 0.05
LEAST_PAGES = 5
#: Of pages with a smaller share of their characters outside common lines, one of each kind stays whole.
LEAST_OWN_SHARE = 0.25
_BROADCAST_ENTRIES = 1_000_000
_BROADCAST_PAGES = 5_000_000


def _lines(text: str) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """A line's identity: its content without the white space around it."""
    return F.xxhash64(F.trim(line))


def _keys(text: str) -> Column:
    """The distinct lines of a text that aren't blank."""
    keys = F.array_distinct(F.transform(F.filter(_lines(text), lambda x: F.trim(x) != ""), _key))
    return F.coalesce(keys, F.array().cast("array<long>"))


def _with_common(pages: DataFrame, site: str, common: DataFrame) -> DataFrame:
    """All ``pages`` with __common, the keys that ``common`` (site, lines) has for their site, or none."""
    common = common.select(F.col("site").alias("__site"), F.col("lines").alias("__lines"))
    entries = common.agg(F.sum(F.size("__lines"))).first()[0] or 0
    if entries <= _BROADCAST_ENTRIES:
        common = F.broadcast(common)
    joined = pages.join(common, F.col(site).eqNullSafe(F.col("__site")), "left")
    return joined.withColumn("__common", F.coalesce("__lines", F.array().cast("array<long>"))).drop("__site", "__lines")


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = BOILERPLATE_RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """(site, lines): for each site that has any, the keys of lines on more than ``ratio`` of its pages.

    A line must also be on ``least_pages`` pages, so that small sites keep
    their text.  Blank lines don't count.  A null site is a site of its own.
    The number of keys of a site is at most its mean number of lines in a page
    divided by ``ratio``.
    """
    named = pages.select(F.col(site).alias("site"), _keys(text).alias("keys"))
    # Each page adds one entry for itself, under a null key, to the entries for its lines.
    entries = named.select("site", F.explode(F.concat(F.array(F.lit(None).cast("long")), "keys")).alias("line"))
    counts = saved(entries.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")))
    totals = counts.where(F.col("line").isNull()).select(F.col("site").alias("of"), F.col("pages").alias("total"))
    common = counts.where(F.col("line").isNotNull() & (F.col("pages") >= least_pages))
    return (common.join(totals, F.col("site").eqNullSafe(F.col("of")))
            .where(F.col("pages") > ratio * F.col("total"))
            .groupBy("site").agg(F.collect_set("line").alias("lines")))


def _first_of_each_kind(joined: DataFrame, site: str, text: str, doc: str) -> DataFrame:
    """(__doc, __whole): the smallest id among pages of a site that would lose nearly all their text and lose the same lines."""
    trimmed = F.transform(_lines(text), lambda x: F.trim(x))
    own = F.filter(trimmed, lambda x: ~F.array_contains("__common", _key(x)))
    emptied = F.length(F.array_join(own, "")) < LEAST_OWN_SHARE * F.length(F.array_join(trimmed, ""))
    lost = F.xxhash64(F.array_sort(F.array_intersect(_keys(text), F.col("__common"))))
    return (joined.where((F.size("__common") > 0) & emptied).groupBy(F.col(site).alias("__of"), lost.alias("__lost"))
            .agg(F.min(doc).alias("__doc")).select("__doc", F.lit(True).alias("__whole")))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = BOILERPLATE_RATIO,
                     least_pages: int = LEAST_PAGES, doc: str = "doc_id") -> DataFrame:
    """All ``pages`` with ``text`` freed of boilerplate, and two columns more: n_lines and n_dropped.

    The other lines stay as they are and in order.  Of the pages of a site
    that would keep less than LEAST_OWN_SHARE of their text and lose the same
    lines, the one with the smallest id in column ``doc`` stays whole.  So an
    article that many pages copy survives, and so does one copy of a menu.  A
    null text stays null and has no lines; another page of nothing but
    boilerplate keeps an empty text.
    """
    joined = _with_common(pages, site, saved(boilerplate_lines(pages, site, text, ratio, least_pages)))
    whole = saved(_first_of_each_kind(joined, site, text, doc).distinct())
    if whole.count() <= _BROADCAST_PAGES:
        whole = F.broadcast(whole)
    joined = joined.join(whole, F.col(doc) == F.col("__doc"), "left")
    kept = F.filter(_lines(text), lambda x: F.col("__whole").isNotNull() | ~F.array_contains("__common", _key(x)))
    lines = F.coalesce(F.size(_lines(text)), F.lit(0))
    return (joined.withColumn("__kept", kept)
            .withColumns({"n_lines": F.when(F.col(text).isNull(), 0).otherwise(lines).cast("long")})
            .withColumn("n_dropped", F.when(F.col(text).isNull(), 0).otherwise(F.col("n_lines") - F.size("__kept")).cast("long"))
            .withColumn(text, F.array_join("__kept", "\n"))
            .drop("__common", "__kept", "__doc", "__whole"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the boilerplate of their source: doc_id, source, text, n_lines, n_dropped."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs)
