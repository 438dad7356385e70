"""Giving "not modified" captures the content they stand for.

A crawler that asks for a page again may get the answer 304, without a body.
Such a capture is resolved by the latest earlier full response of the same
url: an as-of join.  The validators of both are compared first, and the new
answer's headers replace old ones where HTTP permits it.

A url may have any number of captures.  Busy ones are cut into stretches of
time that are searched apart; each stretch also gets the last full response
from before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.llm.tables import saved

NOT_MODIFIED = 304
#: Captures of one url that are searched together.
_CAPTURES_IN_A_STRETCH = 10_000
#: Headers that describe the stored body or one connection; a 304 answer can't change them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: str) -> Column:
    """The url without scheme, fragment and default port, its host in lower case; an empty path is ``/``."""
    parts = r"(?s)^(?:[^:/?#]+:)?//([^/?#]*)([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), ":(80|443)?$", "")
    rest = F.regexp_extract(url, parts, 2)
    return F.when(F.rlike(F.col(url), F.lit(parts)),
                  F.concat(host, F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest)))).otherwise(F.col(url))


def _header(name: str) -> Column:
    """Value of a header, whatever the case of its name; null if absent."""
    return F.try_element_at(F.filter(F.map_entries("headers"), lambda e: F.lower(e["key"]) == name), F.lit(1))["value"]


def _with_source(captures: DataFrame, in_a_stretch: int) -> DataFrame:
    """``captures`` (id, url, at, full, etag, modified) with ``source``, the latest full one before each."""
    per_url = captures.groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("from"), F.max("at").alias("to"))
    busy = (per_url.where(F.col("n") > in_a_stretch)
            .withColumn("width", (F.col("to") - F.col("from") + 1) / F.ceil(F.col("n") / in_a_stretch)))
    captures = saved(captures.join(busy.select("url", "from", "width"), "url", "left").withColumn(
        "stretch", F.coalesce(F.floor((F.col("at") - F.col("from")) / F.col("width")), F.lit(0))).drop("from", "width"))
    answer = F.when(F.col("full"), F.struct("at", "id", "etag", "modified"))
    before = Window.orderBy("at", "id").rowsBetween(Window.unboundedPreceding, -1)
    inside = captures.withColumn("__own", F.last(answer, ignorenulls=True).over(before.partitionBy("url", "stretch")))
    ends = captures.groupBy("url", "stretch").agg(F.max(answer).alias("end"))
    earlier = Window.partitionBy("url").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.withColumn("__before", F.last("end", ignorenulls=True).over(earlier)).drop("end")
               .where(F.col("__before").isNotNull()))
    return (inside.join(carried, ["url", "stretch"], "left")
            .withColumn("source", F.coalesce("__own", "__before")).drop("__own", "__before", "stretch"))


def resolve_revisits(records: DataFrame, in_a_stretch: int = _CAPTURES_IN_A_STRETCH) -> DataFrame:
    """All ``records`` with the headers and bodies that they stand for.

    ``records`` has record_id (whole numbers, each used once), url, fetched_at
    (timestamp), status, headers (a map of texts) and body.  Three columns
    hold the result, others stay: ``resolution``, ``source_id`` and new values
    of headers and body.  A resolution is

    * ``none``: not a 304 answer, left as it is;
    * ``resolved``: body and headers of the source, with permitted headers of the answer;
    * ``changed``: the latest full response has another ETag or, if the answer gives no ETag, another Last-Modified;
    * ``missing``: no earlier full response, or no url or time.

    A full response has status 200 and a body.  Of captures at the same time
    the one with the smaller record_id is the earlier.
    """
    slim = records.where(F.col("url").isNotNull() & F.col("fetched_at").isNotNull()).select(
        F.col("record_id").alias("id"), canonical_url("url").alias("url"), F.unix_micros("fetched_at").alias("at"),
        ((F.col("status") == 200) & F.col("body").isNotNull()).alias("full"), (F.col("status") == NOT_MODIFIED).alias("revisit"),
        F.regexp_replace(_header("etag"), "^W/", "").alias("etag"), _header("last-modified").alias("modified"))
    slim = slim.where(F.coalesce("full", F.lit(False)) | F.coalesce("revisit", F.lit(False)))
    found = _with_source(slim, in_a_stretch).where("revisit and source is not null")
    same = F.when(F.col("etag").isNotNull(), F.col("etag").eqNullSafe(F.col("source.etag"))).otherwise(
        F.col("modified").isNull() | F.col("modified").eqNullSafe(F.col("source.modified")))
    found = saved(found.select(F.col("id").alias("record_id"), F.col("source.id").alias("source_id"), same.alias("__same")))

    stored = records.select(F.col("record_id").alias("source_id"), F.col("headers").alias("__headers"), F.col("body").alias("__body"))
    others = records.where(~F.col("status").eqNullSafe(NOT_MODIFIED)).withColumns(
        {"source_id": F.lit(None).cast("long"), "resolution": F.lit("none")})
    answers = records.where(F.col("status") == NOT_MODIFIED).drop("source_id", "resolution").join(found, "record_id", "left")
    same = F.coalesce("__same", F.lit(False))
    # Bodies come last, so that they are sent once, and only answers that need one take part.
    answers = answers.where(same).join(stored, "source_id").unionByName(answers.where(~same), allowMissingColumns=True)
    own = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    permitted = F.map_filter(own, lambda k, v: ~F.lower(k).isin(FIXED_HEADERS))
    names = F.transform(F.map_keys(permitted), F.lower)
    merged = F.map_concat(F.map_filter(F.coalesce("__headers", F.create_map().cast("map<string,string>")),
                                       lambda k, v: ~F.array_contains(names, F.lower(k))), permitted)
    resolved = F.coalesce("__same", F.lit(False))
    answers = answers.withColumns({
        "headers": F.when(resolved, merged).otherwise(F.col("headers")), "body": F.when(resolved, F.col("__body")).otherwise(F.col("body")),
        "resolution": F.when(F.col("__same").isNull(), "missing").when(resolved, "resolved").otherwise("changed")})
    return others.unionByName(answers.drop("__same", "__headers", "__body"))
