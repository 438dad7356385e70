"""Main texts of html pages, found by the template that pages of a host share.

Each task aligns the pages it reads into one template for each host.  These
are then aligned in groups of bounded size, level by level, until a host has
one.  A host with a third of all pages is thus spread over all tasks at first
and leaves a few small templates to the later levels.  The template tells
which elements hold the article; a second pass reads it from every page.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.page_structure import Node, main_text, read_page, text_rules
from cellwise.llm.tables import load, written
from cellwise.llm.url_reputation import url_parts
from cellwise.operators.cells import join_on_cell

#: Templates that are aligned in one step, and hosts that a task holds at once.
_FAN_IN, _HOSTS_HELD = 32, 5_000
_BROADCAST_BYTES = 32 << 20
_TEMPLATES = "host string, part long, template string"
_NO_RULES = {"main": [], "out": []}


def _batch(held: dict[tuple[str, int], Node]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([key[0] for key in held], pa.string()), pa.array([key[1] for key in held], pa.int64()),
                            pa.array([json.dumps(node.to_list()) for node in held.values()], pa.string())], ["host", "part", "template"])


def _aligned(rows: Iterator[tuple[str, int, Node]]) -> Iterator[pa.RecordBatch]:
    """One template for each host and part, as long as no more than _HOSTS_HELD are open."""
    held: dict[tuple[str, int], Node] = {}
    for host, part, node in rows:
        known = held.setdefault((host, part), node)
        if known is not node:
            known.merge(node)
        elif len(held) > _HOSTS_HELD:
            yield _batch(held)
            held = {}
    yield _batch(held)


def host_templates(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """(host, template): the aligned template of each host's pages, as JSON; see :class:`Node`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _aligned((name, part, read_page(page.as_py() or "")[0]) for batch in batches
                            for name, part, page in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _aligned((name, part, Node.from_list(json.loads(node.as_py()))) for batch in batches
                            for name, part, node in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]))

    parts = pages.select(F.col(host).alias("host"), F.spark_partition_id().cast("long").alias("part"), F.col(html).alias("html"))
    found, left = written(parts.mapInArrow(read, _TEMPLATES), "templates"), pages.rdd.getNumPartitions()
    while True:
        # Rows of a group come one after the other, so a task holds few templates at once.
        grouped = (found.withColumn("part", F.expr(f"part div {_FAN_IN}")).repartition("host", "part")
                   .sortWithinPartitions("host", "part"))
        left = -(-left // _FAN_IN)
        found = written(grouped.mapInArrow(merge, _TEMPLATES), "templates")
        if left <= 1:
            return found.select("host", "template")


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """All ``pages`` with a column ``text``: the article, its blocks joined by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out.  A null or empty page has an empty text, and so
    has one without any text of its own.  Pages without a host share one
    template.  A column that is named like the new one is replaced.
    """
    @F.arrow_udf("string")
    def rules(templates: pa.Array) -> pa.Array:
        return pa.array([json.dumps(text_rules(Node.from_list(json.loads(t.as_py())))) for t in templates], pa.string())

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, found: pa.Array) -> pa.Array:
        known = {None: _NO_RULES}
        out = []
        for page, rule in zip(htmls, found.to_pylist()):
            if rule not in known:
                known[rule] = json.loads(rule)
            out.append(main_text(page.as_py() or "", known[rule]))
        return pa.array(out, pa.string())

    keyed = pages.withColumn("__host", url_parts(url)[0])
    by_host = written(host_templates(keyed, "__host", html).select(F.col("host").alias("__of"), rules("template").alias("__rules")), "text-rules")
    joined = join_on_cell(keyed, by_host, "__host", "__of", precision=12, broadcast_limit=_BROADCAST_BYTES)
    return joined.withColumn(text, extract(html, "__rules")).drop("__host", "__of", "__rules")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each of the ``pages``: page_id, url, text and n_chars, its number of characters."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
