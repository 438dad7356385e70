"""Grouping records into connected components of links.

Links are given as edges between node ids.  Components are found by
min-label propagation with pointer jumping: every round each node takes the
smallest label among itself and its neighbours, then the label of its label,
so chains collapse in a logarithmic number of rounds.  Each round's labels
are checkpointed, which keeps every round's plan short and its input safe
from executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_IN_A_TASK = 500_000


def star_edges(df: DataFrame, node: str, key: Column | str) -> DataFrame:
    """Edges (src, dst) linking every node of a key group to the group's smallest node.

    A group of n nodes yields n edges, never n^2 pairs.
    """
    k = F.col(key) if isinstance(key, str) else key
    keyed = df.select(F.col(node).alias("src"), k.alias("__k")).where(F.col("__k").isNotNull()).distinct()
    roots = keyed.groupBy("__k").agg(F.min("src").alias("dst"))
    return keyed.join(roots, "__k").where(F.col("src") != F.col("dst")).select("src", "dst")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; the component is its smallest reachable node.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``.
    Rounds continue until no label changes, so the answer is always exact.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    # Every round shuffles these tables, so they stay in as few partitions as their rows fill.
    tasks = 1 + (both.count() + labels.count()) // _ROWS_IN_A_TASK
    both, labels = both.coalesce(tasks), labels.coalesce(tasks)
    while True:
        from_neighbours = both.join(labels, both["dst"] == labels["node"]).select(
            F.col("src").alias("node"), "label", F.lit(None).alias("before"))
        step = (labels.withColumn("before", F.col("label")).unionByName(from_neighbours).coalesce(tasks)
                .groupBy("node").agg(F.min("label").alias("label"), F.max("before").alias("before")))
        step = step.coalesce(tasks).checkpoint()
        parent = step.select(F.col("node").alias("__p"), F.col("label").alias("__pl"))
        hop = step.join(parent, step["label"] == parent["__p"]).select(
            "node", F.least(F.col("label"), F.col("__pl")).alias("label"), "before")
        new = hop.coalesce(tasks).checkpoint()
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("before")).isEmpty():
            break
    return labels.select("node", F.col("label").alias("component"))
