"""Clusters of languages connected by frequent co-mention.

Connected components by min-label propagation: every node starts with its
own name as label and repeatedly takes the smallest label among itself and
its neighbours, until no label changes. Each round is one join and one
aggregate over the edge list; the number of rounds is bounded by the
graph's diameter. Lineage is cut with ``checkpoint()`` into the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langmood.session import ensure_work_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and undirected ``edges(src, dst)`` to
    ``(node, component, component_size)``, component being the smallest
    node name of the component in code-point order."""
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct()
    labels = _cut(nodes.select("node", F.col("node").alias("label")).distinct())
    while True:
        offered = labels.join(both, labels.node == both.src).select(
            F.col("dst").alias("node"), F.col("label")
        )
        new = (
            labels.unionByName(offered)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        new = _cut(new)
        changed = (
            new.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("component_size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component"), "component_size"
    )


def comention_components(mentions: DataFrame, co_mentions: DataFrame, threshold: int = 40) -> DataFrame:
    """Languages grouped by co-mention in at least ``threshold`` comments."""
    nodes = mentions.select(F.col("language").alias("node")).distinct()
    edges = co_mentions.where(F.col("comments") >= threshold).select(
        F.col("language_a").alias("src"), F.col("language_b").alias("dst")
    )
    return connected_components(nodes, edges).select(
        F.col("node").alias("language"), "component", "component_size"
    )
