"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rosterkit.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `label`, the least node reachable, for every end of the edges (columns `a` and `b`).

    Each round takes the least label among a node's neighbours and then the label of that label,
    so chains shorten by half or more; it ends when no label changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        nearer = labels.join(near, "node").select("node", F.least("label", "near").alias("next"), F.col("label").alias("old"))
        nearer = stored(nearer, "labels")
        jump = nearer.select(F.col("node").alias("next"), F.col("next").alias("far"))
        after = stored(nearer.join(jump, "next", "left").select("node", "old", F.coalesce("far", "next").alias("label")), "labels")
        if after.where("label <> old").isEmpty():
            return after.select("node", "label")
        labels = after.select("node", "label")
