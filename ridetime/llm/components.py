"""Connected components of an edge table, by label passing with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` of longs -> ``(node, label)``, the label being the smallest node reachable.

    In each round a node takes the smallest label among its neighbours and
    itself, then the label of that label, so paths shorten by half or more.
    Labels are written to the shared folder each round; both sides of every
    join come from files, which lets Spark split the partitions of a node with
    very many edges. Ends when no label changes. An empty edge table gives an
    empty result; loops and repeated edges change nothing.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        offered = both.join(labels, both.a == labels.node).groupBy(F.col("b").alias("node")).agg(F.min("label").alias("offer"))
        lower = stored(
            labels.join(offered, "node", "left").select("node", F.least("label", "offer").alias("label"), F.col("label").alias("old")),
            "labels",
        )
        target = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = stored(lower.join(target, "label").select("node", F.col("next").alias("label"), "old"), "labels")
        changed = jumped.where("label <> old").limit(1).count()
        labels = jumped.select("node", "label")
        if not changed:
            return labels
