"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.storage import materialize


def component_labels(pairs: DataFrame) -> DataFrame:
    """Every ``node`` of the undirected pairs (``a``, ``b``) with the smallest node of its ``component``.

    Each round takes the smallest label among a node's neighbours, passes it on to
    the node that gave the old label, and then takes the label of the new label.
    So whole groups join at once, and a path of thousands of nodes in any order settles in
    a dozen rounds.  Labels are written to the shared folder between rounds.
    """
    edges = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = materialize(edges, "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        around = edges.join(labels, edges.b == labels.node).groupBy(edges.a.alias("node")).agg(F.min("component").alias("around"))
        seen = materialize(labels.join(around, "node"), "labels-around")
        offered = seen.groupBy(F.col("component").alias("node")).agg(F.min("around").alias("offered"))
        lower = seen.join(offered, "node", "left").select(
            "node", F.col("component").alias("before"), F.least("component", "around", "offered").alias("component")
        )
        lower = materialize(lower, "labels")
        nearest = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = materialize(
            lower.join(nearest, "component").select("node", F.col("next").alias("component"), (F.col("next") != F.col("before")).alias("changed")),
            "labels",
        )
        if not labels.where("changed").limit(1).count():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
