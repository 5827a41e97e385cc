"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import lookup, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected graph ``edges`` (a, b: long) with the smallest node it can reach.

    Returns (node, root).  In each round every node takes the smallest label among its neighbours' and its own, then
    the label of that label, which shortens paths by half or more; rounds end when no label changes.  Labels are
    stored after each round, and lookups of a label that many nodes share don't meet in one task."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.filter("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("root")), "labels")
    changed = not both.isEmpty()
    while changed:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b")
        near = near.groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = stored(labels.join(near, "node").select(
            "node", F.col("root").alias("before"), F.least("root", "near").alias("via")), "labels")
        far = closer.select(F.col("node").alias("via"), F.col("via").alias("root"))
        labels = stored(lookup(closer, far, "via").select("node", "before", "root"), "labels")
        changed = not labels.filter("root <> before").isEmpty()
    return labels.select("node", "root")
