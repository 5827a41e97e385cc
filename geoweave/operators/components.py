"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.session import stored


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each row of ``nodes`` (node) with ``root``, the smallest node that ``links`` (a, b) let it reach.

    In each round a node takes the smallest label of its neighbours, then the label of the node that this label names,
    which shortens long paths by half or more.  Labels are stored after each round."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a <> b").distinct(), "links")
    labels = stored(nodes.select("node", F.col("node").alias("root")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        step = labels.join(near.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.col("root").alias("before"), F.least("root", "near").alias("via"))
        step = stored(step, "labels")
        jump = step.select(F.col("node").alias("via"), F.col("via").alias("root"))
        labels = stored(step.join(jump, "via").select("node", "before", "root"), "labels")
        if labels.where("root <> before").isEmpty():
            return labels.select("node", "root")
        labels = labels.drop("before")
