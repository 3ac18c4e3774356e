"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is named by one of its nodes.

    Each round moves every node two steps towards its smallest neighbour and keeps the links
    between the nodes reached, so the graph shrinks until no link is left.  A node with very
    many links is only ever a key of partial aggregates and of joins between stored tables.
    """
    links = stored(links.select("a", "b").where("a <> b"), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")), "parents")
        top = parent.select(F.col("a").alias("up"), F.col("up").alias("top"))
        moved = stored(parent.join(top, "up").select("a", "top"), "moves")
        for end in ("a", "b"):
            to = moved.select(F.col("a").alias(end), "top")
            links = links.join(to, end).drop(end).withColumnRenamed("top", end)
        links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        to = moved.select(F.col("a").alias("component"), "top")
        labels = labels.join(to, "component", "left").select("node", F.coalesce("top", "component").alias("component"))
    return labels
