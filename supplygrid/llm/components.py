"""Connected components of a table of links, by contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _settled(parents: DataFrame, nodes: int) -> DataFrame:
    """``node`` and ``up`` with every chain of parents followed to its end."""
    while True:
        onward = parents.select(F.col("node").alias("up"), F.col("up").alias("_next"))
        parents = stored(parents.drop("moved").join(onward, "up", "left").select(
            "node", F.coalesce("_next", "up").alias("up"), F.col("_next").isNotNull().alias("moved")), "component-parents", nodes)
        if parents.where("moved").isEmpty():
            return parents.drop("moved")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links`` (columns
    ``a`` and ``b``).  Every round joins each node to its smallest neighbour and
    contracts the links; nothing is gathered per component."""
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "component-links")
    nodes = 2 * edges.count()
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        # Every link points from its larger end to a smaller one, so chains of parents end.
        parents = _settled(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("up")), nodes)
        up = lambda column: parents.select(F.col("node").alias(column), F.col("up").alias(f"_{column}"))
        labels = stored(labels.join(up("component"), "component", "left").select(
            "node", F.coalesce("_component", "component").alias("component")), "component-labels", nodes)
        moved = edges.join(up("a"), "a", "left").join(up("b"), "b", "left").select(
            F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")).where("a <> b")
        edges = stored(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "component-links", nodes)
    return labels
