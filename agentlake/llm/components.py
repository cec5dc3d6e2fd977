"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlake.session import materialize


def _attach_to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and the node) to its smallest neighbour."""
    if upward:
        ends = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ends.groupBy("a").agg(F.min("b").alias("least"))
    if upward:
        least = least.withColumn("least", F.least("a", "least"))
        moved = ends.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = ends.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        moved = moved.unionAll(least.select("a", F.col("least").alias("b")))
    return moved.distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Alternates between hanging larger and smaller neighbours on a node's smallest
    neighbour until every component is a star. Each round is written to the
    checkpoint folder, so lost executors repeat one round at most.
    """
    state = None
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    while True:
        edges = materialize(_attach_to_smallest(_attach_to_smallest(edges, upward=True), upward=False))
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("node"), "component").distinct())
