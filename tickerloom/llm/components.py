"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A step maps each
edge to one edge, needs only the minimum neighbor of each node, and never collects a whole
neighborhood or component in one task.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from tickerloom.llm.joins import look_up
from tickerloom.storage.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to `root`, the minimum node in its component.

    Self-loops are ignored. Each step is checkpointed to shared storage, so losing an executor
    requires recomputing at most part of one step.
    """
    edges = edges.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    edges = edges.filter("high != low")
    steps = cycle((_large_star, _small_star))
    while True:
        edges = stage(edges.distinct(), "edges")
        nodes = stage(_summarize_neighborhoods(edges), "neighbourhoods")
        if nodes.filter("NOT in_star").isEmpty():
            return nodes.select("node", "root")
        edges = next(steps)(edges, nodes.drop("in_star"))


def _summarize_neighborhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's `root` and degree (`load`). `in_star` flags local minima and leaves."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    root = least("node", F.min("neighbour"))
    return (
        adjacency.groupBy("node")
        .agg(root.alias("root"), count("*").alias("load"))
        .withColumn("in_star", expr("root = node OR load = 1"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = look_up(edges, nodes.withColumnRenamed("node", "low"), ["low"], ["high"])
    return joined.selectExpr("high", "root AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = look_up(edges, nodes.withColumnRenamed("node", "high"), ["high"], ["low"])
    return joined.selectExpr("if(low = root, high, low) AS high", "root AS low")
