"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.llm.cluster import lookup
from tillguard.scratch import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component, given edges (``a``, ``b``).

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    The edge count never grows, and a long chain converges in a logarithmic number of steps. Neighbourhoods are
    reduced to their minimum map-side before the shuffle, so no task has to hold an entire neighbourhood.
    """
    edges = input_edges.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"], ["high"], "left")
    return checkpoint(joined.select("high", F.coalesce("lowest", "low").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges), ["high"], ["low"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return checkpoint(
        joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees.filter("has_lower AND degree > 1").count() == 0
