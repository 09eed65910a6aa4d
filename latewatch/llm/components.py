"""Distributed connected components, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with the
logarithm of a component's size, and no step adds edges. A node's neighbours are never collected in one task: their
minimum is partially aggregated before the shuffle and joined back, so AQE can split skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable node), given any two-column edge list.

    The smallest node of each component is omitted. Self-loops and edges with a null endpoint are ignored.
    """
    edges = _materialize_edges(edges)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    return edges.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("one", "other").filter("one != other")
    return materialize(
        valid_edges.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("has_smaller")
    )
    return nodes.filter("has_smaller AND degree > 1").count() == 0


def _smallest_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    # Materialize so both sides of the next join read directly from a shuffle, as AQE skew join handling requires.
    return materialize(edges.groupBy("high").agg(F.min("low"))).toDF(
        node_column, "smallest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return edges.join(_smallest_neighbours(edges, "low"), "low", "left").select(
        "high", F.coalesce("smallest", "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_smallest_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = smallest, high, low)", "smallest")
