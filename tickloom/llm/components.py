"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import with_group_aggregates
from tickloom.llm.staging import stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    The edge count never grows, a node's neighbours are never collected in one task, and every step is materialized.
    """
    oriented_edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("other")
    )
    edges = stage(oriented_edges.filter("node > other").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", lowest=(F.min, F.least("node", "other"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return degrees.filter("lowest < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and all its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("other > node")
        .selectExpr("other AS node", "lowest AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )
