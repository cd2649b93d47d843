"""Distributed connected components for graphs of any size and topology.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014. Neither increases the edge count, and a high-degree node's neighbours are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from riskframe.llm.groups import with_group_aggregates
from riskframe.llm.workspace import Store


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("other as node", "node as other"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], ["other"], F.min(least("node", "other")).alias("lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return degrees.filter("degree > 1 and lowest < node").isEmpty()


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Given (``node``, ``other``) edges, label each non-root ``node`` with its smallest reachable node as ``component``."""
    oriented_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) as node", "least(node, other) as other"
    )
    edges = store(oriented_edges.distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(_symmetrize_edges(edges)).filter(
            "other > node"
        )
        small_star = _with_min_neighbour(
            store(large_star.selectExpr("other as node", "lowest as other"))
        )
        edges = store(
            small_star.selectExpr(
                "if(other = lowest, node, other) as node", "lowest as other"
            ).distinct()
        )
    return edges.withColumnRenamed("other", "component")
