"""Group symbols by the connected components of their return correlation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.joins import join_adaptively
from barflow.scratch import materialize

# Minimum return correlation for an edge between two symbols.
CORRELATION_THRESHOLD = 0.4


def correlated_groups(
    watchlists: DataFrame,
    correlations: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Return each watchlist symbol with its component's minimum symbol and size, and its own degree."""
    correlated_pairs = correlations.where(F.col("correlation") >= threshold)
    edges = materialize(
        correlated_pairs.selectExpr("symbol_b AS node", "symbol_a AS peer")
    )
    degrees = (
        _symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("n_links"))
    )
    nodes = watchlists.selectExpr("symbol AS node").distinct()
    members = nodes.join(connected_components(edges), "node", "left").join(
        degrees, "node", "left"
    )
    grouped = members.selectExpr(
        "node AS symbol",
        "coalesce(peer, node) AS group_symbol",
        "coalesce(n_links, 0) AS n_links",
    )
    group_sizes = grouped.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return join_adaptively(grouped, group_sizes, ["group_symbol"]).select(
        "symbol", "group_symbol", "group_size", "n_links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``peer`` to one edge from each node to its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). They never increase the edge count and
    halve a chain in every iteration, so even long chains converge quickly.
    """
    while not _is_star_forest(edges):
        neighbors = _with_min_neighbor(_symmetrize_edges(edges))
        large_star = neighbors.where("peer > node").selectExpr(
            "peer AS node", "least(node, least_peer) AS peer"
        )
        small_star = _with_min_neighbor(large_star).selectExpr(
            "IF(peer = least_peer, node, peer) AS node", "least_peer AS peer"
        )
        edges = materialize(small_star.distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, peer, peer, node) AS (node, peer)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(F.min("peer").alias("least_peer"))
    return join_adaptively(edges, min_neighbors, ["node"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("bool_or(peer < node) AND count(*) > 1 AS unsettled"))
    )
    return nodes.where("unsettled").isEmpty()
