"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import functions as F

from barflow.llm.stored import ScratchTable


def component_roots(edges: ScratchTable) -> ScratchTable:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    `edges` holds (``node``, ``peer``) pairs with no self-loops. Large-star connects a node's larger neighbours to
    the minimum of its neighbourhood; small-star does the same for its smaller neighbours and the node itself.
    Neither increases the edge count, and paths shrink geometrically. The minimum neighbour is computed by partial
    aggregation, so no task has to collect all neighbours of a high-degree node.
    """
    edges_df = edges.rows.selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    while True:
        symmetric = edges_df.selectExpr(
            "stack(2, node, peer, peer, node) AS (node, peer)"
        )
        stats = ScratchTable(
            symmetric.groupBy("node").agg(
                F.min("peer").alias("root"), F.count("*").alias("degree")
            )
        )
        non_roots_df = stats.rows.where("root < node")
        if non_roots_df.where("degree > 1").isEmpty():
            return ScratchTable(non_roots_df.select("node", "root"))
        large_star_df = edges_df.toDF("greater", "node").join(stats.lookup(), "node")
        large_star_df = large_star_df.selectExpr(
            "greater AS node", "least(node, root) AS peer"
        )
        min_peers_df = large_star_df.groupBy("node").agg(F.min("peer").alias("root"))
        small_star_df = large_star_df.join(stats.lookup(min_peers_df), "node")
        small_star_df = small_star_df.selectExpr(
            "IF(peer = root, node, peer) AS node", "root AS peer"
        )
        edges_df = ScratchTable(small_star_df.distinct()).rows
