"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
about log n iterations even for long chains, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpulse.workspace import checkpoint_to_shared_storage


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = checkpoint_to_shared_storage(
        pairs.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
    )
    while not _has_converged(edges):
        edges = checkpoint_to_shared_storage(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    # The rebalance hint gives this side its own shuffle, which lets AQE split the skewed partition of a large star.
    return edges.join(min_roots.hint("rebalance"), "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_roots, "node")
        .select(relinked_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    neighbourhoods = symmetric_edges.groupBy("centre").agg(
        F.min("neighbour").alias("least"), F.count("*").alias("size")
    )
    return neighbourhoods.filter("least < centre AND size > 1").isEmpty()
