"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. The number of edges never grows, long chains
shrink geometrically, and the neighbours of a high-degree node are only aggregated or joined, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from candleworks.operators.joins import join_summary
from candleworks.runtime import checkpoint_to_shared_folder


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list without self-loops to `root`, the smallest node in its component."""
    edges = edge_list.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS neighbour"
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_shared_folder(_small_star(_large_star(edges)))
    roots = edges.selectExpr("neighbour AS node", "neighbour").distinct()
    return edges.union(roots).withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return join_summary(
        edges, edges.groupBy("node").agg(F.min("neighbour").alias("smallest")), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    larger_neighbours = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(node, smallest) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_expr = "if(neighbour = smallest, node, neighbour) AS node"
    return (
        _with_smallest_neighbour(edges)
        .selectExpr(node_expr, "smallest AS neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("bool_or(neighbour < node) AND count(1) > 1 AS tangled"))
    )
    return nodes.filter("tangled").isEmpty()
