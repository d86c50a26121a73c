"""Connected components of a graph of document ids, by alternating large-star and small-star steps.

Both steps link nodes to their smallest neighbour with an aggregate and a join, so a high-degree
node's edges are never collected in one task. The number of iterations is logarithmic in the
component diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.corpus import prepare_for_skew_join, stored


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``input_edges`` has two id columns, in either order. Duplicate edges and self-loops are allowed.
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = stored(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low"), "links"
    )
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "stars")
    return edges.toDF("doc_id", "component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return edges.join(prepare_for_skew_join(min_neighbours), "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(prepare_for_skew_join(min_neighbours), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(points) * count(*) AS n"))
        .filter("n > 1")
        .isEmpty()
    )
