"""Distributed connected components for graphs of any size.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each iteration roughly halves the longest path and never
increases the edge count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from leaselight.operators.skew import CROWDED_ROWS, with_group_totals
from leaselight.sinks.workspace import checkpoint_dataframe


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame, crowded_rows: int | None) -> DataFrame:
    min_neighbour = F.min("neighbour")
    if crowded_rows is None:
        return edges.withColumn(
            "lowest", min_neighbour.over(Window.partitionBy("node"))
        )
    return with_group_totals(
        edges, "node", {"lowest": min_neighbour}, "neighbour", crowded_rows
    )


def _contract_stars(edges: DataFrame, crowded_rows: int | None) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    These connect each node's larger neighbours, then its smaller ones, to the minimum node in its
    neighbourhood.
    """
    large_star = (
        _with_min_neighbour(_symmetrise_edges(edges), crowded_rows)
        .filter("neighbour > node")
        .select(
            col("neighbour").alias("node"), least("node", "lowest").alias("neighbour")
        )
    )
    small_star = _with_min_neighbour(large_star, crowded_rows).selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )
    return small_star.distinct()


def find_connected_components(
    edges: DataFrame, crowded_rows: int = CROWDED_ROWS
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    Args:
        edges: Rows of ``node`` and ``neighbour``, where ``neighbour`` is the smaller of the two.
        crowded_rows: Skew threshold. If a node's degree exceeds it in an iteration, that node's
            edges are distributed across tasks.
    """
    edges = edges.distinct()
    while True:
        edges = checkpoint_dataframe(edges)
        node_stats = (
            _symmetrise_edges(edges)
            .groupBy("node")
            .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
        )
        # The algorithm has converged once every node is a root or is connected only to its root.
        unconverged_count, max_degree = node_stats.selectExpr(
            "count_if(degree > 1 AND lowest < node)", "max(degree)"
        ).first()
        if not unconverged_count:
            return edges.withColumnRenamed("neighbour", "root")
        edges = _contract_stars(
            edges, crowded_rows if max_degree > crowded_rows else None
        )
