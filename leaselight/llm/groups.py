"""Compute connected components from links, first within each task and then across the cluster.

A task that finds a million links among a thousand near-duplicates emits only 999 spanning links.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from leaselight.operators.components import find_connected_components
from leaselight.operators.skew import with_group_totals
from leaselight.sinks.workspace import checkpoint_dataframe

# Groups with more members than this are treated as skewed and distributed across tasks.
LARGE_GROUP_THRESHOLD = 250


class UnionFind:
    """Vectorized union-find. ``root`` maps each index to the minimum index in its component."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def with_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``leader`` (minimum ``first``) and ``group_size`` of each node's component.

    Args:
        nodes: One row per ``node``, representing ``weight`` rows whose minimum id is ``first``.
        links: Undirected edges with ``node`` and ``neighbour`` columns.
    """
    directed_links = links.filter("node != neighbour").selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    nodes_with_root = nodes.join(
        find_connected_components(directed_links, LARGE_GROUP_THRESHOLD), "node", "left"
    )
    nodes_with_root = checkpoint_dataframe(
        nodes_with_root.withColumn("root", coalesce("root", "node"))
    )
    aggregations = {"leader": F.min("first"), "group_size": F.sum("weight")}
    return with_group_totals(
        nodes_with_root, "root", aggregations, "node", LARGE_GROUP_THRESHOLD
    ).drop("root")
