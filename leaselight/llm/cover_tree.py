"""In-memory lower levels of a cover tree, sized to fit in one task, and their dual-tree traversal.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006). Points lie on the unit sphere.
A node at level l contains points within 2**(1 - l) of its centre, and a centre remains a centre at
all lower levels. In depth-first order, each node is a contiguous range starting with its centre, so
the tree is fully described by that order and the level at which each point first becomes a centre.
"""

from collections.abc import Iterator
from math import ceil, log2, sqrt
from typing import NamedTuple

import numpy as np

from leaselight.llm.arrays import MAX_PAIRS_PER_BATCH, expand_ranges, group_by_key
from leaselight.llm.groups import UnionFind

# Rounding tolerance for distance bounds. Pairs of single points are compared by cosine directly.
DISTANCE_TOLERANCE = 1e-6


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree_layout(
    points: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first point order and, in that order, the level where each becomes a centre.

    The radius is halved until all points within a node are guaranteed to meet ``min_cosine``.
    Individual points form the level below that.
    """
    max_level = 3 - ceil(log2(sqrt(2 - 2 * min_cosine)))
    order = np.arange(len(points))
    levels = np.full(len(points), max_level + 1)
    levels[0] = 0
    for level in range(1, max_level + 1):
        starts = np.flatnonzero(levels < level)
        sizes = np.diff(starts, append=len(points))
        for position, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            members = order[position : position + size].copy()
            for child in _cover_with_balls(points[members], radius=2.0 ** (1 - level)):
                order[position : position + len(child)] = members[child]
                levels[position] = min(levels[position], level)
                position += len(child)
    return order, levels


def _cover_with_balls(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Yield each ball's point indices, centre first. Centres are more than ``radius`` apart."""
    uncovered = np.ones(len(points), bool)
    min_cosine = 1 - radius**2 / 2
    while len(remaining := np.flatnonzero(uncovered)):
        centres = remaining[: max(MAX_PAIRS_PER_BATCH // len(remaining), 1)]
        for centre, is_near in zip(
            centres, points[centres] @ points[remaining].T >= min_cosine
        ):
            if uncovered[centre]:
                uncovered[centre] = False
                neighbours = remaining[is_near]
                yield np.concatenate([[centre], neighbours[uncovered[neighbours]]])
                uncovered[neighbours] = False


class _Level(NamedTuple):
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    weights: np.ndarray


class CoverTree:
    """Cover tree with exact radii over depth-first ordered points. ``weights`` are row counts."""

    def __init__(self, points: np.ndarray, levels: np.ndarray, weights: np.ndarray):
        self.points, self._levels = points, []
        for level in range(levels.max() + 1):
            starts = np.flatnonzero(levels <= level)
            sizes = np.diff(starts, append=len(points))
            distances = np.linalg.norm(points - points[starts.repeat(sizes)], axis=1)
            radii = np.maximum.reduceat(distances, starts)
            self._levels.append(
                _Level(starts, sizes, radii, np.add.reduceat(weights, starts))
            )

    def _level(self, level: int) -> _Level:
        return self._levels[min(level, len(self._levels) - 1)]

    def nodes(self, level: int, node_ids: np.ndarray) -> _Level:
        return _Level(*(values[node_ids] for values in self._level(level)))

    def children(self, level: int, node_ids: np.ndarray) -> np.ndarray:
        parents = self.nodes(level, node_ids)
        child_starts = self._level(level + 1).starts
        first = child_starts.searchsorted(parents.starts)
        return expand_ranges(
            first, child_starts.searchsorted(parents.starts + parents.sizes) - first
        )


class DualTraversal:
    """Dual-tree traversal that finds all similarity links between two trees, or within one.

    A node pair is pruned if its distance lower bound exceeds the threshold, and accepted in full if
    its upper bound is within the threshold. Only the remaining pairs are expanded.

    Attributes:
        linked_weight: For each point (left tree, then right), the total weight of its linked points
            in the other tree. In a self-join the tree appears once and each point links to itself.
        forest: The connected components formed by the links, using the same point indices.
    """

    def __init__(self, left: CoverTree, right: CoverTree, min_cosine: float):
        self._left = left
        self._right = right
        self._min_cosine = min_cosine
        self._right_offset = 0 if left is right else len(left.points)
        self.forest = UnionFind(self._right_offset + len(right.points))
        self.linked_weight = np.zeros(len(self.forest.root), np.int64)
        self._visit(0, np.array([0]), np.array([0]))

    def _descend(self, level: int, left_ids: np.ndarray, right_ids: np.ndarray) -> None:
        left_ids = self._left.children(level, left_ids)
        right_ids = self._right.children(level, right_ids)
        batch_size = max(MAX_PAIRS_PER_BATCH // len(right_ids), 1)
        for start in range(0, len(left_ids), batch_size):
            self._visit(level + 1, left_ids[start : start + batch_size], right_ids)

    def _visit(self, level: int, left_ids: np.ndarray, right_ids: np.ndarray) -> None:
        left = self._left.nodes(level, left_ids)
        right = self._right.nodes(level, right_ids)
        cosines = self._left.points[left.starts] @ self._right.points[right.starts].T
        excess = chord_distance(cosines) - chord_distance(self._min_cosine)
        i, j = np.nonzero(
            excess <= left.radii[:, None] + (right.radii + DISTANCE_TOLERANCE)
        )
        is_point_pair = (left.sizes[i] == 1) & (right.sizes[j] == 1)
        all_in_range = (
            excess[i, j] + left.radii[i] + right.radii[j] <= -DISTANCE_TOLERANCE
        )
        is_linked = np.where(
            is_point_pair, cosines[i, j] >= self._min_cosine, all_in_range
        )
        self._accept(left, right, i[is_linked], j[is_linked])

        needs_expansion = ~is_point_pair & ~is_linked
        i, j = i[needs_expansion], j[needs_expansion]
        group_by_left = left.sizes[i] > 1
        for left_idx, candidates in group_by_key(i[group_by_left], j[group_by_left]):
            self._descend(level, left_ids[[left_idx]], right_ids[candidates])
        for right_idx, candidates in group_by_key(j[~group_by_left], i[~group_by_left]):
            self._descend(level, left_ids[candidates], right_ids[[right_idx]])

    def _accept(
        self, left: _Level, right: _Level, i: np.ndarray, j: np.ndarray
    ) -> None:
        if len(i):
            self.forest.link(left.starts[i], self._right_offset + right.starts[j])
            self._credit(left, np.bincount(i, right.weights[j]), 0)
            if self._right_offset:
                self._credit(right, np.bincount(j, left.weights[i]), self._right_offset)

    def _credit(
        self, nodes: _Level, neighbour_weights: np.ndarray, offset: int
    ) -> None:
        """Add the neighbour weight to each point of an accepted node and link it to its centre."""
        accepted = np.flatnonzero(neighbour_weights)
        starts = offset + nodes.starts[accepted]
        sizes = nodes.sizes[accepted]
        members = expand_ranges(starts, sizes)
        self.linked_weight[members] += (
            neighbour_weights[accepted].astype(np.int64).repeat(sizes)
        )
        self.forest.link(members, starts.repeat(sizes))
