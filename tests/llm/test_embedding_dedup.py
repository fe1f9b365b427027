"""Test that cover tree traversal finds the same edges as a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from leaselight.llm import embedding_dedup
from leaselight.llm.cover_tree import CoverTree, DualTraversal, build_tree_layout
from leaselight.llm.embedding_dedup import embedding_groups
from leaselight.llm.workers import prepare_workers
from tests.llm.corpus import find_component_roots

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(
    seed: int, n_vectors: int, dimensions: int
) -> np.ndarray:
    """Generate clusters of exact duplicates, near-duplicates, borderline matches and outliers."""
    rng = np.random.default_rng(seed)
    centres = normalise_vectors(rng.normal(size=(6, dimensions)))[
        rng.integers(0, 6, n_vectors)
    ]
    noise_scale = rng.choice([0, 0.01, 0.14, 0.3, 5], (n_vectors, 1))
    return centres + noise_scale * normalise_vectors(
        rng.normal(size=(n_vectors, dimensions))
    )


@pytest.mark.parametrize("dimensions", [2, 4, 64])
@pytest.mark.parametrize("min_cosine", [0.5, 0.98])
def test_dual_traversal_matches_brute_force(dimensions, min_cosine):
    points = normalise_vectors(generate_clustered_vectors(1, 500, dimensions))
    weights = np.arange(500) % 3 + 1
    trees = []
    for side in (slice(0, 200), slice(200, 500)):
        order, levels = build_tree_layout(points[side], min_cosine)
        points[side] = points[side][order]
        trees.append(CoverTree(points[side], levels, weights[side]))

    traversal = DualTraversal(*trees, min_cosine)

    adjacency = points @ points.T >= min_cosine
    adjacency[:200, :200] = adjacency[200:, 200:] = False
    assert traversal.linked_weight.tolist() == (adjacency @ weights).tolist()
    assert traversal.forest.root.tolist() == find_component_roots(
        500, zip(*np.nonzero(adjacency))
    )


def test_radius_bound_halves_at_each_level():
    points = normalise_vectors(generate_clustered_vectors(2, 400, 3))
    order, levels = build_tree_layout(points, 0.98)
    tree = CoverTree(points[order], levels, np.ones(400))

    assert sorted(order) == list(range(400))
    for level in range(levels.max() + 1):
        nodes = tree.nodes(level, np.arange((levels <= level).sum()))
        assert nodes.radii.max() <= 2 ** (1 - level) + 1e-9


@pytest.mark.parametrize(("dimensions", "leaf_points"), [(3, 30), (64, 80), (64, 4096)])
def test_edges_and_groups_are_independent_of_leaf_size(spark, dimensions, leaf_points):
    vectors = generate_clustered_vectors(3, 600, dimensions)
    labels = np.arange(600) % 25 == 0
    rows = [
        (vec_id, vectors[vec_id].tolist(), int(labels[vec_id])) for vec_id in range(600)
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)

    actual = sorted(embedding_groups(embeddings_df, leaf_points=leaf_points).collect())

    adjacency = (normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    group_ids = find_component_roots(600, zip(*np.nonzero(adjacency)))
    assert actual == [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            group_id,
            group_id == vec_id,
            group_ids.count(group_id),
        )
        for vec_id, group_id in enumerate(group_ids)
    ]


def test_limits_leaf_size_and_prunes_distant_leaf_pairs(spark):
    prepare_workers(spark)
    unit_circle_df = spark.range(0, 1500, numPartitions=2).selectExpr(
        "'all' AS cell",
        "id AS node",
        "1L AS weight",
        "array(cos(id), sin(id)) AS vector",
    )

    members_df, pairs_df = embedding_dedup._build_leaves_and_pairs(
        unit_circle_df, 0.999, leaf_points=250
    )

    leaf_sizes = Counter(row.leaf for row in members_df.collect())
    assert leaf_sizes.total() == 1500
    assert max(leaf_sizes.values()) <= 250
    assert pairs_df.count() <= 3 * len(leaf_sizes)


def test_handles_edge_case_rows(spark, without_broadcasts):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [1e300, 1e300], 1), (2, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    rows += [(3, [1.0, 1.0], None), (4, [1.0, 1.0], None), (5, [1.0, 1.0, 0.0], 1)]
    rows += [(6, [1.0, 1.0], 2)] * 30
    embeddings_df = (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(2)
        .selectExpr("*", "0 AS id", "0 AS cell")
    )

    assert Counter(map(tuple, embedding_groups(embeddings_df).collect())) == {
        **{(vec_id, 0, vec_id, True, 1): 1 for vec_id in (3, 4, 5, *range(10, 22))},
        **{(vec_id, 2, 1, vec_id == 1, 3): 1 for vec_id in (1, 2, None)},
        (6, 29, 6, True, 30): 30,
    }
