"""Deduplicate embeddings with an exact cosine similarity join based on dual-tree traversal.

The upper levels of each label's cover tree are stored as DataFrames. A cell too large for one task
is split into balls of half its radius. Cell pairs are expanded level by level with joins, pruning
those whose centres are further apart than their covering radii and the threshold allow. Each
remaining leaf pair goes to one task, where ``cover_tree`` continues the traversal down to the
points. Tasks return counts and spanning links rather than every matching pair.

Pruning effectiveness depends on the intrinsic dimension of the data. Uniformly distributed
high-dimensional vectors cannot be pruned, making the cost quadratic in the size of a label.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from leaselight.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    DualTraversal,
    build_tree_layout,
    chord_distance,
)
from leaselight.llm.groups import with_groups
from leaselight.llm.workers import prepare_workers
from leaselight.operators.skew import skew_join
from leaselight.sinks.workspace import checkpoint_dataframe, stage_as_parquet

# Approximate maximum number of distinct vectors per leaf. A task handles up to two leaves.
LEAF_POINTS = 4096

# Maximum children per cell, and the number of points sampled as candidates for their centres.
MAX_CHILDREN = 32
CENTRE_CANDIDATES = 256

_POINT_COLUMNS = ["node", "weight", "vector"]
_CENTRE_COLUMNS = "parent string, n_parts long, cell string, centre array<double>"


def _normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _build_schema_ddl(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> str:
    return ", ".join(
        [*(f"{name} {dtype}" for name, dtype in df.select(*columns).dtypes), extra_ddl]
    )


def _select_child_centres(candidates: pa.Table) -> pa.Table:
    """Select centres farthest-first, starting from the cell's own, until the radius is halved."""
    points = _normalize_vectors(candidates["vector"])
    cell = candidates.slice(0, 1).to_pylist()[0]
    centres = [np.array(cell["centre"] or points[0])]
    distances = chord_distance(points @ centres[0])
    target_radius = distances.max() / 2
    while distances.max() > target_radius and len(centres) < min(
        2 * cell["n_parts"], MAX_CHILDREN
    ):
        centres.append(points[distances.argmax()])
        distances = np.minimum(distances, chord_distance(points @ centres[-1]))
    return pa.table(
        {
            "parent": [cell["cell"]] * len(centres),
            "n_parts": [cell["n_parts"]] * len(centres),
            "cell": [f"{cell['cell']}/{i}" for i in range(len(centres))],
            "centre": centres,
        }
    )


def _assign_nearest_centre(members: pa.Table, centres: pa.Table) -> pa.Table:
    cosines = np.zeros((0, 1))
    if len(members):
        cosines = (
            _normalize_vectors(members["vector"])
            @ _normalize_vectors(centres["centre"]).T
        )
    cells = centres["cell"].take(cosines.argmax(axis=1))
    assigned = members.select(_POINT_COLUMNS).append_column("cell", cells)
    return assigned.append_column(
        "distance", pa.array(chord_distance(cosines.max(axis=1)))
    )


def _split_cells(members: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split open cells by one level and return the reassigned points and the child cells.

    A child that retains most of its parent's points cannot be separated by further centres. It is
    flagged ``is_crowd`` and hash-partitioned evenly into leaves instead of being split again.
    """
    sample_hash = xxhash64("cell", "vector")
    centres = checkpoint_dataframe(
        members.groupBy("cell", pmod(sample_hash, lit(CENTRE_CANDIDATES)).alias("draw"))
        .agg(min_by("vector", sample_hash).alias("vector"))
        .join(cells.select("cell", "centre", "n_parts"), "cell")
        .groupBy("cell")
        .applyInArrow(_select_child_centres, _CENTRE_COLUMNS)
    )
    replicated_centres = centres.withColumn(
        "part", explode(expr("sequence(0L, n_parts - 1)"))
    )
    assigned = stage_as_parquet(
        members.groupBy("cell", "part")
        .cogroup(replicated_centres.groupBy("parent", "part"))
        .applyInArrow(
            _assign_nearest_centre,
            _build_schema_ddl(members, _POINT_COLUMNS, "cell string, distance double"),
        )
    )
    children = (
        assigned.groupBy("cell")
        .agg(count("*").alias("size"), F.max("distance").alias("radius"))
        .join(centres.drop("n_parts"), "cell")
        .join(cells.selectExpr("cell AS parent", "size AS parent_size"), "parent")
        .withColumn("is_crowd", expr("size > 0.9 * parent_size"))
    )
    return assigned.drop("distance"), children


def _expand_child_pairs(
    pairs: DataFrame, cells: DataFrame, min_cosine: float
) -> DataFrame:
    """Expand parent cell pairs (``a``, ``b``) into the child pairs that may contain a link."""
    for side in "ab":
        ball = struct("cell", "centre", "radius").alias(f"ball_{side}")
        pairs = pairs.join(cells.select(col("parent").alias(side), ball), side)
    a, b = col("ball_a"), col("ball_b")
    squared_diffs = zip_with(a.centre, b.centre, lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    may_link = (
        distance
        <= a.radius + b.radius + float(chord_distance(min_cosine)) + DISTANCE_TOLERANCE
    )
    is_unique_pair = (col("a") != col("b")) | (a.cell < b.cell)
    candidate_pairs = pairs.filter((a.cell == b.cell) | (is_unique_pair & may_link))
    return checkpoint_dataframe(
        candidate_pairs.select(a.cell.alias("a"), b.cell.alias("b"))
    )


def _build_leaves_and_pairs(
    points: DataFrame, min_cosine: float, leaf_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their assigned ``leaf``, and candidate leaf pairs (``a``, ``b``)."""

    def with_split_columns(cells: DataFrame) -> DataFrame:
        sized_cells = cells.withColumn("n_parts", ceil(col("size") / leaf_points))
        columns = "parent", "cell", "centre", "radius", "size", "n_parts"
        return sized_cells.selectExpr(
            *columns, "n_parts > 1 AND NOT is_crowd AS is_open"
        )

    roots = points.groupBy("cell").agg(count("*").alias("size"))
    root_defaults = (
        "cell AS parent",
        "CAST(NULL AS array<double>) AS centre",
        "2D AS radius",
    )
    cells = checkpoint_dataframe(
        with_split_columns(roots.selectExpr("*", *root_defaults, "false AS is_crowd"))
    )
    members = points
    pairs = cells.selectExpr("cell AS a", "cell AS b")
    leaf_members = []
    while True:
        cell_metadata = cells.select("cell", "n_parts", "is_open")
        members = skew_join(
            members.select("cell", *_POINT_COLUMNS), cell_metadata, ["cell"], "node"
        )
        members = members.withColumn("part", pmod(xxhash64("node"), col("n_parts")))
        leaf_members.append(members.filter("NOT is_open"))
        if cells.filter("is_open").isEmpty():
            break
        members, children = _split_cells(
            members.filter("is_open"), cells.filter("is_open")
        )
        closed_cells = cells.filter("NOT is_open").withColumn("parent", col("cell"))
        cells = checkpoint_dataframe(
            with_split_columns(children).unionByName(closed_cells)
        )
        pairs = _expand_child_pairs(pairs, cells, min_cosine)

    leaf_id = concat_ws("#", "cell", "part")
    partitions = cells.select(
        "cell", explode(expr("sequence(0L, n_parts - 1)")).alias("part")
    )
    for side in "ab":
        leaves = partitions.select(
            col("cell").alias(side), leaf_id.alias(f"leaf_{side}")
        )
        pairs = pairs.join(leaves, side)
    return (
        reduce(DataFrame.unionByName, leaf_members).select(
            leaf_id.alias("leaf"), *_POINT_COLUMNS
        ),
        pairs.filter("a != b OR leaf_a <= leaf_b").selectExpr(
            "leaf_a AS a", "leaf_b AS b"
        ),
    )


def _build_leaf_tree(leaf: pa.Table, min_cosine: float) -> pa.Table:
    order, levels = build_tree_layout(_normalize_vectors(leaf["vector"]), min_cosine)
    ordered = leaf.take(order).append_column("position", pa.array(np.arange(len(leaf))))
    return ordered.append_column("level", pa.array(levels))


def _traverse_leaf_pair(pair: pa.Table, min_cosine: float) -> pa.Table:
    """Return the neighbour weight and component root of each linked point in one or two leaves."""
    pair = pair.sort_by([("leaf", "ascending"), ("position", "ascending")])
    nodes, weights, levels = (
        pair[name].to_numpy() for name in ("node", "weight", "level")
    )
    second_root = np.flatnonzero(levels == 0)[1:]
    sides = (
        np.split(values, second_root)
        for values in (_normalize_vectors(pair["vector"]), levels, weights)
    )
    trees = [CoverTree(*side) for side in zip(*sides)]
    traversal = DualTraversal(trees[0], trees[-1], min_cosine)
    neighbour_weights = traversal.linked_weight - (weights if len(trees) == 1 else 0)
    links = {
        "node": nodes,
        "neighbour": nodes[traversal.forest.root],
        "partners": neighbour_weights,
    }
    return pa.table(links).filter(neighbour_weights > 0)


def _find_similarity_links(
    points: DataFrame, min_cosine: float, leaf_points: int
) -> DataFrame:
    members, pairs = _build_leaves_and_pairs(points, min_cosine, leaf_points)
    trees = members.groupBy("leaf").applyInArrow(
        lambda leaf: _build_leaf_tree(leaf, min_cosine),
        _build_schema_ddl(members, members.columns, "position long, level long"),
    )
    pairs_by_leaf = pairs.withColumn("leaf", explode(array_distinct(array("a", "b"))))
    return stage_as_parquet(
        trees.join(pairs_by_leaf, "leaf")
        .groupBy("a", "b")
        .applyInArrow(
            lambda pair: _traverse_leaf_pair(pair, min_cosine),
            "node long, neighbour long, partners long",
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall(
        vector, lambda value: nvl(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Group near-duplicate embeddings and flag the rows to keep.

    Returns each row's id, ``n_links`` to other rows, ``component_id``, ``kept`` and ``group_size``.

    Two rows are linked if they have the same label and vector dimension and their double-precision
    cosine similarity is at least ``min_cosine``. Without a label column, all rows are compared.
    A group's id is its minimum row id, and the row with that id is kept.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Every row is returned and counted, so duplicate rows link to each
    other and get the same result. A row with a null id links as usual but is never kept, and a
    group containing only such rows has a null id. Other columns are ignored.
    """
    if not 0 <= min_cosine <= 1 - 1e-9:
        raise ValueError("The cosine threshold must be from 0 to just below 1")
    prepare_workers(vectors.sparkSession)
    label = col(label_column).cast("string") if label_column else lit("")
    vector = col(vector_column)
    root_cell = concat(F.hex(label), lit(":"), size(vector))
    # Deduplicate identical vectors into a single point, keyed by a 128-bit hash.
    digest = struct(
        *(xxhash64(lit(n), root_cell, vector).alias(f"half_{n}") for n in (0, 1))
    )
    keyed_vectors = vectors.select(
        col(id_column).alias("id"),
        when(label.isNotNull() & _is_finite_nonzero(vector), digest).alias("digest"),
        root_cell.alias("cell"),
        vector.alias("vector"),
    )
    points = stage_as_parquet(
        keyed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest", "cell", "vector")
        .agg(F.min("id").alias("first"), count("*").alias("weight"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = _find_similarity_links(points, min_cosine, leaf_points)
    neighbour_weights = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked_points = (
        points.join(neighbour_weights, "node", "left")
        .selectExpr(
            "digest",
            "node",
            "first",
            "weight",
            "nvl(partners, 0) + weight - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    groups = with_groups(linked_points, links).select(
        "digest", "n_links", "leader", "group_size"
    )
    component_id = coalesce("leader", "id")
    return skew_join(
        keyed_vectors.select("digest", "id"), groups, ["digest"], "id", how="left"
    ).select(
        col("id").alias(id_column),
        nvl("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        nvl(component_id == col("id"), lit(False)).alias("kept"),
        nvl("group_size", lit(1)).alias("group_size"),
    )
