"""Tests for SimHash fingerprints and groups against bit-by-bit and all-pairs references."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from leaselight.llm import pigeonhole, simhash_dedup
from leaselight.llm.arrays import unpack_bits
from leaselight.llm.pigeonhole import SearchPlan, find_optimal_thresholds, hamming_links
from leaselight.llm.probe_routes import Routes, bit_mask, errands
from leaselight.llm.simhash_dedup import simhash_groups, remove_near_duplicates
from tests.llm.corpus import (
    documents,
    replace_words,
    find_component_roots,
    generate_text,
    create_documents_df,
)


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    shingles = [words[start : start + shingle_size] for start in starts]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_brute_force(fingerprints: np.ndarray, radius: int) -> list[int]:
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    return find_component_roots(
        len(fingerprints), zip(*np.nonzero(np.triu(within_radius)))
    )


def generate_skewed_fingerprints() -> np.ndarray:
    """Generate random values, a cluster sharing 40 bits, and chains with steps near the radius."""
    rng = random.Random(6)
    fingerprints = [rng.getrandbits(64) for _ in range(500)]
    fingerprints += [(0xABCDE12345 << 24) | rng.getrandbits(24) for _ in range(700)]
    for _ in range(800):
        flipped_bits = rng.sample(range(64), rng.randint(3, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("length", [1, 2, 4, 9])
@pytest.mark.parametrize("part", [slice(None), slice(7, 300), slice(0, 2), slice(0, 0)])
def test_fingerprint_is_independent_of_other_texts_in_batch(length, part):
    rng = random.Random(4)
    characters = "abAZÉ中 \t\n\v\f\r\x00\x1c\x85\xa0"
    texts = ["", " \n"] + [
        "".join(rng.choices(characters, k=n % 40)) for n in range(400)
    ]
    texts[100:100] = ["same " * 1000, generate_text("long", 20_000)]

    actual = simhash_dedup._compute_fingerprints(pa.array(texts)[part], length)

    assert actual.view(np.uint64).tolist() == [
        fingerprint(text, length) for text in texts[part]
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É b",
        "é b",
        "a\u00a0b c d e",
        "a b c d",
        "x y " * 40,
    ]
    texts += [
        replace_words(generate_text(n % 6, 400), [n, 3 * n]) for n in range(60)
    ] + [generate_text("long", 45_000)]

    rows = sorted(simhash_groups(documents(spark, texts)).collect())

    expected = [fingerprint(text) for text in texts]
    groups = group_brute_force(np.array(expected, np.uint64), 4)
    assert [row.fingerprint for row in rows] == [f"{value:016x}" for value in expected]
    assert [(row.component_id, row.group_size) for row in rows] == [
        (group, groups.count(group)) for group in groups
    ]
    assert len(set(groups)) < len(set(expected)) - 10


@pytest.mark.parametrize(
    ("radius", "n_partitions", "slice_rows"),
    [
        (4, None, None),
        (4, 2, None),
        (4, 3, 40),
        (4, 5, 40),
        (6, None, 40),
        (1, None, None),
    ],
)
def test_components_match_brute_force_across_search_plans(
    spark, radius, n_partitions, slice_rows
):
    fingerprints = generate_skewed_fingerprints()
    node_index = {
        node: i for i, node in enumerate(fingerprints.view(np.int64).tolist())
    }
    nodes_df = spark.createDataFrame(
        [(node,) for node in node_index], "node long"
    ).coalesce(2)

    edges = hamming_links(nodes_df, radius, n_partitions, slice_rows).collect()

    actual = find_component_roots(
        len(fingerprints), ((node_index[a], node_index[b]) for a, b in edges)
    )
    assert actual == group_brute_force(fingerprints, radius)


def test_thresholds_minimize_cost_subject_to_pigeonhole_bound():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)

    thresholds, cost = find_optimal_thresholds(costs)

    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    assert np.allclose(
        cost, np.min([costs[range(3), units].sum(axis=0) for units in allocations], 0)
    )
    assert np.allclose(
        cost, np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(axis=(0, 1))
    )
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()


def test_constant_bit_partition_is_not_probed():
    sample = np.random.default_rng(1).integers(0, 1 << 44, 5000)
    plan = SearchPlan(sample, population=100_000, radius=4, n_partitions=5)

    thresholds, _ = find_optimal_thresholds(plan._costs(unpack_bits(sample)))

    constant_partitions = [
        i for i, bits in enumerate(plan.partitions) if bits.min() >= 44
    ]
    assert constant_partitions
    assert (thresholds[constant_partitions] == -1).all()


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]

    assert sorted(pigeonhole.correlated_partitions(bits, 4)[0]) == list(range(0, 64, 4))


def test_skewed_bucket_is_split_into_small_tiles(spark):
    skewed_df = spark.range(2000).selectExpr(
        "7L AS address", "id AS node", "0L AS errand"
    )

    tile_sizes = [
        row["count"]
        for row in pigeonhole._tile_skewed_buckets(skewed_df, 200)
        .groupBy("tile")
        .count()
        .collect()
    ]

    assert len(tile_sizes) == 10 * 11 / 2
    assert max(tile_sizes) < 500


@pytest.mark.parametrize(("n_segments", "n_spared"), [(1, 0), (2, 1), (4, 2), (6, 2)])
@pytest.mark.parametrize("threshold", [-1, 0, 1, 2, 3])
def test_each_probe_is_routed_to_its_bucket_exactly_once(
    n_segments, n_spared, threshold
):
    routes = Routes(tuple(range(3, 64, 3)), n_segments, n_spared)

    probe_tasks = errands(routes, threshold)

    flip_masks = [
        bit_mask(bits)
        for n in range(threshold + 1)
        for bits in combinations(routes.bits, n)
    ]
    assert sorted(
        mask for task in probe_tasks for mask in task.flips.tolist()
    ) == sorted(flip_masks)
    assert all(
        (task.flips & np.uint64(task.route) == task.detour).all()
        for task in probe_tasks
    )
    assert [task.route for task in probe_tasks if not task.detour] == [
        task.route for task in errands(routes, -1)
    ]
    assert min(task.route.bit_count() for task in probe_tasks) == routes.width


@pytest.mark.parametrize(
    ("population", "most_rows"), [(10**6, 6), (10**8, 12), (10**10, 30)]
)
def test_large_corpus_plans_limit_fanout_and_preserve_components(population, most_rows):
    uniform_sample = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, 50_000)
    fingerprints = generate_skewed_fingerprints()
    node_index = {
        node: i for i, node in enumerate(fingerprints.view(np.int64).tolist())
    }
    plan = SearchPlan.cheapest(uniform_sample, population, radius=4)

    rows = pa.Table.from_batches(plan.rows(fingerprints.view(np.int64)))
    unsplit_buckets = rows.rename_columns({"address": "tile"}).append_column(
        "side", pa.repeat(0, len(rows))
    )
    edges = pigeonhole._verify_candidates(unsplit_buckets, plan).to_pylist()

    actual = find_component_roots(
        len(fingerprints),
        ([node_index[node] for node in edge.values()] for edge in edges),
    )
    assert actual == group_brute_force(fingerprints, 4)
    assert len(rows) <= most_rows * len(fingerprints)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, without_broadcasts):
    a, b, c, d = (generate_text(seed, 50) for seed in "abcd")
    input_rows = [(5, a), (3, a.upper()), (None, a), (7, c), (7, d), (8, None), (9, "")]
    input_rows += [(None, b)] * 30
    docs_df = create_documents_df(spark, input_rows).selectExpr(
        "*", "1 AS node", "2 AS leads", "3 AS document"
    )

    deduped_rows = remove_near_duplicates(docs_df).collect()

    expected = [(3, a.upper()), (None, b), (7, c), (7, d), (8, None)]
    assert Counter(map(tuple, deduped_rows)) == Counter(
        (*row, 1, 2, 3) for row in expected
    )
