"""Test histogram-based sampling thresholds against sorting documents by their sampling hash."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from leaselight.llm.mixing import SourceMix, weights_by_name, round_robin_weights

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Compute targets capped at twice each source's size, iteratively redistributing the excess."""
    capped_sources = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped_sources
        )
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped_sources
        )
        targets = {
            s: 2 * sizes[s] if s in capped_sources else budget_per_weight * weights[s]
            for s in sizes
        }
        if not (
            sources_over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped_sources |= sources_over_cap


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    sources = rng.choices(
        ["Z", "a", "b", "é", "😀", None], [3, 60, 10, 1, 20, 6], k=20_000
    )
    rows = [
        (n, "w\u00a0w\t" * rng.randint(0, 30), source)
        for n, source in enumerate(sources)
    ]
    rows += [(-1, None, "a"), (-2, "", "b"), (-3, "w " * 100_000, "a")]
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


@pytest.fixture(scope="module")
def mix(corpus):
    return SourceMix(corpus, round_robin_weights(5, 2, 1), budgets=[0.2, 1.5])


@pytest.mark.parametrize("budget", [0.2, 1.5])
def test_samples_hash_ordered_prefix_closest_to_each_source_target(corpus, mix, budget):
    hashes_df = corpus.selectExpr(
        "doc_id", "shiftrightunsigned(xxhash64(0, doc_id, text), 4)"
    )
    hash_by_doc_id = dict(hashes_df.collect())
    rows_by_source = defaultdict(list)
    for row in sorted(
        mix.takings(budget).collect(), key=lambda row: hash_by_doc_id[row.doc_id]
    ):
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = compute_expected_targets(
        sizes, {"Z": 5, "a": 2, "b": 1, "é": 5, "😀": 2, None: 1}, budget
    )

    for source, rows in rows_by_source.items():
        cumulative_sizes = accumulate((row.size for row in rows * 2), initial=0)
        min_error = min(
            abs(total - round(targets[source])) for total in cumulative_sizes
        )
        copies = [row.copies for row in rows]
        assert rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in rows) - round(targets[source])) == min_error
        assert copies == sorted(copies, reverse=True)
        assert copies[0] - copies[-1] <= 1
        assert copies[0] <= 2


def test_size_counts_words_split_on_ascii_whitespace(corpus, mix):
    expected = {
        row.doc_id: len((row.text or "").encode().split()) for row in corpus.collect()
    }

    assert {row.doc_id: row.size for row in mix.takings().collect()} == expected


def test_smaller_mix_is_subset_of_larger_mix(mix):
    small_mix, large_mix = (
        set(mix.mixed(budget).select("doc_id", "copy").collect())
        for budget in (0.2, 1.5)
    )

    assert small_mix < large_mix
    assert Counter(doc_id for doc_id, _ in large_mix) == {
        row.doc_id: row.copies for row in mix.takings().collect() if row.copies
    }


def test_shuffle_join_handles_edge_case_rows_and_column_collisions(
    spark, without_broadcasts
):
    rows = [(None, "a b", "wanted")] * 30 + [
        (1, "c", "unweighted"),
        (2, None, "wordless"),
    ]
    colliding_columns = [
        f"9 AS {name}" for name in ("lot", "passes", "threshold", "source_key", "copy")
    ]
    docs_df = (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(2)
        .selectExpr("*", *colliding_columns)
    )

    mixed_df = SourceMix(
        docs_df, weights_by_name({"wanted": 1, "wordless": 1}), budgets=[5]
    ).mixed()

    assert Counter(map(tuple, mixed_df.collect())) == {
        (None, "a b", "wanted", 9, 9, 9, 9, copy): 30 for copy in (1, 2)
    }
