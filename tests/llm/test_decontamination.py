"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from leaselight.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    with_benchmark_matches,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    collect_in_id_order,
    generate_text,
)
from tests.plans import physical_plan

ITEMS = [
    generate_text(f"item {n}", size)
    for n, size in enumerate([5, 12, 30, 30, 55, 70, 120])
]


def bag_of_words(words: list[str]) -> Counter:
    weights = Counter()
    for shingle in zip(*(words[offset:] for offset in range(5))):
        weights[shingle] += sum(min(len(word), 12) for word in shingle)
    return weights


def containment_score(item: str, words: list[str]) -> float:
    item_weights = bag_of_words(item.split())
    return (item_weights & bag_of_words(words)).total() / item_weights.total()


def find_matches_brute_force(text: str, threshold: float = 0.8) -> dict[int, float]:
    words = re.findall(r"\w+", text.casefold())
    best_scores = {}
    for item_id, item in enumerate(ITEMS):
        if containment_score(item, words):
            window_size = len(item.split()) + 5
            best_scores[item_id] = max(
                containment_score(item, words[i : i + window_size])
                for i in range(len(words))
            )
    return {
        item_id: score for item_id, score in best_scores.items() if score >= threshold
    }


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


@pytest.mark.parametrize("radius", [23, 63])
def test_index_matches_brute_force_for_edited_items(radius):
    rng, texts = random.Random(7), []
    for seed in range(150):
        item = rng.choice(ITEMS)
        edit_positions = rng.sample(range(len(item.split())), rng.randint(0, 2))
        texts.append(
            f"{generate_text(seed, seed % 9)} {replace_words(item, edit_positions)} {generate_text(-seed, seed % 7)}"
        )

    actual = BenchmarkIndex(range(len(ITEMS)), ITEMS, 5, radius, 0.8)(pa.array(texts))

    expected = [find_matches_brute_force(text) for text in texts]
    assert [
        {item_id: similarity for _, _, item_id, similarity in row} for row in actual
    ] == expected
    assert (
        sum(0.8 <= similarity < 1 for row in expected for similarity in row.values())
        > 15
    )
    assert expected.count({}) > 15


@pytest.mark.parametrize("word", ["changed", "", "three new words"])
def test_detects_item_after_any_single_word_edit(spark, word):
    items = [generate_text(f"short {size}", size) for size in (14, 15, 16, 20, 30, 48)]
    cases = [
        (item_id, pos)
        for item_id, item in enumerate(items)
        for pos in range(len(item.split()))
    ]
    texts = [replace_words(items[item_id], [pos], word) for item_id, pos in cases]

    result_df = with_benchmark_matches(
        documents(spark, texts), create_benchmark_df(spark, enumerate(items))
    )

    for (item_id, _), text, matches in zip(
        cases, texts, collect_in_id_order(result_df, "matches"), strict=True
    ):
        actual = [(match["item_id"], match["similarity"]) for match in matches]
        assert actual == [(item_id, containment_score(items[item_id], text.split()))]


def test_index_matches_brute_force_for_adjacent_items_with_deletions():
    rng, texts = random.Random(11), []
    for _ in range(60):
        words = " ".join(rng.choices(ITEMS[:5], k=3)).split()
        for _ in range(3):
            start = rng.randrange(len(words) + 1)
            del words[start : start + rng.randint(1, 12)]
        texts.append(" ".join(words))

    actual = BenchmarkIndex(range(len(ITEMS)), ITEMS, 5, 39, 0.5)(pa.array(texts))

    expected = [find_matches_brute_force(text, 0.5) for text in texts]
    assert [
        {item_id: similarity for _, _, item_id, similarity in row} for row in actual
    ] == expected
    assert sum(similarity < 0.8 for row in expected for similarity in row.values()) > 15


def test_item_fragment_does_not_match_even_when_repeated(spark):
    phrase = " ".join(ITEMS[2].split()[10:17])
    docs_df = documents(spark, [phrase, f"{phrase} " * 50])

    result_df = with_benchmark_matches(
        docs_df, create_benchmark_df(spark, enumerate(ITEMS))
    )

    assert collect_in_id_order(result_df, "matches") == [[], []]


def test_scores_only_items_sharing_shingles_with_window(monkeypatch):
    items = [generate_text(f"same size {n}", 30) for n in range(500)]
    index = BenchmarkIndex(range(len(items)), items, 5, 63, 0.8)
    similarity_spy = Mock(wraps=index._similarity)
    monkeypatch.setattr(index, "_similarity", similarity_spy)

    (matches,) = index(
        pa.array(
            [
                f"{generate_text(1, 40)} {replace_words(items[123], [0])} {generate_text(2, 40)}"
            ]
        )
    )

    assert [item_id for _, _, item_id, _ in matches] == [123]
    assert {call.args[0] for call in similarity_spy.call_args_list} == {123}


@pytest.mark.parametrize("radius", [0, 7, 12, 23])
def test_hamming_index_returns_all_items_within_radius(radius):
    rng = np.random.default_rng(3)
    fingerprints = rng.integers(0, 1 << 64, 300, np.uint64)
    noise = np.bitwise_and.reduce(rng.integers(0, 1 << 64, (3, 300), np.uint64))
    queries = fingerprints ^ noise
    classes = np.arange(300) % 2

    matches = HammingIndex(fingerprints, classes, radius).search(queries, classes)

    expected_mask = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        classes[:, None] == classes
    )
    assert {(query, item) for _, query, item in matches} == set(
        zip(*np.nonzero(expected_mask))
    )


@pytest.mark.parametrize("index_characters", [10_000, 1000])
def test_handles_edge_case_rows_in_single_and_multi_pass_scans(spark, index_characters):
    german_text = "Die große Straße führt zum Fluß hinab"
    long_text = generate_text("long", 300_000)
    items = [
        *enumerate(ITEMS),
        (2, ITEMS[2]),
        (None, german_text),
        (8, None),
        (9, ""),
        (10, "ka lo"),
    ]
    midpoint = len(ITEMS[4]) // 2
    texts = [
        None,
        "",
        "ka lo",
        ITEMS[4][:midpoint],
        ITEMS[4][midpoint:],
        f"{long_text} {ITEMS[2]}",
    ]
    texts += [f"ß! {german_text.upper().replace(' ', ', ')}! {ITEMS[0]}"]
    docs_df = documents(spark, texts).selectExpr("*", "0 AS matches")

    benchmark_df = create_benchmark_df(spark, items)
    result_df = with_benchmark_matches(
        docs_df, benchmark_df, index_characters=index_characters
    )

    actual = [
        [(match["item_id"], text[match["start"] : match["end"]]) for match in matches]
        for text, matches in zip(texts, collect_in_id_order(result_df, "matches"))
    ]
    uppercase_text = "DIE, GROSSE, STRASSE, FÜHRT, ZUM, FLUSS, HINAB"
    assert actual == [
        [],
        [],
        [],
        [],
        [],
        [(2, ITEMS[2])],
        [(None, uppercase_text), (0, ITEMS[0])],
    ]


def test_empty_benchmark_matches_nothing_and_filter_does_not_rerun_udf(spark):
    docs_df = documents(spark, [ITEMS[1]] * 2)

    clean_df = with_benchmark_matches(docs_df, create_benchmark_df(spark, [])).filter(
        "size(matches) = 0"
    )

    assert clean_df.count() == 2
    assert physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(clean_df)
