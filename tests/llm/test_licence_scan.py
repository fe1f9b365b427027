"""Test licence detection against a brute-force comparison of passages and templates."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from leaselight.llm.licence_scan import LicenceMatcher, with_licences
from leaselight.llm.licence_templates import (
    STANDARD_TEXTS,
    Template,
    standard_templates,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    collect_in_id_order,
    generate_text,
)
from tests.plans import physical_plan


@pytest.fixture(scope="module")
def matcher():
    return LicenceMatcher(standard_templates(), 0.9)


def match_licences(matcher: LicenceMatcher, text: str) -> list[str]:
    return [
        match[0]
        for match in matcher(
            pa.array([f"{generate_text(1, 30)} {text} {generate_text(2, 30)}"])
        )[0]
    ]


def dice_coefficient(left: list[str], right: list[str]) -> float:
    left_bigrams = Counter(pairwise(left))
    right_bigrams = Counter(pairwise(right))
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_length_filter_has_no_false_negatives(threshold):
    rng, n_matched = random.Random(8), 0
    for _ in range(300):
        template = rng.choices("abc", k=rng.randint(2, 12))
        words = rng.choices("abcd", k=rng.randint(2, 25))
        text = " ".join(words)

        matcher = LicenceMatcher([Template("x", "y", " ".join(template))], threshold)
        matches = matcher(pa.array([text]))

        best_score = max(
            dice_coefficient(words[i : j + 1], template)
            for i, j in combinations(range(len(words)), 2)
        )
        assert bool(matches[0]) == (best_score >= threshold)
        for _, _, score, start, end in matches[0]:
            assert (
                threshold
                <= score
                == dice_coefficient(text[start:end].split(), template)
            )
        n_matched += bool(matches[0])
    assert 30 < n_matched < 290


@pytest.mark.parametrize("licence", STANDARD_TEXTS)
def test_reformatted_standard_text_matches_only_its_own_licence(matcher, licence):
    reformatted_text = (
        STANDARD_TEXTS[licence]
        .replace("\n", "\n * ")
        .replace("License", "Licence")
        .upper()
    )

    assert match_licences(matcher, reformatted_text) == [licence]


def test_tolerates_minor_edits_but_rejects_truncated_text(matcher):
    text = STANDARD_TEXTS["MIT"]

    assert match_licences(matcher, replace_words(text, [10, 50, 90, 130])) == ["MIT"]
    assert match_licences(matcher, text[: len(text) // 2]) == []


@pytest.mark.parametrize(
    ("notice", "licences"),
    [
        ("Released under the MIT License.", ["MIT"]),
        (
            "It is licensed under the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        ("Under the GNU General Public License", ["GPL-1.0-or-later"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        (
            "All rights reserved. Parts under the ISC licence.",
            ["ISC", "All-Rights-Reserved"],
        ),
        ("They studied at the MIT and had a driving license under the old rules.", []),
    ],
)
def test_detects_licence_notices(matcher, notice, licences):
    assert match_licences(matcher, notice) == licences


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    long_prefix = f"ß {generate_text(3, 300_000)} "
    texts = [None, "", "All rights", "reserved", f"{long_prefix}All rights reserved."]
    docs_df = documents(spark, texts).coalesce(1).selectExpr("*", "0 AS licences")

    result_df = with_licences(docs_df.union(docs_df))

    expected_match = {
        "licence": "All-Rights-Reserved",
        "terms": "proprietary",
        "dice": 1.0,
    }
    expected_match |= {"start": len(long_prefix), "end": len(long_prefix) + 19}
    assert (
        collect_in_id_order(result_df, "licences") == [[]] * 8 + [[expected_match]] * 2
    )
    assert "Exchange" not in physical_plan(result_df)
