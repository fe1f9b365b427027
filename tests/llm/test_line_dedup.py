"""Test line deduplication against an in-memory reference implementation."""

import random
import string
from collections import Counter, defaultdict

import pytest

from leaselight.llm import line_dedup
from leaselight.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import documents, create_documents_df
from tests.plans import physical_plan


def deduplicate_lines_brute_force(
    texts: list, min_documents: int, keep_first: bool
) -> list[tuple]:
    def normalise_line(line: str) -> bytes:
        return line.strip(string.whitespace).encode().lower()

    lines_by_doc = [(text or "").split("\n") for text in texts]
    occurrences_by_line = defaultdict(list)
    for doc_id, lines in enumerate(lines_by_doc):
        for position, line in enumerate(lines):
            occurrences_by_line[normalise_line(line)].append((doc_id, position))
    duplicates = {
        occurrence
        for line, occurrences in occurrences_by_line.items()
        if line and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    results = []
    for doc_id, lines in enumerate(lines_by_doc):
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in duplicates
        ]
        text = None if texts[doc_id] is None else "\n".join(retained_lines)
        results.append((doc_id, text, len(lines), len(lines) - len(retained_lines)))
    return results


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("crowded_lines", [1000, 8])
def test_line_dedup_matches_brute_force(spark, keep_first, crowded_lines):
    rng = random.Random(4)
    line_pool = ["Menu", " menu\t", "MENU\r", "Été", "éTé", "ÉTé", "", " ", "\xa0menu"]
    line_pool += [f"line {number}" for number in range(120)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(70)]
    texts += [None, "", "\n", "only here\n" * 30]
    texts.append(
        "\n".join("menu" if n % 63 == 0 and n < 400 else str(n) for n in range(20_000))
    )
    docs_df = documents(spark, texts)

    bitmaps_df = build_keep_bitmaps(docs_df, 4, keep_first, crowded_lines=crowded_lines)

    actual = sorted(map(tuple, apply_bitmaps(docs_df, bitmaps_df).collect()))
    assert actual == deduplicate_lines_brute_force(texts, 4, keep_first)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("crowded_lines", [1000, 8])
def test_shuffle_join_handles_null_and_duplicate_ids_and_column_collisions(
    spark, crowded_lines
):
    rows = [(1, "twice\nall")] * 30 + [
        (1, "all\nown"),
        (None, "all\nnameless"),
        (2, "twice"),
    ]
    colliding_columns = [
        f"7 AS {name}" for name in ("document", "keep", "row", "slices", "n_lines")
    ]
    docs_df = create_documents_df(spark, rows).selectExpr("*", *colliding_columns)

    deduplicated_df = apply_bitmaps(
        docs_df,
        build_keep_bitmaps(docs_df, min_documents=3, crowded_lines=crowded_lines),
    )

    assert Counter(map(tuple, deduplicated_df.collect())) == {
        (1, "twice", 7, 7, 7, 7, 2, 1): 30,
        (1, "own", 7, 7, 7, 7, 2, 1): 1,
        (None, "nameless", 7, 7, 7, 7, 2, 1): 1,
        (2, "twice", 7, 7, 7, 7, 1, 0): 1,
    }


def test_bitmap_stores_only_words_with_cleared_bits(spark):
    long_text = "\n".join([*map(str, range(130)), "footer"])

    bitmaps_df = build_keep_bitmaps(
        documents(spark, [long_text, "footer", "untouched"]), min_documents=2
    )

    assert {row.document.id: row.keep for row in bitmaps_df.collect()} == {
        0: {2: ~4},
        1: {0: ~1},
    }
    assert "Python" not in physical_plan(bitmaps_df)


@pytest.mark.parametrize("doc_id", ["id", "if(id % 3 = 0, id, NULL)"])
def test_single_range_shuffle_avoids_skew_even_with_duplicate_rows(spark, doc_id):
    ids_df = spark.range(600, numPartitions=24).selectExpr(f"{doc_id} AS doc_id")
    docs_df = ids_df.selectExpr(
        "doc_id", r"concat_ws(' ', 'footer\nline', doc_id) AS text"
    )
    occurrences_df = line_dedup._extract_line_occurrences(docs_df, "doc_id", "text", 1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        line_stats_df = line_dedup._with_line_stats(occurrences_df, crowded_lines=100)
        plan = physical_plan(line_stats_df)
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in line_stats_df.selectExpr(
                "spark_partition_id()"
            ).collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")

    assert plan.count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in plan
    assert max(partition_sizes.values()) < 300
