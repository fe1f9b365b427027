"""Tests that token counts from the lookup table and cache match the tokenizer's own counts."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leaselight.llm import token_counts
from leaselight.llm.token_counts import (
    CachingEncoder,
    LengthTable,
    PreTokens,
    with_token_counts,
)
from tests.llm.corpus import documents, collect_in_id_order, generate_text
from tests.plans import physical_plan

TEXT_FRAGMENTS = [
    *"ab sSt1 2.,'\"<|>_-\n\t\r\v\f\x00\x1c\x1f\x7f\x85\xa0\u1680\u2003\u2028\u3000\u200b\ufeff",
    *(
        "é",
        "ß",
        "中",
        "😀",
        "\u0301",
        "²",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "'re",
        " the",
        "<|endoftext|>",
    ),
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("table_entries", [0, 1000])
def test_counts_match_tokenizer_with_and_without_length_table(
    spark, tokenizer_file, table_entries
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(6000)
    ]
    texts += [
        None,
        "",
        " ",
        generate_text(1, 200_000),
        "a" * 5000,
        " " * 5000,
        "same",
        "same",
    ]
    docs_df = documents(spark, texts).selectExpr("*", "'replaced' AS n_tokens")

    counts_df = with_token_counts(docs_df, tokenizer_file, table_entries=table_entries)

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert collect_in_id_order(counts_df, "n_tokens") == expected
    assert "Exchange" not in physical_plan(counts_df)


def test_length_table_includes_frequent_pre_tokens_from_later_partitions_and_long_texts(
    spark, tokenizer_file
):
    texts = (
        [generate_text(seed, 5) for seed in range(8000)]
        + [" late" * 50] * 40
        + [" long" * 2000]
    )
    texts_df = documents(spark, texts).select("text")

    table = token_counts._build_length_table(
        texts_df, tokenizer_file.read_text("utf-8"), 50
    )

    assert table.get(*PreTokens(pa.array([" late long"])).keys()).all()
    assert np.count_nonzero(table.lengths) <= 50


def test_summary_is_bounded_and_retains_heavy_hitter_spread_across_batches():
    batches = [
        pa.record_batch({"text": [f"{generate_text(seed, 19)} often"]})
        for seed in range(300)
    ]

    summary = pa.Table.from_batches(
        token_counts._summarize_heavy_hitters(batches, 39)
    ).to_pydict()

    counts = dict(zip(summary["piece"], summary["count"]))
    assert len(counts) <= 39
    assert 300 - 6000 / 40 <= counts[" often"] <= 300


def test_splits_text_into_pre_tokens():
    pre_tokens = PreTokens(
        pa.array(["skipped", "Two words,\n\nand  more."])[1:]
    ).strings()

    assert pre_tokens.to_pylist() == [
        "Two",
        " words",
        ",",
        "\n",
        "\n",
        "and",
        " ",
        " more",
        ".",
    ]


def test_length_table_returns_zero_for_unknown_keys():
    table = LengthTable(*PreTokens(pa.array(["a" * 15, "b"])).keys(), np.array([4, 1]))

    pre_tokens = PreTokens(pa.array(["a" * 15, "a" * 16, "a" * 14, "b", "b\0"]))
    assert table.get(*pre_tokens.keys()).tolist() == [4, 0, 0, 1, 0]


def test_cache_size_is_bounded(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 50)
    encoder = CachingEncoder(tokenizer_file.read_text("utf-8"))
    for seed in range(20):
        encoder.lengths(generate_text(seed, 30).split())

    assert 0 < len(encoder.cache) <= 80


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(
            documents(spark, []), tokenizer_file.with_name("word_bpe_49k.json")
        )
