"""Queries that run the corpus operators with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from leaselight.llm import embedding_dedup, simhash_dedup
from leaselight.llm.decontamination import with_benchmark_matches
from leaselight.llm.language_id import fit_language_model, with_languages
from leaselight.llm.licence_scan import with_licences
from leaselight.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from leaselight.llm.mixing import SourceMix, round_robin_weights
from leaselight.llm.secret_scan import NOVEL, PATTERNS, with_secrets
from leaselight.llm.token_counts import with_token_counts
from leaselight.llm.url_filter import Rule, with_url_verdicts

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BOILERPLATE_DOCUMENTS = 10
FOLDS = 5
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_corpus_table(spark: SparkSession, folder: str | Path, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def licences(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Return each document's best licence match (nulls if none) and all detected licences."""
    best_match = get("licences", 0)
    return with_licences(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("licence", "terms", "dice")),
        "licences",
    )


def embedding_groups(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Return each vector's links and group within its label, at cosine similarity >= 0.98."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return embedding_dedup.embedding_groups(embeddings, min_cosine=0.98)


def benchmark_leaks(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, folder, t) for t in ("documents", "benchmark")
    )
    return with_benchmark_matches(documents, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        "matches",
    )


def training_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of 1.5x the corpus with round-robin weights 5, 2, 1 and up to 2 uses per text."""
    return SourceMix(
        documents, round_robin_weights(5, 2, 1), budgets=[1.5], max_repeats=2
    )


def source_mix(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_corpus_table(spark, folder, "documents")).takings()


def simhash_groups(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read_corpus_table(spark, folder, "documents")
    return simhash_dedup.simhash_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def repeated_lines(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and the cleaned text's hash."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = apply_bitmaps(
        documents, build_keep_bitmaps(documents, BOILERPLATE_DOCUMENTS)
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def languages(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Predict each document's language and spans, training without the 20% ``held_out`` split."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    return with_languages(
        documents, fit_language_model(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.spans",
    )


def url_verdicts(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Return whether each page's URL is allowed and which rule applied."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return with_url_verdicts(pages, map(Rule.parse, URL_RULES)).select(
        "page_id", "judgement.*"
    )


def secret_spans(spark: SparkSession, folder: str | Path) -> DataFrame:
    """Return the locations of credentials in each document, without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return with_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(NOVEL),
    )


def token_counts(
    spark: SparkSession, folder: str | Path, tokenizer_dir: str | Path | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_token_counts(
        read_corpus_table(spark, folder, "documents"), tokenizer_file
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
