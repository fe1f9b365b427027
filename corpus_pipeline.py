"""Build a training mix from raw documents in five stages, materializing each stage's output.

Every stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve their input columns, regardless of column names, and empty input produces empty
output. See each operator's docstring for edge case handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from leaselight.llm import queries
from leaselight.llm.decontamination import with_benchmark_matches
from leaselight.llm.documents import unique_column_name
from leaselight.llm.language_id import fit_language_model, with_languages
from leaselight.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from leaselight.llm.simhash_dedup import remove_near_duplicates
from leaselight.llm.stages import bind_output_to_inputs, run_stages
from leaselight.session import build_session
from leaselight.sinks.workspace import resolve_output_folder

# Low enough to keep a document split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4

# Line dedup strips the inner lines of often-duplicated benchmark items, so partial matches count.
MIN_ITEM_SHARE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no single labelled language.

    Rows are filtered on the predicted score, not their own label, which may be null. If no rows
    are labelled, the result is empty.
    """
    language_col = unique_column_name(docs)
    scored_docs = with_languages(docs, fit_language_model(docs), output=language_col)
    return scored_docs.filter(col(language_col)["score"] >= MIN_LANGUAGE_SCORE).drop(
        language_col
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in many documents and recompute ``n_chars``.

    The first occurrence is kept, which preserves one complete copy of a frequently duplicated
    document. The other copies remain as rows with empty text.
    """
    bitmaps = build_keep_bitmaps(docs, queries.BOILERPLATE_DOCUMENTS, keep_first=True)
    cleaned_docs = apply_bitmaps(docs, bitmaps, with_counts=False)
    return cleaned_docs.withColumn("n_chars", length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID in each group."""
    return remove_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty text never matches."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    matches_col = unique_column_name(docs)
    docs_with_matches = with_benchmark_matches(
        docs,
        benchmark,
        min_similarity=MIN_ITEM_SHARE,
        edit_allowance=0,
        output=matches_col,
    )
    return docs_with_matches.filter(size(matches_col) == 0).drop(matches_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix, numbered in ``copy``."""
    return queries.training_mix(docs).mixed()


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Args:
        output_dir: Directory for each stage's output. An interrupted run resumes after its last
            completed stage, and fails if the input files have changed since. By default, output
            is retained only for the lifetime of the Spark application.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    if output_dir is not None:
        bind_output_to_inputs(
            spark,
            output_dir,
            docs,
            queries.read_corpus_table(spark, sf_dir, "benchmark"),
        )
    return run_stages(docs, STAGES, sf_dir, resolve_output_folder(spark, output_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Make a training mix from raw documents."
    )
    parser.add_argument(
        "--input", required=True, help="folder of documents and benchmark tables"
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder for the rows of every stage"
    )
    args = parser.parse_args()
    training_mix = run(build_session("corpus pipeline"), args.input, args.output_dir)
    print(f"The mix has {training_mix.count():,} rows.")


if __name__ == "__main__":
    main()
