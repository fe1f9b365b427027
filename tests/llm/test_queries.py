"""Tests for the corpus queries on sample and empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leaselight.llm import queries
from leaselight.plain_sql import build_query
from tests.comparison import assert_same_table
from tests.plans import find_unscalable_operators, written_frames

TABLES = ("documents", "embeddings", "pages", "benchmark")
QUERIES = [
    queries.licences,
    queries.embedding_groups,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.simhash_groups,
    queries.repeated_lines,
    queries.languages,
    queries.url_verdicts,
    queries.secret_spans,
    queries.token_counts,
]


@pytest.mark.parametrize("name", ["embedding_groups", "repeated_lines", "url_verdicts"])
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        expected = connection.sql(build_query(name)).to_arrow_table()

    assert_same_table(getattr(queries, name)(spark, sample).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, sample, tmp_path, query):
    for table in TABLES:
        empty_table = pq.read_schema(sample / f"{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")

    assert query(spark, tmp_path).collect() == []


@pytest.mark.parametrize("query", [queries.source_mix, queries.repeated_lines])
def test_mixing_and_line_dedup_avoid_python_udfs_and_global_windows(
    spark, sample, query
):
    with written_frames() as written_dfs:
        result_df = query(spark, sample)

    assert written_dfs
    assert find_unscalable_operators([*written_dfs, result_df]) == []


@pytest.mark.parametrize(
    "query", [queries.languages, queries.secret_spans, queries.token_counts]
)
def test_query_tolerates_invalid_utf8(spark, tmp_path, query):
    # The text is intentionally corrupted, and the password is fake.
    text = pa.array([b"broken \xff\xc3 password=hunter22"] * 8).view(pa.string())
    table = pa.table({"doc_id": range(8), "text": text, "lang": ["en"] * 8})
    pq.write_table(table, tmp_path / "documents.parquet")

    assert len(query(spark, tmp_path).collect()) == 8
