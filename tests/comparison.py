"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from leaselight.plain_sql import build_query
from leaselight.sources.schemas import SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only floats use a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name, _ in sort_keys):
        actual_counts, expected_counts = (
            Counter(
                tuple(row.values())
                for row in table.drop_columns(float_columns).to_pylist()
            )
            for table in (actual, expected)
        )
        extra = list(actual_counts - expected_counts)
        missing = list(expected_counts - actual_counts)
        pytest.fail(
            f"{len(extra)} extra rows: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
        )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null())
        assert_allclose(actual[name].drop_null(), expected[name].drop_null(), rtol=1e-9)


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a DataFrame matches the output of the named reference ``.sql`` file."""
    assert_same_table(result_df.toArrow(), run_sql(data_dir, build_query(query_name)))
