"""Tests that every query with an exact result matches its reference SQL and has a scalable plan."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from leaselight import plain_sql
from leaselight.cli import COMMANDS
from tests.comparison import assert_same_table, run_sql
from tests.plans import find_unscalable_operators, written_frames

COMMANDS_WITH_SQL = [name for name in COMMANDS if plain_sql.has_definition(name)]


@pytest.fixture(scope="module")
def frames() -> Iterator[list[DataFrame]]:
    """DataFrames written or returned by the queries and still awaiting a plan check."""
    with written_frames() as written_dfs:
        yield written_dfs


@pytest.fixture(scope="module")
def results(request, spark, frames) -> Iterator[dict[tuple[str, str], Future]]:
    """Result futures for all selected cases. The queries are small, so they run concurrently."""

    def run_query(name: str, input_dir: Path) -> pa.Table:
        result_df = COMMANDS[name](spark, input_dir)
        frames.append(result_df.select("*"))
        return result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_query_matches_reference_sql(request, results, frames, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(request.getfixturevalue(tables), plain_sql.build_query(name))

    assert actual.num_rows > 0
    assert_same_table(actual, expected)
    assert find_unscalable_operators([frames.pop() for _ in range(len(frames))]) == []
