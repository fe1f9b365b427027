"""Test that approximate percentiles are within one percentile rank of the exact values."""

from collections import defaultdict

import pytest

from leaselight import audits, reports
from leaselight.plain_sql import build_query
from tests.comparison import run_sql


def collect_sorted_groups(source_dir, relation: str) -> dict[tuple, list[tuple]]:
    """Group a relation by its first two columns and collect the rest as sorted lists of tuples."""
    groups = defaultdict(list)
    for row in sorted(
        tuple(r.values())
        for r in run_sql(source_dir, build_query(relation)).to_pylist()
    ):
        groups[row[:2]].append(row[2:])
    return groups


def assert_within_one_percentile(
    estimates: dict[int, object], sorted_values: tuple
) -> None:
    def get_exact_percentile(percent: int):
        return sorted_values[-(-percent * len(sorted_values) // 100) - 1]

    for percent, estimate in estimates.items():
        assert (
            get_exact_percentile(percent - 1)
            <= estimate
            <= get_exact_percentile(percent + 1)
        )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_ingestion_lag_percentiles_are_within_tolerance(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    groups = collect_sorted_groups(source_dir, "ingestion_lags")

    result = audits.ingestion_lag_percentiles(spark, source_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        (lags,) = zip(*groups[row[:2]])
        assert (row.payments, row.max_seconds) == (len(lags), lags[-1])
        assert_within_one_percentile(
            {p: row[f"p{p}_seconds"] for p in (50, 90, 99)}, lags
        )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_payment_size_percentiles_are_within_tolerance(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    groups = collect_sorted_groups(source_dir, "payment_sizes")

    result = reports.payment_size_percentiles(spark, source_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        amounts, is_partial = zip(*groups[row[:2]])
        assert (row.payments, row.part_payments) == (len(amounts), sum(is_partial))
        assert_within_one_percentile(
            {p: row[f"p{p}_amount"] for p in (10, 50, 90)}, amounts
        )
