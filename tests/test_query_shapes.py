"""Tests for physical plan properties that affect query scalability."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from leaselight import LeaseBook, plain_sql, plans
from leaselight.cli import COMMANDS
from leaselight.jobs.events import ALL_JOBS, job_events
from leaselight.sinks.workspace import checkpoint_dataframe
from tests.plans import physical_plan, find_unscalable_operators, written_frames
from tests.tables import at, day, write_tables


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    source = write_tables(tmp_path_factory.mktemp("empty"), products=[])

    def count_rows(query) -> int:
        return len(query(spark, source).collect())

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(count_rows, query) for name, query in COMMANDS.items()
        }


@pytest.mark.parametrize("name", COMMANDS)
def test_query_handles_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == (12 if name == "policy_comparison" else 0)


def test_model_plans_have_no_unscalable_operators(spark, awkward):
    model_queries = [
        query for name, query in COMMANDS.items() if not plain_sql.has_definition(name)
    ]

    with written_frames() as frames, ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda query: query(spark, awkward), model_queries))

    assert find_unscalable_operators(frames + results) == []


def test_detects_unscalable_operator_upstream_of_checkpoint(spark):
    with written_frames() as frames:
        result = checkpoint_dataframe(
            spark.range(9).selectExpr("rank() OVER (ORDER BY -id)")
        )

    assert find_unscalable_operators(frames) and not find_unscalable_operators([result])


def test_ledger_prunes_columns_and_aggregates_before_customer_window(spark, awkward):
    plan = physical_plan(plans.cumulative_payments(spark, awkward))

    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffle_keys[::-1] == [
        "payment_id, customer_id, paid_at, cents",
        "customer_id, payment_hour",
        "customer_id",
    ]
    assert re.search(
        r"parquet \[payment_id\S+,customer_id\S+,paid_at\S+,amount#\d+\]", plan
    )


def test_run_time_filter_is_pushed_down_to_payment_scan(spark, awkward, capsys):
    plans.light_windows(spark, awkward).explain("formatted")

    assert re.search(
        r"PushedFilters: .*LessThan\(paid_at,2026-05-05", capsys.readouterr().out
    )


def test_job_events_and_timeline_add_no_shuffles_to_ledger_plan(spark, awkward):
    book = LeaseBook.read(spark, awkward, at("05-05"))
    events = job_events(
        book.standings, ALL_JOBS, day("01-01"), book.run_date, book.policy
    )

    for result in (events, book.spells, book.month_closes):
        plan = physical_plan(result)
        assert plan.count("FileScan") == 3
        assert plan.count("Exchange hashpartitioning") == 4
