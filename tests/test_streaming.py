"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import json
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from leaselight import partitioning, streaming
from leaselight.jobs.outputs import Outputs
from leaselight.sinks.json_lines import JsonLines
from leaselight.sinks.versioned import UpsertTable
from leaselight.streaming import Pace
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.faults import stopped_at
from tests.plans import physical_plan, get_table_scans, written_frames
from tests.tables import (
    add_file,
    at,
    make_call,
    make_customer,
    day,
    make_payment,
    rows,
    write_tables,
)

STREAMED_TABLES = ("payments", "device_calls")


@pytest.mark.parametrize("name", [name for name in streaming.__all__ if name != "Pace"])
def test_stream_matches_batch_with_out_of_order_input_and_replays(
    spark, tmp_path, name
):
    tables = generate_edge_case_tables(seed=11, size=80)
    initial_rows = {table: tables[table][0::3] for table in STREAMED_TABLES}
    source = write_tables(tmp_path / "in", **tables | initial_rows)

    def add_input_files(offset: int) -> None:
        for table in STREAMED_TABLES:
            add_file(source, table, tables[table][offset::3])

    def run_stream():
        job = getattr(streaming, name)
        return job(
            spark, source, output_dir=tmp_path / "out", pace=Pace(files_per_batch=1)
        )

    add_input_files(1)
    with stopped_at(UpsertTable, "merge", call=2, after=True):
        run_stream()
    run_stream()
    add_input_files(2)
    with stopped_at(UpsertTable, "merge"):
        run_stream()

    result_df = run_stream()
    if "revision" in result_df.columns:
        assert result_df.filter("revision > 1").count() > 0
        result_df = result_df.withColumn("revision", lit(1))
    assert_matches_sql(result_df, name, source)
    assert not list(tmp_path.glob("out/checkpoints/*/state/*/*"))


def test_late_payment_updates_only_subsequent_hours_for_its_customer(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        customers=[make_customer(1, "03-31"), make_customer(2, "03-31")],
        payments=[
            make_payment(1, "04-05", "1"),
            *(make_payment(n, "04-15", "4350") for n in (1, 2)),
        ],
    )
    output_dir = tmp_path / "out"
    streaming.stream_payment_trigger(spark, source, output_dir=output_dir)
    add_file(
        source,
        "payments",
        [make_payment(1, "04-10", "4350"), make_payment(None, "04-10", "5")],
    )

    windows_df = streaming.stream_payment_trigger(spark, source, output_dir=output_dir)
    assert rows(
        windows_df.filter("activates"), "customer_id", "payment_hour", "light_end_date"
    ) == [
        (1, at("04-10"), day("05-31")),
        (1, at("04-15"), day("06-30")),
        (2, at("04-15"), day("05-31")),
    ]
    assert spark.read.parquet(str(output_dir / "light_windows/version=2")).count() == 2
    assert rows(Outputs(spark, output_dir).rejected_payments.read(), "reason") == [
        ("NO_CUSTOMER",)
    ]


def test_payments_beyond_allowed_lateness_go_to_side_output(spark, tmp_path):
    on_time = make_payment(1, "04-01 10:00", "1", received_at=at("04-01 12:00"))
    too_late = make_payment(1, "04-01 10:00", "2", received_at=at("04-01 12:00:01"))
    source = write_tables(tmp_path / "in", payments=[on_time, too_late, too_late])

    hourly_df = streaming.stream_hourly_payments(spark, source, output_dir=tmp_path)
    assert rows(hourly_df, "hour_amount") == [(1,)]
    assert rows(spark.read.parquet(str(tmp_path / "late_payments")), "amount") == [(2,)]


def test_late_payment_merges_two_sessions(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        payments=[
            make_payment(1, "04-01 10:10", "1"),
            make_payment(1, "04-01 11:10", "2"),
        ],
    )
    assert (
        streaming.stream_payment_sessions(spark, source, output_dir=tmp_path).count()
        == 2
    )
    add_file(source, "payments", [make_payment(1, "04-01 10:40", "4")])

    assert rows(
        streaming.stream_payment_sessions(spark, source, output_dir=tmp_path)
    ) == [(1, at("04-01 10:10"), at("04-01 11:10"), 3, 7, True)]


def test_alert_is_written_once_after_deadline(spark, tmp_path):
    payments = [make_payment(n, "04-01 10:10", "1") for n in (1, 2)]
    source = write_tables(tmp_path / "in", payments=payments)
    for attempt in (
        make_call(1, "04-01 10:00", "04-01 10:11", 200),
        make_call(2, "04-01 10:00", "04-01 10:12", 503),
        make_call(2, "04-01 10:00", "04-01 10:40", 503),
    ):
        add_file(source, "device_calls", [attempt])

    alerts_df = streaming.stream_unconfirmed_payments(
        spark, source, output_dir=tmp_path, pace=Pace(files_per_batch=1)
    )

    all_writes_df = spark.read.parquet(str(tmp_path / "unconfirmed_payments"))
    assert rows(alerts_df, "customer_id", "failed_calls") == [(2, 2)]
    assert rows(all_writes_df, "customer_id", "failed_calls") == [(2, 2)]


def test_late_arriving_call_corrects_alert_without_rewriting_it(spark, tmp_path):
    payments = [make_payment(n, "04-01 10:10", "1") for n in (1, 2, 3)]
    source = write_tables(tmp_path / "in", payments=payments)
    assert (
        streaming.stream_unconfirmed_payments(
            spark, source, output_dir=tmp_path
        ).count()
        == 3
    )
    on_time = make_call(1, "04-01 10:00", "04-01 11:10:00", 200)
    too_late = make_call(2, "04-01 10:00", "04-01 11:10:01", 200)
    failed = make_call(3, "04-01 10:00", "04-01 10:20", 503)
    add_file(source, "device_calls", [on_time, too_late, failed])
    add_file(source, "payments", payments)

    alerts_df = streaming.stream_unconfirmed_payments(
        spark, source, output_dir=tmp_path
    )
    assert rows(alerts_df, "customer_id", "failed_calls") == [(2, 0), (3, 1)]
    all_writes_df = spark.read.parquet(str(tmp_path / "unconfirmed_payments"))
    assert rows(all_writes_df, "customer_id", "failed_calls") == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


@pytest.mark.parametrize(
    "name",
    ["stream_payment_trigger", "stream_account_balances", "stream_device_outbox"],
)
def test_unmatched_payment_is_applied_when_customer_arrives(spark, tmp_path, name):
    source = write_tables(tmp_path / "in", payments=[make_payment(1, "04-15", "4350")])
    assert getattr(streaming, name)(spark, source, output_dir=tmp_path).isEmpty()
    add_file(source, "customers", [make_customer(1, "03-31")])

    result_df = getattr(streaming, name)(spark, source, output_dir=tmp_path)

    assert result_df.count() == 1
    assert_matches_sql(result_df, name, source)


def test_small_batch_scans_only_affected_bucket_and_month_partitions(spark, tmp_path):
    payments = [
        make_payment(n, f"0{month}-10", "4350")
        for n in range(20)
        for month in (2, 3, 4)
    ]
    customers = [make_customer(n, "01-01") for n in range(20)]
    source = write_tables(tmp_path / "in", customers=customers, payments=payments)
    streaming.stream_payment_trigger(spark, source, output_dir=tmp_path, buckets=4)
    ledger_df = spark.read.parquet(
        str(tmp_path / "stream_payment_trigger_ledger/totals")
    )
    customer_by_bucket = dict(rows(ledger_df, "bucket", "customer_id"))
    new_payments = [
        make_payment(customer_by_bucket[0], "04-20", "1"),
        make_payment(customer_by_bucket[1], "03-20", "1"),
    ]
    add_file(source, "payments", new_payments)

    with written_frames() as written_dfs:
        windows_df = streaming.stream_payment_trigger(
            spark, source, output_dir=tmp_path
        )

    def get_scanned_partitions(table: str) -> set[str]:
        files = [
            file for paths, _ in get_table_scans(written_dfs, table) for file in paths
        ]
        return {
            " ".join(re.findall(r"(?:month|bucket)=([^/]+)", file)) for file in files
        }

    assert get_scanned_partitions("ledger/payments") == {
        "2026-04-01 0",
        "2026-03-01 1",
        "2026-04-01 1",
    }
    assert (
        get_scanned_partitions("ledger/totals")
        == get_scanned_partitions("ledger/customers")
        == {"0", "1"}
    )
    assert get_table_scans(written_dfs, "customers.parquet") == []
    assert_matches_sql(windows_df, "stream_payment_trigger", source)


@pytest.fixture
def large_batches(monkeypatch):
    """Lower the rows-per-task target so that even a small batch is split into many tasks."""
    monkeypatch.setattr(partitioning, "TASK_ROWS", 1)
    monkeypatch.setattr(partitioning, "MOST_TASKS", 11)


@pytest.mark.parametrize("name", ["stream_payment_trigger", "stream_device_outbox"])
def test_batch_is_scanned_once_each_for_sizing_ingestion_and_validation(
    spark, tmp_path, monkeypatch, large_batches, name
):
    first_batch, second_batch = (
        [make_payment(1, f"04-{10 + n}", "4350") for n in range(12)] for _ in range(2)
    )
    source = write_tables(
        tmp_path / "in", customers=[make_customer(1, "03-31")], payments=first_batch
    )
    add_file(source, "payments", second_batch)
    rows_read, original_stop = [], StreamingQuery.stop

    def record_progress_and_stop(query: StreamingQuery) -> None:
        rows_read.extend(progress.numInputRows for progress in query.recentProgress)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    with written_frames() as written_dfs:
        getattr(streaming, name)(spark, source, pace=Pace(files_per_batch=1))

    assert rows_read == [3 * len(first_batch), 3 * len(second_batch)]
    # Range partitioning would deduplicate twice, the first time only to sample partition bounds.
    ledger_plans = [physical_plan(df) for df in written_dfs if "cents" in df.columns]
    assert ledger_plans and not any(
        "rangepartitioning" in plan for plan in ledger_plans
    )


@pytest.mark.parametrize("name", ["stream_payment_trigger", "stream_device_outbox"])
def test_payments_are_ingested_or_rejected_once_despite_edge_cases_and_empty_batches(
    spark, tmp_path, large_batches, name
):
    valid = [
        make_payment(n, f"0{month}-10", "4350") for n in range(6) for month in (2, 3)
    ]
    unmatched = make_payment(90, "03-10", "1")
    invalid_or_future = [
        make_payment(None, "03-10", "1"),
        make_payment(1, "03-10", None),
        make_payment(1, "03-10", "1", paid_at=None),
        make_payment(91, "06-10", "1"),
        make_payment(1, "06-10", "1"),
    ]
    source = write_tables(
        tmp_path / "in", customers=[make_customer(n, "01-01") for n in range(6)]
    )
    for batch in (
        2 * invalid_or_future,
        2 * [*valid, unmatched],
        [*valid, *invalid_or_future],
    ):
        add_file(source, "payments", batch)

    result_df = getattr(streaming, name)(
        spark, source, output_dir=tmp_path, pace=Pace(files_per_batch=1), buckets=4
    )

    assert_matches_sql(result_df, name, source)
    journal_df = spark.read.parquet(str(tmp_path / f"{name}_ledger/payments"))
    assert rows(journal_df, "payment_id") == [
        (row["payment_id"],) for row in (*valid, unmatched)
    ]
    assert rows(
        Outputs(spark, tmp_path).rejected_payments.read(), "customer_id", "reason"
    ) == [
        (None, "NO_CUSTOMER"),
        (1, "NO_AMOUNT"),
        (1, "NO_TIME"),
        (90, "UNKNOWN_CUSTOMER"),
        (91, "UNKNOWN_CUSTOMER"),
    ]


def test_payloads_are_built_after_shuffle(spark, tmp_path, large_batches):
    customers = [
        make_customer(1, "03-31"),
        make_customer(2, "03-31", account_number=None),
    ]
    payments = [
        make_payment(n, f"04-{10 + days}", "4350") for n in (1, 2) for days in range(6)
    ]
    write_tables(
        tmp_path,
        customers=customers,
        payments=[*payments, make_payment(1, "04-20", "261000")],
    )

    with written_frames() as written_dfs:
        active_df = streaming.stream_device_outbox(spark, tmp_path)

    (plan,) = (physical_plan(df) for df in written_dfs if "revision" in df.columns)
    after_shuffle, _, before_shuffle = plan.partition("Exchange")
    assert "payload" in after_shuffle and "payload" not in before_shuffle
    assert_matches_sql(active_df, "stream_device_outbox", tmp_path)


def test_device_outbox_emits_corrections_and_withdrawals_after_restart(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        customers=[make_customer(1, "03-31")],
        payments=[make_payment(1, "04-15", "4350")],
    )
    with stopped_at(JsonLines, "complete"):
        streaming.stream_device_outbox(spark, source, output_dir=tmp_path)
    for paid_at, amount in (("04-15", "4350"), ("04-01", "1"), ("04-15", "-8700")):
        add_file(source, "payments", [make_payment(1, paid_at, amount)])
        active_df = streaming.stream_device_outbox(spark, source, output_dir=tmp_path)

    lines = rows(
        spark.read.text(str(tmp_path / "streamed_device_payloads")), "sequence", "value"
    )
    bodies = [json.loads(line) for _, line in lines]
    assert [
        (body["activation_reason"], body["days_of_light"], len(body)) for body in bodies
    ] == [
        ("PAYMENT", 31, 5),
        ("PAYMENT", 61, 5),
        ("WITHDRAWAL", 0, 5),
    ]
    assert active_df.isEmpty()


def test_stream_restores_session_config_and_stops_queries(spark, tmp_path):
    original_conf = spark.conf.getAll
    streaming.stream_api_failure_rate(spark, write_tables(tmp_path))

    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_polling_stream_picks_up_new_files_and_customers(spark, tmp_path):
    source = write_tables(tmp_path / "in")

    def wait_for(pattern: str) -> None:
        deadline = time.monotonic() + 120
        while not any(tmp_path.glob(pattern)):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    options = {
        "as_of": datetime.max,
        "output_dir": tmp_path,
        "pace": Pace(poll_every="1 second"),
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_account_balances, spark, source, **options
        )
        try:
            wait_for("checkpoints/*/commits/0")
            add_file(source, "payments", [make_payment(1, "2030-03-20", "4350")])
            wait_for("checkpoints/*/commits/1")
            add_file(source, "customers", [make_customer(1, "2030-03-01")])
            wait_for("account_balances/*/write=customers-*/_SUCCESS")
        finally:
            for query in spark.streams.active:
                query.stop()

    assert rows(future.result(), "paid_through") == [(day("2030-04-30"),)]
