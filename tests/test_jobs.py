"""Tests for job outputs, and that reruns and resumed runs neither lose nor duplicate rows."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import lit, to_date

from leaselight import BillingPolicy, jobs
from leaselight.defaults import ARRIVAL_RUNS
from leaselight.jobs.delivery import PayloadMismatch
from leaselight.jobs.outputs import Outputs
from leaselight.sinks.append_only import AppendOnlyTable
from leaselight.sinks.run_log import RunLog
from leaselight.sinks.versioned import MonthlyTable, UpsertTable
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import read_table
from leaselight.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.faults import stopped_at
from tests.plans import get_table_scans, written_frames
from tests.tables import (
    add_file,
    at,
    make_call,
    make_customer,
    day,
    make_payment,
    make_product,
    rows,
    write_tables,
)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def village(tmp_path):
    """Source tables with a paid-up, an overdue and a new (no phone) customer, plus invalid rows."""
    valid_payment = make_payment(1, "05-04 23:15", "4350")
    unmatched_payment = make_payment(None, "05-04 23:20", "50", memo="for the lamp")
    return write_tables(
        tmp_path / "in",
        customers=[
            make_customer(1, "03-31"),
            make_customer(2, "03-31"),
            make_customer(3, "05-04", phone_number=" "),
            make_customer(4, None),
            make_customer(5, "03-31", product_code="home"),
        ],
        payments=[
            valid_payment,
            valid_payment,
            unmatched_payment,
            unmatched_payment,
            make_payment(99, "04-01", "5"),
            make_payment(2, "04-01", None),
        ],
        templates=[
            {"message_type": "WELCOME", "template": "Welcome, {owner_name}"},
            {"message_type": "INVOICE", "template": "{amount_due} by {due_date}"},
        ],
    )


def read_output_rows(spark, output_dir) -> dict[str, Counter]:
    """Return the rows of each append-only table in the output directory, keyed by table name."""
    return {
        table.name: Counter(spark.read.load(str(table), file_format).collect())
        for table in output_dir.iterdir()
        for file_format, suffix in (
            ("json", "json"),
            ("text", "txt"),
            ("parquet", "parquet"),
        )
        if any(table.rglob(f"*.{suffix}"))
    }


@pytest.mark.parametrize(
    "job",
    [
        jobs.payment_trigger,
        jobs.grace_trigger,
        jobs.bill_statement,
        jobs.lifecycle_comms,
        jobs.device_payloads,
        jobs.message_outbox,
        jobs.payment_intake,
        jobs.payment_trigger_catchup,
        jobs.daily_jobs_catchup,
        jobs.arrival_trigger,
        jobs.invoice_emails,
    ],
)
def test_rerun_after_interruption_matches_single_run(spark, village, tmp_path, job):
    job(spark, village, output_dir=tmp_path / "once")
    with stopped_at(AppendOnlyTable, "append_new", after=True):
        job(spark, village, output_dir=tmp_path / "again")
    job(spark, village, output_dir=tmp_path / "again")

    assert (
        read_output_rows(spark, tmp_path / "again")
        == read_output_rows(spark, tmp_path / "once")
        != {}
    )


def test_payment_trigger_sends_once_per_hour_and_quarantines_invalid_rows(
    spark, village, out
):
    jobs.payment_trigger(spark, village, at("05-05 00:02"), output_dir=out)
    jobs.payment_trigger(spark, village, at("05-05 00:40"), output_dir=out)
    outputs = Outputs(spark, out)

    instructions = rows(
        outputs.device_outbox.read(),
        "customer_id",
        "activation_reason",
        "days_of_light",
    )
    assert instructions == [(1, "PAYMENT", 26)]
    assert (
        out / "device_outbox/job_name=payment_trigger/trigger_date=2026-05-04"
    ).is_dir()
    assert rows(outputs.rejected_customers.read(), "customer_id", "reason") == [
        (4, "NO_REGISTRATION_DATE"),
        (5, "UNKNOWN_PRODUCT"),
    ]
    assert rows(outputs.rejected_payments.read(), "reason", "memo") == [
        ("NO_AMOUNT", None),
        ("NO_CUSTOMER", "for the lamp"),
        ("UNKNOWN_CUSTOMER", None),
    ]


@pytest.mark.parametrize("stamped", ["05-05 00:30", "05-04 23:59", "01-01"])
def test_next_run_quarantines_newly_arrived_invalid_payments(
    spark, village, out, stamped
):
    jobs.payment_trigger(spark, village, at("05-05 00:00"), output_dir=out)
    add_file(village, "payments", [make_payment(1, stamped, "1", paid_at=None)])
    jobs.payment_trigger(spark, village, at("05-05 01:00"), output_dir=out)

    reasons = rows(Outputs(spark, out).rejected_payments.read(), "reason")
    assert reasons == [
        ("NO_AMOUNT",),
        ("NO_CUSTOMER",),
        ("NO_TIME",),
        ("UNKNOWN_CUSTOMER",),
    ]


def test_grace_trigger_writes_device_instructions_and_sms_notices(spark, village, out):
    jobs.grace_trigger(spark, village, [day("05-05")], output_dir=out)
    outputs = Outputs(spark, out)

    instructions = rows(
        outputs.device_outbox.read(), "customer_id", "activation_reason"
    )
    assert instructions == [(2, "MONTHLY_GRACE")]
    messages = rows(
        outputs.message_outbox.read(), "message_type", "channel", "recipient"
    )
    assert messages == [("RESTRICTION_WARNING", "SMS", "+000000000002")]


def test_bill_statement_is_empty_on_non_billing_days(spark, village):
    assert jobs.bill_statement(spark, village, [day("04-24"), day("04-29")]).isEmpty()


@pytest.mark.parametrize(("job_number", "after"), [(2, False), (6, True)])
def test_daily_run_resumes_unfinished_jobs(spark, awkward, out, job_number, after):
    with stopped_at(RunLog, "record", job_number, after):
        jobs.daily_billing_run(spark, awkward, output_dir=out)
    result = jobs.daily_billing_run(spark, awkward, output_dir=out)

    assert_matches_sql(result, "daily_billing_run", awkward)
    logged_runs = Outputs(spark, out).run_log.read().filter("row_count > 0")
    assert rows(logged_runs, to_date("run_time"), "job_name", "row_count") == rows(
        result.groupBy("run_date", "job_name").count()
    )


def test_rerun_of_completed_daily_run_writes_nothing(spark, village, out):
    first_result = rows(jobs.daily_billing_run(spark, village, output_dir=out))
    mtimes = {file: file.stat().st_mtime_ns for file in out.rglob("*")}

    assert rows(jobs.daily_billing_run(spark, village, output_dir=out)) == first_result
    assert {file: file.stat().st_mtime_ns for file in out.rglob("*")} == mtimes


def test_daily_run_does_not_resend_hourly_instructions(spark, village, out):
    jobs.payment_trigger(spark, village, output_dir=out)
    result = jobs.daily_billing_run(spark, village, [day("05-05")], output_dir=out)

    assert result.filter("kind = 'PAYMENT'").count() == 1


def test_window_changed_by_late_arriving_payment_is_resent(spark, tmp_path):
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "03-31"), make_customer(2, "03-31")],
        payments=[
            make_payment(1, "04-10", "4350", received_at=at("04-25")),
            make_payment(1, "04-15", "4350"),
            make_payment(2, "04-15", "4350"),
        ],
    )

    outbox = jobs.write_outbox(spark, source)
    assert rows(
        outbox, "customer_id", "payment_hour", "written_by", "light_end_date"
    ) == [
        (1, at("04-10"), at("05-05"), day("05-31")),
        (1, at("04-15"), at("04-20"), day("05-31")),
        (1, at("04-15"), at("05-05"), day("06-30")),
        (2, at("04-15"), at("04-20"), day("05-31")),
    ]


def test_payloads_are_json_lines_partitioned_by_date(spark, tmp_path, out):
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "03-31")],
        payments=[make_payment(1, "04-20", "261000")],
    )
    (row,) = jobs.device_payloads(spark, source, output_dir=out).collect()

    (file,) = (out / "device_payloads/trigger_date=2026-04-20").glob("part-*")
    expected_payload = {
        "account_number": "AC-000000000001",
        "activation_reason": "UNLOCK",
        "light_start_date": "2026-05-01",
        "light_end_date": None,
        "days_of_light": None,
    }
    assert json.loads(row.payload) == expected_payload
    assert file.read_text() == f"{row.payload}\n"


def test_identical_payloads_are_written_once_per_instruction(spark, tmp_path, out):
    payments = [
        make_payment(1, "04-20 08:00", "261000"),
        make_payment(1, "04-20 09:00", "1"),
    ]
    source = write_tables(
        tmp_path, customers=[make_customer(1, "03-31")], payments=payments
    )
    jobs.device_payloads(spark, source, output_dir=out)

    payloads = rows(jobs.device_payloads(spark, source, output_dir=out), "payload")

    assert rows(spark.read.text(str(out / "device_payloads")), "value") == payloads
    assert len(payloads) == 2 and payloads[0] == payloads[1]


def test_device_payloads_raises_when_files_differ_from_computed_payloads(
    spark, village, out
):
    jobs.device_payloads(spark, village, output_dir=out)
    tables = {name: read_table(spark, village, name) for name in SCHEMAS}
    tables["customers"] = tables["customers"].withColumn(
        "account_number", lit("AC-OTHER")
    )

    with pytest.raises(PayloadMismatch):
        jobs.device_payloads(spark, tables, output_dir=out)


def test_messages_without_recipient_or_text_are_routed_to_undeliverable(
    spark, village, out
):
    jobs.message_outbox(spark, village, output_dir=out)

    deliverable = spark.read.parquet(str(out / "gateway_outbox"))
    assert rows(deliverable, "recipient", "message_text") == [
        ("owner1@example.invalid", "4350.00 by 2026-05-01"),
        ("owner2@example.invalid", "4350.00 by 2026-05-01"),
    ]
    assert rows(deliverable, "due_date", "period_end", "payment_link")[0] == (
        day("05-01"),
        day("05-31"),
        "https://pay.example.invalid/a/AC-000000000001",
    )
    undeliverable = spark.read.parquet(str(out / "undeliverable_messages"))
    undeliverable_rows = rows(undeliverable, "recipient", "message_text")
    assert {(None, "Welcome, Owner 3"), ("+000000000002", None)} <= set(
        undeliverable_rows
    )


def test_intake_jobs_split_rows_into_accepted_and_rejected(spark, village, out):
    jobs.customer_intake(spark, village, output_dir=out)
    jobs.payment_intake(spark, village, output_dir=out)

    accepted = spark.read.parquet(str(out / "accepted_customers"))
    assert rows(accepted, "customer_id", "monthly_emi") == [
        (1, 4350),
        (2, 4350),
        (3, 4350),
    ]
    ledger = spark.read.parquet(str(out / "payment_ledger"))
    assert rows(ledger, "customer_id", "payment_month") == [(1, day("05-01"))]
    assert Outputs(spark, out).rejected_customers.read().count() == 2
    assert Outputs(spark, out).rejected_payments.read().count() == 3


def test_catchup_sends_only_unexpired_light_windows(spark, tmp_path, out):
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "03-01")],
        payments=[
            make_payment(1, "03-20 08:10", "4350"),
            make_payment(1, "04-20 08:10", "4350"),
        ],
    )

    result = jobs.payment_trigger_catchup(spark, source, output_dir=out)
    assert rows(result, "light_end_date", "still_current") == [
        (day("04-30"), False),
        (day("05-31"), True),
    ]
    assert rows(Outputs(spark, out).device_outbox.read(), "light_end_date") == [
        (day("05-31"),)
    ]
    assert spark.read.parquet(str(out / "recovered_runs")).count() == 65 * 24


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    "job",
    [jobs.hourly_ledger_merge, jobs.device_state_upsert, jobs.activation_retry_queue],
)
def test_interrupted_merge_can_be_rerun(spark, awkward, out, job, after):
    with stopped_at(UpsertTable, "merge", call=2, after=after):
        job(spark, awkward, output_dir=out)

    assert_matches_sql(job(spark, awkward, output_dir=out), job.__name__, awkward)


def test_retry_queue_is_independent_of_update_schedule(spark, awkward):
    update_times = [at("03-04 10:30"), at("03-25"), at("04-19 23:00"), at("05-05")]

    queue = jobs.activation_retry_queue(spark, awkward, update_times)
    assert_matches_sql(queue, "activation_retry_queue", awkward)


def test_failure_after_successful_call_is_not_requeued(spark, tmp_path):
    attempts = {"04-01": 503, "04-02": 200, "04-03": None}
    source = write_tables(
        tmp_path,
        device_calls=[
            make_call(1, "04-01", attempted_at, status)
            for attempted_at, status in attempts.items()
        ],
    )
    update_times = [at("04-02"), at("04-03"), at("04-04")]

    assert jobs.activation_retry_queue(spark, source, update_times[:1]).count() == 1
    assert jobs.activation_retry_queue(spark, source, update_times).isEmpty()


def test_retry_queue_processes_late_arriving_calls(spark, tmp_path, out):
    source = write_tables(
        tmp_path, device_calls=[make_call(1, "03-01", "03-01 01:00", 503)]
    )
    assert (
        jobs.activation_retry_queue(
            spark, source, [at("04-02")], output_dir=out
        ).count()
        == 1
    )
    late_calls = [
        make_call(1, "03-01", "03-01 01:05", 200),
        make_call(2, "03-02", "03-02 01:00", 503),
    ]
    add_file(source, "device_calls", late_calls)

    queue = jobs.activation_retry_queue(spark, source, [at("04-03")], output_dir=out)
    assert rows(queue, "customer_id") == [(2,)]
    assert rows(queue) == rows(
        jobs.activation_retry_queue(spark, source, [at("04-03")])
    )


@pytest.mark.parametrize("next_load", [{}, {"load_ends": [at("07-01")]}])
def test_hourly_ledger_merges_files_added_since_last_run(
    spark, tmp_path, out, next_load
):
    initial_payment = make_payment(1, "04-10", "10")
    source = write_tables(tmp_path / "in [1] 100%", payments=[initial_payment])
    tables = {"payments": spark.read.parquet(f"{tmp_path}/in*/payments.parquet")}
    jobs.hourly_ledger_merge(spark, tables, output_dir=out)
    add_file(
        source,
        "payments",
        [initial_payment, make_payment(1, "06-10", "5"), make_payment(1, "02-10", "1")],
    )
    tables = {"payments": spark.read.parquet(f"{tmp_path}/in*/payments.parquet")}

    ledger = jobs.hourly_ledger_merge(spark, tables, output_dir=out, **next_load)

    expected = [(at("02-10"), 1, 1), (at("04-10"), 1, 11), (at("06-10"), 1, 16)]
    assert rows(ledger, "payment_hour", "payment_count", "cumulative_paid") == expected
    with written_frames() as frames:
        jobs.hourly_ledger_merge(spark, tables, output_dir=out, **next_load)
    assert frames == []


def test_file_spanning_multiple_loads_is_merged_incrementally(spark, tmp_path, out):
    source = write_tables(
        tmp_path,
        payments=[make_payment(1, "03-10", "1"), make_payment(1, "04-10", "2")],
    )
    assert jobs.hourly_ledger_merge(spark, source, [at("04-01")], out).count() == 1

    ledger = jobs.hourly_ledger_merge(spark, source, [at("05-01")], out)
    assert rows(ledger, "cumulative_paid", "last_load") == [(1, 1), (3, 2)]


@pytest.mark.parametrize("landed", ["05-05 00:20", "03-31 00:21"])
def test_payment_arriving_35_days_late_triggers_one_instruction_on_next_run(
    spark, tmp_path, out, landed
):
    customers = [make_customer(1, "03-31"), make_customer(2, "03-31")]
    source = write_tables(
        tmp_path, customers=customers, payments=[make_payment(2, "04-10", "4350")]
    )
    jobs.arrival_trigger(spark, source, [at("05-05")], output_dir=out)
    add_file(
        source,
        "payments",
        [make_payment(1, "03-31 00:20", "4350", received_at=at(landed))],
    )

    for run_time in ("05-05 01:00", "05-05 02:00"):
        jobs.arrival_trigger(spark, source, [at(run_time)], output_dir=out)

    outbox = Outputs(spark, out).device_outbox.read()
    assert rows(outbox, "customer_id", "written_by", "light_end_date") == [
        (1, at("05-05 01:00"), day("05-31")),
        (2, at("05-05"), day("05-31")),
    ]


def test_incremental_arrival_runs_match_reference_sql(spark, tmp_path, out):
    tables = generate_edge_case_tables(seed=5, size=60)
    tables["payments"] = [
        payment
        for payment in tables["payments"]
        if payment["received_at"] > at("03-15")
    ]
    tables["customers"].append(make_customer(900, "04-25"))
    tables["payments"].append(make_payment(900, "04-01", "9000", payment_id=-1))
    source = write_tables(tmp_path / "in", **tables)

    for run_time in ARRIVAL_RUNS:
        outbox = jobs.arrival_trigger(spark, source, [run_time], output_dir=out)

    assert_matches_sql(outbox, "arrival_trigger", source)
    assert rows(outbox.filter("customer_id = 900"), "arrival_hour") == [(at("04-25"),)]


def test_dues_history_rerun_overwrites_only_requested_month(spark, tmp_path, out):
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "2025-12-01")],
        products=[make_product("HOME", "100", "900")],
    )
    jobs.dues_history(spark, source, output_dir=out)
    add_file(source, "payments", [make_payment(1, "01-10", "200")])

    history = jobs.dues_history(
        spark, source, first_month=day("03-01"), last_month=day("03-01"), output_dir=out
    )
    assert [dues for _, dues in rows(history, "billing_month", "outstanding_dues")] == [
        1,
        2,
        1,
        4,
    ]


def test_interrupted_backfill_resumes_with_missing_months(spark, awkward, out):
    with stopped_at(MonthlyTable, "replace_months", call=3):
        jobs.outbox_backfill(spark, awkward, output_dir=out)
    totals = jobs.outbox_backfill(spark, awkward, output_dir=out)

    assert_matches_sql(totals, "outbox_backfill", awkward)
    assert [table.name for table in out.iterdir()] == ["outbox_history"]
    assert len(list(out.glob("outbox_history/version=*"))) == 3


def test_multi_step_backfill_scans_payments_once(spark, village):
    with written_frames() as frames:
        jobs.outbox_backfill(
            spark, village, first_month=day("03-01"), months_per_step=1
        )

    assert len(frames) == 4
    assert len(get_table_scans(frames, "payments.parquet")) == 1


def test_backfill_rerun_overwrites_only_requested_months(spark, village, out):
    before = rows(
        jobs.outbox_backfill(spark, village, first_month=day("01-01"), output_dir=out)
    )
    may_kwargs = {"first_month": day("05-01"), "output_dir": out}
    assert rows(jobs.outbox_backfill(spark, village, **may_kwargs)) == before
    add_file(village, "payments", [make_payment(2, "05-02", "4350")])
    assert (day("05-01"), "PAYMENT", 2, 2) in rows(
        jobs.outbox_backfill(spark, village, **may_kwargs)
    )

    after = rows(
        jobs.outbox_backfill(
            spark, village, policy=BillingPolicy(free_days=90), **may_kwargs
        )
    )
    assert {month for month, *_ in set(before) ^ set(after)} == {day("05-01")}


@pytest.mark.parametrize(
    ("job", "closed_on"),
    [
        (jobs.payment_trigger, "05-01"),
        (jobs.grace_trigger, "04-02"),
        (jobs.lifecycle_comms, "05-03"),
        (jobs.daily_billing_run, "04-20"),
        (jobs.bill_statement, "04-01"),
        (jobs.bill_statement, "05-01"),
        (jobs.device_payloads, "04-01"),
        (jobs.message_outbox, "04-01"),
        (jobs.write_outbox, "02-01"),
        (jobs.payment_trigger_catchup, "03-01"),
        (jobs.daily_jobs_catchup, "03-01"),
    ],
)
def test_close_books_does_not_change_job_results(spark, awkward, out, job, closed_on):
    jobs.close_books(spark, awkward, at(closed_on), open_months=0, output_dir=out)

    assert_matches_sql(job(spark, awkward, output_dir=out), job.__name__, awkward)


def test_closed_months_are_read_only_from_closing_snapshot(spark, tmp_path, out):
    customers = [make_customer(1, "2025-12-01")]
    historical_payments = [
        make_payment(1, "2025-12-20", "17400"),
        make_payment(1, "01-10", "-4350"),
    ]
    with_history = write_tables(
        tmp_path / "full", customers=customers, payments=historical_payments
    )
    without_history = write_tables(tmp_path / "archived", customers=customers)
    jobs.close_books(spark, with_history, output_dir=out)

    bills = jobs.bill_statement(spark, without_history, [day("04-25")], output_dir=out)
    assert rows(bills, "amount_due") == [(4350,)]


def test_late_arriving_payment_for_closed_month_is_merged_once(spark, tmp_path, out):
    customers = [make_customer(1, "2025-12-01"), make_customer(2, "2025-12-01")]
    payments = [
        make_payment(1, "2025-12-20", "4350"),
        make_payment(2, "2025-12-20", "17400"),
    ]
    source = write_tables(tmp_path / "in", customers=customers, payments=payments)
    jobs.close_books(spark, source, at("04-01"), open_months=0, output_dir=out)
    add_file(source, "payments", [payments[0], make_payment(1, "01-10", "17400")])

    def run_billing() -> tuple[list, list]:
        with written_frames() as frames:
            bills = jobs.bill_statement(spark, source, [day("04-25")], output_dir=out)
        return rows(bills, "customer_id", "amount_due"), get_table_scans(
            frames, "payments.parquet"
        )

    assert run_billing()[0] == [(2, 4350)]
    bills, payment_scans = run_billing()
    assert bills == [(2, 4350)]
    assert [">= 2026-04-01" in filters for _, filters in payment_scans] == [True]


def test_closing_snapshot_is_ignored_when_new_rows_cannot_be_detected(
    spark, tmp_path, out
):
    source = write_tables(tmp_path / "in", customers=[make_customer(1, "2025-12-01")])
    jobs.close_books(spark, source, at("04-01"), open_months=0, output_dir=out)
    add_file(source, "payments", [make_payment(1, "01-10", "21750")])
    checkpointed_tables = {
        name: checkpoint_dataframe(read_table(spark, source, name)) for name in SCHEMAS
    }

    assert jobs.bill_statement(
        spark, checkpointed_tables, [day("04-25")], output_dir=out
    ).isEmpty()
