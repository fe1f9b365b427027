"""Hourly payment trigger that activates a device within an hour of a customer's payment."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from leaselight.book import LeaseBook
from leaselight.defaults import OVERLAPPING_RUNS, RUN_TIME
from leaselight.functions.columns import first_match
from leaselight.functions.dates import (
    truncate_to_hour,
    in_time_range,
    start_of_hour,
    time_literal,
)
from leaselight.jobs.closing import resume_from_last_close
from leaselight.jobs.events import PAYMENT_TRIGGER, payment_events
from leaselight.jobs.intake import quarantine_new_rejects
from leaselight.jobs.outputs import Outputs
from leaselight.operators import ledger
from leaselight.operators.intake import filter_registered_by
from leaselight.operators.light import WINDOW_COLUMNS, light_windows
from leaselight.operators.terms import join_leases
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.session import run_concurrently
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source


def _lookback_start(as_of: datetime, lookback_hours: int) -> datetime:
    if lookback_hours < 1:
        raise ValueError("lookback_hours must be at least 1")
    return as_of - timedelta(hours=lookback_hours)


def _send_window_events(
    windows: DataFrame, since: datetime, as_of: datetime, outputs: Outputs
) -> None:
    events = payment_events(windows)
    outputs.send(
        events, [PAYMENT_TRIGGER], time_literal(as_of), since.date(), as_of.date()
    )


def payment_trigger(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    lookback_hours: int = 1,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate device instructions from payments in the last ``lookback_hours`` complete hours.

    Returns the light window for every lease and hour with a payment. Windows that activate a device
    are appended to the device outbox. Reruns within the same hour are idempotent: they process the
    same complete hours and append nothing.

    A window depends on the customer's full history, so payments cannot be filtered by time. They
    are filtered by customer instead, so only the histories of recent payers are shuffled.
    """
    as_of = start_of_hour(as_of)
    since = _lookback_start(as_of, lookback_hours)
    book = LeaseBook.read(spark, source, as_of, policy)
    outputs = Outputs(spark, output_dir)

    def compute_and_send_windows() -> DataFrame:
        payer_ids = book.payments.filter(in_time_range("paid_at", since, as_of)).select(
            "customer_id"
        )
        payer_book = resume_from_last_close(book, outputs, since).only(
            payer_ids.distinct()
        )
        windows = checkpoint_dataframe(payer_book.light_windows(since))
        _send_window_events(windows, since, as_of, outputs)
        return windows.select(*WINDOW_COLUMNS)

    windows, _ = run_concurrently(
        spark,
        compute_and_send_windows,
        lambda: quarantine_new_rejects(book, outputs, PAYMENT_TRIGGER),
    )
    return windows


def _aggregate_payments_by_run(
    book: LeaseBook, run_hours: Sequence[datetime], since: datetime
) -> DataFrame:
    """Sum payments by customer, hour and ``first_run``, the first run they are visible to.

    Payments before ``since`` are rolled up into one total. The runs need only these aggregates, so
    the full history is scanned once rather than once per run.
    """
    visible_at = greatest("paid_at", "received_at")
    first_run = first_match(
        (visible_at < run_hour, run_hour)
        for run_hour in map(time_literal, sorted(set(run_hours)))
    )
    payments = book.counted_payments("received_at").withColumn("first_run", first_run)
    return (
        ledger.roll_forward_payments(payments, since)
        .withColumn("paid_at", truncate_to_hour("paid_at"))
        .groupBy("customer_id", "paid_at", "first_run")
        .agg(F.sum("cents").alias("cents"))
    )


def write_outbox(
    spark: SparkSession,
    source: Source,
    run_times: Sequence[datetime] = OVERLAPPING_RUNS,
    lookback_hours: int = 720,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the device outbox for each run time using a long lookback, and return its payment rows.

    Each run sees only the payments received by its run time. Windows sent by an earlier run are
    skipped, but a window changed by a late-arriving payment is resent with its new dates.
    """
    run_hours = [start_of_hour(run_time) for run_time in run_times]
    book = LeaseBook.read(spark, source, max(run_hours), policy)
    outputs = Outputs(spark, output_dir)
    earliest_start = _lookback_start(min(run_hours), lookback_hours)
    book = resume_from_last_close(
        book, outputs, earliest_start, landed_by=min(run_hours)
    )
    payment_totals = checkpoint_dataframe(
        _aggregate_payments_by_run(book, run_hours, earliest_start)
    )
    for as_of in run_hours:
        since = _lookback_start(as_of, lookback_hours)
        hourly_ledger = ledger.build_ledger_since(
            payment_totals.filter(col("first_run") <= time_literal(as_of)), since
        )
        leases = filter_registered_by(book.leases, as_of.date())
        _send_window_events(
            light_windows(join_leases(hourly_ledger, leases), policy),
            since,
            as_of,
            outputs,
        )
    sent = outputs.device_outbox.section("job_name", PAYMENT_TRIGGER).read()
    return sent.selectExpr(
        "customer_id",
        "trigger_time AS payment_hour",
        "written_by",
        "light_start_date",
        "light_end_date",
        "dedup_key",
    )
