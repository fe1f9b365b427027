"""Arrival-time payment trigger: activates a device on the first run after its payment arrives."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct

from leaselight.book import LeaseBook
from leaselight.defaults import ARRIVAL_RUNS
from leaselight.functions.columns import first_match
from leaselight.functions.dates import (
    truncate_to_hour,
    day_of,
    in_time_range,
    midnight,
    minutes_interval,
    in_date_range,
    start_of_hour,
    time_literal,
)
from leaselight.jobs.intake import quarantine_new_rejects
from leaselight.jobs.outputs import Outputs
from leaselight.operators import dispatch, ledger, light
from leaselight.operators.rules import evaluate_rules
from leaselight.operators.terms import join_leases
from leaselight.partitioning import spread, task_count
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.session import run_concurrently
from leaselight.sinks.file_log import FileBatch
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source

ARRIVAL_TRIGGER = "arrival_trigger"


def arrival_windows(book: LeaseBook) -> DataFrame:
    """Compute light windows per lease and completed ``arrival_hour``, using the standard rules.

    A payment has arrived once it is paid and received and its lease is registered. Running totals
    are ordered by arrival time, but the light start date is based on the payment date.
    """
    agg_exprs = F.sum("hour_cents").alias("hour_cents"), F.max("paid_at").alias(
        "paid_at"
    )
    received_payments = (
        book.counted_payments("received_at")
        .withColumnRenamed("cents", "hour_cents")
        .withColumn("known_at", greatest("paid_at", "received_at"))
        .filter(in_time_range("known_at", None, book.as_of))
        .withColumn("payment_hour", truncate_to_hour("known_at"))
        .transform(spread, book.tasks, "customer_id", "payment_hour")
        .groupBy("customer_id", "payment_hour")
        .agg(*agg_exprs)
        .transform(spread, book.tasks, "customer_id")
    )
    hourly_arrivals = (
        join_leases(
            received_payments, book.leases.select("customer_id", "registration_date")
        )
        .withColumn(
            "payment_hour", greatest("payment_hour", midnight("registration_date"))
        )
        .filter(in_time_range("payment_hour", None, book.as_of))
        .groupBy("customer_id", "payment_hour")
        .agg(*agg_exprs)
    )
    hourly_ledger = ledger.cumulative_payments(hourly_arrivals).withColumns(
        {"arrival_hour": col("payment_hour"), "payment_hour": col("paid_at")}
    )
    return light.light_windows(join_leases(hourly_ledger, book.leases), book.policy)


def _find_changed_accounts(
    book: LeaseBook,
    last_run: datetime,
    new_payments: FileBatch,
    new_customers: FileBatch,
) -> DataFrame:
    """Return the accounts changed since the last run, each with its ``revise_from`` timestamp.

    Includes accounts in new files and those with a payment or registration that was still
    future-dated at the last run.
    """
    since = time_literal(last_run)
    known_at = greatest("paid_at", "received_at")
    pending_payments = book.payments.filter(
        (col("paid_at") >= since) | (col("received_at") >= since)
    )
    newly_registered = book.customers.filter(
        in_date_range("registration_date", last_run.date(), book.run_date)
    )
    return (
        new_payments.rows.union(pending_payments)
        .select("customer_id", (known_at - minutes_interval(60)).alias("revise_from"))
        .union(newly_registered.select("customer_id", since))
        .union(new_customers.rows.select("customer_id", midnight("registration_date")))
        .groupBy("customer_id")
        .agg(F.min("revise_from").alias("revise_from"))
    )


def _send_window_events(
    windows: DataFrame, run_hours: list[datetime], outputs: Outputs
) -> None:
    arrival_hour = col("arrival_hour")
    events = evaluate_rules(windows, [light.build_activation_rules()]).withColumns(
        {
            "trigger_time": arrival_hour,
            "trigger_date": day_of(arrival_hour),
            "written_by": first_match(
                (arrival_hour < run, run) for run in map(time_literal, run_hours)
            ),
        }
    )
    outbox = replace(
        outputs.device_outbox.section("job_name", ARRIVAL_TRIGGER), is_scattered=True
    )
    instructions = checkpoint_dataframe(
        dispatch.device_instructions(events).select(*outbox.columns)
    )
    start_date, row_count = instructions.agg(F.min("trigger_date"), count("*")).first()
    if start_date:
        outbox = outbox.in_tasks(task_count(outputs.spark, row_count))
        outbox.append_new(
            instructions,
            in_date_range("trigger_date", start_date, run_hours[-1].date()),
        )
    for run in run_hours:
        outputs.run_log.record(ARRIVAL_TRIGGER, run)


def _send_arrivals(
    book: LeaseBook, run_hours: list[datetime], outputs: Outputs
) -> None:
    last_run = outputs.run_log.last_finished(ARRIVAL_TRIGGER) or datetime.min
    file_log = outputs.file_log(ARRIVAL_TRIGGER)
    batches = file_log.arrivals(book.payments, book.customers, book.products)
    new_payments, new_customers, new_products = batches
    if last_run > book.as_of or (last_run == book.as_of and not any(batches)):
        return
    if new_products:
        windows = arrival_windows(book)
    else:
        changed_accounts = checkpoint_dataframe(
            _find_changed_accounts(book, last_run, new_payments, new_customers)
        )
        recomputed = arrival_windows(book.only(changed_accounts)).join(
            changed_accounts.hint("merge"), "customer_id"
        )
        windows = recomputed.filter("arrival_hour >= revise_from")
    _send_window_events(
        windows, [run for run in run_hours if run > last_run] or [book.as_of], outputs
    )
    file_log.record(*(batch.files for batch in batches))


def arrival_trigger(
    spark: SparkSession,
    source: Source,
    run_times: Sequence[datetime] = ARRIVAL_RUNS,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Activate each device on the first run after its payment arrives, however late that is.

    Schedule this hourly in place of ``payment_trigger`` and its sweeps. There is no lookback
    window: each run processes every account found in a new file and appends any missing
    instructions to the device outbox. A row that becomes visible long after its timestamp may
    shift later windows, which are then resent with their new dates.

    Returns the job's latest instruction for each lease and arrival hour, as read from the outbox.
    """
    run_hours = sorted({start_of_hour(run_time) for run_time in run_times})
    book = LeaseBook.read(spark, source, run_hours[-1], policy)
    outputs = Outputs(spark, output_dir)
    run_concurrently(
        spark,
        lambda: _send_arrivals(book, run_hours, outputs),
        lambda: quarantine_new_rejects(book, outputs, ARRIVAL_TRIGGER),
    )
    fields = "written_by", "light_start_date", "light_end_date", "days_of_light"
    is_unlocked = (col("activation_reason") == light.UNLOCK).alias("is_unlocked")
    return (
        outputs.device_outbox.section("job_name", ARRIVAL_TRIGGER)
        .read()
        .withColumnRenamed("trigger_time", "arrival_hour")
        .transform(spread, book.tasks, "customer_id", "arrival_hour")
        .groupBy("customer_id", "arrival_hour")
        .agg(F.max(struct(*fields, is_unlocked)).alias("latest"))
        .select("customer_id", "arrival_hour", "latest.*")
    )
