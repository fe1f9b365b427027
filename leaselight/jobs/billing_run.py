"""Run all four billing jobs for a date from a single read of the input, resumable per job."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from leaselight.book import LeaseBook
from leaselight.defaults import BILLING_RUN_DATES
from leaselight.functions.dates import (
    midnight,
    in_dates,
    in_date_range,
    start_of_day,
    time_literal,
)
from leaselight.jobs.closing import resume_from_last_close
from leaselight.jobs.events import ALL_JOBS, PAYMENT_TRIGGER, job_events
from leaselight.jobs.intake import quarantine_new_rejects
from leaselight.jobs.outputs import Outputs
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.session import run_concurrently
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source

_ONE_DAY = timedelta(days=1)


def _run_date() -> Column:
    """Return an event's run date. The payment trigger processes the day before its run."""
    lookback_days = (col("job_name") == PAYMENT_TRIGGER).cast("int")
    return date_add("trigger_date", lookback_days).alias("run_date")


def _run_pending_jobs(
    book: LeaseBook, pending_runs: list[tuple[date, str]], outputs: Outputs
) -> None:
    """Compute events for all pending jobs in one pass, then send and log them per job."""
    run_dates = [day for day, _ in pending_runs]
    job_names = dict.fromkeys(job_name for _, job_name in pending_runs)
    start_date = min(run_dates) - _ONE_DAY
    standings = resume_from_last_close(
        book, outputs, start_of_day(start_date)
    ).standings
    events_in_range = job_events(
        standings, job_names, start_date, max(run_dates), book.policy
    )
    events = checkpoint_dataframe(
        events_in_range.select("*", _run_date()).filter(in_dates("run_date", run_dates))
    )
    count_rows = events.groupBy("run_date", "job_name").count().collect()
    counts_by_run = {(day, job_name): count for day, job_name, count in count_rows}

    def send_and_log_events(job_name: str) -> None:
        for day in (day for day, name in pending_runs if name == job_name):
            count = counts_by_run.get((day, job_name), 0)
            if count:
                day_events = events.filter(in_date_range("run_date", day, day))
                outputs.send(
                    day_events,
                    [job_name],
                    time_literal(start_of_day(day)),
                    day - _ONE_DAY,
                    day,
                )
            outputs.run_log.record(job_name, start_of_day(day), count)

    run_concurrently(
        outputs.spark,
        *(partial(send_and_log_events, job_name) for job_name in job_names)
    )


def _read_sent_events(outputs: Outputs, run_dates: Sequence[date]) -> DataFrame:
    date_filter = in_date_range(
        "trigger_date", min(run_dates) - _ONE_DAY, max(run_dates)
    )
    common_cols = (_run_date(), "job_name", "customer_id")
    instructions = outputs.device_outbox.read().filter(date_filter)
    messages = outputs.message_outbox.read().filter(date_filter)
    events = instructions.select(
        *common_cols, col("activation_reason").alias("kind"), "trigger_time"
    )
    events = events.union(
        messages.select(*common_cols, "message_type", midnight("trigger_date"))
    )
    return events.filter(
        in_dates("run_date", run_dates) & col("job_name").isin(*ALL_JOBS)
    )


def daily_billing_run(
    spark: SparkSession,
    source: Source,
    run_dates: Sequence[date] = BILLING_RUN_DATES,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the four jobs at 00:00 on each date and return the outbox rows for those runs.

    The payment trigger covers the 24 hours before each run. Completed jobs are recorded in the
    run log with their row counts and are skipped on restart.

    All dates are evaluated against the lease book as of the latest date. Events never depend on
    later payments, but a payment made before its customer registered is counted as soon as the
    customer appears in that book.
    """
    book = LeaseBook.read(spark, source, start_of_day(max(run_dates)), policy)
    outputs = Outputs(spark, output_dir)
    pending_runs = [
        (day, job_name)
        for day in sorted(set(run_dates))
        for job_name in ALL_JOBS
        if not outputs.run_log.is_finished(job_name, start_of_day(day))
    ]
    steps = [lambda: quarantine_new_rejects(book, outputs, "daily_billing_run")]
    if pending_runs:
        steps.append(lambda: _run_pending_jobs(book, pending_runs, outputs))
    run_concurrently(spark, *steps)
    return _read_sent_events(outputs, run_dates)
