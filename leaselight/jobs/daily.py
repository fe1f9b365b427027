"""Daily jobs that run at 00:00: grace periods and overdue notices, bills, and lifecycle messages."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leaselight.book import LeaseBook
from leaselight.defaults import BILL_RUN_DATES, GRACE_RUN_DATES, RUN_DATE
from leaselight.functions.columns import map_lookup
from leaselight.functions.dates import in_dates, start_of_day
from leaselight.jobs.closing import resume_from_last_close
from leaselight.jobs.events import (
    BILL_STATEMENT,
    GRACE_TRIGGER,
    LIFECYCLE_COMMS,
    job_events,
)
from leaselight.jobs.intake import quarantine_new_rejects
from leaselight.jobs.outputs import Outputs
from leaselight.operators.dispatch import messages
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.session import run_concurrently
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source


def _run_daily_job(
    job_name: str,
    book: LeaseBook,
    run_dates: Sequence[date],
    outputs: Outputs,
    book_filter: Callable[[LeaseBook], LeaseBook] = lambda book: book,
) -> DataFrame:
    """Validate the input, compute the job's events for all run dates in one pass, and send them."""
    first_day = min(run_dates)
    last_day = max(run_dates)

    def compute_and_send_events() -> DataFrame:
        standings = book_filter(
            resume_from_last_close(book, outputs, start_of_day(first_day))
        ).standings
        events_in_range = job_events(
            standings, [job_name], first_day, last_day, book.policy
        )
        events = checkpoint_dataframe(
            events_in_range.filter(in_dates("trigger_date", run_dates))
        )
        outputs.send(events, [job_name], col("trigger_time"), first_day, last_day)
        return events

    events, _ = run_concurrently(
        outputs.spark,
        compute_and_send_events,
        lambda: quarantine_new_rejects(book, outputs, job_name),
    )
    return events


def grace_trigger(
    spark: SparkSession,
    source: Source,
    run_dates: Sequence[date] = GRACE_RUN_DATES,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Send grace period activations for unpaid devices and overdue SMS notices for the run dates.

    Activations go to the device outbox and notices to the message outbox. Both are returned.
    """
    book = LeaseBook.read(spark, source, start_of_day(max(run_dates)), policy)
    return _run_daily_job(
        GRACE_TRIGGER, book, run_dates, Outputs(spark, output_dir)
    ).select(
        "customer_id",
        "trigger_date",
        "kind",
        "account_number",
        "owner_name",
        "phone_number",
        "billing_month",
        "light_start_date",
        "light_end_date",
    )


def bill_statement(
    spark: SparkSession,
    source: Source,
    run_dates: Sequence[date] = BILL_RUN_DATES,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Send invoices and reminders for the run dates to customers with an outstanding balance.

    Messages are appended to the message outbox and returned. Run dates outside the billing schedule
    produce no rows.
    """
    book = LeaseBook.read(spark, source, start_of_day(max(run_dates)), policy)
    return messages(
        _run_daily_job(BILL_STATEMENT, book, run_dates, Outputs(spark, output_dir))
    ).select(
        "customer_id",
        "trigger_date",
        "message_type",
        "channel",
        "amount_due",
        "due_date",
        "period_end",
        "payment_link",
    )


def _filter_milestone_customers(book: LeaseBook) -> LeaseBook:
    """Filter to customers who reach a milestone on the run date, as only their history is needed."""
    registration_dates = [
        book.run_date - timedelta(days=milestone.day)
        for milestone in book.policy.milestones
    ]
    return book.only(
        book.customers.filter(in_dates("registration_date", registration_dates))
    )


def lifecycle_comms(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Send welcome and milestone SMS messages to customers who qualify on the run date."""
    book = LeaseBook.read(spark, source, start_of_day(run_date), policy)
    outputs = Outputs(spark, output_dir)
    milestone_days = map_lookup(
        "kind",
        {milestone.message_type: milestone.day for milestone in policy.milestones},
    )
    return _run_daily_job(
        LIFECYCLE_COMMS, book, [run_date], outputs, _filter_milestone_customers
    ).select(
        "customer_id",
        "trigger_date",
        milestone_days.alias("days_since_registration"),
        col("kind").alias("message_type"),
        "phone_number",
    )
