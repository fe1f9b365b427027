"""Outstanding dues and delinquency status per lease as of the run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.money import to_money
from leaselight.operators import dues
from leaselight.operators.calendar import billing_calendar
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source


def _build_dues_panel(book: LeaseBook) -> DataFrame:
    dues_df = dues.outstanding_dues(billing_calendar(book.positions, book.run_date))
    return dues.next_month_lookahead(dues_df, book.run_date)


def outstanding_dues(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the number of billed months still unpaid, per lease and billing month.

    The total paid to date is applied to every month, so a customer who cleared their arrears late
    shows no dues in any row. For point-in-time dues, see ``jobs.history.dues_history``.
    """
    return _build_dues_panel(LeaseBook.read(spark, source, as_of, policy)).select(
        "customer_id",
        "billing_month",
        "months_billed",
        to_money("paid_cents").alias("paid_to_date"),
        "outstanding_dues",
        "next_month_dues",
    )


def months_billed(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each lease's running count of billed months and total paid (0 for non-payers)."""
    dues_df = outstanding_dues(spark, source, as_of, policy)
    return dues_df.select(
        "customer_id", "billing_month", "months_billed", "paid_to_date"
    )


def next_month_lookahead(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the next month's billing figures, used for invoicing, per lease and month."""
    return _build_dues_panel(LeaseBook.read(spark, source, as_of, policy)).select(
        "customer_id",
        "billing_month",
        "next_month",
        "next_months_billed",
        "next_month_dues",
    )


def delinquency_status(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each lease's delinquency tier, grace exclusion flag and first missed month."""
    book = LeaseBook.read(spark, source, as_of, policy)
    return dues.first_missed_month(book.positions, book.run_date).select(
        "customer_id",
        "outstanding_dues",
        "tier",
        "is_excluded",
        "first_missed_month",
        "days_overdue",
    )


def first_missed_month(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each overdue lease's first missed month, which starts its notice schedule."""
    status_df = delinquency_status(spark, source, as_of, policy)
    overdue_df = status_df.filter("first_missed_month IS NOT NULL")
    return overdue_df.select("customer_id", "first_missed_month", "days_overdue")
