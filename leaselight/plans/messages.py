"""Billing and milestone message history, with figures as of each trigger date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.dates import date_literal
from leaselight.operators import bills, milestones
from leaselight.operators.rules import evaluate_rules
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source

_BILL_COLUMNS = (
    "customer_id",
    "trigger_date",
    "kind AS message_type",
    "amount_due",
    "due_date",
)


def invoices(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the invoices issued on each 25th when the next month was still unpaid."""
    book = LeaseBook.read(spark, source, as_of, policy)
    invoices_df = book.replay(bills.build_bill_rules(policy, (bills.INVOICE,)))
    return invoices_df.selectExpr(*_BILL_COLUMNS, "period_end")


def bill_reminders(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the reminders sent on the 28th and the 1st when the month was still unpaid."""
    book = LeaseBook.read(spark, source, as_of, policy)
    reminders_df = book.replay(
        bills.build_bill_rules(policy, (bills.BILL_REMINDER, bills.DUE_REMINDER))
    )
    return reminders_df.selectExpr(*_BILL_COLUMNS)


def milestone_schedule(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each lease's milestones as ``SENT``, ``SKIPPED`` (not earned) or ``UPCOMING``."""
    book = LeaseBook.read(spark, source, as_of, policy)
    status = (
        when(col("trigger_date") > date_literal(book.run_date), "UPCOMING")
        .when(milestones.is_earned(policy), "SENT")
        .otherwise("SKIPPED")
    )
    return evaluate_rules(
        book.standings, [milestones.build_all_milestone_rules(policy)]
    ).select(
        "customer_id",
        col("kind").alias("message_type"),
        "trigger_date",
        status.alias("status"),
    )
