"""Grace and overdue notice history, evaluated on payments as of the start of each run."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, datediff, lit, when

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.dates import (
    date_literal,
    in_time_range,
    first_of_month,
    month_of,
    start_of_day,
)
from leaselight.operators import dues, grace
from leaselight.operators.rules import RuleSet
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source


def _build_grace_grants(book: LeaseBook, rules: RuleSet) -> DataFrame:
    return book.replay(rules).select(
        "customer_id",
        col("billing_month").alias("grace_month"),
        "trigger_date",
        "light_start_date",
        "light_end_date",
        col("kind").alias("activation_reason"),
    )


def payment_grace(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return grace through the 5th, granted the day before a month if only that month is owed."""
    return _build_grace_grants(
        LeaseBook.read(spark, source, as_of, policy), grace.payment_grace(policy)
    )


def monthly_grace(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return grace to month end, granted on the 5th if one month is owed with no payment in it."""
    return _build_grace_grants(
        LeaseBook.read(spark, source, as_of, policy), grace.monthly_grace(policy)
    )


def rolled_days(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return grace for the unbilled stub days between the end of a free period and month end."""
    return _build_grace_grants(
        LeaseBook.read(spark, source, as_of, policy), grace.rolled_days(policy)
    )


def overdue_notices(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return overdue SMS notices. Settling the oldest month restarts escalation from the next."""
    book = LeaseBook.read(spark, source, as_of, policy)
    return book.replay(grace.overdue_notices(policy)).select(
        "customer_id",
        "trigger_date",
        col("first_unpaid_month").alias("first_missed_month"),
        (datediff("trigger_date", "first_unpaid_month") + 1).alias("notice_day"),
        col("kind").alias("message_type"),
    )


def grace_attributes(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each lease's grace eligibility flags and ``verdict`` for the run month."""
    book = LeaseBook.read(spark, source, as_of, policy)
    run_month = first_of_month(book.run_date)
    cutoff = start_of_day(run_month + timedelta(days=policy.grace_days - 1))
    payment_totals_df = book.ledger.groupBy("customer_id").agg(
        F.max("total_cents").alias("paid_cents"),
        bool_or(in_time_range("payment_hour", start_of_day(run_month), cutoff)).alias(
            "paid_early"
        ),
    )
    paid_early = coalesce("paid_early", lit(False))
    verdict = (
        when(col("is_owned"), "OWNED")
        .when(col("is_excluded"), "EXCLUDED")
        .when(col("outstanding_dues") == 0, "NOTHING_DUE")
        .when(paid_early, "FORFEITED")
        .otherwise("GRANTED")
    )
    last_free_month = month_of("free_days_end")
    return dues.delinquency_status(
        dues.positions(book.leases, payment_totals_df), book.run_date, policy
    ).select(
        "customer_id",
        (last_free_month < date_literal(run_month)).alias("free_days_ended"),
        (last_free_month == date_literal(run_month)).alias("free_days_end_this_month"),
        (last_free_month == col("first_month")).alias("has_proration"),
        paid_early.alias("payment_made_before_5th"),
        verdict.alias("verdict"),
    )
