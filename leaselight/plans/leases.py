"""Lease pricing, free periods, proration and billing schedules."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leaselight.book import LeaseBook, read_leases
from leaselight.defaults import RUN_DATE, RUN_TIME
from leaselight.functions.billing import cumulative_charge
from leaselight.functions.money import to_money
from leaselight.operators import calendar, intake
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source, read_table


def read_customers(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the customers registered on or before ``run_date``."""
    return intake.filter_registered_by(read_table(spark, source, "customers"), run_date)


def product_pricing(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each registered customer's instalment and unlock price; null for unknown products."""
    pricing_df = intake.product_pricing(
        read_customers(spark, source, run_date), read_table(spark, source, "products")
    )
    return pricing_df.select(
        "customer_id", "product_code", "monthly_emi", "unlock_price"
    )


def free_period(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the first and last day of each lease's free period."""
    leases_df = read_leases(spark, source, run_date, policy)
    return leases_df.select("customer_id", "registration_date", "free_days_end")


def first_billable_month(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each lease's first billable month with its billable days and charge."""
    return read_leases(spark, source, run_date, policy).select(
        "customer_id",
        "free_days_end",
        col("first_month").alias("first_billable_month_start"),
        col("first_month_days").alias("first_billable_month_days"),
        "first_billable_days",
        to_money("first_charge_cents").alias("first_billable_amount"),
    )


def prorated_first_amount(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each lease's full instalment, prorated first charge and waived amount."""
    return read_leases(spark, source, run_date, policy).select(
        "customer_id",
        "monthly_emi",
        to_money("first_charge_cents").alias("first_billable_amount"),
        to_money(col("emi_cents") - col("first_charge_cents")).alias("waived_amount"),
    )


def billable_days(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the number of days after the free period, per lease and calendar month."""
    calendar_df = calendar.billing_calendar(
        read_leases(spark, source, run_date, policy), run_date
    )
    return calendar.billable_days(calendar_df, policy).select(
        "customer_id", "billing_month", "month_days", "billable_days", "is_billable"
    )


def billing_calendar(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return one row per lease and month with its billable days and amount paid.

    The calendar spans the registration month through two months after the run. Payments made
    before the registration month are excluded.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    calendar_df = calendar.billing_calendar(book.leases, book.run_date)
    monthly_payments_df = calendar.monthly_payments(
        calendar_df, book.counted_payments()
    )
    return calendar.billable_days(monthly_payments_df, policy).select(
        "customer_id",
        "billing_month",
        "month_days",
        "billable_days",
        "is_billable",
        to_money("month_cents").alias("month_paid"),
        "first_payment_date",
    )


def monthly_payments(
    spark: SparkSession, source: Source, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the amount paid (0 if none) and first payment date per lease and calendar month."""
    return billing_calendar(spark, source, as_of).select(
        "customer_id", "billing_month", "month_paid", "first_payment_date"
    )


def instalment_schedule(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each lease's past and future instalments, which sum to its unlock price."""
    remaining_cents = col("unlock_cents") - cumulative_charge("instalment_number")
    return calendar.build_instalment_schedule(
        read_leases(spark, source, run_date, policy)
    ).select(
        "customer_id",
        "instalment_number",
        "billing_month",
        "due_date",
        to_money("charge_cents").alias("charge"),
        to_money(remaining_cents).alias("remaining"),
    )
