"""Hourly payment totals, their allocation to billing months and the resulting activations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions import billing
from leaselight.functions.columns import (
    explode_range,
    preceding_frame,
    clamp_non_negative,
)
from leaselight.functions.dates import month_of
from leaselight.functions.money import to_money
from leaselight.operators import ledger, light
from leaselight.operators.intake import counted_payments
from leaselight.operators.terms import join_leases
from leaselight.partitioning import task_count_for_table
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source, read_table


def read_payments(
    spark: SparkSession, source: Source, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Read the complete payment records dated before ``as_of`` directly from the source."""
    raw_df = read_table(spark, source, "payments")
    tasks = task_count_for_table(raw_df)
    payments_df = counted_payments(raw_df, as_of, tasks=tasks)
    return payments_df.select(
        "payment_id", "customer_id", "paid_at", to_money("cents").alias("amount")
    )


def cumulative_payments(
    spark: SparkSession, source: Source, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return running totals before and after each payment hour, including unknown accounts."""
    raw_df = read_table(spark, source, "payments")
    tasks = task_count_for_table(raw_df)
    payments_df = counted_payments(raw_df, as_of, tasks=tasks)
    return ledger.cumulative_payments(
        ledger.hourly_payments(payments_df, tasks=tasks), tasks
    ).select(
        "customer_id",
        "payment_hour",
        to_money("hour_cents").alias("hour_amount"),
        "payment_count",
        "last_paid_at",
        to_money("total_before_cents").alias("cumulative_paid_before"),
        to_money("total_cents").alias("cumulative_paid_so_far"),
    )


def hourly_payments(
    spark: SparkSession, source: Source, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate payments by account and clock hour, so each triggers at most one instruction."""
    return cumulative_payments(spark, source, as_of).drop(
        "cumulative_paid_before", "cumulative_paid_so_far"
    )


def paid_to_date(
    spark: SparkSession, source: Source, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each account's peak running total, used to compute dues, and its net total."""
    return ledger.paid_to_date(LeaseBook.read(spark, source, as_of).ledger).select(
        "customer_id",
        to_money("paid_cents").alias("paid_to_date"),
        to_money("net_cents").alias("net_paid"),
    )


def payment_coverage(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the months covered before and after each payment hour, and the remaining credit."""
    book = LeaseBook.read(spark, source, as_of, policy)
    return light.parked_credit(book.light_windows()).select(
        "customer_id",
        "payment_hour",
        to_money("total_cents").alias("cumulative_paid"),
        "months_covered_before",
        "months_covered_after",
        to_money("credit_cents").alias("parked_credit"),
    )


def parked_credit(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the credit carried toward the next month after each payment hour."""
    coverage_df = payment_coverage(spark, source, as_of, policy)
    return coverage_df.select("customer_id", "payment_hour", "parked_credit")


def payment_attribution(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Allocate each hour's payments to billing months, oldest first.

    Only the amount above the previous peak running total is allocated, so repaying a refund is not
    double-counted. ``timing`` shows whether the payment came before, in or after the month covered.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    previous_peak = F.max("total_cents").over(
        preceding_frame(ledger.account_history_window())
    )
    ledger_df = join_leases(
        book.ledger.withColumn("floor", clamp_non_negative(previous_peak)), book.leases
    )
    floor = col("floor")
    ceiling = least("total_cents", "unlock_cents")
    instalment_range = explode_range(
        billing.first_instalment_reaching(floor + 1),
        billing.first_instalment_reaching(ceiling),
    )
    instalment_number = col("instalment_number")
    allocated_cents = least(
        ceiling, billing.cumulative_charge(instalment_number)
    ) - greatest(floor, billing.cumulative_charge(instalment_number - 1))
    payment_month = month_of("payment_hour")
    billing_month = billing.instalment_month(instalment_number)
    timing = when(payment_month < billing_month, "ADVANCE").when(
        payment_month > billing_month, "ARREARS"
    )
    return (
        ledger_df.filter(ceiling > floor)
        .withColumn("instalment_number", instalment_range)
        .select(
            "customer_id",
            "payment_hour",
            billing_month.alias("covering_month"),
            to_money(allocated_cents).alias("amount"),
            timing.otherwise("SAME_MONTH").alias("timing"),
        )
    )


def unlock_status(
    spark: SparkSession, source: Source, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each lease's payoff progress and the hours it reached 50% and 100% of its price."""
    book = LeaseBook.read(spark, source, as_of)
    running_total = col("total_cents")
    price = col("unlock_cents")
    paid = col("paid_cents")

    def first_hour_where(condition: Column) -> Column:
        return F.min(when(condition, col("payment_hour")))

    return (
        join_leases(book.ledger, book.leases, keep_all_leases=True)
        .groupBy("customer_id", "unlock_cents")
        .agg(
            coalesce(F.max(running_total), lit(0)).alias("paid_cents"),
            first_hour_where(running_total * 2 >= price).alias("halfway_hour"),
            first_hour_where(running_total >= price).alias("unlocked_hour"),
        )
        .select(
            "customer_id",
            to_money(paid).alias("paid_to_date"),
            to_money(clamp_non_negative(price - paid)).alias("remaining"),
            (paid >= price).alias("is_unlocked"),
            "halfway_hour",
            "unlocked_hour",
        )
    )


def light_windows(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each payment hour's light window and whether it activates the device."""
    return (
        LeaseBook.read(spark, source, as_of, policy)
        .light_windows()
        .select(
            "customer_id",
            "payment_hour",
            "start_rule",
            "light_start_date",
            "light_end_date",
            "days_of_light",
            "is_unlocked",
            "activates",
        )
    )


def light_start(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each light window's start date and rule, with its payment and covering months."""
    return (
        LeaseBook.read(spark, source, as_of, policy)
        .light_windows()
        .select(
            "customer_id",
            "payment_hour",
            month_of("payment_date").alias("payment_month"),
            "covering_month",
            "start_rule",
            "light_start_date",
        )
    )


def light_window(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each payment hour's light window dates and duration, as sent to the device API."""
    windows_df = light_windows(spark, source, as_of, policy)
    return windows_df.drop("start_rule", "is_unlocked", "activates")


def reactivation_gate(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return whether each arrears payment reactivated the device, and the shortfall if not."""
    windows_df = LeaseBook.read(spark, source, as_of, policy).light_windows()
    is_arrears_payment = (col("hour_cents") > 0) & (
        month_of("payment_date") > col("covering_month")
    )
    billed_months = billing.months_billed("payment_date")
    shortfall_cents = billing.cumulative_charge(billed_months) - col("total_cents")
    return windows_df.filter(is_arrears_payment).select(
        "customer_id",
        "payment_hour",
        billed_months.alias("months_billed"),
        "activates",
        to_money(when(col("activates"), 0).otherwise(shortfall_cents)).alias(
            "shortfall"
        ),
    )
