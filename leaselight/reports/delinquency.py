"""Delinquency reports: roll rates, exclusion periods, survival and recovery priorities."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    least,
    lit,
    product,
    row_number,
    when,
)

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions import billing
from leaselight.functions.columns import explode_range, cumulative_frame
from leaselight.functions.dates import date_literal, first_of_month
from leaselight.functions.money import to_money
from leaselight.operators.calendar import lease_month_window
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source


def _is_delinquent() -> Column:
    """Return whether a lease's month-end tier excludes it from grace."""
    return col("tier").isin(*billing.EXCLUDED_TIERS)


def roll_rates(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return monthly lease counts per tier transition and their share of the starting tier."""
    month_end_df = LeaseBook.read(spark, source, as_of, policy).month_closes
    transitions_df = (
        month_end_df.withColumn("from_tier", lag("tier").over(lease_month_window()))
        .filter("from_tier IS NOT NULL")
        .groupBy("billing_month", "from_tier", col("tier").alias("to_tier"))
        .agg(count("*").alias("leases"))
    )
    tier_window = Window.partitionBy("billing_month", "from_tier")
    return transitions_df.withColumn(
        "share", col("leases") / F.sum("leases").over(tier_window)
    )


def exclusion_spells(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each lease's periods of consecutive month-end exclusions and whether each is cured."""
    book = LeaseBook.read(spark, source, as_of, policy)
    # Gaps and islands: month number minus row number is constant over consecutive excluded months.
    island_id = col("months_billed") - row_number().over(lease_month_window())
    last_closed_month = date_literal(first_of_month(book.run_date, -1))
    return (
        book.month_closes.filter(_is_delinquent())
        .withColumn("run", island_id)
        .groupBy("customer_id", "run")
        .agg(
            F.min("billing_month").alias("first_month"),
            F.max("billing_month").alias("last_month"),
            count("*").cast("int").alias("spell_months"),
            F.max("outstanding_dues").alias("peak_dues"),
            (F.max("billing_month") < last_closed_month).alias("is_cured"),
        )
        .drop("run")
    )


def exclusion_survival(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the Kaplan-Meier survival curve of billed months to first exclusion, per product.

    The event is a lease's first exclusion. A lease is right-censored if it is paid off or its
    history ends before then.
    """
    month_end_df = LeaseBook.read(spark, source, as_of, policy).month_closes
    month_number = col("months_billed")
    exclusion_month = F.min(when(_is_delinquent(), month_number))
    exit_month = least(
        exclusion_month, F.min(when(col("is_owned"), month_number)), F.max(month_number)
    )
    exit_counts_df = (
        month_end_df.groupBy("customer_id", "product_code")
        .agg(exit_month.alias("leaves_at"), exclusion_month.alias("excluded_at"))
        .groupBy("product_code", "leaves_at", "excluded_at")
        .count()
    )
    risk_table_df = (
        exit_counts_df.withColumn(
            "month_number", explode_range(lit(1), col("leaves_at"))
        )
        .groupBy("product_code", "month_number")
        .agg(
            F.sum("count").alias("at_risk"),
            expr("sum(if(month_number = excluded_at, count, 0))").alias(
                "newly_excluded"
            ),
        )
    )
    product_window = cumulative_frame(
        Window.partitionBy("product_code").orderBy("month_number")
    )
    survival_rate = 1 - col("newly_excluded") / col("at_risk")
    return risk_table_df.withColumn(
        "survival", product(survival_rate).over(product_window)
    )


def recovery_worklist(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    cases_per_area: int = 50,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each service area's top recovery cases, ranked for field visits by highest arrears.

    Spark applies the per-area limit within each task before the shuffle.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    charged_cents = billing.cumulative_charge(
        billing.months_billed(date_literal(book.run_date))
    )
    priority_window = Window.partitionBy("service_area").orderBy(
        desc("arrears"), "customer_id"
    )
    return (
        book.positions.filter("tier = 'RECOVERY'")
        .withColumn("arrears", to_money(charged_cents - col("paid_cents")))
        .withColumn("priority", row_number().over(priority_window))
        .filter(col("priority") <= cases_per_area)
        .select(
            "customer_id",
            "service_area",
            "priority",
            "outstanding_dues",
            "arrears",
            "phone_number",
        )
    )
