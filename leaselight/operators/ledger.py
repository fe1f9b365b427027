"""The hourly ledger: payments aggregated by customer and clock hour, with running totals.

Pre-aggregating by hour before any per-customer sort prevents skew from high-volume accounts. An
account has at most 8,784 ledger rows a year, regardless of how many payments it makes.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from leaselight.functions.columns import cumulative_frame
from leaselight.functions.dates import truncate_to_hour, time_literal
from leaselight.partitioning import spread


def account_history_window() -> WindowSpec:
    """Return a window over each customer's ledger rows in time order."""
    return Window.partitionBy("customer_id").orderBy("payment_hour")


def hourly_payments(
    payments: DataFrame, *extra_aggs: Column, tasks: int | None = None
) -> DataFrame:
    """Aggregate ``counted_payments`` by customer and ``payment_hour``.

    ``receipt_cents`` and ``first_receipt_at`` include only payments with a positive amount.
    """
    is_receipt = col("cents") > 0
    return (
        payments.withColumn("payment_hour", truncate_to_hour("paid_at"))
        .transform(spread, tasks, "customer_id", "payment_hour")
        .groupBy("customer_id", "payment_hour")
        .agg(
            F.sum("cents").alias("hour_cents"),
            count("*").alias("payment_count"),
            F.max("paid_at").alias("last_paid_at"),
            F.sum(when(is_receipt, col("cents"))).alias("receipt_cents"),
            F.min(when(is_receipt, col("paid_at"))).alias("first_receipt_at"),
            *extra_aggs,
        )
    )


def cumulative_payments(hourly: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add running totals per customer.

    ``total_cents`` includes the current hour and ``total_before_cents`` does not. ``peak_cents``
    is the highest total so far. Dues are based on it, so a refund never reopens a paid month.
    """
    window = cumulative_frame(account_history_window())
    partitioned = spread(hourly, tasks, "customer_id")
    return partitioned.withColumn(
        "total_cents", F.sum("hour_cents").over(window)
    ).withColumns(
        {
            "total_before_cents": col("total_cents") - col("hour_cents"),
            "peak_cents": F.max("total_cents").over(window),
        }
    )


def roll_forward_payments(payments: DataFrame, start: datetime) -> DataFrame:
    """Move all payments made before ``start`` into the hour just before it."""
    hour_before_start = time_literal(start - timedelta(hours=1))
    return payments.withColumn("paid_at", greatest("paid_at", hour_before_start))


def build_ledger_since(
    payments: DataFrame, start: datetime, tasks: int | None = None
) -> DataFrame:
    """Build the ledger of ``counted_payments`` from ``start`` onward, without ``peak_cents``.

    Older payments are summed into one opening balance per account, so only recent hours are sorted.
    """
    hourly = hourly_payments(roll_forward_payments(payments, start), tasks=tasks)
    ledger = cumulative_payments(hourly, tasks)
    return ledger.filter(col("payment_hour") >= time_literal(start)).drop("peak_cents")


def paid_to_date(ledger: DataFrame) -> DataFrame:
    """Return each payer's highest running total (``paid_cents``) and net total (``net_cents``)."""
    return ledger.groupBy("customer_id").agg(
        F.max("total_cents").alias("paid_cents"), F.sum("hour_cents").alias("net_cents")
    )
