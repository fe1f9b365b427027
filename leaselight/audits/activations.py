"""Audits of device activation delivery, latency and API errors."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from leaselight.book import LeaseBook
from leaselight.defaults import LOGS_START, RUN_TIME
from leaselight.functions.columns import cumulative_frame
from leaselight.functions.dates import (
    truncate_to_hour,
    day_of,
    in_time_range,
    seconds_between,
    time_literal,
)
from leaselight.operators import calls
from leaselight.operators.intake import get_incoming_payments
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source, read_table


def activation_reconciliation(
    spark: SparkSession,
    source: Source,
    since: datetime = LOGS_START,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Reconcile the activations expected from payments against the device API log.

    ``status`` is ``CONFIRMED``, ``SENT_TWICE``, ``REJECTED`` or ``NEVER_SENT`` for an expected
    activation, and ``NO_PAYMENT`` for calls that reference an hour with no payment on the lease.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    last_hour = as_of - timedelta(hours=1)
    in_period = col("payment_hour").between(
        time_literal(since), time_literal(last_hour)
    )
    expected = (
        book.light_windows(since)
        .filter(in_period)
        .select(*calls.PAYLOAD_KEY, "activates")
    )
    attempts = calls.aggregate_payload_attempts(
        read_table(spark, source, "device_calls").filter(in_period)
    )
    status = (
        when(isnull("activates"), "NO_PAYMENT")
        .when(isnull("attempts"), "NEVER_SENT")
        .when(col("acceptances") == 0, "REJECTED")
        .when(col("acceptances") == 1, "CONFIRMED")
        .otherwise("SENT_TWICE")
    )
    return (
        expected.join(attempts, list(calls.PAYLOAD_KEY), "full")
        .filter("activates IS NOT FALSE")
        .select(
            *calls.PAYLOAD_KEY,
            status.alias("status"),
            coalesce("attempts", lit(0)).alias("calls"),
            "first_accepted_at",
        )
    )


def _count_activation_latencies(
    payments: DataFrame, device_calls: DataFrame
) -> DataFrame:
    """Count payments by date and whole ``seconds`` until the next accepted call for their hour.

    Payments and calls are unioned into one timeline per customer and hour, grouped by timestamp.
    A single descending window finds each payment's call, which avoids joining the two.
    """
    payment_events = payments.select(
        "customer_id",
        truncate_to_hour("paid_at").alias("payment_hour"),
        col("paid_at").alias("instant"),
        lit(True).alias("is_payment"),
    )
    accepted_calls = device_calls.filter(
        calls.is_accepted() & isnotnull("payment_hour")
    )
    timeline = (
        payment_events.union(
            accepted_calls.select(*calls.PAYLOAD_KEY, "called_at", lit(False))
        )
        .groupBy(*calls.PAYLOAD_KEY, "instant")
        .agg(
            count_if("is_payment").alias("payments"),
            F.max(when(~col("is_payment"), col("instant"))).alias("accepted_at"),
        )
    )
    desc_window = cumulative_frame(
        Window.partitionBy(*calls.PAYLOAD_KEY).orderBy(desc("instant"))
    )
    latency_seconds = floor(
        seconds_between("instant", F.min("accepted_at").over(desc_window))
    )
    return (
        timeline.withColumn("seconds", latency_seconds.cast("bigint"))
        .filter("payments > 0")
        .groupBy(day_of("instant").alias("payment_date"), "seconds")
        .agg(F.sum("payments").alias("payments"))
    )


def activation_latency(
    spark: SparkSession,
    source: Source,
    since: datetime = LOGS_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Report daily counts of payments confirmed within an hour, with exact latency percentiles.

    Percentiles use a histogram with one-second buckets, whose size does not grow with the number
    of payments.
    """
    recent_payments = read_table(spark, source, "payments").filter(
        in_time_range("paid_at", since, as_of)
    )
    histogram = _count_activation_latencies(
        get_incoming_payments(recent_payments),
        read_table(spark, source, "device_calls"),
    )
    seconds = col("seconds")
    day_window = Window.partitionBy("payment_date").orderBy("seconds")

    def count_payments_if(condition: Column) -> Column:
        return F.sum(when(condition, col("payments")).otherwise(0))

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = col("this_fast") * 100 >= col("day_confirmed") * percent
        return F.min(when(reaches_percentile, seconds)).alias(f"p{percent}_seconds")

    confirmed_count = count_payments_if(seconds.isNotNull())
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_histogram = histogram.withColumns(
        {
            "this_fast": confirmed_count.over(cumulative_frame(day_window)),
            "day_confirmed": confirmed_count.over(full_day_window),
        }
    )
    return cumulative_histogram.groupBy("payment_date").agg(
        F.sum("payments").alias("payments"),
        confirmed_count.alias("confirmed"),
        count_payments_if(seconds <= calls.SLA_MINUTES * 60).alias("within_hour"),
        compute_percentile(50),
        compute_percentile(95),
    )


def device_api_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Count failed calls and affected customers by day, error code and firmware."""
    failed_calls = read_table(spark, source, "device_calls").filter(
        ~calls.is_accepted()
    )
    group_cols = ("call_date", "error_code", "firmware")
    return (
        calls.parse_responses(failed_calls)
        .withColumn("call_date", day_of("called_at"))
        .select("call_id", "customer_id", *group_cols)
        .distinct()
        .groupBy(*group_cols)
        .agg(count("*").alias("calls"), countDistinct("customer_id").alias("customers"))
    )
