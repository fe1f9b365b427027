"""Audits of late-arriving and incorrectly posted payments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, isnotnull, lit

from leaselight.book import LeaseBook
from leaselight.defaults import LOGS_START, RUN_TIME
from leaselight.functions.billing import months_covered
from leaselight.functions.columns import approximate_percentiles, cumulative_frame
from leaselight.functions.dates import truncate_to_hour, in_time_range, seconds_between
from leaselight.functions.money import MONEY, to_money
from leaselight.functions.text import normalize_channel
from leaselight.operators.intake import has_required_fields
from leaselight.operators.ledger import account_history_window
from leaselight.operators.skew import with_join_hint
from leaselight.operators.terms import join_leases
from leaselight.partitioning import spread, task_count_for_table
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source, read_table


def accounts_feed_reconciliation(
    spark: SparkSession,
    source: Source,
    since: datetime = LOGS_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Find payment discrepancies between the source table and the downstream accounts feed.

    A payment received in the period with all required fields should be posted exactly once, with
    the same customer and amount. ``issue`` is the first check that fails, or ``NO_SOURCE`` for a
    posting with no source payment. For payments outside the period, only the IDs are read, to
    resolve unmatched postings.
    """
    payments = read_table(spark, source, "payments")
    expected = (
        payments.filter(
            has_required_fields() & in_time_range("received_at", since, as_of)
        )
        .select("payment_id", "customer_id", "amount")
        .dropDuplicates(["payment_id"])
    )
    postings = (
        read_table(spark, source, "account_postings")
        .filter(isnotnull("payment_id") & in_time_range("posted_at", None, as_of))
        .groupBy("payment_id")
        .agg(
            count("*").alias("postings"),
            F.min("customer_id").alias("posted_customer"),
            F.sum("amount").alias("posted_amount"),
        )
    )
    issue = expr("""CASE WHEN customer_id IS NULL THEN 'NO_SOURCE'
                WHEN postings IS NULL THEN 'NOT_POSTED'
                WHEN postings > 1 THEN 'POSTED_TWICE'
                WHEN posted_customer IS DISTINCT FROM customer_id THEN 'WRONG_CUSTOMER'
                WHEN posted_amount IS DISTINCT FROM amount THEN 'WRONG_AMOUNT' END""")
    comparison = expected.join(postings, "payment_id", "full").select(
        "payment_id",
        issue.alias("issue"),
        col("amount").alias("source_amount"),
        coalesce("postings", lit(0)).alias("postings"),
        coalesce("posted_amount", lit(0)).cast(MONEY).alias("posted_amount"),
    )
    issues = checkpoint_dataframe(comparison.filter("issue IS NOT NULL"))
    unmatched_ids = with_join_hint(
        issues.filter("issue = 'NO_SOURCE'").select("payment_id")
    )
    ids_in_source = payments.select("payment_id").join(
        unmatched_ids, "payment_id", "left_semi"
    )
    return issues.join(ids_in_source, "payment_id", "left_anti")


def ingestion_lag_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lag percentiles in seconds for the source table and accounts feed, by channel."""
    raw_payments = read_table(spark, source, "payments")
    num_partitions = task_count_for_table(raw_payments)
    repartition_args = (
        ("payment_id",) if num_partitions is None else (num_partitions, "payment_id")
    )
    payments = (
        raw_payments.filter("paid_at IS NOT NULL")
        .select("payment_id", "paid_at", "received_at", "channel")
        .repartition(*repartition_args)
        .distinct()
    )
    first_postings = (
        read_table(spark, source, "account_postings")
        .filter("payment_id IS NOT NULL")
        .transform(spread, num_partitions, "payment_id")
        .groupBy("payment_id")
        .agg(F.min("posted_at").alias("posted_at"))
    )
    arrivals = payments.join(
        first_postings.hint("merge"), "payment_id", "left"
    ).selectExpr(
        "channel",
        "paid_at",
        "stack(2, 'SOURCE', received_at, 'ACCOUNTS', posted_at) AS (feed, arrived_at)",
    )
    lag = floor(seconds_between("paid_at", "arrived_at")).cast("bigint")
    return (
        arrivals.filter("arrived_at IS NOT NULL")
        .select("feed", normalize_channel("channel").alias("channel"), lag.alias("lag"))
        .groupBy("feed", "channel")
        .agg(
            count("*").alias("payments"),
            *(
                seconds.alias(f"p{percent}_seconds")
                for percent, seconds in approximate_percentiles(
                    "lag", 50, 90, 99
                ).items()
            ),
            F.max("lag").alias("max_seconds"),
        )
    )


def late_payment_restatement(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compare observed and actual totals for payment hours affected by late-arriving payments.

    A late payment is in transit from the hour it was paid until the hour it was received. Its
    amount is added at the former and subtracted at the latter, so the running sum is the amount
    missing from each hourly run.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    payments = (
        book.counted_payments("received_at")
        .withColumn("paid_hour", truncate_to_hour("paid_at"))
        .withColumn("landed_hour", truncate_to_hour("received_at"))
        .withColumn("is_late", col("landed_hour") > col("paid_hour"))
    )
    deltas = payments.selectExpr(
        "customer_id",
        """stack(2, paid_hour, cents, if(is_late, cents, 0),
                    if(is_late, landed_hour, NULL), NULL, -cents)
           AS (payment_hour, paid_cents, transit_cents)""",
    ).filter("payment_hour IS NOT NULL")
    hourly_deltas = deltas.groupBy("customer_id", "payment_hour").agg(
        F.sum("paid_cents").alias("paid_cents"),
        F.sum("transit_cents").alias("transit_cents"),
    )
    history_window = cumulative_frame(account_history_window())
    running_totals = hourly_deltas.withColumns(
        {
            "true_cents": F.sum("paid_cents").over(history_window),
            "unseen_cents": F.sum("transit_cents").over(history_window),
        }
    ).filter("paid_cents IS NOT NULL AND unseen_cents != 0")
    observed_cents = col("true_cents") - col("unseen_cents")
    return join_leases(running_totals, book.leases).select(
        "customer_id",
        "payment_hour",
        to_money(observed_cents).alias("seen_total"),
        to_money("true_cents").alias("true_total"),
        months_covered(observed_cents).alias("seen_months"),
        months_covered("true_cents").alias("true_months"),
    )
