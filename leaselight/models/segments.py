"""Segment customers by payment behaviour so that reminders can be timed accordingly."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    dayofmonth,
    get,
    lit,
)

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.dates import date_literal, day_of, month_of, months_apart
from leaselight.partitioning import spread
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source

SHARE_FEATURES = ("early_share", "grace_share", "small_share", "active_share")

# Minimum number of payments needed to establish a pattern.
MIN_PAYMENTS = 3


def payment_habits(book: LeaseBook) -> DataFrame:
    """Compute the four ``SHARE_FEATURES`` that describe each lease's payment behaviour.

    Three are shares of payments: on or after the invoice day, within the grace period, and smaller
    than an instalment. The fourth is the share of months with a payment since the first payment.
    """
    day = dayofmonth(day_of("paid_at"))
    month = col("month")
    months_since_first = months_apart(F.min(month), date_literal(book.run_date)) + 1

    def share_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return (
        book.lease_receipts("emi_cents")
        .withColumn("month", month_of("paid_at"))
        .transform(spread, book.tasks, "customer_id", "month")
        .groupBy("customer_id")
        .agg(
            share_where(day >= book.policy.invoice_day).alias("early_share"),
            share_where(day <= book.policy.grace_days).alias("grace_share"),
            share_where(col("cents") < col("emi_cents")).alias("small_share"),
            (countDistinct(month) / months_since_first).alias("active_share"),
            count("*").alias("payments"),
        )
        .filter(col("payments") >= MIN_PAYMENTS)
        .drop("payments")
    )


def payer_segments(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    segments: int = 5,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each regular payer's payment features and k-means ``segment``.

    Segments are numbered from the earliest payers to the latest, so that segment IDs are
    comparable across runs.
    """
    features = checkpoint_dataframe(
        payment_habits(LeaseBook.read(spark, source, as_of, policy))
    )
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    assembled = VectorAssembler(
        inputCols=list(SHARE_FEATURES), outputCol="features"
    ).transform(features)
    model = KMeans(k=segments, seed=1, tol=0.005, maxIter=50).fit(assembled)
    sort_keys = [tuple(-centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(sort_keys).index(key) for key in sort_keys])
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(assembled).select("customer_id", *SHARE_FEATURES, segment)
