"""Detect anomalous payments that need review.

Scores are point-in-time correct: each payment is compared only with earlier payments.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    log,
    log1p,
    rint,
    xxhash64,
)

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.columns import clamp_non_negative, sum_columns
from leaselight.functions.dates import (
    truncate_to_hour,
    day_of,
    in_time_range,
    start_of_hour,
)
from leaselight.functions.money import to_money
from leaselight.functions.text import normalize_channel
from leaselight.operators.skew import skew_join, with_join_hint, with_running_sums
from leaselight.operators.terms import join_leases
from leaselight.partitioning import spread
from leaselight.sinks.workspace import stage_as_parquet
from leaselight.sources import Source

# Weight of the peer prior in an account's profile, as an equivalent number of payments.
PEER_WEIGHT = 4

# A payment's size is the natural logarithm of its amount, in integer hundredths. This makes sums of
# sizes exact and independent of summation order.
SIZE_UNITS = 100

# Minimum standard deviation of sizes. Without it, a one-cent difference would look anomalous on an
# account that has always paid the same amount.
MIN_SPREAD = 15

# Amounts have heavy tails, so they are scored against Student's t with these degrees of freedom.
TAIL_DEGREES = 4

SCORES = ("account_score", "peer_score", "channel_score")

_MOMENTS = ("n", "sum", "squares")
_HOUR_KEY = ["customer_id", "payment_hour", "channel"]


def _sum_preceding(column: str, partition_keys: list[str], time_column: str) -> Column:
    """Sum a column over the rows in the window partition with a strictly earlier time."""
    cumulative_window = Window.partitionBy(*partition_keys).orderBy(time_column)
    current_window = cumulative_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return F.sum(column).over(cumulative_window) - F.sum(column).over(current_window)


def _build_profiles(
    payments: DataFrame, leases: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Compute the moments of earlier account and peer payment sizes per lease, hour and channel.

    Peers are payments from earlier days with the same product and channel. Their statistics are
    seeded with one pseudo-observation of about one instalment.
    """
    sizes = spread(
        payments.select(*_HOUR_KEY, "size", "cents"), num_partitions, *_HOUR_KEY
    )
    hourly_stats = sizes.groupBy(*_HOUR_KEY).agg(
        count("size").alias("n"),
        *sum_columns("cents"),
        expr("coalesce(sum(size), 0) AS sum"),
        expr("coalesce(sum(size * size), 0) AS squares"),
    )
    window = Window.partitionBy("customer_id").orderBy("payment_hour")
    account_moments = {
        f"account_{name}": _sum_preceding(name, ["customer_id"], "payment_hour")
        for name in _MOMENTS
    }
    paid_off_at = F.min(
        expr("if(total_cents >= unlock_cents, payment_hour, NULL)")
    ).over(window)
    prices = leases.select("customer_id", "product_code", "emi_cents", "unlock_cents")
    account_profiles = stage_as_parquet(
        join_leases(spread(hourly_stats, num_partitions, "customer_id"), prices)
        .withColumns(account_moments | {"total_cents": F.sum("cents").over(window)})
        .withColumn("decides_unlock", paid_off_at.eqNullSafe(col("payment_hour")))
        .withColumn(
            "channel_n", _sum_preceding("n", ["customer_id", "channel"], "payment_hour")
        )
        .withColumn("day", day_of("payment_hour"))
        .filter("n > 0")
    )
    peer_key = ["product_code", "channel"]
    prior_mean = log(expr("if(emi_cents > 0, emi_cents, unlock_cents)")) * SIZE_UNITS
    n, total, sum_squares = (_sum_preceding(name, peer_key, "day") for name in _MOMENTS)
    peer_profiles = (
        account_profiles.groupBy(*peer_key, "day", "emi_cents", "unlock_cents")
        .agg(*(F.sum(name).cast("decimal(28,0)").alias(name) for name in _MOMENTS))
        .select(
            *peer_key,
            "day",
            ((total + prior_mean) / (n + 1)).alias("peer_mean"),
            ((sum_squares + prior_mean**2 + SIZE_UNITS**2) / (n + 1)).alias(
                "peer_square"
            ),
            ((n + 1.0) / (_sum_preceding("n", ["product_code"], "day") + 1)).alias(
                "peer_share"
            ),
        )
    )
    return account_profiles.drop("cents").join(
        with_join_hint(peer_profiles), [*peer_key, "day"]
    )


def _relative_surprisal(mean: Column, mean_square: Column) -> Column:
    """Return the negative log-likelihood of the row's size relative to the mean size, in nats."""
    variance = clamp_non_negative(mean_square - mean**2) + MIN_SPREAD**2
    return (
        (TAIL_DEGREES + 1)
        / 2
        * log1p((col("size") - mean) ** 2 / variance / TAIL_DEGREES)
    )


def _get_payments_with_size(book: LeaseBook, *extra_columns: str) -> DataFrame:
    """Return counted payments with their hour and ``size`` (null for zero amounts and refunds)."""
    return book.counted_payments("channel", *extra_columns).withColumns(
        {
            "channel": normalize_channel("channel"),
            "size": rint(log("cents") * SIZE_UNITS).cast("bigint"),
            "payment_hour": truncate_to_hour("paid_at"),
        }
    )


def _filter_to_payment_hours(profiles: DataFrame, payments: DataFrame) -> DataFrame:
    """Filter profiles to the payments' customer-hours. Hash collisions may retain extra rows."""
    hour_id = xxhash64("customer_id", "payment_hour").alias("hour_id")
    hour_ids = payments.withColumn("payment_hour", truncate_to_hour("paid_at")).select(
        hour_id
    )
    keyed_profiles = profiles.select("*", hour_id)
    return skew_join(
        keyed_profiles, hour_ids, ["hour_id"], "channel", how="left_semi"
    ).drop("hour_id")


def score_receipts(
    book: LeaseBook,
    since: datetime | None,
    *extra_columns: str,
    earlier_ids: DataFrame | None = None,
) -> DataFrame:
    """Return each lease's incoming payments from ``since`` on, with their profiles and ``SCORES``.

    Older payments are also scored if their ``payment_id`` is in ``earlier_ids``. Profiles are
    always built from the full history, but only the scored payments include ``extra_columns``.
    """

    def smoothed_mean(account_column: str, peer_column: str) -> Column:
        weighted_sum = col(account_column) + PEER_WEIGHT * col(peer_column)
        return weighted_sum / (col("account_n") + PEER_WEIGHT)

    all_profiles = _build_profiles(
        _get_payments_with_size(book), book.leases, book.tasks
    )
    receipts = book.payments.filter("amount > 0").select(
        "payment_id", "customer_id", "paid_at", "amount", "channel", *extra_columns
    )
    in_period = in_time_range(
        "payment_hour", since and start_of_hour(since), book.as_of
    )
    receipts_to_score = receipts.filter(in_time_range("paid_at", since, book.as_of))
    profiles = all_profiles.filter(in_period)
    if since is not None and earlier_ids is not None:
        earlier_receipts = receipts.filter(in_time_range("paid_at", None, since))
        requested = stage_as_parquet(
            skew_join(
                earlier_receipts, earlier_ids, ["payment_id"], "amount", how="left_semi"
            )
        )
        receipts_to_score = receipts_to_score.unionByName(requested)
        profiles = profiles.unionByName(
            _filter_to_payment_hours(all_profiles.filter(~in_period), requested)
        )
    payments = _get_payments_with_size(
        replace(book, payments=receipts_to_score), *extra_columns
    )
    scores = (
        _relative_surprisal(
            smoothed_mean("account_sum", "peer_mean"),
            smoothed_mean("account_squares", "peer_square"),
        ),
        _relative_surprisal(col("peer_mean"), col("peer_square")),
        log(1 / smoothed_mean("channel_n", "peer_share")),
    )
    rounded_scores = {
        name: rint(score * 1e4) / 1e4 for name, score in zip(SCORES, scores)
    }
    payments, profiles = (
        spread(df, book.tasks, *_HOUR_KEY) for df in (payments, profiles)
    )
    return payments.join(profiles.hint("merge"), _HOUR_KEY).withColumns(rounded_scores)


def payment_anomaly_scores(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Rank the incoming payments of all leases by anomaly score; rank 1 is reviewed first.

    ``anomaly_score`` sums three surprisal scores: the amount given the account, the amount given
    the product and channel, and the channel given the account. Profiles with little history are
    smoothed towards their peers. ``decides_unlock`` flags the payments in the hour when the running
    total first reached the unlock price, even if they were refunded later. If ``since`` is given,
    only payments from that time on are ranked.
    """
    book = LeaseBook.read(spark, source, as_of)
    scored = score_receipts(book, since).select(
        "payment_id",
        "customer_id",
        "paid_at",
        to_money("cents").alias("amount"),
        "channel",
        "decides_unlock",
        *SCORES,
    )
    total_scores = scored.withColumns(
        {"anomaly_score": sum(map(col, SCORES)), "queue": lit(0)}
    )
    order_by = [desc("anomaly_score"), "payment_id"]
    rank_increment = {"anomaly_rank": lit(1)}
    return with_running_sums(
        total_scores, "queue", order_by, rank_increment, book.tasks
    ).drop("queue")
