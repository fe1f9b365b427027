"""Prioritise payments for review with a model trained on back-office review outcomes."""

from datetime import date, datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, max_by, struct

from leaselight.book import LeaseBook
from leaselight.defaults import MODEL_CUTOFF, RUN_TIME
from leaselight.functions.dates import in_time_range, start_of_day
from leaselight.functions.money import to_money
from leaselight.functions.text import MIN_PHONE_DIGITS, phone_key, receipt_key
from leaselight.models.anomalies import SCORES, score_receipts
from leaselight.operators.intake import has_required_fields, find_unknown_accounts
from leaselight.operators.skew import skew_join
from leaselight.sinks.workspace import checkpoint_dataframe, stage_as_parquet
from leaselight.sources import Source, read_table

# Risk indicators checked by the back office. All are available at payment time.
RISK_INDICATORS = {
    "reused_receipt": "payment_id != first_use",
    "several_instalments": "emi_cents > 0 AND cents >= 2 * emi_cents",
    "new_channel": "channel_n = 0 AND account_n >= 3",
    "other_wallet": f"right(wallet, {MIN_PHONE_DIGITS}) != right(own_phone, {MIN_PHONE_DIGITS})",
    "small_hours": "hour(paid_at) BETWEEN 1 AND 4",
}

_PAYMENT_ID_COLUMNS = ("payment_id", "customer_id", "paid_at")
_REG_PARAM = 0.001


def _find_reused_receipts(book: LeaseBook) -> DataFrame:
    """Return each ``receipt`` shared by multiple incoming lease payments, with its ``first_use``.

    Deduplication is unnecessary: duplicate rows affect neither the first use nor the ID range.
    """
    receipt_uses = (
        book.payments.filter(
            has_required_fields() & in_time_range("paid_at", None, book.as_of)
        )
        .filter("amount > 0")
        .select(*_PAYMENT_ID_COLUMNS, receipt_key("receipt_ref").alias("receipt"))
        .filter("receipt IS NOT NULL")
    )
    return (
        find_unknown_accounts(book.payments, book.leases)
        .joined_to(receipt_uses, "payment_id", "left_anti")
        .groupBy("receipt")
        .agg(
            expr("min(struct(paid_at, payment_id)).payment_id AS first_use"),
            expr("min(payment_id) < max(payment_id) AS is_reused"),
        )
        .filter("is_reused")
        .drop("is_reused")
    )


def _with_risk_indicators(
    book: LeaseBook, since: datetime, reviewed: DataFrame
) -> DataFrame:
    """Return payments from ``since`` onward and those in ``reviewed``, with risk indicators.

    The indicators are computed against the full payment history.
    """
    reviewed_ids = reviewed.select("payment_id")
    receipts = stage_as_parquet(
        score_receipts(
            book, since, "receipt_ref", "payer_phone", earlier_ids=reviewed_ids
        ).select(
            *_PAYMENT_ID_COLUMNS,
            *SCORES,
            "cents",
            "emi_cents",
            "account_n",
            "channel_n",
            phone_key("payer_phone").alias("wallet"),
            receipt_key("receipt_ref").alias("receipt"),
        )
    )
    phones = book.customers.select(
        "customer_id", phone_key("phone_number").alias("own_phone")
    )
    with_reuse = skew_join(
        receipts,
        _find_reused_receipts(book),
        ["receipt"],
        "payment_id",
        how="left",
        tasks=book.tasks,
    )
    return skew_join(
        with_reuse, phones, ["customer_id"], "payment_id", tasks=book.tasks
    ).select(
        *_PAYMENT_ID_COLUMNS,
        *SCORES,
        to_money("cents").alias("amount"),
        *(
            expr(f"coalesce({predicate}, false) AS {name}")
            for name, predicate in RISK_INDICATORS.items()
        ),
    )


def _get_latest_review_outcomes(reviews: DataFrame, before: datetime) -> DataFrame:
    """Return ``found_wrong`` from each payment's latest review completed prior to ``before``."""
    completed = reviews.filter(
        isnotnull("outcome") & in_time_range("reviewed_at", None, before)
    )
    latest_outcome = max_by(
        col("outcome") != "GENUINE", struct("reviewed_at", "review_id")
    )
    return completed.groupBy("payment_id").agg(latest_outcome.alias("found_wrong"))


def payment_review_risk(
    spark: SparkSession,
    source: Source,
    cutoff: date = MODEL_CUTOFF,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Predict the probability that each incoming payment since the cutoff would fail a review.

    A logistic regression on ``RISK_INDICATORS`` and the anomaly scores is trained on reviews
    completed before the cutoff. Reviews include complaints, so ``review_risk`` ranks payments but
    overestimates the failure rate. It defaults to 0.5 unless the training data has both classes.
    ``found_wrong`` is the actual review outcome, for evaluation, or null if there is none.
    """
    reviews = read_table(spark, source, "payment_reviews")
    assembler = VectorAssembler(
        inputCols=[*RISK_INDICATORS, *SCORES], outputCol="features"
    )
    book = LeaseBook.read(spark, source, as_of)
    outcomes = _get_latest_review_outcomes(reviews, start_of_day(cutoff))
    payments = assembler.transform(
        stage_as_parquet(_with_risk_indicators(book, start_of_day(cutoff), outcomes))
    )
    is_before_cutoff = in_time_range("paid_at", None, start_of_day(cutoff))
    labelled = payments.filter(is_before_cutoff).join(outcomes, "payment_id")
    training = checkpoint_dataframe(
        labelled.selectExpr("features", "double(found_wrong) AS label")
    )
    scored = payments.filter(~is_before_cutoff)
    if training.select("label").distinct().count() < 2:
        scored = scored.withColumn("prediction", lit(0.5))
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, tol=1e-3
        )
        scored = estimator.fit(training).transform(scored)
    return scored.join(
        _get_latest_review_outcomes(reviews, as_of), "payment_id", "left"
    ).select(
        *_PAYMENT_ID_COLUMNS,
        "amount",
        *RISK_INDICATORS,
        F.round("prediction", 6).alias("review_risk"),
        "found_wrong",
    )
