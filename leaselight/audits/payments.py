"""Audits of duplicate, unallocated and refunded payments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.billing import months_covered, months_owed
from leaselight.functions.dates import date_literal
from leaselight.functions.money import to_money
from leaselight.functions.text import account_key, phone_key, receipt_key
from leaselight.operators.intake import find_unknown_accounts
from leaselight.operators.skew import with_join_hint, with_group_totals
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source, read_table, read_tables


def double_posted_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments credited twice because an earlier receipt was reposted under a new ID.

    A first pass over only receipt hashes and IDs finds the few candidate duplicates. Each of their
    payments is then compared only with the receipt's earliest payment, rather than pairwise.
    """
    with_receipt = (
        read_table(spark, source, "payments")
        .withColumn("receipt", receipt_key("receipt_ref"))
        .filter("receipt IS NOT NULL")
        .withColumn("receipt_hash", xxhash64("receipt"))
    )
    duplicate_hashes = (
        with_receipt.groupBy("receipt_hash")
        .agg((F.min("payment_id") < F.max("payment_id")).alias("is_shared"))
        .filter("is_shared")
    )
    payments = (
        with_receipt.join(with_join_hint(duplicate_hashes), "receipt_hash", "left_semi")
        .select("receipt", "received_at", "payment_id", "customer_id", "amount")
        .distinct()
    )
    first_payment = F.min(struct("received_at", "payment_id", "customer_id", "amount"))
    return (
        with_group_totals(
            payments, "receipt", {"original": first_payment}, spread_by="payment_id"
        )
        .filter("payment_id != original.payment_id")
        .selectExpr(
            "payment_id",
            "receipt",
            "original.payment_id AS original_payment_id",
            "customer_id",
            "amount",
            "customer_id <=> original.customer_id AND amount <=> original.amount AS same_details",
        )
    )


def _explode_match_keys(account_col: str, phone_col: str, id_col: str) -> Column:
    """Explode into account and phone match keys. Invalid values get a row-specific placeholder."""
    fallback_key = concat(lit(f"{id_col}="), col(id_col).cast("string"))
    match_keys = (
        concat(lit(f"{key_type}:"), coalesce(key, fallback_key))
        for key_type, key in (
            ("account", account_key(account_col)),
            ("phone", phone_key(phone_col)),
        )
    )
    return explode(array(*match_keys)).alias("clue")


def unallocated_payment_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest an account for each payment with a missing or unknown customer.

    The entered account number is tried first, then the payer's phone. A match must identify exactly
    one customer; otherwise ``matched_by`` is ``AMBIGUOUS`` or ``NONE``. Candidates are counted per
    key rather than listed, so an agent's phone shared by thousands of accounts causes no fan-out.
    """
    payments, customers = read_tables(spark, source, "payments", "customers")
    unallocated_payments = (
        find_unknown_accounts(payments, customers)
        .joined_to(payments, "payment_id", "left")
        .filter("customer_id IS NULL OR is_unknown")
        .select("payment_id", "amount", "account_ref", "payer_phone")
        .distinct()
        .select(
            "payment_id",
            "amount",
            _explode_match_keys("account_ref", "payer_phone", "payment_id"),
        )
    )
    customer_keys = customers.select(
        "customer_id",
        _explode_match_keys("account_number", "phone_number", "customer_id"),
    )
    combined = unallocated_payments.unionByName(customer_keys, allowMissingColumns=True)
    with_candidates = with_group_totals(
        combined.withColumn("row_id", coalesce("payment_id", "customer_id")),
        "clue",
        {"candidates": count("customer_id"), "candidate": F.min("customer_id")},
        spread_by="row_id",
    )

    def get_unique_match(key_type: str) -> Column:
        is_unique = col("clue").startswith(key_type) & (col("candidates") == 1)
        return F.min(when(is_unique, col("candidate"))).alias(f"by_{key_type}")

    return (
        with_candidates.filter("payment_id IS NOT NULL")
        .groupBy("payment_id", "amount")
        .agg(
            get_unique_match("account"),
            get_unique_match("phone"),
            F.max("candidates").alias("most"),
        )
        .selectExpr(
            "payment_id",
            "amount",
            """CASE WHEN by_account IS NOT NULL THEN 'ACCOUNT_REF'
                    WHEN by_phone IS NOT NULL THEN 'PHONE'
                    WHEN most > 1 THEN 'AMBIGUOUS'
                    ELSE 'NONE' END AS matched_by""",
            "coalesce(by_account, by_phone) AS matched_customer_id",
        )
    )


def refund_exposure(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Find leases that are over-credited because dues ignore later refunds."""
    book = LeaseBook.read(spark, source, as_of, policy)
    paid = col("paid_cents")
    net = col("net_cents")
    refunded_book = book.only(
        book.payments.filter("amount < 0").select("customer_id").distinct()
    )
    return refunded_book.positions.filter(net < paid).select(
        "customer_id",
        to_money(paid).alias("paid_to_date"),
        to_money(net).alias("net_paid"),
        to_money(paid - net).alias("overstated_by"),
        col("outstanding_dues").alias("reported_dues"),
        months_owed(date_literal(book.run_date), months_covered(net)).alias(
            "true_dues"
        ),
        (col("is_owned") & (net < col("unlock_cents"))).alias("wrongly_unlocked"),
    )
