"""Audits of shared contact details and high-volume payers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, countDistinct, explode, length

from leaselight.functions.text import (
    MIN_PHONE_DIGITS,
    extract_digits,
    email_key,
    phone_key,
)
from leaselight.operators.components import find_connected_components
from leaselight.operators.skew import with_group_totals
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source, read_table


def _get_contact_anchors(customers: DataFrame) -> DataFrame:
    """For each account with a shared phone or email, return the lowest customer ID using each.

    The IDs are returned as ``anchor`` and ``other_anchor``, with ``anchor <= other_anchor``. Using
    one anchor per contact keeps the row count linear instead of generating all account pairs.
    """
    contact_key = explode(array(phone_key("phone_number"), email_key("email")))
    contacts = customers.select("customer_id", contact_key.alias("contact")).dropna(
        subset="contact"
    )
    aggregations = {"lowest": F.min("customer_id"), "sharers": count("*")}
    return (
        with_group_totals(contacts, "contact", aggregations, spread_by="customer_id")
        .filter("sharers > 1")
        .groupBy("customer_id")
        .agg(F.min("lowest").alias("anchor"), F.max("lowest").alias("other_anchor"))
    )


def _find_connected_components(anchors: DataFrame) -> DataFrame:
    """Find each anchored account's component ``root``, iterating only on edges between anchors."""
    edges = anchors.filter("anchor < other_anchor")
    roots = find_connected_components(
        edges.selectExpr("other_anchor AS node", "anchor AS neighbour")
    )
    combined = anchors.selectExpr(
        "customer_id", "anchor", "anchor AS root"
    ).unionByName(roots.withColumnRenamed("node", "anchor"), allowMissingColumns=True)
    with_roots = with_group_totals(
        combined, "anchor", {"root": F.min("root")}, spread_by="customer_id"
    )
    return with_roots.filter("customer_id IS NOT NULL")


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that are transitively linked by shared phone numbers or emails.

    ``is_repeat`` flags an account registered after another in its group, which may indicate an
    excluded customer re-registering to get more free days.
    """
    customers = read_table(spark, source, "customers")
    roots = _find_connected_components(
        checkpoint_dataframe(_get_contact_anchors(customers))
    )
    members = customers.join(roots.hint("merge"), "customer_id", "left").selectExpr(
        "customer_id", "registration_date", "coalesce(root, customer_id) AS group_id"
    )
    aggregations = {
        "group_size": count("*"),
        "first_registered": F.min("registration_date"),
    }
    return with_group_totals(
        members, "group_id", aggregations, "customer_id"
    ).selectExpr(
        "customer_id",
        "group_id",
        "group_size",
        "coalesce(registration_date > first_registered, false) AS is_repeat",
    )


def frequent_payer_phones(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find phone numbers, such as agents', that send at least ``1 / one_in`` of all payments.

    ``payments`` and ``accounts`` are exact counts. Aggregation is staged (by payment, by phone and
    account, then by phone) to avoid shuffling all of a hot key's payments to a single task.
    """
    phone_counts = checkpoint_dataframe(
        read_table(spark, source, "payments")
        .filter("payer_phone IS NOT NULL")
        .select("payment_id", "payer_phone", "customer_id")
        .distinct()
        .groupBy("payer_phone", "customer_id")
        .count()
        .groupBy(extract_digits("payer_phone").alias("phone"))
        .agg(
            F.sum("count").alias("payments"),
            countDistinct("customer_id").alias("accounts"),
        )
    ).filter(length("phone") >= MIN_PHONE_DIGITS)
    total_payments = phone_counts.select(F.sum("payments")).scalar()
    return phone_counts.filter(col("payments") * one_in >= total_payments)
