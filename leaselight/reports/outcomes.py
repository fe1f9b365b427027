"""Reports on payment outcomes after grace periods and overdue notices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    last,
    lit,
)

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.columns import cumulative_frame
from leaselight.functions.dates import day_of, midnight, month_of, seconds_between
from leaselight.functions.money import to_money
from leaselight.operators import grace
from leaselight.operators.rules import Rule, RuleSet
from leaselight.operators.settlement import compute_bill_settlements
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source


def grace_outcomes(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return grace days granted and bill settlement counts by month, grace type and product."""
    book = LeaseBook.read(spark, source, as_of, policy)
    grants_df = book.replay(grace.payment_grace(policy), grace.monthly_grace(policy))
    settlements_df = compute_bill_settlements(
        book.leases, book.ledger, book.run_date
    ).select("customer_id", "billing_month", day_of("settled_hour").alias("settled_on"))
    settled_on = col("settled_on")
    grace_end = col("light_end_date")
    return (
        grants_df.join(
            settlements_df.hint("merge"), ["customer_id", "billing_month"], "left"
        )
        .groupBy(
            col("billing_month").alias("grace_month"),
            col("kind").alias("activation_reason"),
            "product_code",
        )
        .agg(
            count("*").alias("grants"),
            F.sum(datediff(grace_end, "light_start_date") + 1).alias("light_days"),
            count_if(settled_on <= grace_end).alias("paid_in_window"),
            count_if(settled_on > grace_end).alias("paid_later"),
            count_if(settled_on.isNull()).alias("unpaid"),
        )
    )


def notice_response(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    response_days: int = 7,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return response counts, amount collected and mean time to pay by month and notice type.

    A payment is attributed only to the customer's latest notice, and only within ``response_days``.
    Notices are forward-filled along a single event timeline per customer, which avoids a join.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    receipt_rule = Rule(
        "RECEIPT", on=col("payment_date"), provided=col("receipt_cents") > 0
    )
    events_df = book.replay(
        grace.overdue_notices(policy), RuleSet([receipt_rule], fires=lit(True))
    )
    timeline_df = events_df.selectExpr(
        "customer_id",
        "trigger_date AS day",
        "if(kind = 'RECEIPT', NULL, trigger_date) AS sent_on",
        "if(kind = 'RECEIPT', NULL, kind) AS message_type",
        "if(kind = 'RECEIPT', receipt_cents, NULL) AS cents",
        "if(kind = 'RECEIPT', first_receipt_at, NULL) AS paid_at",
    )
    # Notices have a null paid_at, so they sort before payments made on the same day.
    window = cumulative_frame(
        Window.partitionBy("customer_id").orderBy("day", "paid_at")
    )
    latest_notice = {
        name: last(name, True).over(window) for name in ("sent_on", "message_type")
    }
    responses_df = (
        timeline_df.withColumns(latest_notice)
        .filter(datediff("day", "sent_on") < response_days)
        .groupBy("customer_id", "sent_on", "message_type")
        .agg(F.sum("cents").alias("cents"), F.min("paid_at").alias("paid_at"))
    )
    hours_to_pay = seconds_between(midnight("sent_on"), "paid_at").cast("double") / 3600
    return responses_df.groupBy(
        month_of("sent_on").alias("notice_month"), "message_type"
    ).agg(
        count("*").alias("notices"),
        count("paid_at").alias("answered"),
        to_money(coalesce(F.sum("cents"), lit(0))).alias("collected"),
        avg(hours_to_pay).alias("mean_hours_to_pay"),
    )
