"""Audits of customer message delivery."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lit, struct, when

from leaselight.book import LeaseBook
from leaselight.defaults import MESSAGE_LOG_START, RUN_TIME, WARNINGS_AUDIT_START
from leaselight.functions.columns import sum_columns
from leaselight.functions.dates import (
    day_of,
    in_time_range,
    in_date_range,
    start_of_day,
)
from leaselight.jobs.events import MESSAGE_JOBS, job_events
from leaselight.operators.deliveries import (
    deduplicate_attempts,
    is_delivered,
    aggregate_message_attempts,
)
from leaselight.operators.dispatch import MESSAGE_KEY, messages
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source, read_table


def message_reconciliation(
    spark: SparkSession,
    source: Source,
    first_day: date = MESSAGE_LOG_START,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Report the delivery status of every expected or attempted bill, notice and milestone.

    ``status`` flags messages that the rules do not require (``NOT_DUE``), that never reached a
    gateway (``NEVER_SENT``) or that were delivered more than once (``DELIVERED_TWICE``). The rest
    are ``DELIVERED``, ``WITHHELD``, ``NO_RECIPIENT`` or ``UNDELIVERED``.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    events = job_events(book.standings, MESSAGE_JOBS, first_day, book.run_date, policy)
    expected = messages(events).select(*MESSAGE_KEY, lit(True).alias("is_due"))
    message_log = read_table(spark, source, "message_log")
    attempts = aggregate_message_attempts(
        message_log.filter(in_date_range("trigger_date", first_day, book.run_date))
    )
    return expected.join(attempts, list(MESSAGE_KEY), "full").selectExpr(
        *MESSAGE_KEY,
        """CASE WHEN is_due IS NULL THEN 'NOT_DUE'
                WHEN attempts IS NULL THEN 'NEVER_SENT'
                WHEN deliveries > 1 THEN 'DELIVERED_TWICE'
                WHEN deliveries = 1 THEN 'DELIVERED'
                WHEN is_withheld THEN 'WITHHELD'
                WHEN lacks_recipient THEN 'NO_RECIPIENT'
                ELSE 'UNDELIVERED' END AS status""",
        "coalesce(attempts, 0) AS attempts",
        "first_delivered_at",
    )


def switch_off_warnings(
    spark: SparkSession,
    source: Source,
    first_day: date = WARNINGS_AUDIT_START,
    as_of: datetime = RUN_TIME,
    warning_days: int = 30,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Check whether the customer received an overdue notice before each unit switch-off.

    ``verdict`` is ``WARNED`` if a notice was delivered in the preceding ``warning_days``,
    ``UNREACHED`` if all attempts in that period failed, and ``NOT_WARNED`` if there were none.
    Attempts are pre-aggregated by day to bound the join fan-out regardless of gateway retries.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    off_dates = book.spells.select(
        "customer_id", date_add("spell_end", 1).alias("off_date")
    )
    switch_offs = off_dates.filter(in_date_range("off_date", first_day, book.run_date))
    notices = read_table(spark, source, "message_log").filter(
        col("message_type").isin([notice.message_type for notice in policy.notices])
        & in_time_range(
            "attempted_at",
            start_of_day(first_day - timedelta(days=warning_days)),
            as_of,
        )
    )
    delivery = when(
        is_delivered(), struct("attempted_at", "attempt_id", "message_type")
    )
    daily_attempts = (
        deduplicate_attempts(notices)
        .groupBy(
            col("customer_id").alias("warned_id"), day_of("attempted_at").alias("day")
        )
        .agg(count("*").alias("attempts"), F.max(delivery).alias("latest"))
    )
    is_same_customer = col("warned_id") == col("customer_id")
    in_warning_period = datediff("off_date", "day").between(1, warning_days)
    return (
        switch_offs.join(
            daily_attempts.hint("merge"), is_same_customer & in_warning_period, "left"
        )
        .groupBy("customer_id", "off_date")
        .agg(*sum_columns("attempts"), F.max("latest").alias("latest"))
        .selectExpr(
            "customer_id",
            "off_date",
            """CASE WHEN latest IS NOT NULL THEN 'WARNED'
                    WHEN attempts > 0 THEN 'UNREACHED'
                    ELSE 'NOT_WARNED' END AS verdict""",
            "attempts",
            "latest.attempted_at AS last_warned_at",
            "latest.message_type AS last_warning_type",
        )
    )
