"""Transforms for the message gateway log, which has one row per SMS or email delivery attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from leaselight.operators.dispatch import MESSAGE_KEY


def _has_status(status: str) -> Column:
    return col("delivery_status").eqNullSafe(status)


def is_delivered() -> Column:
    """Return whether a delivery receipt confirms the attempt; false if there is no receipt."""
    return _has_status("DELIVERED")


def deduplicate_attempts(message_log: DataFrame) -> DataFrame:
    """Deduplicate the message log. Rows that share an attempt ID are exact duplicates."""
    return message_log.distinct()


def aggregate_message_attempts(message_log: DataFrame) -> DataFrame:
    """Aggregate delivery attempts to one row per message."""
    return (
        deduplicate_attempts(message_log)
        .groupBy(*MESSAGE_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(is_delivered()).alias("deliveries"),
            F.min(when(is_delivered(), col("attempted_at"))).alias(
                "first_delivered_at"
            ),
            bool_or(_has_status("WITHHELD")).alias("is_withheld"),
            bool_or(_has_status("NO_RECIPIENT")).alias("lacks_recipient"),
        )
    )
