"""Sessionization of partial payments that a customer makes in quick succession."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, window

from leaselight.functions.columns import preceding_frame, cumulative_frame, sum_columns
from leaselight.functions.dates import (
    truncate_to_hour,
    minutes_interval,
    month_of,
    start_of_day,
    time_literal,
)
from leaselight.functions.money import to_money
from leaselight.jobs.accounts import to_journal_entries, payment_journal
from leaselight.partitioning import spread, task_count_for_table
from leaselight.sinks.versioned import UpsertTable
from leaselight.sinks.workspace import resolve_output_folder
from leaselight.sources import Source, stream_table
from leaselight.streaming.runner import CATCH_UP, Pace, run_stream

_SESSION_KEY = ("customer_id", "first_paid_at", "last_paid_at")
_SESSION_COLUMNS = {
    "customer_id": "bigint",
    "first_paid_at": "timestamp_ntz",
    "last_paid_at": "timestamp_ntz",
    "payment_count": "bigint",
    "cents": "bigint",
    "end_month": "date",
}


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_paid_at").alias("first_paid_at"),
        F.max("last_paid_at").alias("last_paid_at"),
        *sum_columns("payment_count", "cents"),
    ).select(
        *_SESSION_KEY,
        "payment_count",
        "cents",
        month_of("last_paid_at").alias("end_month"),
    )


def merge_sessions(
    existing_sessions: DataFrame,
    new_payments: DataFrame,
    gap_minutes: int,
    tasks: int | None = None,
) -> DataFrame:
    """Merge new payments with existing sessions and return the resulting sessions.

    Payments in the same tumbling window of ``gap_minutes`` always share a session, so they are
    pre-aggregated by window. This limits skew: however many payments an account makes, a single
    task sorts only a few dozen rows per day for it.
    """
    slot = window("paid_at", f"{gap_minutes} minutes").start.alias("slot")
    windowed_payments = new_payments.select("customer_id", "paid_at", "cents", slot)
    single_payment_sessions = spread(
        windowed_payments, tasks, "customer_id", "slot"
    ).selectExpr(
        "*", "paid_at AS first_paid_at", "paid_at AS last_paid_at", "1 AS payment_count"
    )
    partial_sessions = _aggregate_sessions(
        single_payment_sessions.groupBy("customer_id", "slot")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_paid_at")
    session_expiry = F.max("last_paid_at").over(
        preceding_frame(customer_window)
    ) + minutes_interval(gap_minutes)
    return _aggregate_sessions(
        spread(partial_sessions.unionByName(existing_sessions), tasks, "customer_id")
        .withColumn("follows_gap", col("first_paid_at") > session_expiry)
        .withColumn(
            "session", count_if("follows_gap").over(cumulative_frame(customer_window))
        )
        .groupBy("customer_id", "session")
    )


def stream_payment_sessions(
    spark: SparkSession,
    source: Source,
    gap_minutes: int = 30,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Group each customer's payments into sessions in the ``payment_sessions`` table.

    A payment extends a session if it is made within ``gap_minutes`` of the previous payment; a
    late-arriving payment can merge two sessions. ``crosses_hour`` flags sessions that fire the
    hourly trigger more than once. Sessions are partitioned by end month, so a batch reads only the
    partitions it could affect.
    """
    folder = resolve_output_folder(spark, output_dir)
    journal = payment_journal(spark, f"{folder}/session_ledger")
    sessions = UpsertTable(
        spark, f"{folder}/payment_sessions", _SESSION_COLUMNS, _SESSION_KEY, "end_month"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_payments = journal.admit(batch_df, label)
        if months := journal.periods_in(label):
            min_end_month = month_of(
                time_literal(start_of_day(min(months))) - minutes_interval(gap_minutes)
            )
            recent_sessions = sessions.read().filter(col("end_month") >= min_end_month)
            existing_sessions = recent_sessions.join(
                new_payments.select("customer_id").distinct(),
                "customer_id",
                "left_semi",
            )
            tasks = task_count_for_table(new_payments)
            merged_sessions = merge_sessions(
                existing_sessions, new_payments, gap_minutes, tasks
            )
            sessions.in_tasks(tasks).revise(existing_sessions, merged_sessions, label)

    payments = stream_table(spark, source, "payments", pace.files_per_batch)
    journal_entries = to_journal_entries(payments.filter("amount > 0"))
    run_stream(journal_entries, process_batch, folder, "stream_payment_sessions", pace)
    return sessions.read().select(
        *_SESSION_KEY,
        "payment_count",
        to_money("cents").alias("amount"),
        (col("first_paid_at") < truncate_to_hour("last_paid_at")).alias("crosses_hour"),
    )
