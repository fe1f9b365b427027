"""Month-partitioned history tables that can be backfilled for any range of months."""

from datetime import date, datetime, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, countDistinct, lit

from leaselight.book import LeaseBook
from leaselight.defaults import LEDGER_START_DATE, RUN_TIME
from leaselight.functions.dates import first_of_month, month_of
from leaselight.functions.money import MONEY, to_money
from leaselight.jobs.events import ALL_JOBS, job_events
from leaselight.operators.bills import BILL_KINDS
from leaselight.operators.calendar import explode_billing_months
from leaselight.operators.standings import clip_to_run_range
from leaselight.partitioning import (
    PartitionSizes,
    partition_code,
    spread,
    task_count_for_table,
)
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sinks.run_log import format_path_timestamp
from leaselight.sinks.versioned import MonthlyTable
from leaselight.sinks.workspace import resolve_output_folder, stage_as_parquet
from leaselight.sources import Source

_DUES_COLUMNS = {
    "customer_id": "bigint",
    "billing_month": "date",
    "paid_to_date": MONEY,
    "outstanding_dues": "int",
    "tier": "string",
}

_EVENT_COLUMNS = {
    "job_name": "string",
    "customer_id": "bigint",
    "kind": "string",
    "trigger_time": "timestamp_ntz",
    "billing_month": "date",
    "light_start_date": "date",
    "light_end_date": "date",
    "amount_due": MONEY,
    "trigger_month": "date",
}

# Each standing row fans out into many events, which a task buffers until it has shuffled them.
_STANDINGS_PER_FILE = 25_000

# Standings columns that no rule reads. Spark cannot prune columns across the staging write.
_UNUSED_BY_RULES = (
    "monthly_emi",
    "unlock_price",
    "first_billed_day",
    "first_month_days",
    "first_billable_days",
    "hour_cents",
    "payment_count",
    "last_paid_at",
    "receipt_cents",
    "first_receipt_at",
    "peak_cents",
)


def dues_history(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    first_month: date = date.min,
    last_month: date | None = None,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each lease's outstanding dues at every month-end close, based on payments made by then.

    Overwrites the given months of ``dues_history`` (all closed months by default).
    Returns the full table.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    table = MonthlyTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/dues_history",
        _DUES_COLUMNS,
        key=("customer_id", "billing_month"),
        partition_by="billing_month",
    )
    last_closed_month = first_of_month(book.run_date, -1)
    month_range = first_of_month(first_month), min(
        last_month or last_closed_month, last_closed_month
    )
    month_closes = book.month_closes.withColumn("paid_to_date", to_money("paid_cents"))
    table.replace_months(month_closes, *month_range, build=format_path_timestamp(as_of))
    return table.read()


def _split_month_range(
    start_month: date, end_month: date, months_per_step: int
) -> list[tuple[date, date]]:
    """Split a month range into batches. Months before the ledger start date go in the first batch."""
    if months_per_step < 1:
        raise ValueError("months_per_step must be at least 1")
    batches = []
    while start_month <= end_month:
        batch_end = min(
            first_of_month(max(start_month, LEDGER_START_DATE), months_per_step - 1),
            end_month,
        )
        batches.append((start_month, batch_end))
        start_month = first_of_month(batch_end, 1)
    return batches


def _build_monthly_events(
    book: LeaseBook, standings: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    last_day = min(first_of_month(last_month, 1) - timedelta(days=1), book.run_date)
    events = job_events(standings, ALL_JOBS, first_month, last_day, book.policy)
    return events.withColumn("trigger_month", month_of("trigger_date"))


def _estimate_event_counts(standings: DataFrame, run_date: date) -> list[Row]:
    """Estimate the number of ``events`` per ``month`` without evaluating the rules.

    Assumes each standing produces a full set of bills for every month it overlaps. The estimate is
    only used to size tasks.
    """
    month_spans = clip_to_run_range(standings, date.min, run_date).groupBy(
        month_of(coalesce("payment_date", "valid_from")).alias("first"),
        month_of("valid_through").alias("last"),
    )
    return (
        explode_billing_months(month_spans.count(), col("first"), col("last"))
        .groupBy(col("billing_month").alias("month"))
        .agg((F.sum("count") * len(BILL_KINDS)).alias("events"))
        .withColumn("code", partition_code("month"))
        .collect()
    )


def _get_partition_sizes(
    estimates: list[Row], first_month: date = date.min, last_month: date = date.max
) -> PartitionSizes:
    return {
        row.code: row.events
        for row in estimates
        if first_month <= row.month <= last_month
    }


def _compute_control_totals(history: DataFrame, num_tasks: int | None) -> DataFrame:
    # Nearly every row has a different customer, so map-side aggregation would only waste memory.
    repartitioned = spread(history, num_tasks, "trigger_month", "customer_id")
    aggregations = F.count("*").alias("row_count"), countDistinct("customer_id").alias(
        "customer_count"
    )
    return repartitioned.groupBy("trigger_month", "kind").agg(*aggregations)


def outbox_backfill(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    first_month: date = date.min,
    last_month: date | None = None,
    months_per_step: int = 24,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the history of all instructions and messages, for audit or after a rule change.

    Overwrites the given months of ``outbox_history`` (all by default) without modifying the live
    outboxes. Months are committed in batches of ``months_per_step``, all derived from the same
    ledger. Restarting an interrupted run with the same arguments resumes with the remaining batches.

    Returns control totals per month and kind, computed from the written table.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    table = MonthlyTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/outbox_history",
        _EVENT_COLUMNS,
        key=("customer_id", "kind", "trigger_time"),
        partition_by="trigger_month",
        spread_by="customer_id",
    )
    build_id = sha256(
        repr((as_of, first_month, last_month, policy)).encode()
    ).hexdigest()[:12]
    month_range = first_of_month(first_month), first_of_month(
        last_month or book.run_date
    )
    commit_counts = {
        batch: table.times_replaced(*batch, build_id)
        for batch in _split_month_range(*month_range, months_per_step)
    }
    # After a completed build all batches have the same commit count, so a rerun rebuilds them all.
    pending_batches = [
        batch
        for batch, count in commit_counts.items()
        if count == min(commit_counts.values())
    ]
    # The history stores no names or addresses, so null out string columns before staging.
    string_columns = [
        name for name, dtype in book.standings.dtypes if dtype == "string"
    ]
    standings = book.standings.withColumns(
        dict.fromkeys(string_columns, lit(None).cast("string"))
    )
    standings = stage_as_parquet(standings.drop(*_UNUSED_BY_RULES), _STANDINGS_PER_FILE)
    estimates = _estimate_event_counts(standings, book.run_date)
    for batch in pending_batches:
        events = _build_monthly_events(book, standings, *batch)
        sizes = _get_partition_sizes(estimates, *batch)
        table.in_tasks(task_count_for_table(events, sizes), sizes).replace_months(
            events, *batch, build_id
        )
    history = table.read()
    return _compute_control_totals(
        history, task_count_for_table(history, _get_partition_sizes(estimates))
    )
