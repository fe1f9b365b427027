"""Incremental aggregates. Each batch's new records are aggregated into the affected groups."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from leaselight.defaults import RUN_TIME
from leaselight.functions.billing import last_day_covered
from leaselight.functions.columns import sum_columns
from leaselight.functions.dates import minutes_interval, month_of, in_dates
from leaselight.functions.money import MONEY, to_money
from leaselight.jobs.accounts import AccountChanges, to_journal_entries, payment_journal
from leaselight.jobs.outputs import Outputs
from leaselight.operators.calls import is_accepted
from leaselight.operators.dues import with_dues_status
from leaselight.operators.intake import has_required_fields
from leaselight.operators.ledger import hourly_payments
from leaselight.operators.terms import join_leases
from leaselight.partitioning import spread, task_count, task_count_for_table
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.session import run_concurrently
from leaselight.sinks.append_only import AppendOnlyTable
from leaselight.sinks.versioned import Journal, UpsertTable
from leaselight.sinks.workspace import resolve_output_folder
from leaselight.sources import Source, stream_table
from leaselight.sources.schemas import SCHEMAS, get_column_types
from leaselight.streaming.leases import LeaseStream
from leaselight.streaming.runner import CATCH_UP, Pace, run_stream

_HOURLY_COLUMNS = {
    "customer_id": "bigint",
    "payment_hour": "timestamp_ntz",
    "hour_amount": MONEY,
    "payment_count": "bigint",
    "last_paid_at": "timestamp_ntz",
    "payment_month": "date",
}

_BALANCE_COLUMNS = {
    "customer_id": "bigint",
    "payment_count": "bigint",
    "net_paid": MONEY,
    "last_paid_at": "timestamp_ntz",
    "months_covered": "int",
    "is_unlocked": "boolean",
    "paid_through": "date",
}

_FAILURE_COLUMNS = {
    "window_start": "timestamp_ntz",
    "calls": "bigint",
    "failed": "bigint",
    "failure_rate": "double",
    "is_outage": "boolean",
}

_CALL_COLUMNS = get_column_types("device_calls", "call_id", "called_at", "http_status")


def _merge_aggregates(
    existing_df: DataFrame,
    new_df: DataFrame,
    keys: list[str],
    *agg_exprs: Column,
    tasks: int | None = None,
) -> DataFrame:
    """Re-aggregate the groups in ``new_df`` together with their rows in ``existing_df``."""
    matched_df = existing_df.join(new_df.select(*keys), keys, "left_semi")
    combined_df = new_df.unionByName(matched_df, allowMissingColumns=True)
    return spread(combined_df, tasks, *keys).groupBy(*keys).agg(*agg_exprs)


def stream_hourly_payments(
    spark: SparkSession,
    source: Source,
    lateness_minutes: int = 120,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain payment totals per customer and clock hour in the ``hourly_payments`` table.

    A payment received more than ``lateness_minutes`` after it was made is written to
    ``late_payments`` instead. Lateness is based on the row's timestamps, not on stream progress.
    """
    folder = resolve_output_folder(spark, output_dir)
    key = ("customer_id", "payment_hour")
    month_col = "payment_month"
    journal = payment_journal(spark, f"{folder}/hourly_payments_ledger")
    hourly_table = UpsertTable(
        spark, f"{folder}/hourly_payments", _HOURLY_COLUMNS, key, month_col
    )
    late_columns = SCHEMAS["payments"] | {month_col: "date"}
    late_table = AppendOnlyTable(
        spark, f"{folder}/late_payments", late_columns, ("payment_id",), month_col
    )
    is_late = col("received_at") > col("paid_at") + minutes_interval(lateness_minutes)

    def upsert_hourly_totals(batch_df: DataFrame, label: str) -> None:
        new_payments = journal.admit(
            to_journal_entries(batch_df.filter(~is_late)), label
        )
        tasks = task_count_for_table(new_payments)
        new_totals = hourly_payments(new_payments, tasks=tasks)
        derived_columns = {
            "hour_amount": to_money("hour_cents"),
            month_col: month_of("payment_hour"),
        }
        totals = _merge_aggregates(
            hourly_table.read().filter(in_dates(month_col, journal.periods_in(label))),
            new_totals.withColumns(derived_columns),
            [*key, month_col],
            F.sum("hour_amount").cast(MONEY).alias("hour_amount"),
            F.sum("payment_count").alias("payment_count"),
            F.max("last_paid_at").alias("last_paid_at"),
            tasks=tasks,
        )
        hourly_table.in_tasks(tasks).merge(totals, label)

    def append_late_payments(batch_df: DataFrame) -> None:
        late_payments = batch_df.filter(is_late).withColumn(
            month_col, month_of("paid_at")
        )
        counts_by_month = dict(late_payments.groupBy(month_col).count().collect())
        tasks = task_count(spark, sum(counts_by_month.values()))
        deduplicated = spread(late_payments, tasks, "payment_id").distinct()
        late_table.in_tasks(tasks).append_new(
            deduplicated, in_dates(month_col, counts_by_month)
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            lambda: upsert_hourly_totals(batch_df, label),
            lambda: append_late_payments(batch_df),
        )

    payments = stream_table(spark, source, "payments", pace.files_per_batch).filter(
        has_required_fields()
    )
    run_stream(payments, process_batch, folder, "stream_hourly_payments", pace)
    return hourly_table.read().drop(month_col)


def stream_account_balances(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain each lease's net total and paid-through date in the ``account_balances`` table.

    This replaces the accounts feed, which lags by hours. Payments made at or after ``as_of`` are
    skipped; pass ``datetime.max`` for a stream that runs indefinitely. The ledger's ``buckets``
    count is fixed on the first run and is sized from the source by default.
    """
    outputs = Outputs(spark, output_dir)
    path = f"{outputs.folder}/account_balances"
    table = UpsertTable(spark, path, _BALANCE_COLUMNS, ("customer_id",))

    def upsert_balances(changes: AccountChanges, leases: DataFrame, label: str) -> None:
        totals = changes.payers.table.withColumnRenamed("net_cents", "paid_cents")
        has_end_date = ~col("is_owned") & (col("months_covered") > 0)
        balance_columns = {
            "net_paid": to_money("paid_cents"),
            "is_unlocked": col("is_owned"),
            "paid_through": when(has_end_date, last_day_covered("months_covered")),
        }
        table.merge(
            with_dues_status(join_leases(totals, leases)).withColumns(balance_columns),
            label,
        )

    stream = LeaseStream(
        "stream_account_balances",
        source,
        as_of,
        policy,
        outputs,
        buckets,
        upsert_balances,
    )
    stream.run(pace)
    return table.read()


def stream_api_failure_rate(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the device API failure rate per sliding window in the ``api_failure_rate`` table.

    Windows are one hour long and slide every 15 minutes. A window in which more than half of the
    calls failed is flagged as an outage.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = UpsertTable(
        spark, f"{folder}/api_failure_rate", _FAILURE_COLUMNS, ("window_start",)
    )
    call_columns = _CALL_COLUMNS | {"call_month": "date"}
    journal = Journal(
        spark, f"{folder}/call_ledger", call_columns, ("call_id",), "call_month"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_counts = (
            journal.admit(batch_df, label)
            .groupBy(
                window("called_at", "60 minutes", "15 minutes").start.alias(
                    "window_start"
                )
            )
            .agg(count("*").alias("calls"), count_if(~is_accepted()).alias("failed"))
        )
        totals = _merge_aggregates(
            table.read(), new_counts, ["window_start"], *sum_columns("calls", "failed")
        )
        derived_columns = (
            "failed / calls AS failure_rate",
            "failed * 2 > calls AS is_outage",
        )
        table.merge(totals.selectExpr("*", *derived_columns), label)

    calls = stream_table(spark, source, "device_calls", pace.files_per_batch).select(
        *_CALL_COLUMNS, month_of("called_at").alias("call_month")
    )
    run_stream(calls, process_batch, folder, "stream_api_failure_rate", pace)
    return table.read()
