"""Jobs that update tables incrementally by merging changes since the last run."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from leaselight.book import LeaseBook
from leaselight.defaults import LOAD_ENDS, RETRY_UPDATES, STATE_DATES
from leaselight.functions.dates import in_time_range, start_of_day
from leaselight.functions.money import MONEY, to_money
from leaselight.jobs.accounts import (
    AccountLedger,
    AccountChanges,
    get_or_init_bucket_count,
)
from leaselight.jobs.outputs import Outputs
from leaselight.operators import timeline
from leaselight.operators.calls import PAYLOAD_KEY, aggregate_payload_attempts
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sinks.run_log import labelled_time, format_path_timestamp
from leaselight.sinks.versioned import UpsertTable
from leaselight.sinks.workspace import checkpoint_dataframe, resolve_output_folder
from leaselight.sources import Source, read_table

_LEDGER_COLUMNS = {
    "customer_id": "bigint",
    "payment_hour": "timestamp_ntz",
    "hour_amount": MONEY,
    "payment_count": "bigint",
    "cumulative_paid": MONEY,
    "last_load": "int",
    "payment_month": "date",
}

_STATE_COLUMNS = {
    "customer_id": "bigint",
    "is_on": "boolean",
    "state_since": "date",
    "on_until": "date",
    "state_change": "string",
}

_QUEUE_COLUMNS = {
    "customer_id": "bigint",
    "payment_hour": "timestamp_ntz",
    "attempts": "bigint",
    "first_called_at": "timestamp_ntz",
    "last_called_at": "timestamp_ntz",
    "last_status": "int",
}


def hourly_ledger_merge(
    spark: SparkSession,
    source: Source,
    load_ends: Sequence[datetime] = LOAD_ENDS,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge incremental payment loads into ``hourly_ledger`` and return the table.

    A load contains every unmerged payment received before its end time, however late it became
    visible. A late-arriving payment updates its own hour and the customer's running totals for all
    later hours. ``last_load`` is the sequence number of the latest load that updated a row.

    Fully merged files are not reread, and the merge never reads the target table: updated hours
    are computed from ``merged_payments``, whose number of ``buckets`` is fixed on the first run.
    """
    payments = read_table(spark, source, "payments")
    outputs = Outputs(spark, output_dir)
    folder = f"{outputs.folder}/merged_payments"
    key = ("customer_id", "payment_hour")
    account_ledger = AccountLedger(
        spark, folder, get_or_init_bucket_count(folder, payments, buckets)
    )
    path = f"{outputs.folder}/hourly_ledger"
    table = UpsertTable(spark, path, _LEDGER_COLUMNS, key, partition_by="payment_month")

    def upsert_changes(changes: AccountChanges, label: str) -> None:
        derived_columns = {
            "hour_amount": to_money("hour_cents"),
            "cumulative_paid": to_money("total_cents"),
            "last_load": lit(int(label.partition("-")[2])),
        }
        table.merge(changes.hours().withColumns(derived_columns), label)

    account_ledger.resume(upsert_changes)
    file_log = outputs.file_log("hourly_ledger_merge")
    (new_input,) = file_log.arrivals(payments)
    for start, end in pairwise([None, *sorted(set(load_ends))]):
        load_payments = new_input.rows.filter(in_time_range("received_at", start, end))
        previous_labels = account_ledger.journal.labels()
        is_rerun = any(
            label.startswith(format_path_timestamp(end)) for label in previous_labels
        )
        if not (is_rerun and account_ledger.holds_all(load_payments)):
            account_ledger.admit(
                load_payments,
                f"{format_path_timestamp(end)}-{len(previous_labels) + 1}",
                upsert_changes,
            )
    file_log.record(
        new_input.files_without(~in_time_range("received_at", None, max(load_ends)))
    )
    return table.read().drop("payment_month")


def with_state_change(states: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Add a ``state_change`` column comparing each device's current state with its stored state."""
    previous_states = stored_states.selectExpr("customer_id", "is_on AS was_on")
    state_change = (
        when(isnull("was_on"), "NEW")
        .when(col("is_on") == col("was_on"), "UNCHANGED")
        .when(col("is_on"), "SWITCHED_ON")
        .otherwise("SWITCHED_OFF")
    )
    joined = states.join(previous_states.hint("merge"), "customer_id", "left")
    return joined.withColumn("state_change", state_change)


def device_state_upsert(
    spark: SparkSession,
    source: Source,
    run_dates: Sequence[date] = STATE_DATES,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert ``device_state`` for each run date in order and return the table.

    Each row records whether a device should be on, since and until when, and the change from the
    previous run date. Only changed rows are written, and dates the table has reached are skipped.
    """
    book = LeaseBook.read(spark, source, start_of_day(max(run_dates)), policy)
    path = f"{resolve_output_folder(spark, output_dir)}/device_state"
    table = UpsertTable(spark, path, _STATE_COLUMNS, key=("customer_id",))
    pending_times = _get_pending_times(table, [start_of_day(day) for day in run_dates])
    intervals = (
        checkpoint_dataframe(book.spells) if len(pending_times) > 1 else book.spells
    )
    for run_time in pending_times:
        stored_states = table.read()
        states = with_state_change(
            timeline.get_device_states(intervals, run_time.date()), stored_states
        )
        table.revise(stored_states, states, format_path_timestamp(run_time))
    return table.read()


def activation_retry_queue(
    spark: SparkSession,
    source: Source,
    run_times: Sequence[datetime] = RETRY_UPDATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain ``retry_queue``, the payloads that the device API has rejected and never accepted.

    Calls can be logged arbitrarily late, so each run re-evaluates every payload against its full
    call history. Only changes are written: new failures are inserted, retried payloads are updated
    and accepted payloads are deleted.
    """
    call_log = read_table(spark, source, "device_calls")
    path = f"{resolve_output_folder(spark, output_dir)}/retry_queue"
    table = UpsertTable(spark, path, _QUEUE_COLUMNS, key=PAYLOAD_KEY)
    for run_time in _get_pending_times(table, run_times):
        attempts = aggregate_payload_attempts(
            call_log.filter(in_time_range("called_at", None, run_time))
        )
        table.revise(
            table.read(),
            attempts.filter("acceptances = 0"),
            format_path_timestamp(run_time),
        )
    return table.read()


def _get_pending_times(
    table: UpsertTable, run_times: Sequence[datetime]
) -> list[datetime]:
    """Return the sorted run times after the table's high-water mark, read from its merge labels."""
    high_water_mark = max(map(labelled_time, table.labels()), default=datetime.min)
    truncated_times = {run_time.replace(microsecond=0) for run_time in run_times}
    return sorted(
        run_time for run_time in truncated_times if run_time > high_water_mark
    )
