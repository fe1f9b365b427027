"""Snapshot closing balances so that hourly and daily jobs do not reprocess closed months.

Later runs need only each account's net total, peak total and last payment time, which the snapshot
stores. Jobs sharing the output directory start from it automatically and produce the same results
from one row per account plus subsequent payments.

Each snapshot also records its input files. If a job finds a closed month's payment in any other
file, it re-aggregates that account and writes a new snapshot for later runs to reuse. The source
must therefore retain data for closed months.
"""

from dataclasses import replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.dates import in_time_range, first_of_month, start_of_day
from leaselight.functions.money import MONEY, to_money
from leaselight.jobs.outputs import Outputs
from leaselight.operators import ledger
from leaselight.operators.intake import counted_payments, has_required_fields
from leaselight.operators.skew import Lookup
from leaselight.partitioning import task_count_for_table
from leaselight.sinks.file_log import InputFile, input_files
from leaselight.sinks.run_log import labelled_time, format_path_timestamp
from leaselight.sinks.versioned import SnapshotTable, Version
from leaselight.sources import Source, read_table

_BALANCE_COLUMNS = {
    "customer_id": "bigint",
    "net_paid": MONEY,
    "peak_paid": MONEY,
    "last_paid_at": "timestamp_ntz",
    "last_received_at": "timestamp_ntz",
}


def _get_balances_table(outputs: Outputs) -> SnapshotTable:
    path = f"{outputs.folder}/closing_balances"
    return SnapshotTable(outputs.spark, path, _BALANCE_COLUMNS, key=("customer_id",))


def _aggregate_balances(payments: DataFrame, closed_at: datetime) -> DataFrame:
    last_received = F.max("received_at").alias("received_at")
    num_tasks = task_count_for_table(payments)
    valid_payments = counted_payments(
        payments, closed_at, "received_at", tasks=num_tasks
    )
    hourly_totals = ledger.hourly_payments(
        valid_payments, last_received, tasks=num_tasks
    )
    hourly_ledger = ledger.cumulative_payments(hourly_totals, num_tasks)
    return hourly_ledger.groupBy("customer_id").agg(
        to_money(F.sum("hour_cents")).alias("net_paid"),
        to_money(F.max("total_cents")).alias("peak_paid"),
        F.max("last_paid_at").alias("last_paid_at"),
        F.max("received_at").alias("last_received_at"),
    )


def _write_balances(
    balances: DataFrame,
    closed_at: datetime,
    source_files: frozenset[InputFile] | None,
    outputs: Outputs,
) -> Version:
    """Write a balance snapshot with its own file log, so concurrent jobs cannot mix file lists."""
    table = _get_balances_table(outputs)
    label = f"{format_path_timestamp(closed_at)}_{uuid4().hex}"
    outputs.file_log(f"close_{label}").record(source_files)
    table.replace(balances, label)
    return next(version for version in table.versions() if version.label == label)


def close_books(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    open_months: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate closed-month payments per account into ``closing_balances`` and return that table.

    The run's month and the preceding ``open_months`` stay open because they often receive late
    payments. Later runs benefit from the snapshot only if they read payments directly from files.
    """
    closed_at = start_of_day(first_of_month(as_of, -open_months))
    payments = read_table(spark, source, "payments")
    outputs = Outputs(spark, output_dir)
    version = _write_balances(
        _aggregate_balances(payments, closed_at),
        closed_at,
        input_files(payments),
        outputs,
    )
    return _get_balances_table(outputs).read_version(version)


def _merge_late_payments(
    payments: DataFrame, snapshot: Version, closed_at: datetime, outputs: Outputs
) -> Version | None:
    """Return a snapshot including any late payments, or ``None`` if new files can't be detected."""
    file_log = outputs.file_log(f"close_{snapshot.label}")
    (batch,) = file_log.arrivals(payments)
    if batch.files is None:
        return None
    late_payments = batch.rows.filter(
        has_required_fields() & in_time_range("paid_at", None, closed_at)
    )
    if late_payments.isEmpty():
        return snapshot
    changed_accounts = Lookup(
        late_payments.select("customer_id").distinct(), ["customer_id"]
    )
    unchanged = changed_accounts.joined_to(
        _get_balances_table(outputs).read_version(snapshot), "customer_id", "left_anti"
    )
    recomputed = _aggregate_balances(
        changed_accounts.joined_to(payments, "payment_id", "left_semi"), closed_at
    )
    return _write_balances(
        unchanged.unionByName(recomputed),
        closed_at,
        file_log.recorded() | batch.files,
        outputs,
    )


def _to_synthetic_payments(balances: DataFrame) -> DataFrame:
    """Build synthetic payments that reproduce each account's peak total, then its net total."""
    return balances.selectExpr(
        "customer_id",
        f"""stack(2, if(peak_paid > net_paid, last_paid_at - INTERVAL 1 HOUR, last_paid_at),
                    peak_paid,
                    last_paid_at,
                    cast(nullif(net_paid - peak_paid, 0) AS {MONEY})) AS (paid_at, amount)""",
    )


def resume_from_last_close(
    book: LeaseBook,
    outputs: Outputs,
    since: datetime,
    landed_by: datetime | None = None,
) -> LeaseBook:
    """Return a book with closed months pre-aggregated that yields the same events from ``since``.

    The book is returned unchanged if no snapshot has a cutoff at or before ``since``, or if the
    snapshot includes payments received at or after ``landed_by``.
    """
    table = _get_balances_table(outputs)
    snapshots = [
        (labelled_time(version.label.split("_")[0]), version)
        for version in table.versions()
    ]
    closed_at, snapshot = max(
        (entry for entry in snapshots if entry[0] <= since), default=(None, None)
    )
    if snapshot is None or not (
        snapshot := _merge_late_payments(book.payments, snapshot, closed_at, outputs)
    ):
        return book
    balances = table.read_version(snapshot)
    if (
        landed_by
        and not balances.filter(
            ~in_time_range("last_received_at", None, landed_by)
        ).isEmpty()
    ):
        return book
    open_month_payments = book.payments.filter(
        ~in_time_range("paid_at", None, closed_at)
    )
    payments = open_month_payments.unionByName(
        _to_synthetic_payments(balances), allowMissingColumns=True
    )
    return replace(book, payments=payments)
