"""A persistent ledger that ingests payments incrementally, at a cost that scales with the batch.

It stores deduplicated payments, partitioned by month and customer bucket, and a running total per
account. A batch reads only the affected buckets, each from the batch's earliest month in it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, lit, pmod, when, xxhash64

from leaselight.functions.columns import cumulative_frame, sum_columns
from leaselight.functions.dates import month_of
from leaselight.functions.money import to_cents
from leaselight.operators.intake import has_required_fields
from leaselight.operators.ledger import hourly_payments
from leaselight.operators.skew import Lookup
from leaselight.partitioning import PartitionSizes, partition_code, spread, task_count
from leaselight.sinks import files
from leaselight.sinks.file_log import input_files
from leaselight.sinks.versioned import Journal, UpsertTable
from leaselight.sinks.workspace import checkpoint_dataframe

# A new ledger gets one bucket per BUCKET_BYTES of source data, capped at MAX_BUCKETS.
BUCKET_BYTES = 16 * 1024**3
MAX_BUCKETS = 1024

PAYMENT_COLUMNS = {
    "payment_id": "bigint",
    "customer_id": "bigint",
    "paid_at": "timestamp_ntz",
    "cents": "bigint",
    "payment_month": "date",
}
BUCKET_COLUMN = {"bucket": "int"}

_TOTAL_COLUMNS = {
    "customer_id": "bigint",
    "payment_count": "bigint",
    "net_cents": "bigint",
    "last_paid_at": "timestamp_ntz",
    **BUCKET_COLUMN,
}


def payment_journal(spark: SparkSession, path: str) -> Journal:
    """Return the deduplicated journal of ``intake.counted_payments`` rows, partitioned by month."""
    return Journal(spark, path, PAYMENT_COLUMNS, ("payment_id",), "payment_month")


def to_journal_entries(payments: DataFrame) -> DataFrame:
    """Drop payments with missing required fields and convert the rest to the journal schema."""
    return (
        payments.filter(has_required_fields())
        .withColumns(
            {"cents": to_cents("amount"), "payment_month": month_of("paid_at")}
        )
        .select(*PAYMENT_COLUMNS)
    )


def get_or_init_bucket_count(
    ledger_dir: str, payments: DataFrame, num_buckets: int | None = None
) -> int:
    """Return the bucket count, fixed on the first call from ``num_buckets`` or the source size."""
    spark = payments.sparkSession
    if markers := files.glob_paths(spark, f"{ledger_dir}/_buckets-*"):
        return int(markers[0].rpartition("-")[2])
    if num_buckets is None:
        source_files = None if payments.isStreaming else input_files(payments)
        num_buckets = min(
            1 + sum(file.size for file in source_files or ()) // BUCKET_BYTES,
            MAX_BUCKETS,
        )
    if not 1 <= num_buckets <= MAX_BUCKETS:
        raise ValueError(f"A ledger has from 1 to {MAX_BUCKETS} buckets")
    files.create_text(spark, f"{ledger_dir}/_buckets-{num_buckets}", "")
    return num_buckets


@dataclass(frozen=True)
class PaymentBatchSummary:
    """Summary of a batch of source payments.

    Attributes:
        accounts: Distinct ``customer_id`` values in the batch, including those of skipped payments.
        buckets: The buckets of those accounts.
        sizes: Incoming row count per journal partition, including duplicates.
    """

    accounts: DataFrame
    buckets: list[int]
    sizes: PartitionSizes


@dataclass(frozen=True)
class AccountChanges:
    """Changed accounts and the data needed to recompute their ledger rows.

    Attributes:
        payers: Totals and the ``revise_from`` timestamp for each account.
        recent: Journal entries covering at least each account's ``revise_from`` month onward.
        buckets: Predicate that prunes a bucketed table to these accounts' buckets.
        partitions: Equivalent predicate for a table also partitioned by ``payment_month``.
    """

    payers: Lookup
    recent: DataFrame
    buckets: Column
    partitions: Column

    @cached_property
    def tasks(self) -> int | None:
        """Number of tasks needed to process these accounts' payments."""
        totals = self.payers.table
        return task_count(
            totals.sparkSession, totals.agg(*sum_columns("payment_count")).first()[0]
        )

    def theirs(self, df: DataFrame, partition_key: str = "customer_id") -> DataFrame:
        return self.payers.joined_to(df, partition_key, "left_semi", self.tasks)

    def hours(self) -> DataFrame:
        """Return the changed accounts' hourly ledger rows from ``revise_from`` onward.

        Running totals are computed backward from the current total to avoid reading older history.
        """
        reverse_window = cumulative_frame(
            Window.partitionBy("customer_id").orderBy(desc("payment_hour"))
        )
        current_totals = self.payers.table.select(
            "customer_id", "net_cents", "revise_from"
        )
        return (
            hourly_payments(self.theirs(self.recent, "payment_id"), tasks=self.tasks)
            .transform(spread, self.tasks, "customer_id")
            .withColumn("paid_since", F.sum("hour_cents").over(reverse_window))
            .join(
                current_totals.hint("broadcast" if self.payers.is_small else "merge"),
                "customer_id",
            )
            .filter("last_paid_at >= revise_from")
            .withColumn("total_before_cents", expr("net_cents - paid_since"))
            .withColumn("total_cents", expr("total_before_cents + hour_cents"))
            .withColumn("payment_month", month_of("payment_hour"))
        )


# Callback for account changes. After a restart it may receive the same changes and label again.
Publisher = Callable[[AccountChanges, str], None]


def _aggregate_totals(
    payments: DataFrame, existing_totals: DataFrame | None = None
) -> DataFrame:
    partial_totals = payments.selectExpr(
        "customer_id",
        "bucket",
        "1L AS payment_count",
        "cents AS net_cents",
        "paid_at AS last_paid_at",
        "paid_at AS revise_from",
    )
    if existing_totals is not None:
        customer_ids = payments.select("customer_id").distinct()
        matched_totals = existing_totals.join(customer_ids, "customer_id", "left_semi")
        partial_totals = partial_totals.unionByName(
            matched_totals, allowMissingColumns=True
        )
    return partial_totals.groupBy("customer_id", "bucket").agg(
        *sum_columns("payment_count", "net_cents"),
        F.max("last_paid_at").alias("last_paid_at"),
        F.min("revise_from").alias("revise_from"),
    )


class AccountLedger:
    """Manages the ``payments`` and ``totals`` tables in one directory."""

    def __init__(self, spark: SparkSession, ledger_dir: str, buckets: int) -> None:
        self.bucket = pmod(xxhash64("customer_id"), lit(buckets)).cast("int")
        self.journal = Journal(
            spark,
            f"{ledger_dir}/payments",
            PAYMENT_COLUMNS | BUCKET_COLUMN,
            key=("payment_id",),
            partition_by="payment_month",
            bucket_by="bucket",
        )
        self.totals = UpsertTable(
            spark,
            f"{ledger_dir}/totals",
            _TOTAL_COLUMNS,
            ("customer_id",),
            bucket_by="bucket",
        )

    def _entries(self, payments: DataFrame) -> DataFrame:
        return to_journal_entries(payments).withColumn("bucket", self.bucket)

    def holds_all(self, payments: DataFrame) -> bool:
        return self.journal.unseen(self._entries(payments)).isEmpty()

    def tally(self, payments: DataFrame, ingest_filter: Column) -> PaymentBatchSummary:
        """Summarize a batch in one scan, before rows matching ``ingest_filter`` are ingested."""
        month = when(ingest_filter & has_required_fields(), month_of("paid_at"))
        partition_cols = ["payment_month", "bucket"]
        counts = checkpoint_dataframe(
            payments.withColumns({"payment_month": month, "bucket": self.bucket})
            .groupingSets(
                [["customer_id"], partition_cols], "customer_id", *partition_cols
            )
            .count()
        )
        code = when(isnotnull("payment_month"), partition_code(*partition_cols)).alias(
            "code"
        )
        partition_counts = (
            counts.filter("bucket IS NOT NULL")
            .select(code, "bucket", "count")
            .collect()
        )
        return PaymentBatchSummary(
            accounts=counts.filter("customer_id IS NOT NULL").select("customer_id"),
            buckets=sorted({row.bucket for row in partition_counts}),
            sizes={
                row.code: row["count"]
                for row in partition_counts
                if row.code is not None
            },
        )

    def admit(
        self,
        payments: DataFrame,
        label: str,
        publish: Publisher,
        partition_sizes: PartitionSizes | None = None,
    ) -> None:
        """Append payments not already in the journal and publish the resulting account changes."""
        self.journal.admit(self._entries(payments), label, partition_sizes)
        self._settle(label, publish)

    def resume(self, publish: Publisher) -> None:
        """Finish processing the last journaled batch if it was interrupted."""
        for label in self.journal.labels()[-1:]:
            self._settle(label, publish)

    def _settle(self, label: str, publish: Publisher) -> None:
        min_month_by_bucket = {
            bucket: month
            for month, bucket in reversed(self.journal.partitions_in(label))
        }
        if not min_month_by_bucket or self.totals.has(label):
            return
        bucket_filter = expr(f"bucket IN ({', '.join(min_month_by_bucket)})")
        map_args = ", ".join(
            f"{bucket}, DATE '{month}'" for bucket, month in min_month_by_bucket.items()
        )
        partition_filter = expr(
            f"payment_month >= try_element_at(map({map_args}), bucket)"
        )
        totals = _aggregate_totals(
            self.journal.admitted(label), self.totals.read().filter(bucket_filter)
        )
        payers = Lookup(totals, ["customer_id"])
        publish(
            AccountChanges(
                payers,
                self.journal.read().filter(partition_filter),
                bucket_filter,
                partition_filter,
            ),
            label,
        )
        # Upsert totals last so that a replayed batch starts from the same totals.
        self.totals.merge(payers.table, label)

    def whole_histories(self, customers: DataFrame) -> AccountChanges:
        """Return account changes covering the full payment history of the given customers."""
        customer_lookup = Lookup(customers.select("customer_id"), ["customer_id"])
        bucket_ids = [
            row[0]
            for row in customer_lookup.table.select(self.bucket).distinct().collect()
        ]
        bucket_filter = col("bucket").isin(bucket_ids)
        entries = self.journal.read().filter(bucket_filter)
        totals = _aggregate_totals(
            customer_lookup.joined_to(entries, "payment_id", "left_semi")
        )
        return AccountChanges(
            Lookup(totals, ["customer_id"]), entries, bucket_filter, bucket_filter
        )
