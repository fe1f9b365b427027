"""Shared logic for lease streams: the payment ledger, lease terms and input validation."""

from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from leaselight.functions.dates import in_time_range
from leaselight.jobs.accounts import (
    BUCKET_COLUMN,
    AccountLedger,
    AccountChanges,
    get_or_init_bucket_count,
)
from leaselight.jobs.intake import quarantine_customers, quarantine_payments
from leaselight.jobs.outputs import Outputs
from leaselight.operators.intake import product_pricing, filter_registered_by
from leaselight.operators.terms import build_lease_terms
from leaselight.partitioning import spread, task_count_for_table
from leaselight.policy import BillingPolicy
from leaselight.session import run_concurrently
from leaselight.sinks.file_log import FileLog
from leaselight.sinks.versioned import UpsertTable
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source, read_table, read_tables, stream_table
from leaselight.streaming.runner import Pace, run_stream

# Callback that receives the account changes, the leases of those accounts, and the batch label.
LeasePublisher = Callable[[AccountChanges, DataFrame, str], None]

# The terms are null for a customer who cannot be billed.
_CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "account_number": "string",
    "registration_date": "date",
    "free_days_end": "date",
    "first_month": "date",
    "first_charge_cents": "bigint",
    "emi_cents": "bigint",
    "unlock_cents": "bigint",
    **BUCKET_COLUMN,
}


class LeaseStream:
    """Passes every lease whose payments or terms have changed to the ``publish`` callback.

    State tables are stored in ``<name>_ledger``. They include a snapshot of customer terms,
    bucketed like the ledger, which is refreshed and validated only when its source files change.
    A payment that arrives before its customer record therefore stays in the ledger and is
    published once that record arrives. A lease removed from the source keeps its last known terms.
    """

    def __init__(
        self,
        name: str,
        source: Source,
        as_of: datetime,
        policy: BillingPolicy,
        outputs: Outputs,
        buckets: int | None,
        publish: LeasePublisher,
    ) -> None:
        self.name = name
        self.source = source
        self.as_of = as_of
        self.policy = policy
        self.spark = outputs.spark
        self.outputs = outputs
        self.publish = publish
        folder = f"{outputs.folder}/{name}_ledger"
        buckets = get_or_init_bucket_count(
            folder, read_table(self.spark, source, "payments"), buckets
        )
        self.ledger = AccountLedger(self.spark, folder, buckets)
        self.copied_files = FileLog(self.spark, f"{folder}/copied_files")
        self.customers = UpsertTable(
            self.spark,
            f"{folder}/customers",
            _CUSTOMER_COLUMNS,
            key=("customer_id",),
            bucket_by="bucket",
        )

    def run(self, pace: Pace) -> None:
        payments = stream_table(
            self.spark, self.source, "payments", pace.files_per_batch
        )
        folder = self.outputs.folder
        self._renew_customers()
        run_stream(payments, self._take, folder, self.name, pace, self._renew_customers)

    def _publish(
        self, changes: AccountChanges, label: str, customers: DataFrame | None = None
    ) -> None:
        if customers is None:
            customers = self.customers.read().filter(changes.buckets)
        leases = filter_registered_by(customers, self.as_of.date()).filter(
            "unlock_cents IS NOT NULL"
        )
        self.publish(changes, changes.theirs(leases), label)

    def _take(self, batch_df: DataFrame, label: str) -> None:
        # Every action on a micro-batch, even a count, re-reads all of its columns.
        is_before_cutoff = in_time_range("paid_at", None, self.as_of)
        stats = self.ledger.tally(batch_df, is_before_cutoff)

        def ingest_payments() -> None:
            self.ledger.admit(
                batch_df.filter(is_before_cutoff), label, self._publish, stats.sizes
            )

        def quarantine_invalid_payments() -> None:
            customers = self.customers.read()
            bucket_customers = customers.filter(customers.bucket.isin(stats.buckets))
            # IDs alone compress so well that Spark would otherwise compare millions in one task.
            bucket_customers = spread(
                bucket_customers,
                task_count_for_table(batch_df, stats.sizes),
                "customer_id",
            )
            quarantine_payments(
                batch_df,
                bucket_customers,
                self.as_of,
                self.outputs,
                self.name,
                stats.accounts,
            )

        run_concurrently(self.spark, ingest_payments, quarantine_invalid_payments)

    def _renew_customers(self) -> None:
        customers, products = read_tables(
            self.spark, self.source, "customers", "products"
        )
        file_changes = self.copied_files.arrivals(customers, products)
        if not any(file_changes):
            return
        terms = build_lease_terms(product_pricing(customers, products), self.policy)
        current_terms = terms.withColumn("bucket", self.ledger.bucket).select(
            *_CUSTOMER_COLUMNS
        )
        as_of_date = self.as_of.date()
        run_concurrently(
            self.spark,
            lambda: self._adopt(current_terms),
            lambda: quarantine_customers(
                customers, products, as_of_date, self.outputs, self.name
            ),
        )
        self.copied_files.record(*(change.files for change in file_changes))

    def _adopt(self, current_terms: DataFrame) -> None:
        """Publish new or changed customers, and only then upsert them into the snapshot."""
        label = f"customers-{uuid4().hex}"
        changed_terms = current_terms
        if self.customers.versions():
            changed_terms = checkpoint_dataframe(
                current_terms.exceptAll(self.customers.read())
            )
            if changed_terms.isEmpty():
                return
        if self.ledger.journal.versions():
            self._publish(
                self.ledger.whole_histories(changed_terms), label, changed_terms
            )
        self.customers.merge(changed_terms, label)
