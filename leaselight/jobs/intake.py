"""Ingest customers and payments, and quarantine rows that are invalid for billing."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_DATE, RUN_TIME
from leaselight.functions.dates import month_of
from leaselight.jobs.outputs import Outputs
from leaselight.operators import intake
from leaselight.session import run_concurrently
from leaselight.sinks.append_only import AppendOnlyTable
from leaselight.sinks.versioned import SnapshotTable
from leaselight.sources import Source, read_tables, require_unique
from leaselight.sources.schemas import SCHEMAS, get_column_types

# The ledger stores only billing columns. Receipts, phone numbers and memos stay in the source table.
_LEDGER_COLUMNS = get_column_types(
    "payments", "payment_id", "customer_id", "paid_at", "amount", "received_at"
)


def _quarantine(validated: DataFrame, table: AppendOnlyTable, job_name: str) -> None:
    """Append a job's deduplicated rejected rows, with all source columns and the rejection reason."""
    table.section("job_name", job_name).append_new(
        intake.filter_rejected(validated).distinct()
    )


def quarantine_customers(
    customers: DataFrame,
    products: DataFrame,
    run_date: date,
    outputs: Outputs,
    job_name: str,
) -> None:
    validated = intake.validate_customers(customers, products, run_date)
    _quarantine(validated, outputs.rejected_customers, job_name)


def quarantine_payments(
    payments: DataFrame,
    customers: DataFrame,
    as_of: datetime,
    outputs: Outputs,
    job_name: str,
    accounts: DataFrame | None = None,
) -> None:
    """Quarantine invalid payments. Pass the ``accounts`` they reference to save a payments scan."""
    unknown_accounts = intake.find_unknown_accounts(
        payments if accounts is None else accounts, customers
    )
    validated = intake.validate_suspect_payments(payments, unknown_accounts, as_of)
    _quarantine(validated, outputs.rejected_payments, job_name)


def quarantine_new_rejects(book: LeaseBook, outputs: Outputs, job_name: str) -> None:
    """Quarantine new invalid rows. Every billing job runs this alongside its main work.

    Each job validates a payment file once, regardless of its rows' timestamps, so the hourly job
    validates only a small fraction of the table. Customers are revalidated whenever the customer
    data or product prices change.
    """
    file_log = outputs.file_log(f"{job_name}_screening")

    def revalidate_customers() -> None:
        if any(new_inputs := file_log.arrivals(book.customers, book.products)):
            quarantine_customers(
                book.customers, book.products, book.run_date, outputs, job_name
            )
            file_log.record(*(new_input.files for new_input in new_inputs))

    def validate_new_payments() -> None:
        for new_input in filter(None, file_log.arrivals(book.payments)):
            quarantine_payments(
                new_input.rows, book.customers, book.as_of, outputs, job_name
            )
            file_log.record(new_input.files)

    run_concurrently(outputs.spark, revalidate_customers, validate_new_payments)


def customer_intake(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Join customers to product prices, validate them, and return each customer's status.

    Accepted customers overwrite ``accepted_customers``; those without a registration date or a
    known product go to ``rejected_customers``. Duplicate keys fail the job before any write.
    """
    customers, products = read_tables(spark, source, "customers", "products")
    run_concurrently(
        spark,
        lambda: require_unique(customers, "customers", "customer_id"),
        lambda: require_unique(products, "products", "product_code"),
    )
    outputs = Outputs(spark, output_dir)
    table = SnapshotTable(
        spark,
        f"{outputs.folder}/accepted_customers",
        SCHEMAS["customers"] | SCHEMAS["products"],
        key=("customer_id",),
    )
    validated = intake.validate_customers(customers, products, run_date)
    run_concurrently(
        spark,
        lambda: table.replace(intake.filter_accepted(validated), run_date.isoformat()),
        lambda: _quarantine(validated, outputs.rejected_customers, "customer_intake"),
    )
    return validated.select(
        "customer_id",
        "registration_date",
        "product_code",
        "monthly_emi",
        "unlock_price",
        "status",
    )


def payment_intake(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Load valid source payments into the ledger, and return each payment's status and copy count.

    Accepted payments are deduplicated and appended to ``payment_ledger``, partitioned by payment
    month. Those without a known customer, a timestamp or an amount go to ``rejected_payments``.
    """
    payments, customers = read_tables(spark, source, "payments", "customers")
    outputs = Outputs(spark, output_dir)
    ledger = AppendOnlyTable(
        spark,
        f"{outputs.folder}/payment_ledger",
        _LEDGER_COLUMNS | {"payment_month": "date"},
        key=("payment_id",),
        partition_by="payment_month",
    )
    unknown_accounts = intake.find_unknown_accounts(payments, customers)
    deduplicated = payments.groupBy(*_LEDGER_COLUMNS).agg(count("*").alias("copies"))
    validated = intake.validate_payments(deduplicated, unknown_accounts, as_of)
    accepted = intake.filter_accepted(validated).withColumn(
        "payment_month", month_of("paid_at")
    )
    suspect_source_rows = intake.validate_suspect_payments(
        payments, unknown_accounts, as_of
    )
    run_concurrently(
        spark,
        lambda: ledger.append_new(accepted),
        lambda: _quarantine(
            suspect_source_rows, outputs.rejected_payments, "payment_intake"
        ),
    )
    return validated.select(
        "payment_id", "customer_id", "paid_at", "amount", "copies", "status"
    )
