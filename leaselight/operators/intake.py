"""Input validation: assign each row a status that says whether it is accepted and, if not, why."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from leaselight.functions.dates import date_literal, in_time_range, time_literal
from leaselight.functions.money import to_cents
from leaselight.operators.skew import Lookup
from leaselight.partitioning import spread

ACCEPTED = "ACCEPTED"

# Rows with these statuses need correcting. Other unaccepted rows are only dated after the run.
REJECTION_REASONS = (
    "NO_REGISTRATION_DATE",
    "UNKNOWN_PRODUCT",
    "NO_CUSTOMER",
    "NO_TIME",
    "NO_AMOUNT",
    "UNKNOWN_CUSTOMER",
)


def product_pricing(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``monthly_emi`` and ``unlock_price``; null unless the product code matches exactly.

    Spark broadcasts the products table if it is under the session's auto-broadcast threshold.
    """
    return customers.join(products, "product_code", "left")


def validate_customers(
    customers: DataFrame, products: DataFrame, run_date: date
) -> DataFrame:
    """Return all customers with prices and a ``status`` indicating whether they are billable."""
    status = (
        when(isnull("registration_date"), "NO_REGISTRATION_DATE")
        .when(isnull("unlock_price"), "UNKNOWN_PRODUCT")
        .when(col("registration_date") > date_literal(run_date), "NOT_YET_REGISTERED")
        .otherwise(ACCEPTED)
    )
    return product_pricing(customers, products).withColumn("status", status)


def filter_registered_by(customers: DataFrame, run_date: date) -> DataFrame:
    return customers.filter(col("registration_date") <= date_literal(run_date))


def filter_billable_customers(
    customers: DataFrame, products: DataFrame, run_date: date
) -> DataFrame:
    """Return the customers that ``validate_customers`` accepts, allowing predicate pushdown."""
    return filter_registered_by(customers, run_date).join(products, "product_code")


def find_unknown_accounts(payments: DataFrame, customers: DataFrame) -> Lookup:
    """Return a lookup of the customer ids that appear in payments but not in customers.

    Only distinct ids are anti-joined to the customers. This avoids shuffling full payment rows,
    which have long memos and are skewed by customer.
    """
    payer_ids = (
        payments.filter("customer_id IS NOT NULL").select("customer_id").distinct()
    )
    unknown_ids = payer_ids.join(customers, "customer_id", "left_anti")
    return Lookup(unknown_ids.withColumn("is_unknown", lit(True)), ["customer_id"])


def validate_payments(
    payments: DataFrame, unknown_accounts: Lookup, as_of: datetime
) -> DataFrame:
    """Add a ``status`` to every payment, using the lookup from ``find_unknown_accounts``.

    Zero amounts, refunds, late arrivals and payments before registration are all accepted.
    """
    status = (
        when(isnull("customer_id"), "NO_CUSTOMER")
        .when(isnull("paid_at"), "NO_TIME")
        .when(isnull("amount"), "NO_AMOUNT")
        .when(col("is_unknown"), "UNKNOWN_CUSTOMER")
        .when(col("paid_at") >= time_literal(as_of), "AFTER_RUN")
        .otherwise(ACCEPTED)
    )
    flagged = unknown_accounts.joined_to(payments, "payment_id", "left")
    return flagged.withColumn("status", status).drop("is_unknown")


def validate_suspect_payments(
    payments: DataFrame, unknown_accounts: Lookup, as_of: datetime
) -> DataFrame:
    """Validate a prefiltered set of payments that includes every rejected payment.

    If the unknown accounts are too large to broadcast, the prefilter keeps most valid payments,
    and their long memos, out of the shuffle.
    """
    return validate_payments(
        unknown_accounts.thinned(payments, sparing=~has_required_fields()),
        unknown_accounts,
        as_of,
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("status") == ACCEPTED)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the validated customers or payments that need correcting, with their ``reason``."""
    return validated.filter(col("status").isin(*REJECTION_REASONS)).withColumnRenamed(
        "status", "reason"
    )


def has_required_fields() -> Column:
    """Return whether a payment has a customer id, a timestamp and an amount."""
    return expr(
        "customer_id IS NOT NULL AND paid_at IS NOT NULL AND amount IS NOT NULL"
    )


def counted_payments(
    payments: DataFrame,
    as_of: datetime | None = None,
    *extra_columns: str,
    tasks: int | None = None,
) -> DataFrame:
    """Return complete, deduplicated payments made before ``as_of``, with the amount as ``cents``.

    Rows that share a payment id are duplicates; only the selected columns are compared. Shuffling
    on the payment id balances the ``tasks``, however many payments one account has.
    """
    filtered = payments.filter(has_required_fields())
    if as_of is not None:
        filtered = filtered.filter(in_time_range("paid_at", None, as_of))
    cents = to_cents("amount").alias("cents")
    projected = filtered.select(
        "payment_id", "customer_id", "paid_at", cents, *extra_columns
    )
    return spread(projected, tasks, "payment_id").distinct()


def get_incoming_payments(
    payments: DataFrame, as_of: datetime | None = None, tasks: int | None = None
) -> DataFrame:
    """Return the ``counted_payments`` with a positive amount."""
    return counted_payments(payments.filter("amount > 0"), as_of, tasks=tasks)
