"""Column expressions for per-lease billing calculations.

These expressions read the columns provided by ``operators.terms.build_lease_terms``. All are
closed-form, so jobs can compute amounts owed without building a customer-by-month calendar.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    last_day,
    least,
    lit,
    when,
)

from leaselight.functions.columns import (
    ColumnOrName,
    as_column,
    clamp_non_negative,
    integer_divide,
)
from leaselight.functions.dates import months_apart
from leaselight.policy import BillingPolicy

# A total that is short by no more than 0.0000001 of an instalment still covers the month.
TOLERANCE_PARTS = 10_000_000

# Cap on month counts: far beyond any valid date, but still fits in a 32-bit integer.
MAX_MONTHS = 2_000_000_000

TIERS = ("CURRENT", "DUE", "FINAL_NOTICE", "RECOVERY", "OWNED")
EXCLUDED_TIERS = ("FINAL_NOTICE", "RECOVERY")


def _when_billable(value: Column) -> Column:
    return when(col("emi_cents") != 0, value)


def _whole_instalments(cents: Column) -> Column:
    """Return the number of full instalments in an amount, or null if the instalment is zero."""
    return integer_divide(cents, _when_billable(col("emi_cents")))


def months_covered(paid_cents: ColumnOrName) -> Column:
    """Return the months covered by a cumulative amount: the first charge, then whole instalments.

    The count is not capped at the lease term. It is null once the first charge is paid for a
    product with no instalment, because that lease is covered indefinitely.
    """
    remaining_cents = as_column(paid_cents) - col("first_charge_cents")
    tolerance = integer_divide(col("emi_cents"), lit(TOLERANCE_PARTS))
    num_months = least(
        _whole_instalments(remaining_cents + tolerance) + 1, lit(MAX_MONTHS)
    )
    return (
        when(remaining_cents < 0, 0)
        .when(remaining_cents >= 0, _when_billable(num_months))
        .cast("int")
    )


def first_unpaid_month(covered_months: ColumnOrName) -> Column:
    """Return the first unpaid month, given the number of covered months.

    The result is null if the date would fall after the year 9999.
    """
    num_months = as_column(covered_months)
    max_offset = expr("(9999 - year(first_month)) * 12 + 12 - month(first_month)")
    return when(num_months <= max_offset, add_months("first_month", num_months))


def last_day_covered(covered_months: ColumnOrName) -> Column:
    """Return the day before ``first_unpaid_month``, or null if that day is out of range."""
    return last_day(first_unpaid_month(as_column(covered_months) - 1))


def months_billed(month: ColumnOrName) -> Column:
    """Return the number of months billed through ``month``. Billing continues after ownership."""
    return clamp_non_negative(months_apart("first_month", month) + 1)


def months_owed(
    month: ColumnOrName, covered_months: ColumnOrName = "months_covered"
) -> Column:
    """Return the dues: the number of months billed through ``month`` that are not covered."""
    return clamp_non_negative(months_billed(month) - as_column(covered_months))


def price_of_months(num_months: ColumnOrName) -> Column:
    """Return the cost of the first ``num_months`` billed months, ignoring the unlock price."""
    num_months = as_column(num_months)
    price = col("first_charge_cents") + (num_months - 1) * col("emi_cents")
    return when(num_months > 0, price).otherwise(0)


def cumulative_charge(instalment: ColumnOrName) -> Column:
    """Return the total charged through the given instalment, capped at the unlock price."""
    return least(price_of_months(instalment), "unlock_cents")


def instalment_charge(instalment: ColumnOrName) -> Column:
    """Return the charge for the given instalment number (1-based)."""
    return cumulative_charge(instalment) - cumulative_charge(as_column(instalment) - 1)


def instalment_month(instalment: ColumnOrName) -> Column:
    return add_months("first_month", as_column(instalment) - 1)


def first_instalment_reaching(total_cents: ColumnOrName) -> Column:
    """Return the first instalment at which cumulative charges reach the given positive total."""
    remaining_cents = clamp_non_negative(
        as_column(total_cents) - col("first_charge_cents")
    )
    return (_whole_instalments(remaining_cents + col("emi_cents") - 1) + 1).cast("int")


def instalment_count() -> Column:
    """Return the total number of instalments to ownership, or 0 if the product has none."""
    return coalesce(first_instalment_reaching("unlock_cents"), lit(0))


def instalments_billed(month: ColumnOrName) -> Column:
    return least(months_billed(month), instalment_count())


def instalments_settled(paid_cents: ColumnOrName) -> Column:
    """Return the number of instalments an amount pays in full (no tolerance), oldest first."""
    paid = as_column(paid_cents)
    settled_count = first_instalment_reaching(clamp_non_negative(paid) + 1) - 1
    return when(paid >= col("unlock_cents"), instalment_count()).otherwise(
        settled_count
    )


def first_chargeable_day() -> Column:
    return date_add("free_days_end", 1)


def due_date(month: ColumnOrName) -> Column:
    """Return a bill's due date: the first chargeable day of its month."""
    return greatest(month, first_chargeable_day())


def tier(dues: ColumnOrName, policy: BillingPolicy) -> Column:
    """Classify a lease into one of ``TIERS`` by months owed and the ``is_owned`` column."""
    dues = as_column(dues)
    return (
        when(col("is_owned"), "OWNED")
        .when(dues == 0, "CURRENT")
        .when(dues < policy.exclusion_dues, "DUE")
        .when(dues < policy.recovery_dues, "FINAL_NOTICE")
        .otherwise("RECOVERY")
    )
