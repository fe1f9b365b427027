"""Derive each lease's outstanding dues and delinquency status from its payments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, datediff, when

from leaselight.functions import billing
from leaselight.functions.dates import date_literal
from leaselight.operators.calendar import calendar_end
from leaselight.operators.terms import join_leases
from leaselight.policy import BillingPolicy


def with_dues_status(leases: DataFrame) -> DataFrame:
    """Add ``is_owned``, ``months_covered`` and ``first_unpaid_month`` based on ``paid_cents``.

    The last two are null for a lease with no instalment, since it never accrues dues.
    """
    with_coverage = leases.withColumns(
        {
            "is_owned": col("paid_cents") >= col("unlock_cents"),
            "months_covered": billing.months_covered("paid_cents"),
        }
    )
    return with_coverage.withColumn(
        "first_unpaid_month", billing.first_unpaid_month("months_covered")
    )


def positions(leases: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Join all leases to per-payer ``paid_cents`` (0 for non-payers) and add their dues status."""
    return with_dues_status(
        join_leases(payment_totals, leases, keep_all_leases=True).fillna(
            0, "paid_cents"
        )
    )


def outstanding_dues(calendar: DataFrame) -> DataFrame:
    """Add ``months_billed`` and ``outstanding_dues``, in months, for each ``billing_month``."""
    return calendar.withColumns(
        {
            "months_billed": billing.months_billed("billing_month"),
            "outstanding_dues": billing.months_owed("billing_month"),
        }
    )


def next_month_lookahead(calendar: DataFrame, run_date: date) -> DataFrame:
    """Add next month's start date, months billed and dues; null in the calendar's last month.

    The values are derived from the current row, so no window function is needed.
    """
    has_next = col("billing_month") < date_literal(calendar_end(run_date))
    next_month = add_months("billing_month", 1)
    return calendar.withColumns(
        {
            "next_month": when(has_next, next_month),
            "next_months_billed": when(has_next, billing.months_billed(next_month)),
            "next_month_dues": when(has_next, billing.months_owed(next_month)),
        }
    )


def delinquency_status(
    leases: DataFrame, run_date: date, policy: BillingPolicy
) -> DataFrame:
    """Add the run month's ``outstanding_dues``, ``tier`` and ``is_excluded`` (from grace)."""
    with_dues = leases.withColumn(
        "outstanding_dues", billing.months_owed(date_literal(run_date))
    )
    return with_dues.withColumns(
        {
            "tier": billing.tier("outstanding_dues", policy),
            "is_excluded": col("is_owned")
            | (col("outstanding_dues") >= policy.exclusion_dues),
        }
    )


def first_missed_month(leases: DataFrame, run_date: date) -> DataFrame:
    """Add ``first_missed_month`` and ``days_overdue``; null if owned or nothing is due."""
    today = date_literal(run_date)
    month = col("first_unpaid_month")
    missed_month = when(~col("is_owned") & (month <= today), month)
    return leases.withColumns(
        {
            "first_missed_month": missed_month,
            "days_overdue": datediff(today, missed_month) + 1,
        }
    )
