"""Fixed lease terms derived from the registration date and product: free period and first bill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofmonth,
    last_day,
    trunc,
    when,
)

from leaselight.functions.billing import first_chargeable_day
from leaselight.functions.money import prorate, to_cents
from leaselight.policy import BillingPolicy


def free_period(customers: DataFrame, free_days: int | Column) -> DataFrame:
    """Add ``free_days_end``, the last day of the free period."""
    return customers.withColumn(
        "free_days_end", date_add("registration_date", free_days)
    )


def first_billable_month(customers: DataFrame, stub_days: int | Column) -> DataFrame:
    """Add ``first_month``, its length and its ``first_billable_days``.

    Billing starts in the month in which the free period ends, unless at most ``stub_days`` of that
    month remain. That stub period is never billed, and billing starts with the next full month.
    """
    month_end = last_day("free_days_end")
    starts_same_month = datediff(month_end, "free_days_end") > stub_days
    first_day = when(starts_same_month, first_chargeable_day()).otherwise(
        date_add(month_end, 1)
    )
    month_days = dayofmonth(last_day("first_billed_day"))
    return customers.withColumn("first_billed_day", first_day).withColumns(
        {
            "first_month": trunc("first_billed_day", "month"),
            "first_month_days": month_days,
            "first_billable_days": month_days - dayofmonth("first_billed_day") + 1,
        }
    )


def prorated_first_amount(customers: DataFrame) -> DataFrame:
    """Add ``first_charge_cents``, the instalment prorated to the first month's billable days."""
    charge = prorate(
        col("emi_cents"), col("first_billable_days"), col("first_month_days")
    )
    return customers.withColumn("first_charge_cents", charge)


def with_first_bill(
    leases: DataFrame, free_days: int | Column, stub_days: int | Column
) -> DataFrame:
    """Add the free period, first billable month and prorated first charge.

    Pass ``free_days`` and ``stub_days`` as columns to evaluate several policies in one pass.
    """
    return prorated_first_amount(
        first_billable_month(free_period(leases, free_days), stub_days)
    )


def build_lease_terms(priced_customers: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Return one row per lease, with every column that ``functions.billing`` requires."""
    with_cents = priced_customers.withColumns(
        {"emi_cents": to_cents("monthly_emi"), "unlock_cents": to_cents("unlock_price")}
    )
    return with_first_bill(with_cents, policy.free_days, policy.stub_days)


def join_leases(
    df: DataFrame, leases: DataFrame, keep_all_leases: bool = False
) -> DataFrame:
    """Join each row to its lease, dropping rows for accounts without one.

    Both sides grow with the customer base, so this is always a sort-merge join. If ``df`` comes
    from a per-customer window or aggregate, it is already partitioned and only the leases shuffle.
    """
    return leases.hint("merge").join(
        df, "customer_id", "left" if keep_all_leases else "inner"
    )
