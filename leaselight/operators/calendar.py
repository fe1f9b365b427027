"""Monthly billing calendars and instalment schedules for leases."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, datediff, dayofmonth, last_day, least, lit

from leaselight.functions import billing
from leaselight.functions.columns import explode_range, clamp_non_negative
from leaselight.functions.dates import (
    date_literal,
    day_of,
    first_of_month,
    month_of,
    months_apart,
)
from leaselight.policy import BillingPolicy

# A new customer's first bill can be up to this many months ahead.
MONTHS_AHEAD = 2


def lease_month_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by billing month."""
    return Window.partitionBy("customer_id").orderBy("billing_month")


def explode_billing_months(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one per ``billing_month``, from ``start`` through the month of ``end``.

    ``start`` must be the first day of a month.
    """
    exploded = df.withColumn(
        "months_on", explode_range(lit(0), months_apart(start, end))
    )
    return exploded.withColumn("billing_month", add_months(start, "months_on")).drop(
        "months_on"
    )


def calendar_end(run_date: date) -> date:
    return first_of_month(run_date, MONTHS_AHEAD)


def billing_calendar(leases: DataFrame, run_date: date) -> DataFrame:
    """Return a row per lease and ``billing_month`` from registration to two months past the run."""
    return explode_billing_months(
        leases, month_of("registration_date"), date_literal(calendar_end(run_date))
    )


def billable_days(calendar: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Add ``month_days``, ``billable_days`` (days after the free period) and ``is_billable``."""
    month_end = last_day("billing_month")
    month_days = dayofmonth(month_end)
    days = clamp_non_negative(least(month_days, datediff(month_end, "free_days_end")))
    return calendar.withColumns(
        {
            "month_days": month_days,
            "billable_days": days,
            "is_billable": days > policy.stub_days,
        }
    )


def sum_monthly_payments(payments: DataFrame) -> DataFrame:
    """Sum valid payments by customer and calendar month (``billing_month``)."""
    return payments.groupBy(
        "customer_id", month_of("paid_at").alias("billing_month")
    ).agg(
        F.sum("cents").alias("month_cents"),
        F.sum(clamp_non_negative("cents")).alias("receipt_cents"),
        day_of(F.min("paid_at")).alias("first_payment_date"),
    )


def monthly_payments(calendar: DataFrame, payments: DataFrame) -> DataFrame:
    """Add monthly payment totals and ``first_payment_date``, keeping months with no payments."""
    totals = sum_monthly_payments(payments).hint("merge")
    joined = calendar.join(totals, ["customer_id", "billing_month"], "left")
    return joined.fillna(0, ["month_cents", "receipt_cents"])


def with_instalment_details(instalments: DataFrame) -> DataFrame:
    """Add the billing month, due date and charge for each row's ``instalment_number``."""
    month = billing.instalment_month("instalment_number")
    return instalments.withColumns(
        {
            "billing_month": month,
            "due_date": billing.due_date(month),
            "charge_cents": billing.instalment_charge("instalment_number"),
        }
    )


def build_instalment_schedule(
    leases: DataFrame, through: date | None = None
) -> DataFrame:
    """Return one row per instalment until payoff, or up to the month of ``through`` if earlier."""
    if through is None:
        last_instalment = billing.instalment_count()
    else:
        last_instalment = billing.instalments_billed(date_literal(through))
    return with_instalment_details(
        leases.withColumn("instalment_number", explode_range(lit(1), last_instalment))
    )
