"""Point-in-time history of each lease, as of each daily run.

A run at 00:00 evaluates a lease on the amount paid so far, which changes only on the day after a
payment. The history is therefore a short series of effective-dated states, or *standings*: an
opening one with nothing paid, and one after each payment hour. Each is valid for a range of run
dates, so replaying five years takes one pass over the ledger instead of a row per lease and day.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    lead,
    least,
    row_number,
)

from leaselight.functions import billing
from leaselight.functions.dates import FAR_FUTURE_DATE, date_literal, month_of
from leaselight.operators.calendar import explode_billing_months
from leaselight.operators.dues import with_dues_status, outstanding_dues
from leaselight.operators.ledger import account_history_window
from leaselight.operators.terms import join_leases
from leaselight.policy import BillingPolicy


def standings(leases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each lease's standings, with dues status and the columns of the source ledger row.

    A lease's ``valid_from`` to ``valid_through`` ranges cover every run date from registration
    onward exactly once. A standing superseded by another payment on the same day has an empty
    range. The ledger columns are null where ``is_opening`` is true.
    """
    window = account_history_window()
    windowed_ledger = ledger.withColumns(
        {
            "hour_number": row_number().over(window),
            "next_hour": lead("payment_hour").over(window),
        }
    )
    # The first ledger row also generates the opening standing, which ends on its payment date.
    is_opening_sql = """explode(CASE WHEN hour_number IS NULL THEN array(true)
                                 WHEN hour_number = 1 THEN array(true, false)
                                 ELSE array(false) END) AS is_opening"""
    ledger_columns = [name for name in ledger.columns if name != "customer_id"]
    return with_dues_status(
        join_leases(windowed_ledger, leases, keep_all_leases=True)
        .selectExpr("*", is_opening_sql)
        .selectExpr(
            *leases.columns,
            *(f"if(is_opening, NULL, {name}) AS {name}" for name in ledger_columns),
            "is_opening",
            "if(is_opening, 0, peak_cents) AS paid_cents",
            "if(is_opening, NULL, date(payment_hour)) AS payment_date",
            "date(if(is_opening, payment_hour, next_hour)) AS valid_through",
        )
        .withColumns(
            {
                "valid_from": greatest(
                    date_add("payment_date", 1), "registration_date"
                ),
                "valid_through": coalesce(
                    "valid_through", date_literal(FAR_FUTURE_DATE)
                ),
            }
        )
    )


def clip_to_run_range(
    lease_standings: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Return standings created or valid in a date range, with their validity clipped to it."""
    start_date = date_literal(first_run)
    end_date = date_literal(last_run)
    has_started = col("is_opening") | (col("payment_date") <= end_date)
    return lease_standings.filter(
        has_started & (col("valid_through") >= start_date)
    ).withColumns(
        {
            "valid_from": greatest("valid_from", start_date),
            "valid_through": least("valid_through", end_date),
        }
    )


def month_closes(lease_standings: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Return dues and tier per lease and billed month, as of 00:00 on the 1st of the next month."""
    start_month = greatest(month_of(date_sub("valid_from", 1)), "first_month")
    month_end_dues = outstanding_dues(
        explode_billing_months(
            lease_standings, start_month, add_months("valid_through", -1)
        )
    )
    return month_end_dues.withColumn("tier", billing.tier("outstanding_dues", policy))
