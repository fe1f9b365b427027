"""Determine when each bill was paid in full."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lag, lead, least, when

from leaselight.functions import billing
from leaselight.functions.columns import explode_range
from leaselight.functions.dates import date_literal
from leaselight.operators.calendar import with_instalment_details
from leaselight.operators.ledger import account_history_window
from leaselight.operators.terms import join_leases


def compute_bill_settlements(
    leases: DataFrame, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Return every charge up to the run month, with the ``settled_hour`` when it was fully paid.

    Each ledger row is exploded into the bills it settles. A lease's last row also yields its open
    bills, with a null ``settled_hour``. This avoids a range join between bills and payments.
    """
    window = account_history_window()
    windowed_ledger = ledger.withColumns(
        {
            "earlier_peak": lag("peak_cents").over(window),
            "next_hour": lead("payment_hour").over(window),
        }
    )
    with_counts = join_leases(
        windowed_ledger, leases.filter("emi_cents > 0"), keep_all_leases=True
    ).withColumns(
        {
            "billed": billing.instalments_billed(date_literal(run_date)),
            "settled_before": billing.instalments_settled("earlier_peak"),
            "settled": billing.instalments_settled("peak_cents"),
        }
    )
    last_instalment = least("billed", when(isnotnull("next_hour"), col("settled")))
    bills = with_counts.withColumn(
        "instalment_number", explode_range(col("settled_before") + 1, last_instalment)
    )
    is_settled = col("instalment_number") <= col("settled")
    return (
        with_instalment_details(bills)
        .filter("charge_cents != 0")
        .withColumn("settled_hour", when(is_settled, col("payment_hour")))
    )
