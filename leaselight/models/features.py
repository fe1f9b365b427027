"""Build point-in-time lease features as of the start of a month, with next-quarter labels."""

from dataclasses import replace
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, dayofmonth, expr, floor, least, lit

from leaselight.book import LeaseBook
from leaselight.functions import billing
from leaselight.functions.columns import explode_range
from leaselight.functions.dates import (
    date_literal,
    day_of,
    first_of_month,
    month_of,
    months_apart,
    start_of_day,
)
from leaselight.operators.dues import with_dues_status
from leaselight.operators.terms import join_leases
from leaselight.partitioning import spread, task_count
from leaselight.sinks.workspace import checkpoint_dataframe

HORIZON_MONTHS = 3

# Cap a quarter's payments at this many instalments, so that pay-offs do not dominate.
MAX_INSTALMENTS = 6

_LOOKBACKS = (1, 2, 3, 6, 12)

# Aggregates over a lease's payment months. ``age`` is 1 for the month before the cutoff. Only the
# two ``later`` aggregates include months from the cutoff on; to avoid leakage, no feature uses them.
_HISTORY_AGGREGATES = {
    "paid_cents": "max(top_cents) FILTER (WHERE age > 0)",
    "payments": "sum(payments) FILTER (WHERE age > 0)",
    "active_months": "count_if(age > 0 AND cents > 0)",
    "midmonth_share": "avg(paid_midmonth) FILTER (WHERE age > 0)",
    **{
        f"cents_{n}": f"sum(cents) FILTER (WHERE age BETWEEN 1 AND {n})"
        for n in _LOOKBACKS
    },
    **{
        f"active_{n}": f"count_if(age BETWEEN 1 AND {n} AND cents > 0)"
        for n in _LOOKBACKS
    },
    "later_cents": f"sum(cents) FILTER (WHERE age <= 0 AND age > -{HORIZON_MONTHS})",
    "later_paid_cents": f"max(top_cents) FILTER (WHERE age > -{HORIZON_MONTHS})",
}

# History rows are wide, so each counts as this many payment rows when sizing partitions.
_HISTORY_WEIGHT = 3

# Each feature's SQL expression and the range it is clamped to. Features are measured in instalments
# and months, so that models generalise across products.
_FEATURES = {
    "balance": ("(paid_cents - billed_cents) / instalment", -6, 6),
    "left_to_pay": ("(unlock_cents - paid_cents) / instalment", 0, HORIZON_MONTHS),
    "collected": ("paid_cents / instalment / tenure", 0, 1.2),
    "regularity": ("active_months / tenure", 0, 1),
    "piecemeal": ("try_divide(payments, active_months)", 1, 4),
    "midmonth": ("midmonth_share", 0, 1),
    "silence": ("log1p(silent_days)", 0, 6.5),
    "seniority": ("log1p(billed)", 0, 5),
    "not_yet_billed": ("billed = 0", 0, 1),
    "never_paid": ("last_paid_on IS NULL", 0, 1),
    "owner": ("is_owned", 0, 1),
    **{f"ahead_{n}": (f"months_covered - billed >= {n}", 0, 1) for n in (1, 2)},
    **{f"behind_{n}": (f"billed - months_covered >= {n}", 0, 1) for n in (1, 2, 4)},
    **{f"silent_{days}": (f"silent_days > {days}", 0, 1) for days in (35, 65, 125)},
    **{
        f"pace_{n}": (f"cents_{n} / instalment / least(tenure, {n})", 0, 2)
        for n in _LOOKBACKS
    },
    **{f"activity_{n}": (f"active_{n} / least(tenure, {n})", 0, 1) for n in _LOOKBACKS},
}


def _history_task_count(book: LeaseBook, num_rows: int) -> int | None:
    """Return the partition count for ``num_rows`` history rows; ``None`` if the ledger has enough.

    The ledger's partition count scales with the number of payments, but a lease has a history row
    for every quarter since registration, even without payments.
    """
    num_partitions = task_count(book.leases.sparkSession, num_rows * _HISTORY_WEIGHT)
    return num_partitions if (num_partitions or 0) > (book.tasks or 0) else None


def _aggregate_lease_history(
    book: LeaseBook, cutoff: date, quarters: int | None
) -> DataFrame:
    """Compute ``_HISTORY_AGGREGATES`` for each lease and quarterly cutoff after registration."""
    last_cutoff = date_literal(cutoff)
    tenure_quarters = floor(
        (months_apart("registration_date", last_cutoff) - 1) / HORIZON_MONTHS
    ).cast("int")
    quarters_back = explode_range(lit(0), least(tenure_quarters, lit(quarters)))
    num_partitions = _history_task_count(
        book, book.leases.select(quarters_back).count()
    )
    last_paid_on = day_of(F.max("payment_hour"))
    monthly_stats = book.ledger.groupBy(
        "customer_id", month_of("payment_hour").alias("month")
    ).agg(
        F.sum("hour_cents").alias("cents"),
        F.sum("payment_count").alias("payments"),
        F.max("total_cents").alias("top_cents"),
        last_paid_on.alias("last_paid_on"),
        dayofmonth(last_paid_on)
        .between(book.policy.grace_days + 1, book.policy.invoice_day - 1)
        .cast("int")
        .alias("paid_midmonth"),
    )
    term_columns = ("first_month", "first_charge_cents", "emi_cents", "unlock_cents")
    return (
        join_leases(
            spread(monthly_stats, num_partitions, "customer_id"),
            book.leases,
            keep_all_leases=True,
        )
        .withColumn("back", quarters_back)
        .withColumn("cutoff", add_months(last_cutoff, -HORIZON_MONTHS * col("back")))
        .withColumn("age", months_apart("month", "cutoff"))
        .groupBy("customer_id", "cutoff", *term_columns)
        .agg(
            expr("max(last_paid_on) FILTER (WHERE age > 0) AS last_paid_on"),
            *(
                expr(f"coalesce({agg_sql}, 0) AS {name}")
                for name, agg_sql in _HISTORY_AGGREGATES.items()
            ),
        )
    )


def build_examples(
    book: LeaseBook, cutoff: date, quarters: int | None = None
) -> DataFrame:
    """Build point-in-time ``features`` and next-quarter labels for each lease and ``cutoff``.

    The labels are ``actual_instalments``, the number of instalments paid, and ``went_bad``, whether
    arrears reached the exclusion threshold. Examples cover the given cutoff and the starts of the
    preceding ``quarters`` (all by default), and are computed in a single pass over the ledger.
    """
    if cutoff.day != 1:
        raise ValueError("A cutoff must be the 1st of a month")
    book = replace(book, as_of=start_of_day(first_of_month(cutoff, HORIZON_MONTHS)))
    dues_threshold = book.policy.exclusion_dues
    examples = (
        with_dues_status(_aggregate_lease_history(book, cutoff, quarters))
        .withColumn("billed", billing.months_billed(add_months("cutoff", -1)))
        .withColumn("billed_cents", billing.price_of_months("billed"))
        .withColumn("later_covered", billing.months_covered("later_paid_cents"))
        .selectExpr(
            "*",
            "nullif(emi_cents, 0) AS instalment",
            "greatest(billed, 1) AS tenure",
            "datediff(cutoff, coalesce(last_paid_on, first_month)) AS silent_days",
            "greatest(billed - months_covered, 0) AS dues",
            f"greatest(billed + {HORIZON_MONTHS} - later_covered, 0) AS later_dues",
        )
        .selectExpr(
            "customer_id",
            "cutoff",
            "emi_cents",
            f"billed > 0 AND NOT is_owned AND dues < {dues_threshold} AS in_good_standing",
            f"later_dues >= {dues_threshold} AND later_paid_cents < unlock_cents AS went_bad",
            _clamp_sql(
                "actual_instalments", "later_cents / instalment", 0, MAX_INSTALMENTS
            ),
            *(_clamp_sql(name, *feature) for name, feature in _FEATURES.items()),
        )
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return checkpoint_dataframe(assembler.transform(examples).drop(*_FEATURES))


def _clamp_sql(name: str, expression: str, low: float, high: float) -> str:
    return f"least(greatest(double({expression}), {low}), {high}) AS {name}"
