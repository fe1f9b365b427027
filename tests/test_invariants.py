"""Invariants that must hold for any input, checked on generated tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag

from leaselight import BillingPolicy, LeaseBook, plans, reports
from leaselight.functions.billing import price_of_months
from leaselight.functions.money import to_cents
from leaselight.operators.grace import build_grace_rules
from leaselight.operators.light import parked_credit
from tests.tables import at


@pytest.fixture
def book(spark, awkward):
    return LeaseBook.read(spark, awkward, at("05-05"))


def assert_invariant(df, predicate: str) -> None:
    n_rows, n_violations = df.selectExpr(
        "count(*)", f"count_if(({predicate}) IS NOT TRUE)"
    ).first()
    assert n_rows > 0 and n_violations == 0


def test_payments_never_reduce_coverage_and_refunds_never_increase_it(book):
    hourly_df = book.light_windows().filter("emi_cents > 0")

    assert_invariant(
        hourly_df,
        "(months_covered_after - months_covered_before) * sign(hour_cents) >= 0",
    )


def test_covered_amount_plus_credit_equals_total_paid(book):
    hourly_df = parked_credit(book.light_windows()).filter(
        "emi_cents > 0 AND total_cents >= 0"
    )
    priced_df = hourly_df.withColumn("covered", price_of_months("months_covered_after"))

    assert_invariant(
        priced_df, "covered + credit_cents - total_cents BETWEEN 0 AND emi_cents / 1e7"
    )


def test_attributed_amount_equals_peak_total_capped_at_unlock_price(
    spark, awkward, book
):
    attribution_df = plans.payment_attribution(spark, awkward)
    totals_df = attribution_df.groupBy("customer_id").agg(
        F.sum(to_cents("amount")).alias("cents")
    )

    assert_invariant(
        totals_df.join(book.positions, "customer_id"),
        "cents = least(paid_cents, unlock_cents)",
    )


@pytest.mark.parametrize(
    "policy", [BillingPolicy(), BillingPolicy(grace_days=9, exclusion_dues=3)]
)
def test_grace_periods_are_non_empty_and_disjoint_per_customer(spark, awkward, policy):
    grace_df = LeaseBook.read(spark, awkward, at("05-05"), policy).replay(
        *build_grace_rules(policy)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("light_start_date")
    previous_end_date = coalesce(
        lag("light_end_date").over(customer_window), "free_days_end"
    )

    assert_invariant(
        grace_df.withColumn("lit_until", previous_end_date),
        "lit_until < light_start_date AND light_start_date <= light_end_date",
    )


def test_closing_receivables_reconcile_with_movements_and_balances(spark, awkward):
    assert_invariant(
        reports.receivables_rollforward(spark, awkward),
        "closing = opening + charges - receipts + refunds AND closing = arrears - credit",
    )
