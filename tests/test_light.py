"""Tests for the light windows computed from payments."""

from decimal import Decimal

import pytest

from leaselight import LeaseBook, plans
from leaselight.operators.light import WINDOW_COLUMNS, parked_credit
from tests.tables import (
    at,
    make_customer,
    day,
    make_payment,
    make_product,
    rows,
    write_tables,
)

# (registration date, prior amount, payment date, amount) -> (months covered before and after,
# credit in cents, start rule, light start and end dates, days of light). An instalment is 4,350.00.
CASES = {
    "while free": (
        ("04-23", None, "04-28", "8000"),
        (0, 2, 252742, 5, "05-24", "06-30", 38),
    ),
    "on the 1st": (
        ("04-23", "1122.58", "06-01", "4350"),
        (1, 2, 0, 3, "06-06", "06-30", 25),
    ),
    "on the 5th": (
        ("04-23", "1122.58", "06-05", "4350"),
        (1, 2, 0, 3, "06-06", "06-30", 25),
    ),
    "on the 6th": (
        ("04-23", "1122.58", "06-06", "4350"),
        (1, 2, 0, 4, "07-01", "06-30", 0),
    ),
    "late, for two": (
        ("04-23", "1122.58", "06-10", "8700"),
        (1, 3, 0, 4, "07-01", "07-31", 31),
    ),
    "all arrears": (
        ("04-23", "1122.58", "07-10", "8700"),
        (1, 3, 0, 2, "07-10", "07-31", 22),
    ),
    "some arrears": (
        ("04-23", "1122.58", "07-10", "4350"),
        (1, 2, 0, 2, "07-10", "06-30", 0),
    ),
    "in advance": (
        ("04-23", "1122.58", "05-28", "4350"),
        (1, 2, 0, 6, "06-01", "06-30", 30),
    ),
    "short": (
        ("04-23", "1122.58", "05-28", "4349.99"),
        (1, 1, 434999, 6, "06-01", "05-31", 0),
    ),
    "paid off": (
        ("04-23", None, "06-10", "261000"),
        (0, 60, 322742, 1, "05-24", None, None),
    ),
    "after a stub": (
        ("04-25", None, "05-10", "4350"),
        (0, 1, 0, 6, "06-01", "06-30", 30),
    ),
    "with credit": (
        ("04-23", "5000", "05-28", "4350"),
        (1, 2, 387742, 6, "06-01", "06-30", 30),
    ),
}


@pytest.fixture(scope="module")
def latest_windows(spark, tmp_path_factory):
    customers, payments = [], []
    for customer_id, ((registered_on, prior_amount, paid_on, amount), _) in enumerate(
        CASES.values()
    ):
        customers.append(make_customer(customer_id, registered_on))
        payments += [
            make_payment(customer_id, "04-26", prior_amount),
            make_payment(customer_id, f"{paid_on} 14:20", amount),
        ]
    source = write_tables(
        tmp_path_factory.mktemp("light"), customers=customers, payments=payments
    )
    windows = parked_credit(
        LeaseBook.read(spark, source, at("08-01")).light_windows(at("04-27"))
    )
    return dict(zip(CASES, windows.orderBy("customer_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_windows_match_hand_calculated_values(latest_windows, case):
    months_before, months_after, credit, rule, start, end, days = CASES[case][1]
    window = latest_windows[case]

    assert (window.months_covered_before, window.months_covered_after) == (
        months_before,
        months_after,
    )
    assert (window.credit_cents, window.start_rule, window.days_of_light) == (
        credit,
        rule,
        days,
    )
    assert (window.light_start_date, window.light_end_date) == (day(start), day(end))
    assert window.activates == (days != 0)


def test_shortfall_tolerance_is_one_ten_millionth_of_an_instalment(spark, tmp_path):
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "03-01"), make_customer(2, "03-01")],
        products=[make_product("HOME", "100000.00", "9000000.00")],
        payments=[
            make_payment(1, "03-10", "199999.99"),
            make_payment(2, "03-10", "199999.98"),
        ],
    )

    coverage = plans.payment_coverage(spark, source)
    assert rows(coverage, "customer_id", "months_covered_after", "parked_credit") == [
        (1, 2, 0),
        (2, 1, Decimal("99999.98")),
    ]


def test_split_and_duplicate_payments_within_an_hour_yield_same_window(spark, tmp_path):
    full_payment = make_payment(1, "04-28 10:00", "8000")
    split_payments = [
        make_payment(2, "04-28 10:00", "0.01"),
        make_payment(2, "04-28 10:59:59.999999", "7999.99"),
    ]
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "04-23"), make_customer(2, "04-23")],
        payments=[full_payment, *split_payments, full_payment],
    )

    first, second = rows(plans.light_windows(spark, source).drop("customer_id"))
    assert first == second


@pytest.mark.parametrize("amount", ["254700000000", "9000000000000000"])
def test_handles_extreme_amount_and_its_refund(spark, tmp_path, amount):
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "03-01")],
        products=[make_product("HOME", "100.00", "9000.00")],
        payments=[
            make_payment(1, "03-10", amount),
            make_payment(1, "03-11", f"-{amount}"),
        ],
    )

    windows = plans.light_windows(spark, source).orderBy("payment_hour").collect()
    assert [window.activates for window in windows] == [True, False]
    assert rows(plans.light_timeline(spark, source)) == [(1, day("03-01"), None, None)]


@pytest.mark.parametrize(
    ("amount", "end"),
    [
        ("910.00", "9609-07-31"),
        ("956.85", "9999-12-31"),
        ("956.86", None),
        ("4e7", None),
    ],
)
def test_end_date_is_null_past_max_date_and_window_still_activates(
    spark, tmp_path, amount, end
):
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "03-01")],
        products=[make_product("HOME", "0.01", "50000000.00")],
        payments=[make_payment(1, "03-10", amount)],
    )

    (window,) = plans.light_windows(spark, source).collect()
    assert (window.light_end_date, window.is_unlocked, window.activates) == (
        day(end),
        False,
        True,
    )
    assert window.days_of_light == (end and (day(end) - day("04-01")).days + 1)


def test_recent_windows_match_filtered_full_history(spark, awkward):
    book = LeaseBook.read(spark, awkward, at("05-05"))
    expected = book.light_windows().filter(
        "payment_hour >= TIMESTAMP_NTZ '2026-02-04 10:00:00'"
    )

    recent = book.light_windows(since=at("02-04 10:00"))
    assert rows(recent, *WINDOW_COLUMNS) == rows(expected, *WINDOW_COLUMNS)


def test_edge_case_tables_cover_every_start_rule(spark, awkward):
    rules = plans.light_windows(spark, awkward).select("start_rule").distinct()

    assert rows(rules) == [(rule,) for rule in range(1, 7)]
