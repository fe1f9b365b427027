"""Tests for free periods, first bills and instalments."""

from calendar import monthrange
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from leaselight import BillingPolicy, plans
from tests.tables import make_customer, day, make_product, rows, write_tables


def test_first_bill_matches_hand_calculated_values(spark, tmp_path):
    # Registration date -> (last free day, first billed month, days in month, days charged, charge).
    cases = {
        "04-23": ("05-23", "05-01", 31, 8, "1122.58"),
        "04-24": ("05-24", "05-01", 31, 7, "982.26"),
        "04-25": ("05-25", "06-01", 30, 30, "4350.00"),
        "05-01": ("05-31", "06-01", 30, 30, "4350.00"),
        "04-02": ("05-02", "05-01", 31, 29, "4069.35"),
        "2024-01-15": ("2024-02-14", "2024-02-01", 29, 15, "2250.00"),
        "01-31": ("03-02", "03-01", 31, 29, "4069.35"),
        "04-22": ("05-22", "05-01", 31, 9, "1262.90"),
    }
    source = write_tables(
        tmp_path, customers=[make_customer(*case) for case in enumerate(cases)]
    )

    assert rows(plans.first_billable_month(spark, source)) == [
        (n, day(free_end), day(month), days_in_month, days_charged, Decimal(charge))
        for n, (free_end, month, days_in_month, days_charged, charge) in enumerate(
            cases.values()
        )
    ]


@pytest.mark.parametrize(
    "policy", [BillingPolicy(), BillingPolicy(free_days=10, stub_days=0)]
)
def test_first_bill_for_every_day_of_leap_and_non_leap_year(spark, tmp_path, policy):
    dates = [date(2024, 1, 1) + timedelta(n) for n in range(731)]
    source = write_tables(
        tmp_path,
        customers=[
            make_customer(n, registered_on.isoformat())
            for n, registered_on in enumerate(dates)
        ],
        products=[make_product("HOME", "100.03", "9000.00")],
    )

    def compute_first_bill(registered_on: date) -> tuple[date, Decimal]:
        start = registered_on + timedelta(policy.free_days + 1)
        while (
            monthrange(start.year, start.month)[1] - start.day + 1 <= policy.stub_days
        ):
            start += timedelta(1)
        days_in_month = monthrange(start.year, start.month)[1]
        charge = Decimal("100.03") * (days_in_month - start.day + 1) / days_in_month
        return start.replace(day=1), charge.quantize(Decimal("0.01"), ROUND_HALF_UP)

    result_df = plans.first_billable_month(spark, source, policy=policy)
    assert rows(
        result_df, "customer_id", "first_billable_month_start", "first_billable_amount"
    ) == [
        (n, *compute_first_bill(registered_on)) for n, registered_on in enumerate(dates)
    ]


def test_instalments_stop_at_unlock_price(spark, tmp_path):
    source = write_tables(
        tmp_path,
        customers=[
            make_customer(1, "04-23"),
            make_customer(2, "04-23", product_code="DEMO"),
        ],
        products=[
            make_product("HOME", "310.00", "500.00"),
            make_product("DEMO", "0.00", "500.00"),
        ],
    )

    assert rows(plans.instalment_schedule(spark, source)) == [
        (1, 1, day("05-01"), day("05-24"), 80, 420),
        (1, 2, day("06-01"), day("06-01"), 310, 110),
        (1, 3, day("07-01"), day("07-01"), 110, 0),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"stub_days": 28},
        {"exclusion_dues": 1},
        {"reminder_day": 30},
        {"payment_link": "/pay"},
    ],
)
def test_invalid_policy_settings_are_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        BillingPolicy.from_settings(settings)
