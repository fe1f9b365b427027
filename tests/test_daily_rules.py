"""Tests for grace periods, notices, bills and milestones against hand-calculated results.

Unless stated otherwise, the customer registered on April 23rd, so the free period runs through
May 23rd and the first charge is 1,122.58.
"""

from decimal import Decimal

import pytest

from leaselight import STANDARD_POLICY, BillingPolicy, LeaseBook, plans
from leaselight.jobs.events import ALL_JOBS, JOB_RULES, job_events
from tests.tables import at, make_customer, day, make_payment, rows, write_tables

LEASES = {
    "never pays": ("04-23", {}),
    "free until the 2nd": ("04-02", {}),
    "free until the 22nd": ("04-22", {}),
    "has a stub": ("04-25", {}),
    "pays May only": ("04-23", {"05-20": "1122.58"}),
    "tops up on the 2nd": (
        "04-23",
        {"05-20": "1122.58", "06-02": "100", "06-10": "4250"},
    ),
    "catches up": ("04-23", {"06-03": "5472.58"}),
    "pays ahead": ("04-23", {"04-28": "8000"}),
    "pays the invoice": ("04-23", {"04-28": "8000", "06-26": "1822.58"}),
    "buys the unit": ("04-23", {"06-10": "261000"}),
    "pays half": ("04-23", {"06-10": "130500"}),
    "a cent under half": ("04-23", {"06-10": "130499.99"}),
    "is refunded": ("04-23", {"05-20": "1122.58", "05-21": "-1122.58"}),
}
IDS = {name: customer_id for customer_id, name in enumerate(LEASES)}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("rules"),
        customers=[
            make_customer(IDS[name], registered_on)
            for name, (registered_on, _) in LEASES.items()
        ],
        payments=[
            make_payment(IDS[name], f"{paid_on} 09:00", amount)
            for name, (_, payments) in LEASES.items()
            for paid_on, amount in payments.items()
        ],
    )


@pytest.fixture(scope="module")
def events(spark, source):
    """Return a function that lists a lease's events for a job in order, through a given date."""
    book = LeaseBook.read(spark, source, at("2032-01-01"))
    events_df = job_events(
        book.standings, ALL_JOBS, day("01-01"), book.run_date, book.policy
    )
    history = events_df.orderBy("trigger_date", "kind").collect()

    def get_events(lease: str, job_name: str, through: str = "2032-01-01"):
        return [
            event
            for event in history
            if (event.customer_id, event.job_name) == (IDS[lease], job_name)
            and event.trigger_date <= day(through)
        ]

    return get_events


@pytest.mark.parametrize(
    ("lease", "expected"),
    {
        "never pays": ["MONTHLY_GRACE 05-05: 05-24 to 05-31"],
        "free until the 22nd": ["MONTHLY_GRACE 05-05: 05-23 to 05-31"],
        "free until the 2nd": [
            "PAYMENT_GRACE 04-30: 05-03 to 05-05",
            "MONTHLY_GRACE 05-05: 05-06 to 05-31",
        ],
        "has a stub": [
            "ROLLED_DAYS 05-05: 05-26 to 05-31",
            "PAYMENT_GRACE 05-31: 06-01 to 06-05",
            "MONTHLY_GRACE 06-05: 06-06 to 06-30",
        ],
        "pays May only": [
            "MONTHLY_GRACE 05-05: 05-24 to 05-31",
            "PAYMENT_GRACE 05-31: 06-01 to 06-05",
            "MONTHLY_GRACE 06-05: 06-06 to 06-30",
        ],
        "tops up on the 2nd": [
            "MONTHLY_GRACE 05-05: 05-24 to 05-31",
            "PAYMENT_GRACE 05-31: 06-01 to 06-05",
        ],
        "catches up": ["MONTHLY_GRACE 05-05: 05-24 to 05-31"],
        "pays ahead": [],
    }.items(),
)
def test_grace_periods_through_june(events, lease, expected):
    assert expected == [
        f"{e.kind} {e.trigger_date:%m-%d}: {e.light_start_date:%m-%d} to {e.light_end_date:%m-%d}"
        for e in events(lease, "grace_trigger", through="06-29")
        if e.light_start_date
    ]


@pytest.mark.parametrize(
    ("lease", "first_missed", "days"),
    [
        ("pays May only", "06-01", ["06-03", "06-05", "07-05", "07-30", "08-29"]),
        ("is refunded", "06-01", ["06-03", "06-05", "07-05", "07-30", "08-29"]),
        ("never pays", "05-01", ["06-04", "06-29", "07-29"]),
    ],
)
def test_notices_are_scheduled_from_first_missed_month(
    events, lease, first_missed, days
):
    notices = [e for e in events(lease, "grace_trigger") if not e.light_start_date]

    assert [e.trigger_date for e in notices] == [day(text) for text in days]
    assert {e.billing_month for e in notices} == {day(first_missed)}
    assert notices[-1].kind == "RECOVERY_NOTICE"


def test_first_bill_is_prorated_and_arrears_accumulate(events):
    bills = events("never pays", "bill_statement", through="05-25")

    assert [
        (e.kind, e.trigger_date, e.amount_due, e.due_date, e.period_end) for e in bills
    ] == [
        ("INVOICE", day("04-25"), Decimal("1122.58"), day("05-24"), day("05-31")),
        ("BILL_REMINDER", day("04-28"), Decimal("1122.58"), day("05-24"), day("05-31")),
        ("DUE_REMINDER", day("05-01"), Decimal("1122.58"), day("05-24"), day("05-31")),
        ("INVOICE", day("05-25"), Decimal("5472.58"), day("06-01"), day("06-30")),
    ]
    assert bills[0].account_number in bills[0].payment_link


def test_credit_reduces_next_bill_and_payment_stops_reminders(events):
    bills = events("pays the invoice", "bill_statement", through="07-24")

    assert [e.trigger_date for e in bills] == [day("04-25"), day("04-28"), day("06-25")]
    assert bills[-1].amount_due == Decimal("1822.58")


def test_amount_due_is_capped_at_unlock_price(events):
    assert max(e.amount_due for e in events("never pays", "bill_statement")) == 261000


@pytest.mark.parametrize("job_name", ["grace_trigger", "bill_statement"])
def test_no_grace_or_billing_events_after_payoff(events, job_name):
    assert events("buys the unit", job_name)[-1].trigger_date <= day("06-10")


@pytest.mark.parametrize(
    ("lease", "earned"),
    [
        ("buys the unit", 5),
        ("pays half", 4),
        ("a cent under half", 3),
        ("never pays", 1),
    ],
)
def test_milestones_require_payment_thresholds(events, lease, earned):
    milestone_dates = ["04-24", "07-22", "2027-04-23", "2028-10-09", "2031-04-22"]

    trigger_dates = [e.trigger_date for e in events(lease, "lifecycle_comms")]
    assert trigger_dates == [day(text) for text in milestone_dates[:earned]]


def test_partial_payment_before_5th_causes_service_gap_in_paid_month(spark, source):
    service_gaps_df = plans.paid_but_dark(spark, source, at("07-01"))

    assert (IDS["tops up on the 2nd"], day("06-11"), day("06-30"), 20) in rows(
        service_gaps_df
    )


def test_lenient_policy_extends_grace_period_and_covers_second_month(spark, source):
    policy = BillingPolicy(grace_days=8, exclusion_dues=3)

    grace_df = plans.monthly_grace(spark, source, at("12-01"), policy)
    assert rows(
        grace_df.filter("customer_id = 0"), "trigger_date", "light_start_date"
    ) == [
        (day("05-08"), day("05-24")),
        (day("06-08"), day("06-09")),
    ]


@pytest.mark.parametrize("run_date", ["2025-12-31", "02-28", "03-05", "04-01"])
def test_replay_matches_original_run(spark, awkward, run_date):
    def collect_events(as_of: str) -> list[tuple]:
        book = LeaseBook.read(spark, awkward, at(as_of))
        trigger_date = day(run_date)
        return rows(
            job_events(
                book.standings, ALL_JOBS[1:], trigger_date, trigger_date, book.policy
            )
        )

    assert collect_events(as_of="05-05") == collect_events(as_of=run_date) != []


def test_generated_tables_trigger_every_rule(spark, awkward):
    book = LeaseBook.read(spark, awkward, at("05-05"))
    rule_sets = [
        rule_set
        for build_rules in JOB_RULES.values()
        for rule_set in build_rules(STANDARD_POLICY)
    ]

    events_df = job_events(
        book.standings, ALL_JOBS, day("2020-01-01"), book.run_date, book.policy
    )
    kinds = {kind for (kind,) in rows(events_df.select("kind").distinct())}
    assert kinds == {kind for rule_set in rule_sets for kind in rule_set.kinds}
