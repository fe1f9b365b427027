"""Rules for grace period activations and overdue notices on unpaid leases.

Neither applies to customers who own their unit.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    greatest,
    last_day,
)

from leaselight.functions.billing import first_chargeable_day
from leaselight.functions.dates import month_of
from leaselight.operators.rules import Rule, RuleSet
from leaselight.policy import BillingPolicy

PAYMENT_GRACE = "PAYMENT_GRACE"
MONTHLY_GRACE = "MONTHLY_GRACE"
ROLLED_DAYS = "ROLLED_DAYS"


def _build_grace_rule(kind: str, on: Column, provided: Column) -> Rule:
    return Rule(kind, on, ~col("is_owned") & provided)


def _grace_eligible_months(policy: BillingPolicy) -> list[Column]:
    """Return the months in which a lease has dues but is below the exclusion threshold."""
    offsets = range(1, policy.exclusion_dues - 1)
    return [
        col("first_unpaid_month"),
        *(add_months("first_unpaid_month", n) for n in offsets),
    ]


def _last_grace_day(month: Column, policy: BillingPolicy) -> Column:
    return date_add(month, policy.grace_days - 1)


def _grace_light_details(end_date: Column) -> dict[str, Column]:
    """Return the detail columns for a grace activation ending on ``end_date``.

    It starts the day after the trigger date or after the free period, whichever is later.
    """
    return {
        "billing_month": month_of(end_date),
        "light_start_date": greatest(
            date_add("trigger_date", 1), first_chargeable_day()
        ),
        "light_end_date": end_date,
    }


def payment_grace(policy: BillingPolicy) -> RuleSet:
    """Build rules that activate a unit for the grace days at the start of an unpaid month.

    They trigger the day before the month starts, unless the free period already covers those days.
    """
    rules = [
        _build_grace_rule(
            PAYMENT_GRACE,
            on=date_sub(month, 1),
            provided=col("free_days_end") < _last_grace_day(month, policy),
        )
        for month in _grace_eligible_months(policy)
    ]
    return RuleSet(
        rules, _grace_light_details(date_add("trigger_date", policy.grace_days))
    )


def monthly_grace(policy: BillingPolicy) -> RuleSet:
    """Build rules that extend activation to month end when the initial grace days expire.

    Any payment in the month makes the lease ineligible.
    """
    rules = [
        _build_grace_rule(
            MONTHLY_GRACE,
            on=_last_grace_day(month, policy),
            provided=col("is_opening") | (col("payment_date") < month),
        )
        for month in _grace_eligible_months(policy)
    ]
    return RuleSet(rules, _grace_light_details(last_day("trigger_date")))


def rolled_days(policy: BillingPolicy) -> RuleSet:
    """Build the activation rule for the stub between the free period and the first billed month."""
    rule = _build_grace_rule(
        ROLLED_DAYS,
        on=_last_grace_day(month_of("free_days_end"), policy),
        provided=first_chargeable_day() < col("first_month"),
    )
    return RuleSet([rule], _grace_light_details(last_day("trigger_date")))


def build_grace_rules(policy: BillingPolicy) -> list[RuleSet]:
    return [payment_grace(policy), monthly_grace(policy), rolled_days(policy)]


def overdue_notices(policy: BillingPolicy) -> RuleSet:
    """Build rules for escalating overdue notices, timed from the first unpaid ``billing_month``.

    A notice that would fall in the free period is dropped, not delayed.
    """
    dates = {
        n.message_type: date_add("first_unpaid_month", n.day - 1)
        for n in policy.notices
    }
    rules = [
        _build_grace_rule(kind, day, day > col("free_days_end"))
        for kind, day in dates.items()
    ]
    return RuleSet(rules, {"billing_month": col("first_unpaid_month")})
