"""Lifecycle messages, sent to eligible customers a fixed number of days after registration."""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, lit

from leaselight.functions.billing import months_owed
from leaselight.functions.columns import map_lookup
from leaselight.operators.rules import Rule, RuleSet, in_standing
from leaselight.policy import BillingPolicy, Milestone


def _milestone_condition(milestone: Milestone) -> Column:
    condition = lit(True)
    if milestone.needs_no_dues:
        condition &= months_owed("trigger_date") == 0
    if milestone.needs_percent_paid is not None:
        condition &= (
            col("paid_cents") * 100
            >= col("unlock_cents") * milestone.needs_percent_paid
        )
    return condition


def is_earned(policy: BillingPolicy) -> Column:
    """Return whether a milestone event meets its eligibility condition on its trigger date."""
    return map_lookup(
        "kind", {m.message_type: _milestone_condition(m) for m in policy.milestones}
    )


def build_all_milestone_rules(policy: BillingPolicy) -> RuleSet:
    """Build rules that schedule every milestone, regardless of eligibility."""
    return RuleSet(
        [
            Rule(m.message_type, date_add("registration_date", m.day), lit(True))
            for m in policy.milestones
        ]
    )


def build_earned_milestone_rules(policy: BillingPolicy) -> RuleSet:
    """Build rules for milestones earned on their trigger date. Missed ones are never sent later."""
    return replace(
        build_all_milestone_rules(policy), fires=in_standing() & is_earned(policy)
    )
