"""Rule engine that generates dated events from standings.

Each rule's trigger date is computed directly from a standing, and the rule fires if that date is in
the standing's validity range. All rules are evaluated in one pass, so running all jobs together
scans and sorts the ledger once, and a daily run uses the same code as a replay.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    sequence,
    when,
)

from leaselight.functions.columns import first_match
from leaselight.functions.dates import midnight, months_apart
from leaselight.functions.money import MONEY

# Optional event columns beyond kind and date. Each is null unless the event's rule set defines it.
LIGHT_DETAIL_COLUMNS = {"light_start_date": "date", "light_end_date": "date"}
MESSAGE_DETAIL_COLUMNS = {
    "billing_month": "date",
    "amount_due": MONEY,
    "due_date": "date",
    "period_end": "date",
    "payment_link": "string",
}
DETAIL_COLUMNS = LIGHT_DETAIL_COLUMNS | MESSAGE_DETAIL_COLUMNS


def in_standing() -> Column:
    """Return whether the event's trigger date is within the standing's validity range."""
    return expr("trigger_date BETWEEN valid_from AND valid_through")


@dataclass(frozen=True)
class Rule:
    """An event of type ``kind``, scheduled for date ``on`` if the condition ``provided`` holds."""

    kind: str
    on: Column
    provided: Column


@dataclass(frozen=True)
class RuleSet:
    """A group of rules that share detail columns, a firing condition and recurrence.

    Attributes:
        details: Event columns, derived from the standing, ``kind`` and ``trigger_date``.
        fires: Predicate on the same columns that a scheduled event must satisfy.
        monthly: Whether each event recurs on its day of the month while the standing is valid.
    """

    rules: Sequence[Rule]
    details: Mapping[str, Column] = field(default_factory=dict)
    fires: Column = field(default_factory=in_standing)
    monthly: bool = False

    @property
    def kinds(self) -> list[str]:
        return [rule.kind for rule in self.rules]


def _explode_monthly_events(events: DataFrame, is_recurring: Column) -> DataFrame:
    max_offset = when(
        is_recurring, months_apart("trigger_date", "valid_through")
    ).otherwise(0)
    return (
        events.withColumn("months_on", explode(sequence(lit(0), max_offset)))
        .withColumn("trigger_date", add_months("trigger_date", col("months_on")))
        .filter("months_on = 0 OR trigger_date <= valid_through")
    )


def evaluate_rules(standings: DataFrame, rule_sets: Sequence[RuleSet]) -> DataFrame:
    """Evaluate the rule sets against the standings and return one row per event.

    Each row has its standing's columns, ``kind``, ``trigger_date``, ``trigger_time`` and the detail
    columns. Partitioning by customer is preserved.
    """
    rules = [rule for rule_set in rule_sets for rule in rule_set.rules]
    bounds = pairwise(
        accumulate((len(rule_set.rules) for rule_set in rule_sets), initial=0)
    )
    in_rule_set = [
        expr(f"rule_index >= {start} AND rule_index < {end}") for start, end in bounds
    ]

    def case_by_rule_set(values: Iterable[object], otherwise: object = None) -> Column:
        cases = zip(in_rule_set, values, strict=True)
        return first_match(
            ((cond, value) for cond, value in cases if value is not None), otherwise
        )

    trigger_dates = array(*(when(rule.provided, rule.on) for rule in rules))
    events = (
        standings.select(
            "*", posexplode(trigger_dates).alias("rule_index", "trigger_date")
        )
        .withColumn("kind", get(lit([rule.kind for rule in rules]), "rule_index"))
        .filter(
            isnotnull("trigger_date")
            & case_by_rule_set(rule_set.fires for rule_set in rule_sets)
        )
    )
    if any(rule_set.monthly for rule_set in rule_sets):
        events = _explode_monthly_events(
            events, case_by_rule_set(rule_set.monthly for rule_set in rule_sets)
        )
    defaults = {
        name: expr(f"CAST(NULL AS {dtype})") for name, dtype in DETAIL_COLUMNS.items()
    }
    defaults["trigger_time"] = midnight("trigger_date")
    return events.withColumns(
        {
            name: case_by_rule_set(
                (rule_set.details.get(name) for rule_set in rule_sets), default
            )
            for name, default in defaults.items()
        }
    )
