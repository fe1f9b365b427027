"""Map jobs to their rules and generate their instruction and message events."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from leaselight.functions.columns import map_lookup
from leaselight.functions.dates import in_date_range
from leaselight.operators import bills, grace, light, milestones
from leaselight.operators.dispatch import EVENT_COLUMNS
from leaselight.operators.rules import RuleSet, evaluate_rules
from leaselight.operators.standings import clip_to_run_range
from leaselight.policy import BillingPolicy

PAYMENT_TRIGGER = "payment_trigger"
GRACE_TRIGGER = "grace_trigger"
BILL_STATEMENT = "bill_statement"
LIFECYCLE_COMMS = "lifecycle_comms"

JOB_RULES: dict[str, Callable[[BillingPolicy], list[RuleSet]]] = {
    PAYMENT_TRIGGER: lambda policy: [light.build_activation_rules()],
    GRACE_TRIGGER: lambda policy: [
        *grace.build_grace_rules(policy),
        grace.overdue_notices(policy),
    ],
    BILL_STATEMENT: lambda policy: [bills.build_bill_rules(policy)],
    LIFECYCLE_COMMS: lambda policy: [milestones.build_earned_milestone_rules(policy)],
}
ALL_JOBS = tuple(JOB_RULES)

# Jobs that run at 00:00.
DAILY_JOBS = (GRACE_TRIGGER, BILL_STATEMENT, LIFECYCLE_COMMS)

# Jobs grouped by output: device instructions or customer messages.
DEVICE_JOBS = (PAYMENT_TRIGGER, GRACE_TRIGGER)
MESSAGE_JOBS = DAILY_JOBS


def payment_events(windows: DataFrame) -> DataFrame:
    """Build payment trigger events directly from light windows."""
    events = evaluate_rules(windows, [light.build_activation_rules()]).withColumn(
        "job_name", lit(PAYMENT_TRIGGER)
    )
    return events.selectExpr(*EVENT_COLUMNS)


def job_events(
    standings: DataFrame,
    job_names: Iterable[str],
    first_day: date,
    last_day: date,
    policy: BillingPolicy,
) -> DataFrame:
    """Build the jobs' events for a range of trigger dates, each evaluated as of its trigger time."""
    job_rule_sets = [
        (job, rule_set) for job in job_names for rule_set in JOB_RULES[job](policy)
    ]
    job_by_kind = {
        kind: job for job, rule_set in job_rule_sets for kind in rule_set.kinds
    }
    rule_input = clip_to_run_range(standings, first_day, last_day)
    if PAYMENT_TRIGGER in job_by_kind.values():
        rule_input = light.light_windows(rule_input, policy)
    return (
        evaluate_rules(rule_input, [rule_set for _, rule_set in job_rule_sets])
        .filter(in_date_range("trigger_date", first_day, last_day))
        .withColumn("job_name", map_lookup("kind", job_by_kind))
        .selectExpr(*EVENT_COLUMNS)
    )
