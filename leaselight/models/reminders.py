"""Estimate the effect of messages on payments, using eligible non-recipients as controls."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    expr,
    least,
    lit,
    struct,
    var_samp,
    when,
)

from leaselight.book import LeaseBook
from leaselight.defaults import LOGS_START, MESSAGE_LOG_START, RUN_TIME
from leaselight.functions.billing import months_owed
from leaselight.functions.columns import explode_range
from leaselight.functions.dates import (
    day_of,
    in_time_range,
    in_date_range,
    start_of_day,
)
from leaselight.functions.money import to_money
from leaselight.jobs.events import BILL_STATEMENT, GRACE_TRIGGER
from leaselight.operators.bills import BILL_KINDS, build_bill_rules
from leaselight.operators.deliveries import aggregate_message_attempts
from leaselight.operators.dispatch import MESSAGE_KEY, recipient
from leaselight.operators.grace import overdue_notices
from leaselight.operators.intake import get_incoming_payments
from leaselight.operators.rules import evaluate_rules
from leaselight.operators.schedule import aggregate_run_outcomes
from leaselight.operators.standings import clip_to_run_range
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source, read_table

# A verdict requires MIN_MESSAGES per arm and a 95% confidence interval that excludes zero.
# Comparisons between dates also require MIN_DATES per arm.
MIN_MESSAGES = 30
MIN_DATES = 3
Z_95 = 1.96

_GROUP_KEYS = ["message_type", "customer_group"]


def _get_due_messages(standings: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Return the bills and notices triggered by the rules, whether or not they were sent."""
    customer_group = (
        when(col("is_opening"), "NEVER_PAID")
        .when(months_owed("trigger_date") < policy.exclusion_dues, "IN_GOOD_STANDING")
        .otherwise("EXCLUDED")
    )
    job_name = when(col("kind").isin(*BILL_KINDS), BILL_STATEMENT).otherwise(
        GRACE_TRIGGER
    )
    return evaluate_rules(
        standings.filter("emi_cents > 0"),
        [build_bill_rules(policy), overdue_notices(policy)],
    ).select(
        "customer_id",
        "trigger_date",
        "emi_cents",
        col("kind").alias("message_type"),
        customer_group.alias("customer_group"),
        recipient().isNotNull().alias("is_reachable"),
        job_name.alias("job_name"),
        col("trigger_time").alias("scheduled_for"),
    )


def _sum_response_window_payments(payments: DataFrame, response_days: int) -> DataFrame:
    """Sum each customer's cents paid in the response window from each candidate trigger date."""
    daily_totals = payments.groupBy("customer_id", day_of("paid_at").alias("day")).agg(
        F.sum("cents").alias("cents")
    )
    trigger_dates = explode_range(date_sub("day", response_days - 1), col("day"))
    exploded = daily_totals.withColumn("trigger_date", trigger_dates)
    return exploded.groupBy("customer_id", "trigger_date").agg(
        F.sum("cents").alias("cents")
    )


def _get_message_responses(
    book: LeaseBook, first_day: date, response_days: int
) -> DataFrame:
    """Return due messages whose response window has closed, with the ``cents`` paid during it."""
    last_observable = book.run_date - timedelta(days=response_days)
    due = _get_due_messages(
        clip_to_run_range(book.standings, first_day, last_observable), book.policy
    )
    recent = book.payments.filter(
        in_time_range("paid_at", start_of_day(first_day), book.as_of)
    )
    paid = _sum_response_window_payments(get_incoming_payments(recent), response_days)
    return due.join(paid.hint("merge"), ["customer_id", "trigger_date"], "left").fillna(
        0, "cents"
    )


def _aggregate_daily_arm_stats(
    responses: DataFrame, arm: Column, outcome: Column
) -> DataFrame:
    """Compute the outcome's mean and variance by message type, group, date and ``arm``.

    The result has only a few rows per day.
    """
    return checkpoint_dataframe(
        responses.groupBy(*_GROUP_KEYS, "trigger_date", arm.alias("arm")).agg(
            count("*").alias("n"),
            avg(outcome).alias("mean"),
            var_samp(outcome).alias("variance"),
            avg("cents").alias("cents"),
        )
    )


def _join_arms(
    arm_stats: DataFrame, join_keys: list[str], withheld_arm: str
) -> DataFrame:
    def select_arm(arm: str, alias: str) -> DataFrame:
        return arm_stats.filter(col("arm") == arm).select(
            *join_keys, struct("*").alias(alias)
        )

    return select_arm("SENT", "s").join(select_arm(withheld_arm, "w"), join_keys)


def _compare_arms_within_dates(cells: DataFrame, withheld_arm: str) -> DataFrame:
    """Compare the arms stratified by date, weighting each date by its withheld message count."""

    def weighted_mean(expression: str) -> str:
        return f"sum(w.n * ({expression})) / sum(w.n)"

    # Floor the withheld arm's variance at the sent arm's, so that a small arm with no payers is
    # not treated as having zero variance.
    sampling_variance = "s.variance / s.n + greatest(s.variance, w.variance) / w.n"
    effect_variance = f"coalesce({sampling_variance}, pow(s.mean - w.mean, 2))"
    return (
        _join_arms(cells, [*_GROUP_KEYS, "trigger_date"], withheld_arm)
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr("sum(s.n) AS sent"),
            expr("sum(w.n) AS withheld"),
            expr(f"{weighted_mean('s.mean - w.mean')} AS effect"),
            expr(f"{weighted_mean('s.cents - w.cents')} AS cents"),
            expr(f"sqrt(sum(pow(w.n, 2) * {effect_variance})) / sum(w.n) AS error"),
        )
        .withColumn("critical", lit(Z_95))
    )


def _compare_arms_between_dates(cells: DataFrame, withheld_arm: str) -> DataFrame:
    """Compare two arms that cover different dates.

    Each date counts as one observation because its customers are exposed to the same events.
    """
    arm_stats = cells.groupBy(*_GROUP_KEYS, "arm").agg(
        expr("sum(n) AS n"),
        expr("count(*) AS dates"),
        expr("avg(mean) AS mean"),
        expr("avg(cents) AS cents"),
        expr("greatest(var_samp(mean), avg(variance / n)) AS variance"),
    )
    # Approximate the Student's t critical value with a truncated Cornish-Fisher expansion.
    z, dof = Z_95, expr("s.dates + w.dates - 2")
    t_critical = (
        z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
    )
    return _join_arms(arm_stats, _GROUP_KEYS, withheld_arm).select(
        *_GROUP_KEYS,
        expr("s.n AS sent"),
        expr("w.n AS withheld"),
        expr("s.mean - w.mean AS effect"),
        expr("s.cents - w.cents AS cents"),
        expr(
            "sqrt(s.variance / s.dates + greatest(s.variance, w.variance) / w.dates) AS error"
        ),
        when(least("s.dates", "w.dates") >= MIN_DATES, t_critical).alias("critical"),
    )


def _summarise_effects(
    contrasts: DataFrame, effect_name: str, *labels: Column
) -> DataFrame:
    effect = col("effect")
    margin = col("critical") * col("error")
    verdict = (
        when((least("sent", "withheld") < MIN_MESSAGES) | margin.isNull(), "TOO_FEW")
        .when(effect > margin, "RAISES_PAYMENT")
        .when(effect < -margin, "LOWERS_PAYMENT")
        .otherwise("NO_CLEAR_EFFECT")
    )
    return contrasts.withColumn("effect", F.round(effect, 6)).select(
        *_GROUP_KEYS,
        *labels,
        "sent",
        "withheld",
        effect.alias(effect_name),
        F.round("error", 6).alias("standard_error"),
        to_money("cents").alias("extra_amount"),
        verdict.alias("verdict"),
    )


def reminder_effect(
    spark: SparkSession,
    source: Source,
    since: datetime = LOGS_START,
    as_of: datetime = RUN_TIME,
    response_days: int = 3,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Estimate the incremental payment per bill or notice within ``response_days``, by group.

    To limit selection bias, recipients are compared only with customers who were due the same
    message but missed it by accident. There are two such natural experiments, each reported as a
    separate ``comparison``:

    * ``MISSED_RUN``: the scheduler log shows that the job did not run. The customers are comparable
      but the dates differ, so errors are estimated across dates and a verdict needs several dates.
    * ``NO_CONTACT``: the job ran, but the customer has no phone or email. The date is the same,
      but these customers may have different baseline payment behaviour.

    An effect is most reliable when both comparisons show it; ``message_uplift`` measures it with a
    randomised experiment. All incoming payments count, and the effect per message is reported both
    in instalments and as ``extra_amount``.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    runs = aggregate_run_outcomes(read_table(spark, source, "job_runs"))
    responses = _get_message_responses(book, since.date(), response_days)
    arm = expr("""CASE WHEN succeeded AND is_reachable THEN 'SENT'
                WHEN succeeded THEN 'NO_CONTACT'
                WHEN is_reachable THEN 'MISSED_RUN'
                ELSE 'NEITHER' END""")
    with_runs = responses.join(runs, ["job_name", "scheduled_for"], "left")
    daily_stats = _aggregate_daily_arm_stats(
        with_runs, arm, col("cents") / col("emi_cents")
    )
    missed_run, no_contact = (
        _summarise_effects(
            compare(daily_stats, name),
            "extra_instalments",
            lit(name).alias("comparison"),
        )
        for name, compare in (
            ("MISSED_RUN", _compare_arms_between_dates),
            ("NO_CONTACT", _compare_arms_within_dates),
        )
    )
    return missed_run.union(no_contact)


def message_uplift(
    spark: SparkSession,
    source: Source,
    first_day: date = MESSAGE_LOG_START,
    as_of: datetime = RUN_TIME,
    response_days: int = 7,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Estimate the payment rate uplift of each bill and notice within ``response_days``, by group.

    The gateways withhold a random holdout of messages. These are compared with all other messages
    of the same type and date, delivered or not (intention to treat), since delivery is not random.
    ``extra_payers`` is the uplift in payment rate, and ``extra_amount`` is the incremental amount
    per message.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    message_log = read_table(spark, source, "message_log")
    assignments = aggregate_message_attempts(
        message_log.filter(in_date_range("trigger_date", first_day, book.run_date))
    )
    responses = _get_message_responses(book, first_day, response_days).join(
        assignments.hint("merge"), [*MESSAGE_KEY]
    )
    arm = expr("if(is_withheld, 'WITHHELD', 'SENT')")
    daily_stats = _aggregate_daily_arm_stats(responses, arm, expr("double(cents > 0)"))
    return _summarise_effects(
        _compare_arms_within_dates(daily_stats, "WITHHELD"), "extra_payers"
    )
