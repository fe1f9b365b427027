"""Build each unit's on/off timeline from all of its light periods."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    isnull,
    lit,
    max_by,
    nullif,
    when,
)

from leaselight.functions.columns import preceding_frame, cumulative_frame
from leaselight.functions.dates import FAR_FUTURE_DATE, date_literal
from leaselight.operators import grace, light
from leaselight.operators.rules import Rule, RuleSet, evaluate_rules
from leaselight.policy import BillingPolicy


def _build_free_period_rules() -> RuleSet:
    registration_date = col("registration_date")
    return RuleSet(
        [Rule("FREE_PERIOD", registration_date, col("is_opening"))],
        details={
            "light_start_date": registration_date,
            "light_end_date": col("free_days_end"),
        },
        fires=lit(True),
    )


def build_light_periods(
    standings: DataFrame, policy: BillingPolicy, *extra_rule_sets: RuleSet
) -> DataFrame:
    """Return free, paid and grace periods as ``first_day`` to ``last_day``; they may overlap.

    Paying off a unit starts an open-ended period on that day. No period starts before registration.
    ``extra_rule_sets`` can contribute additional periods.
    """
    rule_sets = [
        _build_free_period_rules(),
        light.build_activation_rules(),
        *grace.build_grace_rules(policy),
        *extra_rule_sets,
    ]
    payoff_date = when(col("kind") == light.UNLOCK, col("trigger_date"))
    first_day = greatest(coalesce(payoff_date, "light_start_date"), "registration_date")
    return evaluate_rules(light.light_windows(standings, policy), rule_sets).select(
        "customer_id",
        "product_code",
        first_day.alias("first_day"),
        coalesce("light_end_date", date_literal(FAR_FUTURE_DATE)).alias("last_day"),
    )


def _with_previous_max_end(periods: DataFrame) -> DataFrame:
    """Add ``reach``, the latest end date of the customer's earlier periods, and ``follows_gap``."""
    window = Window.partitionBy("customer_id").orderBy("first_day", "last_day")
    with_max_end = periods.withColumn(
        "reach", F.max("last_day").over(preceding_frame(window))
    )
    return with_max_end.withColumn("follows_gap", datediff("first_day", "reach") > 1)


def spells(periods: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent periods into spells. ``spell_end`` is null if open-ended."""
    window = Window.partitionBy("customer_id").orderBy("first_day", "last_day")
    return (
        _with_previous_max_end(periods)
        .withColumn(
            "spell_number", count_if("follows_gap").over(cumulative_frame(window))
        )
        .groupBy("customer_id", "product_code", "spell_number")
        .agg(
            F.min("first_day").alias("spell_start"),
            nullif(F.max("last_day"), date_literal(FAR_FUTURE_DATE)).alias("spell_end"),
        )
    )


def find_gaps(periods: DataFrame) -> DataFrame:
    """Return the uncovered date ranges between each customer's periods."""
    return (
        _with_previous_max_end(periods)
        .filter("follows_gap")
        .select(
            "customer_id",
            date_add("reach", 1).alias("first_day"),
            date_sub("first_day", 1).alias("last_day"),
        )
    )


def get_device_states(light_spells: DataFrame, as_of: date) -> DataFrame:
    """Return ``is_on``, ``state_since`` and ``on_until`` at ``as_of`` for each registered unit."""
    as_of_date = date_literal(as_of)
    latest_spells = (
        light_spells.filter(col("spell_start") <= as_of_date)
        .groupBy("customer_id")
        .agg(
            F.max("spell_start").alias("start"),
            max_by("spell_end", "spell_start").alias("end"),
        )
    )
    is_on = isnull("end") | (col("end") >= as_of_date)
    return latest_spells.select(
        "customer_id",
        is_on.alias("is_on"),
        when(is_on, col("start")).otherwise(date_add("end", 1)).alias("state_since"),
        when(is_on, col("end")).alias("on_until"),
    )
