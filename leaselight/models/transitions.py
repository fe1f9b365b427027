"""Markov chain projections of lease states, assuming historical monthly transition rates hold."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    lead,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions import markov
from leaselight.functions.billing import TIERS
from leaselight.functions.columns import map_lookup
from leaselight.operators.calendar import lease_month_window
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source


def build_markov_chains(
    month_closes: DataFrame, state: Column, state_count: int
) -> DataFrame:
    """Build one Markov chain row per product, with states numbered from 0.

    ``counts`` and ``chances`` are the transition count and probability matrices for consecutive
    month closes, and ``latest`` holds the lease count per state at the last close. Transitions are
    pre-aggregated across the cluster, so each row collects only a few dozen values at any scale.
    """
    end_state = state_count
    next_state = lead("state", 1, end_state).over(lease_month_window())
    transition_counts = (
        month_closes.withColumn("state", state)
        .withColumn("move", col("state") * (end_state + 1) + next_state)
        .groupBy("product_code", "move")
        .count()
        .groupBy("product_code")
        .agg(map_from_entries(collect_list(struct("move", "count"))).alias("tally"))
    )
    states = lit(list(range(state_count)))

    def get_count(from_state: Column, to_state: Column | int) -> Column:
        count = try_element_at("tally", from_state * (end_state + 1) + to_state)
        return coalesce(count.cast("double"), lit(0.0))

    return transition_counts.select(
        "product_code",
        transform(states, lambda i: transform(states, lambda j: get_count(i, j))).alias(
            "counts"
        ),
        transform(states, lambda i: get_count(i, end_state)).alias("latest"),
    ).withColumn("chances", markov.transition_probabilities(col("counts")))


def tier_projection(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    months: int = 12,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Project the lease count per product, tier and future month, assuming no new leases."""
    month_closes = LeaseBook.read(spark, source, as_of, policy).month_closes
    state = map_lookup("tier", {tier: index for index, tier in enumerate(TIERS)})

    def append_next_month(acc: Column, _: Column) -> Column:
        return array_append(
            acc, markov.apply_transition(element_at(acc, -1), col("chances"))
        )

    initial = array("latest").cast("array<array<double>>")
    distributions = aggregate(array_repeat(lit(0), months), initial, append_next_month)
    by_tier = explode(map_from_arrays(lit(list(TIERS)), "mix"))
    return (
        build_markov_chains(month_closes, state, len(TIERS))
        .select("product_code", posexplode(distributions).alias("months_ahead", "mix"))
        .filter("months_ahead > 0")
        .select(
            "product_code", "months_ahead", by_tier.alias("tier", "expected_leases")
        )
    )


def cure_probabilities(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    lost_at_dues: int = 12,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Estimate the probability of clearing arrears before owing ``lost_at_dues`` months.

    Results are per product and months owed. Paying off the unit counts as a cure. ``moves`` is the
    number of observed transitions behind each estimate.
    """
    month_closes = LeaseBook.read(spark, source, as_of, policy).month_closes
    state = when(col("is_owned"), 0).otherwise(
        least("outstanding_dues", lit(lost_at_dues))
    )
    absorption = aggregate(
        lit(list(range(1, lost_at_dues))), col("chances"), markov.bypass
    )
    transition_count = markov.total(get("counts", "dues_level")).cast("bigint")
    return (
        build_markov_chains(month_closes, state, lost_at_dues + 1)
        .select(
            "product_code",
            "counts",
            posexplode(absorption).alias("dues_level", "ending"),
        )
        .select(
            "product_code",
            "dues_level",
            transition_count.alias("moves"),
            get("ending", 0).alias("cure_probability"),
        )
        .filter(col("dues_level").between(1, lost_at_dues - 1) & (col("moves") > 0))
    )
