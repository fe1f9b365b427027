"""Device on/off timelines and service gaps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    expr,
    greatest,
    lead,
    least,
    lit,
)

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.columns import explode_range, cumulative_frame
from leaselight.functions.dates import date_literal
from leaselight.operators import timeline
from leaselight.operators.rules import Rule, RuleSet
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source


def light_timeline(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each device's contiguous light intervals, merging free, paid and grace periods."""
    book = LeaseBook.read(spark, source, as_of, policy)
    lit_days = datediff("spell_end", "spell_start") + 1
    return book.spells.select(
        "customer_id", "spell_start", "spell_end", lit_days.alias("lit_days")
    )


def daily_lit_devices(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Count leased, lit and dark devices and on/off transitions per product and day.

    Only interval boundaries are aggregated. The daily counts are running sums over one row per
    product and day, which avoids generating a row per device and day.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    run_date = date_literal(book.run_date)
    # A lease's first interval (spell_number 0) starts on its registration date.
    transitions_df = book.spells.selectExpr(
        "product_code",
        "spell_number",
        "stack(2, spell_start, true, date_add(spell_end, 1), false) AS (day, goes_on)",
    )
    daily_changes_df = (
        transitions_df.filter(col("day") <= run_date)
        .groupBy("product_code", "day")
        .agg(
            count_if(expr("goes_on AND spell_number = 0")).alias("registered"),
            count_if("goes_on").alias("ons"),
            count_if(~col("goes_on")).alias("offs"),
        )
    )
    product_window = Window.partitionBy("product_code").orderBy("day")
    totals_df = daily_changes_df.withColumns(
        {
            "leases": F.sum("registered").over(cumulative_frame(product_window)),
            "lit_devices": F.sum(col("ons") - col("offs")).over(
                cumulative_frame(product_window)
            ),
            "holds_through": least(
                date_sub(lead("day").over(product_window), 1), run_date
            ),
        }
    )
    daily_df = totals_df.withColumn(
        "calendar_day", explode_range(col("day"), col("holds_through"))
    )
    return daily_df.selectExpr(
        "product_code",
        "calendar_day",
        "leases",
        "lit_devices",
        "leases - lit_devices AS dark_devices",
        "if(calendar_day = day, ons, 0) AS switched_on",
        "if(calendar_day = day, offs, 0) AS switched_off",
    )


def paid_but_dark(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the intervals in which the rules left a device off although nothing was owed.

    The usual cause is a partial payment early in the month, which forfeits grace, followed by the
    balance after the 5th, which only activates the device from the next month.

    A day is accounted for if the device was on, the month was owed, or the day is not over yet.
    The result is exactly the gaps between those periods.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    run_date = date_literal(book.run_date)
    # A lease without an instalment has a null first_unpaid_month, so it never produces a gap.
    arrears_rules = RuleSet(
        [Rule("OWING", greatest("valid_from", "first_unpaid_month"), lit(True))],
        {
            "light_start_date": col("trigger_date"),
            "light_end_date": col("valid_through"),
        },
    )
    run_date_rules = RuleSet(
        [Rule("TODAY", run_date, lit(True))],
        {"light_start_date": run_date, "light_end_date": run_date},
    )
    periods_df = timeline.build_light_periods(
        book.standings_so_far, policy, arrears_rules, run_date_rules
    )
    return timeline.find_gaps(
        periods_df.filter(col("first_day") <= run_date)
    ).selectExpr(
        "customer_id",
        "first_day AS dark_from",
        "last_day AS dark_to",
        "datediff(last_day, first_day) + 1 AS dark_days",
    )
