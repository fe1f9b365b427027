"""What-if analysis of current dues under alternative prices and billing policies."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    first,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions import billing
from leaselight.functions.columns import (
    preceding_frame,
    clamp_non_negative,
    cumulative_frame,
    sum_columns,
)
from leaselight.functions.dates import date_literal
from leaselight.functions.money import prorate, to_cents, to_money
from leaselight.operators.terms import with_first_bill
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source, read_table


def _build_price_spans(products: DataFrame, price_steps: DataFrame) -> DataFrame:
    """Return each product's prices with the billed-month span ``(months_before, until]``.

    ``spent_before`` is the total cost of all earlier spans and ``opening_price`` is the price of
    month 1. The list price has a null lease year, so it sorts first and applies until the first
    price step.
    """
    prices = price_steps.unionByName(
        products.drop("unlock_price"), allowMissingColumns=True
    )
    product_window = Window.partitionBy("product_code").orderBy("lease_year")
    months_before = clamp_non_negative((col("lease_year").cast("bigint") - 1) * 12)
    spans = prices.select(
        "product_code",
        "lease_year",
        to_cents("monthly_emi").alias("price"),
        months_before.alias("months_before"),
        lead(months_before).over(product_window).alias("until"),
    ).filter("until IS NULL OR until > months_before")
    span_cost = expr("price * (until - months_before)")
    return spans.withColumns(
        {
            "spent_before": clamp_non_negative(
                F.sum(span_cost).over(preceding_frame(product_window))
            ),
            "opening_price": first("price").over(cumulative_frame(product_window)),
        }
    )


def stepped_price_dues(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute what each lease would owe if its instalment followed the yearly price steps."""
    book = LeaseBook.read(spark, source, as_of, policy)
    spans = _build_price_spans(book.products, read_table(spark, source, "price_steps"))
    months_billed = billing.months_billed(date_literal(book.run_date))
    first_month = col("months_before") + 1
    last_month = least("until", months_billed)
    opening_price = col("opening_price")
    price = col("price")
    waived_cents = opening_price - prorate(
        opening_price, col("first_billable_days"), col("first_month_days")
    )
    # Use explode_outer to keep leases that have not been billed yet.
    lease_months = (
        book.positions.join(spans, "product_code")
        .withColumn(
            "span_base",
            col("spent_before") - col("months_before") * price - waived_cents,
        )
        .withColumn(
            "month_number",
            explode_outer(
                when(first_month <= last_month, sequence(first_month, last_month))
            ),
        )
    )
    uncapped_total = col("span_base") + col("month_number") * price
    capped_total = least(clamp_non_negative(uncapped_total), "unlock_cents")
    is_unpaid = (capped_total > clamp_non_negative(uncapped_total - price)) & (
        capped_total > col("paid_cents")
    )
    return (
        lease_months.groupBy("customer_id", "paid_cents")
        .agg(
            F.max(capped_total).alias("charged_cents"),
            count_if(is_unpaid).alias("months_unpaid"),
        )
        .select(
            "customer_id",
            to_money("charged_cents").alias("charged"),
            to_money(clamp_non_negative(expr("charged_cents - paid_cents"))).alias(
                "arrears"
            ),
            col("months_unpaid").cast("int"),
        )
    )


def policy_comparison(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    free_days: Sequence[int] = (15, 30, 45),
    stub_days: Sequence[int] = (0, 6),
    exclusion_dues: Sequence[int] = (2, 3),
) -> DataFrame:
    """Count current, in-grace and excluded leases for each combination of policy parameters.

    Payments are aggregated once. Each lease is then evaluated under every ``(free_days,
    stub_days)`` scenario, and only a histogram of dues per scenario is shuffled. Fully owned
    leases are omitted.
    """
    book = LeaseBook.read(spark, source, as_of)
    scenarios = inline(
        array(
            *(
                struct(lit(free).alias("free_days"), lit(stub).alias("stub_days"))
                for free, stub in product(free_days, stub_days)
            )
        )
    )
    lease_scenarios = book.positions.filter("NOT is_owned").select("*", scenarios)
    dues = billing.months_owed(
        date_literal(book.run_date), billing.months_covered("paid_cents")
    )
    histogram = (
        with_first_bill(lease_scenarios, col("free_days"), col("stub_days"))
        .groupBy("free_days", "stub_days", dues.alias("dues"))
        .count()
    )
    # Add a placeholder row per scenario so every combination is reported even without leases.
    return (
        histogram.unionByName(
            spark.range(1).select(scenarios), allowMissingColumns=True
        )
        .withColumn("exclusion_dues", explode(lit(list(exclusion_dues))))
        .selectExpr(
            "*",
            "if(dues = 0, count, 0) AS current_leases",
            "if(dues > 0 AND dues < exclusion_dues, count, 0) AS grace_leases",
            "if(dues >= exclusion_dues, count, 0) AS excluded_leases",
            "dues * count AS months_owed",
        )
        .groupBy("free_days", "stub_days", "exclusion_dues")
        .agg(
            *sum_columns(
                "current_leases", "grace_leases", "excluded_leases", "months_owed"
            )
        )
    )
