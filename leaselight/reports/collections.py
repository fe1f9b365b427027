"""Reports on collections and payer activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    try_divide,
)

from leaselight.book import LeaseBook
from leaselight.defaults import RUN_TIME
from leaselight.functions.columns import (
    approximate_percentiles,
    explode_range,
    clamp_non_negative,
    cumulative_frame,
    sum_columns,
)
from leaselight.functions.dates import (
    date_literal,
    day_of,
    first_of_month,
    month_of,
    months_apart,
)
from leaselight.functions.money import to_money
from leaselight.functions.text import normalize_channel
from leaselight.operators.calendar import (
    build_instalment_schedule,
    sum_monthly_payments,
    explode_billing_months,
)
from leaselight.operators.terms import join_leases
from leaselight.partitioning import spread
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source


def collections_cube(
    spark: SparkSession, source: Source, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate collections by month, product and channel, with all subtotals. Null means "all".

    Pre-aggregating subtotals per customer gives exact distinct payer counts. A customer has one
    product, so the totals across products are simple sums over a small table.
    """
    book = LeaseBook.read(spark, source, as_of)
    measures = ("payments", "net_cents", "refund_cents")
    group_keys = ("customer_id", "payment_month", "channel")
    customer_totals_df = (
        book.counted_payments("channel")
        .withColumns(
            {
                "payment_month": month_of("paid_at"),
                "channel": normalize_channel("channel"),
            }
        )
        .select(*group_keys, "cents")
        .transform(spread, book.tasks, *group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("payments"),
            F.sum("cents").alias("net_cents"),
            F.sum(clamp_non_negative(-col("cents"))).alias("refund_cents"),
        )
    )

    def add_subtotal_rows(df: DataFrame, dimension: str) -> DataFrame:
        # Unlike cube(), this preserves partitioning by customer, which avoids a wide shuffle.
        return df.withColumn(dimension, explode(array(dimension, lit(None))))

    dimensions = ("payment_month", "product_code", "channel")
    return (
        join_leases(spread(customer_totals_df, book.tasks, "customer_id"), book.leases)
        .transform(add_subtotal_rows, "payment_month")
        .transform(add_subtotal_rows, "channel")
        .groupBy("customer_id", *dimensions)
        .agg(*sum_columns(*measures))
        .groupBy(*dimensions)
        .agg(count("*").alias("payers"), *sum_columns(*measures))
        .transform(add_subtotal_rows, "product_code")
        .groupBy(*dimensions)
        .agg(
            *sum_columns("payments", "payers"),
            to_money(F.sum("net_cents")).alias("net_amount"),
            to_money(F.sum("refund_cents")).alias("refunded"),
        )
    )


def cohort_collection_curves(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the cumulative collection rate by registration-month cohort and age in months."""
    book = LeaseBook.read(spark, source, as_of, policy)
    last_month = first_of_month(book.run_date, -1)
    leases_df = book.leases.withColumn("cohort_month", month_of("registration_date"))
    # Leases on the same terms have the same charges, so each schedule is generated only once.
    terms_df = leases_df.groupBy(
        "cohort_month",
        "free_days_end",
        "first_month",
        "first_charge_cents",
        "emi_cents",
        "unlock_cents",
    ).count()
    cohorts_df = terms_df.groupBy("cohort_month").agg(F.sum("count").alias("leases"))
    month_spine_df = explode_billing_months(
        cohorts_df, col("cohort_month"), date_literal(last_month)
    )
    charges_df = build_instalment_schedule(terms_df, through=last_month).selectExpr(
        "cohort_month", "billing_month", "charge_cents * count AS charged"
    )
    payments_df = join_leases(
        sum_monthly_payments(book.counted_payments()), leases_df
    ).selectExpr(
        "cohort_month",
        "greatest(billing_month, cohort_month) AS billing_month",
        "month_cents AS collected",
    )
    monthly_totals_df = (
        month_spine_df.unionByName(charges_df, allowMissingColumns=True)
        .unionByName(payments_df, allowMissingColumns=True)
        .filter(col("billing_month") <= date_literal(last_month))
        .groupBy("cohort_month", "billing_month")
        .agg(*sum_columns("leases", "charged", "collected"))
    )
    cohort_window = cumulative_frame(
        Window.partitionBy("cohort_month").orderBy("billing_month")
    )
    charged = F.sum("charged").over(cohort_window)
    collected = F.sum("collected").over(cohort_window)
    return monthly_totals_df.select(
        "cohort_month",
        months_apart("cohort_month", "billing_month").alias("age_months"),
        "leases",
        to_money(charged).alias("charged"),
        to_money(collected).alias("collected"),
        try_divide(collected, charged).alias("collection_rate"),
    )


def rolling_active_payers(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    window_days: int = 30,
) -> DataFrame:
    """Count distinct payers over the trailing ``window_days``, per product and day.

    The count is exact and needs no cardinality sketch. Each payment day emits +1, then -1 at the
    customer's next payment day or when the window expires, whichever comes first. The count is
    the running sum of these deltas.
    """
    book = LeaseBook.read(spark, source, as_of)
    last_day = date_literal(book.run_date - timedelta(days=1))
    payment_days_df = (
        book.payments.filter(isnotnull("customer_id") & (col("amount") > 0))
        .select("customer_id", day_of("paid_at").alias("day"))
        .filter(col("day") <= last_day)
        .distinct()
    )
    next_payment_day = lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    intervals_df = payment_days_df.withColumn(
        "ends", least(next_payment_day, date_add("day", window_days))
    )
    daily_changes_df = (
        join_leases(intervals_df, book.leases)
        .selectExpr("product_code", "stack(2, day, 1, ends, -1) AS (day, change)")
        .groupBy("product_code", "day")
        .agg(*sum_columns("change"))
    )
    product_window = Window.partitionBy("product_code").orderBy("day")
    totals_df = daily_changes_df.withColumns(
        {
            "active_payers": F.sum("change").over(cumulative_frame(product_window)),
            "holds_through": least(
                date_sub(lead("day").over(product_window), 1), last_day
            ),
        }
    )
    calendar_day = explode_range(col("day"), col("holds_through")).alias("calendar_day")
    return totals_df.filter("active_payers > 0").select(
        "product_code", calendar_day, "active_payers"
    )


def payment_size_percentiles(
    spark: SparkSession, source: Source, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return approximate payment percentiles and partial payment counts per product and month."""
    book = LeaseBook.read(spark, source, as_of)
    return (
        book.lease_receipts("product_code", "emi_cents")
        .groupBy("product_code", month_of("paid_at").alias("payment_month"))
        .agg(
            count("*").alias("payments"),
            count_if(col("cents") < col("emi_cents")).alias("part_payments"),
            *(
                to_money(cents).alias(f"p{percent}_amount")
                for percent, cents in approximate_percentiles(
                    "cents", 10, 50, 90
                ).items()
            ),
        )
    )
