"""Accounts receivable reports: charges, payments and outstanding balances."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from leaselight.book import LeaseBook
from leaselight.defaults import LEDGER_START_DATE, RUN_TIME
from leaselight.functions import billing
from leaselight.functions.columns import (
    clamp_non_negative,
    cumulative_frame,
    sum_columns,
)
from leaselight.functions.dates import date_literal, day_of, first_of_month, midnight
from leaselight.functions.money import to_money
from leaselight.operators.calendar import (
    build_instalment_schedule,
    sum_monthly_payments,
    explode_billing_months,
)
from leaselight.operators.settlement import compute_bill_settlements
from leaselight.operators.skew import with_running_sums
from leaselight.operators.terms import join_leases
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source

# Maps each ageing bucket to its inclusive lower bound in days past due.
AGEING_BUCKETS = {"0-29": 0, "30-59": 30, "60-89": 60, "90+": 90}


def account_statements(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each lease's charges and payments in chronological order, with a running balance.

    Payments are negative and refunds positive, so a negative balance is a credit. Statements have
    one line per payment, so running sums for large accounts are split across tasks to handle skew.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    charges = (
        build_instalment_schedule(book.leases, through=book.run_date)
        .filter("charge_cents != 0")
        .select(
            "customer_id",
            midnight("billing_month").alias("entry_time"),
            col("charge_cents").alias("cents"),
        )
    )
    payments = book.counted_payments().selectExpr(
        "customer_id", "paid_at AS entry_time", "-cents AS cents", "payment_id"
    )
    # Nulls sort first, so a charge (null payment_id) precedes a payment with the same timestamp.
    # A lease's header row (null entry_time) precedes all its entries, which flags them as
    # belonging to a known lease without a join.
    header_rows = book.leases.select("customer_id")
    entries = charges.unionByName(payments, allowMissingColumns=True)
    is_entry = isnotnull("entry_time").cast("int")
    statement_lines = with_running_sums(
        entries.unionByName(header_rows, allowMissingColumns=True),
        key="customer_id",
        order=["entry_time", "payment_id"],
        sums={
            "headings": 1 - is_entry,
            "line_number": is_entry,
            "balance_cents": col("cents"),
        },
    )
    return statement_lines.filter("headings > 0 AND entry_time IS NOT NULL").select(
        "customer_id",
        "line_number",
        "entry_time",
        when(isnull("payment_id"), "CHARGE").otherwise("PAYMENT").alias("entry_type"),
        "payment_id",
        to_money("cents").alias("amount"),
        to_money("balance_cents").alias("balance"),
    )


def bill_settlement(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each monthly bill with the hour it was fully paid and the number of days late."""
    book = LeaseBook.read(spark, source, as_of, policy)
    end_date = coalesce(day_of("settled_hour"), date_literal(book.run_date))
    return compute_bill_settlements(book.leases, book.ledger, book.run_date).select(
        "customer_id",
        "billing_month",
        to_money("charge_cents").alias("charge"),
        "due_date",
        "settled_hour",
        clamp_non_negative(datediff(end_date, "due_date")).alias("days_late"),
    )


def _unpaid_due_by(cutoff: Column) -> Column:
    """Return unpaid cents due by ``cutoff``, applying payments FIFO; 0 if ``cutoff`` is null."""
    months_due = when(
        col("first_billed_day") <= cutoff, billing.months_billed(cutoff)
    ).otherwise(0)
    return clamp_non_negative(
        billing.cumulative_charge(months_due) - clamp_non_negative("paid_cents")
    )


def arrears_ageing(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Aggregate unpaid amounts and lease counts by product, service area and ageing bucket."""
    book = LeaseBook.read(spark, source, as_of, policy)
    buckets = posexplode(lit(list(AGEING_BUCKETS))).alias("band", "age_band")
    cutoffs = array(
        *(
            date_literal(book.run_date - timedelta(age))
            for age in AGEING_BUCKETS.values()
        )
    )
    unpaid_by_cutoff, older_unpaid = (
        _unpaid_due_by(get(cutoffs, col("band") + offset)) for offset in (0, 1)
    )
    return (
        book.positions.select("*", buckets)
        .withColumn("cents", unpaid_by_cutoff - older_unpaid)
        .filter("cents > 0")
        .groupBy("product_code", "service_area", "age_band")
        .agg(count("*").alias("leases"), to_money(F.sum("cents")).alias("unpaid"))
    )


def _compute_monthly_arrears_changes(book: LeaseBook, last_month: date) -> DataFrame:
    """Compute each lease's change in arrears for every month with a charge or payment."""
    charges = build_instalment_schedule(book.leases, through=last_month).selectExpr(
        "customer_id",
        "billing_month",
        "charge_cents AS charges",
        "0 AS receipts",
        "0 AS refunds",
    )
    payments = sum_monthly_payments(book.counted_payments()).selectExpr(
        "customer_id",
        "billing_month",
        "0",
        "receipt_cents",
        "receipt_cents - month_cents",
    )
    movement = expr("charges - receipts + refunds")
    customer_window = Window.partitionBy("customer_id").orderBy("billing_month")
    # A month can have two rows. Their total change in arrears is the same in either order.
    balance = F.sum(movement).over(cumulative_frame(customer_window))
    monthly_changes = charges.union(payments).withColumns(
        {
            "movement": movement,
            "arrears_change": clamp_non_negative(balance)
            - clamp_non_negative(balance - movement),
        }
    )
    return join_leases(
        monthly_changes.filter(col("billing_month") <= date_literal(last_month)),
        book.leases,
    )


def receivables_rollforward(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    first_month: date = LEDGER_START_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Roll each product's balance forward from opening to closing for every closed month.

    The closing balance is split into ``arrears`` (leases that owe) and ``credit`` (prepaid
    leases). Activity before ``first_month`` is included in that month's opening balance.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    last_month = first_of_month(book.run_date, -1)
    amount_columns = ("charges", "receipts", "refunds", "movement", "arrears_change")
    products = book.leases.select("product_code").distinct()
    month_spine = explode_billing_months(
        products, date_literal(first_month), date_literal(last_month)
    )
    monthly_totals = (
        _compute_monthly_arrears_changes(book, last_month)
        .select("product_code", "billing_month", *amount_columns)
        .unionByName(month_spine, allowMissingColumns=True)
        .groupBy("product_code", "billing_month")
        .agg(*sum_columns(*amount_columns))
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("product_code").orderBy("billing_month")
    )
    closing = F.sum("movement").over(cumulative_window)
    arrears = F.sum("arrears_change").over(cumulative_window)
    metrics = {
        "opening": closing - col("movement"),
        "charges": "charges",
        "receipts": "receipts",
        "refunds": "refunds",
        "closing": closing,
        "arrears": arrears,
        "credit": arrears - closing,
    }
    rollforward = monthly_totals.select(
        "product_code",
        "billing_month",
        *(to_money(cents).alias(name) for name, cents in metrics.items()),
    )
    return rollforward.filter(col("billing_month") >= date_literal(first_month))
