"""Compute the light window: the date range of service purchased by each hour's payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, date_add, datediff, expr, lit, when

from leaselight.functions import billing
from leaselight.functions.columns import clamp_non_negative
from leaselight.functions.dates import day_of, month_of
from leaselight.operators.rules import Rule, RuleSet
from leaselight.policy import BillingPolicy

PAYMENT = "PAYMENT"
UNLOCK = "UNLOCK"

# Values of ``start_rule``, identifying the rule that determined the light start date.
PAID_OFF, IN_ARREARS, WITHIN_GRACE, AFTER_GRACE, IN_FREE_PERIOD, IN_ADVANCE = range(
    1, 7
)

# Output schema of the payment trigger, with one row per lease and payment hour.
WINDOW_COLUMNS = {
    "customer_id": "bigint",
    "payment_hour": "timestamp_ntz",
    "light_start_date": "date",
    "light_end_date": "date",
    "days_of_light": "int",
    "is_unlocked": "boolean",
    "activates": "boolean",
}


def payment_coverage(lease_ledger: DataFrame) -> DataFrame:
    """Add the months covered before and after each hour to ledger rows joined with their lease.

    Coverage is based on the running total, so partial payments add up to whole months.
    ``is_unlocked`` is true when the total at that hour has reached the unlock price.
    """
    return lease_ledger.withColumns(
        {
            "months_covered_before": billing.months_covered("total_before_cents"),
            "months_covered_after": billing.months_covered("total_cents"),
            "is_unlocked": col("total_cents") >= col("unlock_cents"),
        }
    )


def parked_credit(coverage: DataFrame) -> DataFrame:
    """Add ``credit_cents``, the unapplied balance held toward the next month."""
    months_covered = col("months_covered_after")
    remainder = col("total_cents") - billing.price_of_months(months_covered)
    return coverage.withColumn(
        "credit_cents", clamp_non_negative(when(months_covered >= 0, remainder))
    )


def with_covering_month(coverage: DataFrame) -> DataFrame:
    """Add ``payment_date`` and ``covering_month``, the oldest month unpaid before the hour."""
    return coverage.withColumns(
        {
            "payment_date": day_of("payment_hour"),
            "covering_month": billing.first_unpaid_month("months_covered_before"),
        }
    )


def light_start(coverage: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Add ``start_rule`` and ``light_start_date``.

    A paid window starts when the customer's existing light ends: the free period, start-of-month
    grace or grace to month end. Accounts in arrears have none, so it starts on the payment date.
    """
    month = col("covering_month")
    payment_date = col("payment_date")
    rule = col("start_rule")
    day_after_grace = date_add(month, policy.grace_days)
    next_month = add_months(month, 1)
    rule_expr = (
        when(col("is_unlocked"), PAID_OFF)
        .when(payment_date >= next_month, IN_ARREARS)
        .when(payment_date >= day_after_grace, AFTER_GRACE)
        .when(payment_date >= month, WITHIN_GRACE)
        .when(month_of("free_days_end") == month, IN_FREE_PERIOD)
        .otherwise(IN_ADVANCE)
    )
    start_date = (
        when(rule == IN_ARREARS, payment_date)
        .when(rule == AFTER_GRACE, next_month)
        .when(rule == WITHIN_GRACE, day_after_grace)
        .when(rule == IN_ADVANCE, month)
        .otherwise(billing.first_chargeable_day())
    )
    with_rule = with_covering_month(coverage).withColumn("start_rule", rule_expr)
    return with_rule.withColumn("light_start_date", start_date)


def light_window(df: DataFrame) -> DataFrame:
    """Add ``light_end_date`` and ``days_of_light``.

    Both are null for open-ended windows, where the unit is either paid off or prepaid beyond the
    maximum supported date.
    """
    is_leased = ~col("is_unlocked")
    end_date = billing.last_day_covered("months_covered_after")
    is_open_ended = expr("light_end_date IS NULL AND months_covered_after IS NOT NULL")
    days = clamp_non_negative(datediff("light_end_date", "light_start_date") + 1)
    with_end_date = df.withColumn("light_end_date", when(is_leased, end_date))
    return with_end_date.withColumn(
        "days_of_light", when(is_leased & ~is_open_ended, days)
    )


def reactivation_gate(windows: DataFrame) -> DataFrame:
    """Add ``activates``: false if a payment leaves arrears, since it then covers only past days."""
    return windows.withColumn("activates", expr("days_of_light IS DISTINCT FROM 0"))


def light_windows(lease_ledger: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Compute the coverage, light window and activation flag for each lease and payment hour."""
    return reactivation_gate(
        light_window(light_start(payment_coverage(lease_ledger), policy))
    )


def build_activation_rules() -> RuleSet:
    """Build the activation rules for ``light_windows``. They fire at the payment hour, not 00:00."""
    payment_date = col("payment_date")
    is_unlocked = col("is_unlocked")
    return RuleSet(
        [
            Rule(PAYMENT, payment_date, col("activates") & ~is_unlocked),
            Rule(UNLOCK, payment_date, is_unlocked),
        ],
        details={
            "trigger_time": col("payment_hour"),
            "light_start_date": col("light_start_date"),
            "light_end_date": col("light_end_date"),
        },
        fires=lit(True),
    )
