"""Rules for each billing month's invoice and two reminders."""

from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    expr,
    greatest,
    last_day,
    lit,
    replace,
    when,
)

from leaselight.functions import billing
from leaselight.functions.dates import next_day_of_month
from leaselight.functions.money import to_money
from leaselight.operators.rules import Rule, RuleSet
from leaselight.policy import BillingPolicy

INVOICE = "INVOICE"
BILL_REMINDER = "BILL_REMINDER"
DUE_REMINDER = "DUE_REMINDER"
BILL_KINDS = (INVOICE, BILL_REMINDER, DUE_REMINDER)


def build_bill_rules(
    policy: BillingPolicy, kinds: tuple[str, ...] = BILL_KINDS
) -> RuleSet:
    """Build rules to bill each ``billing_month`` unpaid on the trigger date, excluding owned units.

    The invoice and first reminder are sent in the previous month, and the last reminder on the 1st.
    ``amount_due`` includes arrears and is capped at the balance needed to own the unit.
    """
    send_days = {
        INVOICE: policy.invoice_day,
        BILL_REMINDER: policy.reminder_day,
        DUE_REMINDER: 1,
    }
    # A billing cycle runs from the 2nd of the previous month to the 1st of the billing month.
    first_cycle_start = date_add(add_months("first_unpaid_month", -1), 1)
    earliest = greatest(first_cycle_start, "valid_from")
    is_billable = expr("NOT is_owned AND first_unpaid_month IS NOT NULL")
    month = next_day_of_month("trigger_date", 1)
    due_cents = billing.cumulative_charge(billing.months_billed(month)) - col(
        "paid_cents"
    )
    link = replace(lit(policy.payment_link), lit("{account_number}"), "account_number")
    return RuleSet(
        [
            Rule(kind, next_day_of_month(earliest, send_days[kind]), is_billable)
            for kind in kinds
        ],
        details={
            "billing_month": month,
            "amount_due": to_money(due_cents),
            "due_date": billing.due_date(month),
            "period_end": last_day(month),
            "payment_link": when(col("kind") == INVOICE, link),
        },
        monthly=True,
    )
