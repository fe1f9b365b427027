"""Read-only views of the billing rules over the full history.

Each function takes a session and a source of input tables and returns a lazy DataFrame. The
``.sql`` file of the same name defines the equivalent query in plain SQL.
"""

from leaselight.plans.dues import (
    delinquency_status,
    first_missed_month,
    months_billed,
    next_month_lookahead,
    outstanding_dues,
)
from leaselight.plans.grace import (
    grace_attributes,
    monthly_grace,
    overdue_notices,
    payment_grace,
    rolled_days,
)
from leaselight.plans.leases import (
    billable_days,
    billing_calendar,
    first_billable_month,
    free_period,
    instalment_schedule,
    monthly_payments,
    product_pricing,
    prorated_first_amount,
    read_customers,
)
from leaselight.plans.messages import bill_reminders, invoices, milestone_schedule
from leaselight.plans.payments import (
    cumulative_payments,
    hourly_payments,
    light_start,
    light_window,
    light_windows,
    paid_to_date,
    parked_credit,
    payment_attribution,
    payment_coverage,
    reactivation_gate,
    read_payments,
    unlock_status,
)
from leaselight.plans.timeline import daily_lit_devices, light_timeline, paid_but_dark

__all__ = [
    "bill_reminders",
    "billable_days",
    "billing_calendar",
    "cumulative_payments",
    "daily_lit_devices",
    "delinquency_status",
    "first_billable_month",
    "first_missed_month",
    "free_period",
    "grace_attributes",
    "hourly_payments",
    "instalment_schedule",
    "invoices",
    "light_start",
    "light_timeline",
    "light_window",
    "light_windows",
    "milestone_schedule",
    "monthly_grace",
    "monthly_payments",
    "months_billed",
    "next_month_lookahead",
    "outstanding_dues",
    "overdue_notices",
    "paid_but_dark",
    "paid_to_date",
    "parked_credit",
    "payment_attribution",
    "payment_coverage",
    "payment_grace",
    "product_pricing",
    "prorated_first_amount",
    "reactivation_gate",
    "read_customers",
    "read_payments",
    "rolled_days",
    "unlock_status",
]
