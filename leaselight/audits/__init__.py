"""Audits that reconcile payments and activations against the billing rules."""

from leaselight.audits.activations import (
    activation_latency,
    activation_reconciliation,
    device_api_errors,
)
from leaselight.audits.contacts import frequent_payer_phones, linked_accounts
from leaselight.audits.feeds import (
    accounts_feed_reconciliation,
    ingestion_lag_percentiles,
    late_payment_restatement,
)
from leaselight.audits.messages import message_reconciliation, switch_off_warnings
from leaselight.audits.payments import (
    double_posted_receipts,
    refund_exposure,
    unallocated_payment_matching,
)

__all__ = [
    "accounts_feed_reconciliation",
    "activation_latency",
    "activation_reconciliation",
    "device_api_errors",
    "double_posted_receipts",
    "frequent_payer_phones",
    "ingestion_lag_percentiles",
    "late_payment_restatement",
    "linked_accounts",
    "message_reconciliation",
    "refund_exposure",
    "switch_off_warnings",
    "unallocated_payment_matching",
]
