"""Batch jobs that write output: the four billing jobs and their supporting maintenance jobs.

Each takes a session, a source of input tables and an ``output_dir``, and returns what it computed
or wrote. All are idempotent: reruns and restarts after a failure never lose or duplicate rows.
Without an ``output_dir``, a job does a dry run using tables that last only for the session.
"""

from leaselight.jobs.arrivals import arrival_trigger
from leaselight.jobs.billing_run import daily_billing_run
from leaselight.jobs.catchup import daily_jobs_catchup, payment_trigger_catchup
from leaselight.jobs.closing import close_books
from leaselight.jobs.daily import bill_statement, grace_trigger, lifecycle_comms
from leaselight.jobs.delivery import device_payloads, invoice_emails, message_outbox
from leaselight.jobs.history import dues_history, outbox_backfill
from leaselight.jobs.hourly import payment_trigger, write_outbox
from leaselight.jobs.intake import customer_intake, payment_intake
from leaselight.jobs.upkeep import (
    activation_retry_queue,
    device_state_upsert,
    hourly_ledger_merge,
)

__all__ = [
    "activation_retry_queue",
    "arrival_trigger",
    "bill_statement",
    "close_books",
    "customer_intake",
    "daily_billing_run",
    "daily_jobs_catchup",
    "device_payloads",
    "device_state_upsert",
    "dues_history",
    "grace_trigger",
    "hourly_ledger_merge",
    "invoice_emails",
    "lifecycle_comms",
    "message_outbox",
    "outbox_backfill",
    "payment_intake",
    "payment_trigger",
    "payment_trigger_catchup",
    "write_outbox",
]
