"""Structured Streaming jobs over the payment and device-call tables.

Each function processes the data that has arrived since its last run on the same ``output_dir`` and
returns the resulting table. With ``Pace(poll_every=...)`` it runs continuously instead.

None of the jobs uses a watermark. A poll can redeliver a row weeks later and a bank can report a
payment forty days late; a watermark would double-count the duplicate or drop the late payment.
Each job keeps a file-based journal partitioned by month instead of a state store, so results do
not depend on arrival order or micro-batch boundaries.
"""

from leaselight.streaming.confirmations import stream_unconfirmed_payments
from leaselight.streaming.monitors import (
    stream_account_balances,
    stream_api_failure_rate,
    stream_hourly_payments,
)
from leaselight.streaming.payment_trigger import (
    stream_device_outbox,
    stream_payment_trigger,
)
from leaselight.streaming.runner import Pace
from leaselight.streaming.sessions import stream_payment_sessions

__all__ = [
    "Pace",
    "stream_account_balances",
    "stream_api_failure_rate",
    "stream_device_outbox",
    "stream_hourly_payments",
    "stream_payment_sessions",
    "stream_payment_trigger",
    "stream_unconfirmed_payments",
]
