"""Default billing cycle dates used by the entry points.

The library never reads the system clock, so every run is reproducible.
"""

from datetime import date, datetime, timedelta

RUN_TIME = datetime(2026, 5, 5)
RUN_DATE = RUN_TIME.date()

# First accounting month.
LEDGER_START_DATE = date(2021, 1, 1)

# Start of the scheduler log, the device API log and the accounts feed.
LOGS_START = datetime(2026, 3, 1)

# Start of the gateway message log, and the first date with 30 days of log history.
MESSAGE_LOG_START = date(2025, 11, 1)
WARNINGS_AUDIT_START = date(2025, 12, 1)

# The day after the previous cycle's monthly grace period ends.
CYCLE_START = date(2026, 4, 6)

# Run schedule for each job in the cycle.
BILL_RUN_DATES = (date(2026, 4, 25), date(2026, 4, 28), date(2026, 5, 1))
GRACE_RUN_DATES = tuple(
    RUN_DATE - timedelta(days=days_ago) for days_ago in reversed(range(7))
)
BILLING_RUN_DATES = (date(2026, 5, 1), RUN_DATE)
STATE_DATES = (date(2026, 4, 20), RUN_DATE)
OVERLAPPING_RUNS = (datetime(2026, 4, 20), RUN_TIME, RUN_TIME)
ARRIVAL_RUNS = (datetime(2026, 4, 20), RUN_TIME - timedelta(hours=1), RUN_TIME)
RETRY_UPDATES = (datetime(2026, 4, 5, 12), RUN_TIME)

# The final load of the hourly ledger is unbounded, so it picks up all remaining payments.
LOAD_ENDS = (datetime(2026, 4, 1), datetime(2026, 5, 1), datetime.max)

# Models are trained on payments before this date and evaluated on the quarter starting on it.
MODEL_CUTOFF = date(2025, 11, 1)
