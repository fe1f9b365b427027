"""Billing policy configuration shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class Notice:
    """An overdue SMS. The 1st of the first missed month is day 1."""

    message_type: str
    day: int


@dataclass(frozen=True)
class Milestone:
    """A lifecycle SMS and its eligibility criteria. Registration is day 0."""

    message_type: str
    day: int
    needs_no_dues: bool = False
    needs_percent_paid: int | None = None


@dataclass(frozen=True)
class BillingPolicy:
    """Lease terms and message schedules.

    Attributes:
        free_days: Length of the free period in days after the registration date.
        stub_days: A month with this many days or fewer after the free period is not billed.
        grace_days: Days at the start of a month in which an unpaid device stays on.
        exclusion_dues: Months owed at which a customer is excluded from grace.
        recovery_dues: Months owed at which a lease is escalated to the field team.
        invoice_day: Day of the month on which next month's invoice is emailed.
        reminder_day: Day of the month on which the invoice reminder SMS is sent.
        notices: The escalation schedule of overdue notices.
        milestones: The lifecycle messages.
        payment_link: Payment URL template for invoices, with an ``{account_number}`` placeholder.
    """

    free_days: int = 30
    stub_days: int = 6
    grace_days: int = 5
    exclusion_dues: int = 2
    recovery_dues: int = 3
    invoice_day: int = 25
    reminder_day: int = 28
    notices: tuple[Notice, ...] = (
        Notice("FIRST_WARNING", 3),
        Notice("RESTRICTION_WARNING", 5),
        Notice("OVERDUE_ALERT", 35),
        Notice("FINAL_NOTICE", 60),
        Notice("RECOVERY_NOTICE", 90),
    )
    milestones: tuple[Milestone, ...] = (
        Milestone("WELCOME", 1),
        Milestone("STABILITY", 90, needs_no_dues=True),
        Milestone("ANNIVERSARY", 365, needs_no_dues=True),
        Milestone("HALFWAY", 900, needs_percent_paid=50),
        Milestone("OWNERSHIP", 1825, needs_percent_paid=100),
    )
    payment_link: str = "https://pay.example.invalid/a/{account_number}"

    def __post_init__(self) -> None:
        message_types = [
            message.message_type for message in (*self.notices, *self.milestones)
        ]
        checks = {
            "free_days must not be negative": self.free_days >= 0,
            "stub_days must be from 0 to 27": 0 <= self.stub_days <= 27,
            "grace_days must be from 1 to 27": 1 <= self.grace_days <= 27,
            "exclusion_dues must be from 2 to recovery_dues": (
                2 <= self.exclusion_dues <= self.recovery_dues
            ),
            "invoice_day must precede reminder_day, both from 2 to 28": (
                2 <= self.invoice_day < self.reminder_day <= 28
            ),
            "notices and milestones must not be empty": bool(
                self.notices and self.milestones
            ),
            "message types must be distinct": len(set(message_types))
            == len(message_types),
            "payment_link must contain {account_number}": "{account_number}"
            in self.payment_link,
        }
        errors = [error for error, passed in checks.items() if not passed]
        if errors:
            raise ValueError("Invalid billing policy: " + "; ".join(errors))

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> BillingPolicy:
        """Build a policy from parsed JSON. Omitted settings use their defaults."""
        kwargs = dict(settings)
        for name, message_cls in (("notices", Notice), ("milestones", Milestone)):
            if name in kwargs:
                kwargs[name] = tuple(message_cls(**entry) for entry in kwargs[name])
        return cls(**kwargs)


STANDARD_POLICY = BillingPolicy()
