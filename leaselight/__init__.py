"""Billing, device entitlement and collections analytics for lease-to-own solar units."""

from leaselight.book import LeaseBook
from leaselight.policy import STANDARD_POLICY, BillingPolicy, Milestone

__all__ = ["STANDARD_POLICY", "BillingPolicy", "LeaseBook", "Milestone"]
