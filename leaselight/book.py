"""The lease book: a point-in-time view of customers, prices and payments."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leaselight.operators import dues, intake, ledger, light, standings, terms, timeline
from leaselight.operators.rules import RuleSet, evaluate_rules
from leaselight.operators.skew import Lookup, skew_join
from leaselight.partitioning import task_count_for_table
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sources import Source, read_tables


def read_leases(
    spark: SparkSession, source: Source, run_date: date, policy: BillingPolicy
) -> DataFrame:
    """Load leases without reading the payments table."""
    customers, products = read_tables(spark, source, "customers", "products")
    return terms.build_lease_terms(
        intake.filter_billable_customers(customers, products, run_date), policy
    )


@dataclass(frozen=True, eq=False)
class LeaseBook:
    """A facade that composes the operators into lazily evaluated DataFrame views.

    Includes customers registered by the date of ``as_of`` and payments made before ``as_of``.
    """

    customers: DataFrame
    products: DataFrame
    payments: DataFrame
    as_of: datetime
    policy: BillingPolicy = STANDARD_POLICY

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: Source,
        as_of: datetime,
        policy: BillingPolicy = STANDARD_POLICY,
    ) -> LeaseBook:
        """Read the three input tables, raising if a column is missing or has the wrong type."""
        tables = read_tables(spark, source, "customers", "products", "payments")
        return cls(*tables, as_of, policy)

    @property
    def run_date(self) -> date:
        return self.as_of.date()

    def only(self, customers: DataFrame) -> LeaseBook:
        """Return a book filtered to the given customers, with their full payment history."""
        customer_lookup = Lookup(customers.select("customer_id"), ["customer_id"])
        return replace(
            self,
            customers=customer_lookup.joined_to(
                self.customers, "customer_id", "left_semi"
            ),
            payments=customer_lookup.joined_to(
                self.payments, "payment_id", "left_semi"
            ),
        )

    @cached_property
    def leases(self) -> DataFrame:
        """One row per billable customer, with the lease terms."""
        billable = intake.filter_billable_customers(
            self.customers, self.products, self.run_date
        )
        return terms.build_lease_terms(billable, self.policy)

    @cached_property
    def tasks(self) -> int | None:
        """Number of shuffle partitions for payments, cached so the table is counted only once."""
        return task_count_for_table(self.payments)

    def counted_payments(self, *extra_columns: str) -> DataFrame:
        """Return deduplicated payments and refunds, including those on accounts with no lease."""
        return intake.counted_payments(
            self.payments, self.as_of, *extra_columns, tasks=self.tasks
        )

    def lease_receipts(self, *lease_columns: str) -> DataFrame:
        """Join positive payments to leases, for callers that cannot pre-aggregate by account."""
        leases = self.leases.select("customer_id", *lease_columns)
        receipts = intake.get_incoming_payments(self.payments, self.as_of, self.tasks)
        return skew_join(
            receipts, leases, ["customer_id"], "payment_id", tasks=self.tasks
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """One row per account and payment hour, with running totals."""
        hourly_payments = ledger.hourly_payments(
            self.counted_payments(), tasks=self.tasks
        )
        return ledger.cumulative_payments(hourly_payments, self.tasks)

    def light_windows(self, since: datetime | None = None) -> DataFrame:
        """Return the entitlement window for each lease and payment hour from ``since`` onward."""
        if since is None:
            hourly_ledger = self.ledger
        else:
            hourly_ledger = ledger.build_ledger_since(
                self.counted_payments(), since, self.tasks
            )
        return light.light_windows(
            terms.join_leases(hourly_ledger, self.leases), self.policy
        )

    @cached_property
    def positions(self) -> DataFrame:
        """One row per lease, with its amount paid, outstanding dues and delinquency tier."""
        lease_positions = dues.positions(self.leases, ledger.paid_to_date(self.ledger))
        return dues.delinquency_status(lease_positions, self.run_date, self.policy)

    @cached_property
    def standings(self) -> DataFrame:
        """Each lease's status history as of the daily runs. The latest standing is open-ended."""
        return standings.standings(self.leases, self.ledger)

    @cached_property
    def standings_so_far(self) -> DataFrame:
        return standings.clip_to_run_range(self.standings, date.min, self.run_date)

    def replay(self, *rule_sets: RuleSet) -> DataFrame:
        """Return the events triggered by the given rule sets across all daily runs to date."""
        return evaluate_rules(self.standings_so_far, rule_sets)

    @cached_property
    def month_closes(self) -> DataFrame:
        """One row per lease and closed billing month, with its dues at month close."""
        return standings.month_closes(self.standings_so_far, self.policy)

    @cached_property
    def spells(self) -> DataFrame:
        """Contiguous periods during which each unit is active."""
        return timeline.spells(
            timeline.build_light_periods(self.standings_so_far, self.policy)
        )
