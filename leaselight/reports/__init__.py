"""Portfolio reports for finance, collections and the field teams."""

from leaselight.reports.collections import (
    cohort_collection_curves,
    collections_cube,
    payment_size_percentiles,
    rolling_active_payers,
)
from leaselight.reports.delinquency import (
    exclusion_spells,
    exclusion_survival,
    recovery_worklist,
    roll_rates,
)
from leaselight.reports.outcomes import grace_outcomes, notice_response
from leaselight.reports.receivables import (
    account_statements,
    arrears_ageing,
    bill_settlement,
    receivables_rollforward,
)
from leaselight.reports.what_if import policy_comparison, stepped_price_dues

__all__ = [
    "account_statements",
    "arrears_ageing",
    "bill_settlement",
    "cohort_collection_curves",
    "collections_cube",
    "exclusion_spells",
    "exclusion_survival",
    "grace_outcomes",
    "notice_response",
    "payment_size_percentiles",
    "policy_comparison",
    "receivables_rollforward",
    "recovery_worklist",
    "roll_rates",
    "rolling_active_payers",
    "stepped_price_dues",
]
