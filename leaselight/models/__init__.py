"""Statistical and predictive models fitted on the lease book."""

from leaselight.models.anomalies import payment_anomaly_scores
from leaselight.models.predictions import collections_forecast, exclusion_risk_scores
from leaselight.models.reminders import message_uplift, reminder_effect
from leaselight.models.reviews import payment_review_risk
from leaselight.models.segments import payer_segments
from leaselight.models.transitions import cure_probabilities, tier_projection

__all__ = [
    "collections_forecast",
    "cure_probabilities",
    "exclusion_risk_scores",
    "message_uplift",
    "payer_segments",
    "payment_anomaly_scores",
    "payment_review_risk",
    "reminder_effect",
    "tier_projection",
]
