"""Build report tables from the stored layers, regardless of which enricher populated them."""

from __future__ import annotations

from collections.abc import Iterable

from shopvoice.operators import complaints, customers, estimates, outreach, timelines
from shopvoice.plans.incremental import read_current
from shopvoice.schemas import BRONZE_ORDERS, BRONZE_REVIEWS, ENRICHED, GOLD
from shopvoice.sources.namespace import Namespace

# Maps each report table name to its operator and the operator's input tables.
REPORTS = {
    "product_analytics": (complaints.product_analytics, [BRONZE_ORDERS, ENRICHED]),
    "complaint_rollup": (complaints.complaint_rollup, [ENRICHED]),
    "sentiment_trend": (complaints.sentiment_trend, [ENRICHED]),
    "complaint_spikes": (complaints.complaint_spikes, [ENRICHED]),
    "customer_analytics_history": (
        customers.analytics_history,
        [BRONZE_ORDERS, ENRICHED],
    ),
    "customer_value_scores": (customers.value_scores, [GOLD]),
    "spend_at_risk": (customers.spend_at_risk, [GOLD]),
    "outreach_by_category": (
        outreach.candidates_by_category,
        [BRONZE_ORDERS, ENRICHED],
    ),
    "repurchase_after_review": (
        timelines.repurchase_after_review,
        [BRONZE_ORDERS, ENRICHED],
    ),
    "review_lag_profile": (
        timelines.review_lag_profile,
        [BRONZE_ORDERS, BRONZE_REVIEWS],
    ),
    "order_quantiles": (estimates.order_quantiles, [BRONZE_ORDERS]),
    "review_spot_check": (estimates.spot_check, [ENRICHED]),
}


def build_reports(
    namespace: Namespace, names: Iterable[str] = REPORTS
) -> dict[str, int]:
    """Overwrite the named report tables and return their row counts. Reviews are not re-enriched.

    Each input is read as a consistent snapshot, even during a concurrent merge. Gold includes its pending deltas.
    """
    row_counts = {}
    for name in names:
        operator, input_tables = REPORTS[name]
        report = operator(*(read_current(namespace, table) for table in input_tables))
        row_counts[name] = namespace.table(name).replace(report, overwrite_schema=True)
    return row_counts
