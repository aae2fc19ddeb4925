"""Reusable DataFrame operators."""

from storemetrics.operators.core import (
    attribute_sales,
    compare_periods,
    funnel,
    latest,
    monthly_distinct,
    pair_with_members,
    rate_against,
    segment_events,
    segment_members,
    share_of_total,
)

__all__ = [
    "attribute_sales",
    "compare_periods",
    "funnel",
    "latest",
    "monthly_distinct",
    "pair_with_members",
    "rate_against",
    "segment_events",
    "segment_members",
    "share_of_total",
]
