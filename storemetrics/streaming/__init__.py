"""Metrics maintained incrementally with Structured Streaming."""

from storemetrics.streaming.streams import (
    activity_freshness,
    add_up_stream,
    channel_purchase_counts,
    channel_purchase_share_from_counts,
    latest_result,
    monthly_buyers,
    read_stream,
    run_stream,
    weekly_funnel_counts,
)
from storemetrics.streaming.tracking import follow_sales, overdue_sales

__all__ = [
    "activity_freshness",
    "add_up_stream",
    "channel_purchase_counts",
    "channel_purchase_share_from_counts",
    "follow_sales",
    "latest_result",
    "monthly_buyers",
    "overdue_sales",
    "read_stream",
    "run_stream",
    "weekly_funnel_counts",
]
