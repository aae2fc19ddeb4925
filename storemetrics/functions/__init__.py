"""Column expressions shared by the metrics."""

from storemetrics.functions.labels import (
    age_band,
    age_group,
    channel_label,
    completed_years,
    gender_label,
    label,
)
from storemetrics.functions.periods import (
    Period,
    as_timestamp,
    calendar_year,
    complete_week,
    last_week,
    last_year,
    monday_of,
    month_start,
    ntz,
    since_last_year,
    this_week,
    this_year,
    week_start,
)
from storemetrics.functions.shares import percent, ratio

__all__ = [
    "Period",
    "age_band",
    "age_group",
    "as_timestamp",
    "calendar_year",
    "channel_label",
    "complete_week",
    "completed_years",
    "gender_label",
    "label",
    "last_week",
    "last_year",
    "monday_of",
    "month_start",
    "ntz",
    "percent",
    "ratio",
    "since_last_year",
    "this_week",
    "this_year",
    "week_start",
]
