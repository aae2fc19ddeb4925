"""Reporting periods relative to a reporting time.

Bounds are computed once on the driver and enter the plan as
``timestamp_ntz`` literals, so a range filter on a bare time column reaches
the Parquet reader as a pushed-down predicate.  All ranges are half-open.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)
WEEK = dt.timedelta(days=7)


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A wall-clock reporting time from a datetime, a date or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None, microsecond=0)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None, microsecond=0)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(as_timestamp(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: dt.date | dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


@dataclass(frozen=True)
class Period:
    """A half-open time range ``[start, end)``; ``end`` ``None`` is open-ended."""

    start: dt.datetime
    end: dt.datetime | None

    def contains(self, ts: Column | str) -> Column:
        col = F.col(ts) if isinstance(ts, str) else ts
        cond = col >= ntz(self.start)
        if self.end is not None:
            cond = cond & (col < ntz(self.end))
        return cond

    def span(self, other: "Period") -> "Period":
        """The smallest period covering both (they must touch or overlap)."""
        ends = [self.end, other.end]
        end = None if None in ends else max(ends)
        return Period(min(self.start, other.start), end)


def year_start(as_of: dt.datetime) -> dt.datetime:
    return dt.datetime(as_of.year, 1, 1)


def week_start(as_of: dt.datetime) -> dt.datetime:
    """Monday 00:00 of the week holding ``as_of``."""
    day = dt.datetime(as_of.year, as_of.month, as_of.day)
    return day - dt.timedelta(days=day.weekday())


def calendar_year(as_of: dt.datetime, offset: int = 0) -> Period:
    """The calendar year of ``as_of`` shifted by ``offset`` years; not cut at ``as_of``."""
    y = as_of.year + offset
    return Period(dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1))


def this_year(as_of: dt.datetime) -> Period:
    return calendar_year(as_of, 0)


def last_year(as_of: dt.datetime) -> Period:
    return calendar_year(as_of, -1)


def since_last_year(as_of: dt.datetime) -> Period:
    """From 1 January of the previous year on, with no end."""
    return Period(dt.datetime(as_of.year - 1, 1, 1), None)


def complete_week(as_of: dt.datetime, weeks_back: int = 1) -> Period:
    """A Monday-to-Sunday week ending before ``as_of``'s running week.

    ``weeks_back=1`` is the last complete week ("this week" on the weekly
    page), ``2`` the week before it ("last week").  The running week is never
    used.
    """
    w0 = week_start(as_of)
    return Period(w0 - weeks_back * WEEK, w0 - (weeks_back - 1) * WEEK)


def this_week(as_of: dt.datetime) -> Period:
    return complete_week(as_of, 1)


def last_week(as_of: dt.datetime) -> Period:
    return complete_week(as_of, 2)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month at 00:00, as ``timestamp_ntz``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month").cast("timestamp_ntz")


def monday_of(ts: Column | str) -> Column:
    """Monday 00:00 of the row's week, as ``timestamp_ntz``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "week").cast("timestamp_ntz")
