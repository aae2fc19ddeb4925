"""Reusable DataFrame operators the metrics are composed from.

They take column names as arguments so they work on any table.  None of them
collects data to the driver or gathers an unbounded group into one task:
grand totals are scalar subqueries over already-aggregated rows, and
aggregations are written so Spark combines partial results before the
shuffle.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.labels import age_group
from storemetrics.functions.periods import Period, month_start
from storemetrics.functions.shares import percent
from storemetrics.model import Segment


def share_of_total(df: DataFrame, measure: str, name: str, scale: int = 0) -> DataFrame:
    """Add ``name``: each row's ``measure`` as a percentage of the column's sum.

    ``df`` is already aggregated, one row per group.  The sum runs as a
    scalar subquery, so the rows are never moved into one partition.
    """
    total = df.select(F.sum(measure)).scalar()
    return (
        df.withColumn("_whole", total)
        .withColumn(name, percent(F.col(measure), F.col("_whole"), scale))
        .drop("_whole")
    )


def monthly_distinct(df: DataFrame, ts: str, entity: str, period: Period | None) -> DataFrame:
    """Distinct non-NULL ``entity`` per calendar month of ``ts``, month ascending.

    Months without rows are absent; a month whose entities are all NULL shows 0.
    """
    if period is not None:
        df = df.where(period.contains(ts))
    return (
        df.groupBy(month_start(ts).alias("month"))
        .agg(F.count_distinct(entity).alias("customer_count"))
        .orderBy("month")
    )


def latest(df: DataFrame, ts: str) -> DataFrame:
    """The first ``ts`` ordered descending with NULL first; no row on empty input."""
    return df.select(ts).orderBy(F.desc_nulls_first(ts)).limit(1)


def compare_periods(
    df: DataFrame,
    key: str,
    current: Column,
    measures: Sequence[tuple[str, str, Column]],
    keep: str = "both",
    unmatched: Column | None = None,
) -> DataFrame:
    """Two periods side by side in one pass over ``df``.

    ``df`` holds the rows of both periods; ``current`` is true for rows of
    the current one.  Each measure ``(current_name, prior_name, value)``
    becomes two sums of ``value``, NULL for a period with no row.  Rows whose
    ``unmatched`` is true (default: a NULL key) are never matched across
    periods and give one row per period.  ``keep='prior'`` keeps only groups
    with at least one prior-period row.
    """
    if unmatched is None:
        unmatched = F.col(key).isNull()
    aggs = []
    for cur_name, prior_name, value in measures:
        aggs.append(F.sum(F.when(current, value)).alias(cur_name))
        aggs.append(F.sum(F.when(~current, value)).alias(prior_name))
    aggs.append(F.max(F.when(~current, F.lit(True))).alias("_has_prior"))
    out = df.groupBy(F.col(key), F.when(unmatched, current).alias("_side")).agg(*aggs)
    if keep == "prior":
        out = out.where(F.col("_has_prior"))
    elif keep != "both":
        raise ValueError(f"keep must be 'prior' or 'both', not {keep!r}")
    return out.drop("_side", "_has_prior")


def segment_members(members: DataFrame, segment: Segment, as_of: dt.date | Column) -> DataFrame:
    """Members rows passing the segment's gender and age rules at ``as_of``.

    Every row counts, so a member sent twice passes twice.  A NULL birth never
    passes, even when the oldest band is selected.
    """
    band = age_group("birth", as_of)
    return members.where(
        F.col("gender").isin(segment.gender_codes())
        & F.col("birth").isNotNull()
        & band.isin(segment.age_group_labels())
    ).select("customer_id", "gender", "birth", band.alias("age_group"))


def segment_events(events: DataFrame, segment: Segment) -> DataFrame:
    """Events whose channel code is one of the segment's selected channels."""
    return events.where(F.col("referrer").isin(segment.channel_codes()))


def pair_with_members(counted: DataFrame, members: DataFrame) -> DataFrame:
    """Join per-member event counts to member rows, each member row counting again.

    ``counted`` is already aggregated per ``customer_id`` (and other keys), so a
    member with millions of events is a handful of rows by the time it is
    shuffled for the join.
    """
    return counted.join(members, "customer_id", "inner")


def attribute_sales(sales: DataFrame, events: DataFrame, ts: str = "transaction_at") -> DataFrame:
    """Pair each sale with every event of the same member, product and instant.

    An inner equi-join on three keys: NULLs never match, a sale with no such
    event is lost and a sale with two events counts twice.  No action-type
    filter is applied.
    """
    ev = events.withColumnRenamed("action_at", ts)
    return sales.join(ev, ["customer_id", "product_id", ts], "inner")


def funnel(counted: DataFrame, step: str, weight: str, name: str) -> DataFrame:
    """Events per step, largest first; counts events, not people."""
    return (
        counted.groupBy(step)
        .agg(F.sum(weight).alias(name))
        .orderBy(F.desc(name), F.asc_nulls_last(step))
    )


def rate_against(df: DataFrame, step: str, measure: str, base: str, name: str) -> DataFrame:
    """Add ``name``: each row's ``measure`` as a percentage of the ``base`` step's."""
    # without a filter, which would keep Spark from reusing the shuffle of df
    base_value = df.select(F.max(F.when(F.col(step) == base, F.col(measure)))).scalar()
    return (
        df.withColumn("_base", base_value)
        .withColumn(name, percent(F.col(measure), F.col("_base")))
        .drop("_base")
    )
