"""Metrics over the whole history: monthly summaries, weekly series and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.labels import age_group, channel_label, gender_label
from storemetrics.functions.periods import (
    WEEK,
    Period,
    as_timestamp,
    monday_of,
    month_start,
    ntz,
    since_last_year,
    this_week,
    week_start,
)
from storemetrics.functions.shares import ratio
from storemetrics.model import CHANNEL_LABELS, EVERYONE, GENDER_LABELS, Segment, Tables

# Relative standard deviation asked of the HyperLogLog++ sketches.  At 1% the
# estimate stays well inside 5% of the true distinct count.
APPROX_RSD = 0.01


def monthly_sales_summary(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Per calendar month: sales rows, revenue, distinct buyers and revenue per row."""
    return (
        tables.purchases.groupBy(month_start("transaction_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total").cast("decimal(28,2)").alias("revenue"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))
        .orderBy("month")
    )


def purchasing_members_approx(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Estimated distinct buyers, one sketch merge instead of an exact distinct shuffle."""
    return tables.purchases.agg(
        F.approx_count_distinct("customer_id", APPROX_RSD).cast("bigint").alias("count")
    )


def monthly_purchasing_members_approx(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Estimated distinct buyers per month from 1 January of last year on."""
    since = since_last_year(as_timestamp(as_of))
    return (
        tables.purchases.where(since.contains("transaction_at"))
        .groupBy(month_start("transaction_at").alias("month"))
        .agg(F.approx_count_distinct("customer_id", APPROX_RSD).cast("bigint").alias("customer_count"))
        .orderBy("month")
    )


def week_spine(first_week: Column, last_week: Column) -> Column:
    """Mondays from ``first_week`` to ``last_week`` inclusive, as an array."""
    return F.sequence(
        F.to_date(first_week), F.to_date(last_week), F.expr("INTERVAL 7 DAYS")
    )


def _weeks_frame(spark_df: DataFrame, first_week, last_week, bounds: DataFrame | None) -> DataFrame:
    """One row per Monday in the range, as ``week_start``.

    With explicit bounds the list is built from literals; otherwise ``bounds``
    is a one-row DataFrame holding ``lo`` and ``hi`` times, and the list spans
    their weeks.  The list has one row per week, so it stays small however
    large the facts are.
    """
    if first_week is not None:
        lo, hi = ntz(week_start(as_timestamp(first_week))), ntz(week_start(as_timestamp(last_week)))
        base = spark_df.sparkSession.range(1).select(lo.alias("lo"), hi.alias("hi"))
    else:
        base = bounds.select(monday_of("lo").alias("lo"), monday_of("hi").alias("hi"))
    days = base.select(F.explode(week_spine(F.col("lo"), F.col("hi"))).alias("day"))
    return days.select(F.col("day").cast("timestamp_ntz").alias("week_start"))


def _weekly_counts(df: DataFrame, ts: str, name: str, extra: dict | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(name)]
    for alias, expr in (extra or {}).items():
        aggs.append(expr.alias(alias))
    return df.where(F.col(ts).isNotNull()).groupBy(monday_of(ts).alias("week_start")).agg(*aggs)


def weekly_promotion_orders(
    tables: Tables, first_week: dt.date | None = None, last_week: dt.date | None = None
) -> DataFrame:
    """Per complete week: promotions published, purchase events, sales rows and revenue.

    Without bounds the weeks run from the earliest to the latest week in the
    three tables.
    """
    promos = tables.promotions
    events = tables.member_actions.where(F.col("action_type") == "purchase")
    sales = tables.purchases
    bounds = None
    if first_week is None:
        times = (
            promos.select(F.col("published_at").alias("t"))
            .unionByName(events.select(F.col("action_at").alias("t")))
            .unionByName(sales.select(F.col("transaction_at").alias("t")))
        )
        bounds = times.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    weeks = _weeks_frame(sales, first_week, last_week, bounds)
    out = (
        weeks.join(F.broadcast(_weekly_counts(promos, "published_at", "promotions")), "week_start", "left")
        .join(_weekly_counts(events, "action_at", "purchase_events"), "week_start", "left")
        .join(
            _weekly_counts(sales, "transaction_at", "orders", {"revenue": F.sum("total")}),
            "week_start",
            "left",
        )
    )
    return out.select(
        "week_start",
        F.coalesce("promotions", F.lit(0)).cast("bigint").alias("promotions"),
        F.coalesce("purchase_events", F.lit(0)).cast("bigint").alias("purchase_events"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    ).orderBy("week_start")


def _purchase_events(tables: Tables, segment: Segment) -> DataFrame:
    return tables.member_actions.where(
        (F.col("action_type") == "purchase")
        & F.col("action_at").isNotNull()
        & F.col("referrer").isin(segment.channel_codes())
    )


def purchase_event_span(tables: Tables, segment: Segment = EVERYONE) -> DataFrame:
    """One row with the times of the first and last purchase event: lo, hi."""
    return _purchase_events(tables, segment).agg(F.min("action_at").alias("lo"), F.max("action_at").alias("hi"))


def weekly_orders_backfill(
    tables: Tables,
    first_week: dt.date | None = None,
    last_week: dt.date | None = None,
    segment: Segment = EVERYONE,
) -> DataFrame:
    """The weekly page's "this week" order count for every complete week in a range.

    Week M is shown as on the Monday after it: ages are taken at M + 7 days.
    Events are counted per member and week before meeting the members table.
    Without bounds the range spans every week holding a purchase event.
    """
    events = _purchase_events(tables, segment)
    bounds = None
    if first_week is not None:
        lo = week_start(as_timestamp(first_week))
        hi = week_start(as_timestamp(last_week)) + WEEK
        events = events.where(Period(lo, hi).contains("action_at"))
    else:
        bounds = purchase_event_span(tables, segment)
    per_member = events.groupBy("customer_id", monday_of("action_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    members = tables.members.where(
        F.col("gender").isin(segment.gender_codes()) & F.col("birth").isNotNull()
    ).select("customer_id", "birth")
    shown_on = F.date_add(F.to_date("week_start"), 7)
    kept = per_member.join(members, "customer_id").where(
        age_group("birth", shown_on).isin(segment.age_group_labels())
    )
    counts = kept.groupBy("week_start").agg(F.sum("n").alias("orders"))
    weeks = _weeks_frame(tables.member_actions, first_week, last_week, bounds)
    return (
        weeks.join(counts, "week_start", "left")
        .select("week_start", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
        .orderBy("week_start")
    )


def weekly_orders_by_segment_cell(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """This week's ``purchase`` events split by gender, age band and channel label.

    Any segment's "this week" count is the sum of the cells whose three labels
    it selects, so one table serves every filter choice.
    """
    as_of = as_timestamp(as_of)
    tw = this_week(as_of)
    per_member = (
        tables.member_actions.where(
            (F.col("action_type") == "purchase")
            & tw.contains("action_at")
            & F.col("referrer").isin(list(CHANNEL_LABELS))
        )
        .groupBy("customer_id", "referrer")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    members = tables.members.where(
        F.col("gender").isin(list(GENDER_LABELS)) & F.col("birth").isNotNull()
    ).select(
        "customer_id",
        gender_label("gender").alias("gender"),
        age_group("birth", as_of.date()).alias("age_group"),
    )
    return (
        per_member.join(members, "customer_id")
        .groupBy("gender", "age_group", channel_label("referrer").alias("referrer"))
        .agg(F.sum("n").cast("bigint").alias("count"))
    )
