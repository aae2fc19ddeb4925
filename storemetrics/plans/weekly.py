"""Week-over-week page: filter lists, segment metrics and promotions.

"This week" is the last complete Monday-to-Sunday week before the reporting
time and "last week" the one before it; the running week never counts.
Segment metrics pair each event with every members row of its member and
keep pairs whose member and channel pass the segment.

Events are counted per member (and per the metric's own keys) before they
meet the members table.  The join then sees at most a few rows per member,
so a member or product holding a large part of the events cannot overload
one task, and the counts are multiplied back through the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.labels import age_group, channel_label, gender_label
from storemetrics.functions.periods import as_timestamp, last_week, this_week
from storemetrics.functions.shares import percent
from storemetrics.model import EVERYONE, WOMEN_30_PLUS_FOUR_CHANNELS, Segment, Tables
from storemetrics.plans.overview import event_summary
from storemetrics.operators.core import (
    attribute_sales,
    compare_periods,
    funnel,
    pair_with_members,
    rate_against,
    segment_events,
    segment_members,
    share_of_total,
)


def gender_options(tables: Tables, as_of: dt.datetime | None = None, distinct: bool = True) -> DataFrame:
    """Gender labels among members, NULL kept as one row.

    With ``distinct=False`` there is one row per members row, as a
    drop-down that removes repeats itself would be fed.
    """
    labels = tables.members.select(gender_label("gender").alias("gender"))
    return labels.distinct() if distinct else labels


def age_group_options(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Distinct age bands among members at the reporting date, ascending."""
    on = as_timestamp(as_of).date()
    return (
        tables.members.select(age_group("birth", on).alias("age_group"))
        .distinct()
        .orderBy("age_group")
    )


def channel_options(tables: Tables, as_of: dt.datetime | None = None, distinct: bool = True) -> DataFrame:
    """Channel labels over events of every type, NULL kept as one row.

    With ``distinct=False`` there is one row per event.
    """
    if distinct:
        return event_summary(tables).select(channel_label("referrer").alias("referrer")).distinct()
    return tables.member_actions.select(channel_label("referrer").alias("referrer"))


def _weeks(as_of):
    as_of = as_timestamp(as_of)
    return this_week(as_of), last_week(as_of), as_of.date()


def _segment_activity(tables: Tables, as_of, segment: Segment) -> DataFrame:
    """The segment's events of this week and last, counted per member, action
    type, channel and week: ``customer_id``, ``action_type``, ``referrer``,
    ``this_week`` and the event count ``n``.

    Every segment metric of the page except the attributed sales derives
    from this one aggregate, so a page job that keeps shared aggregates scans
    the events once for all of them.  A metric that needs only this week
    filters on ``this_week``; Spark pushes that filter below the aggregate to
    the Parquet reader as a time range, so run alone it reads only that week.
    """
    tw, lw, _ = _weeks(as_of)

    def build(t: Tables) -> DataFrame:
        events = segment_events(t.member_actions.where(lw.span(tw).contains("action_at")), segment)
        return events.groupBy(
            "customer_id", "action_type", "referrer", tw.contains("action_at").alias("this_week")
        ).agg(F.count(F.lit(1)).alias("n"))

    return tables.shared(f"segment_activity {as_timestamp(as_of)} {segment!r}", build)


def _segment_purchases(tables: Tables, as_of, segment: Segment) -> DataFrame:
    return _segment_activity(tables, as_of, segment).where(F.col("action_type") == "purchase")


def weekly_orders(tables: Tables, as_of: dt.datetime, segment: Segment = EVERYONE) -> DataFrame:
    """The segment's ``purchase`` events last week and this week; always two rows."""
    _, _, on = _weeks(as_of)
    this = F.col("this_week")
    per_member = _segment_purchases(tables, as_of, segment).groupBy("customer_id").agg(
        F.sum(F.when(~this, F.col("n"))).alias("n_lw"), F.sum(F.when(this, F.col("n"))).alias("n_tw")
    )
    pairs = pair_with_members(per_member, segment_members(tables.members, segment, on))
    totals = pairs.agg(
        F.coalesce(F.sum("n_lw"), F.lit(0)).alias("lw"),
        F.coalesce(F.sum("n_tw"), F.lit(0)).alias("tw"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("last week").alias("period"), F.col("lw").cast("bigint").alias("count")),
                F.struct(F.lit("this week").alias("period"), F.col("tw").cast("bigint").alias("count")),
            )
        )
    ).orderBy("period")


def weekly_orders_segment(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """``weekly_orders`` for women aged 30 and over from four channels."""
    return weekly_orders(tables, as_of, WOMEN_30_PLUS_FOUR_CHANNELS)


def _this_week_buyers(tables: Tables, as_of, segment: Segment) -> DataFrame:
    _, _, on = _weeks(as_of)
    buyers = _segment_purchases(tables, as_of, segment).where("this_week").select("customer_id").distinct()
    return pair_with_members(buyers, segment_members(tables.members, segment, on))


def weekly_buyers_by_gender(
    tables: Tables, as_of: dt.datetime, segment: Segment = EVERYONE
) -> DataFrame:
    """Distinct segment members with a ``purchase`` event this week, per gender code."""
    return _this_week_buyers(tables, as_of, segment).groupBy("gender").agg(
        F.count_distinct("customer_id").alias("customer_count")
    )


def weekly_buyer_age_share(
    tables: Tables, as_of: dt.datetime, segment: Segment = EVERYONE
) -> DataFrame:
    """Share of this week's segment buyers per age band, band ascending."""
    counts = _this_week_buyers(tables, as_of, segment).groupBy("age_group").agg(
        F.count_distinct("customer_id").alias("n")
    )
    return (
        share_of_total(counts, "n", "percentage")
        .select("percentage", "age_group")
        .orderBy("age_group")
    )


def weekly_channel_share(
    tables: Tables, as_of: dt.datetime, segment: Segment = EVERYONE
) -> DataFrame:
    """Share of the segment's ``purchase`` events this week per channel, largest first."""
    _, _, on = _weeks(as_of)
    per_member = (
        _segment_purchases(tables, as_of, segment)
        .where("this_week")
        .groupBy("customer_id", "referrer")
        .agg(F.sum("n").alias("n"))
    )
    pairs = pair_with_members(per_member, segment_members(tables.members, segment, on))
    counts = pairs.groupBy("referrer").agg(F.sum("n").alias("n"))
    return (
        share_of_total(counts, "n", "percentage")
        .select(channel_label("referrer").alias("referrer"), "percentage")
        .orderBy(F.desc_nulls_first("percentage"), F.asc_nulls_last("referrer"))
    )


def _segment_events_this_week(tables: Tables, as_of, segment: Segment) -> DataFrame:
    _, _, on = _weeks(as_of)
    per_member = (
        _segment_activity(tables, as_of, segment)
        .where("this_week")
        .groupBy("customer_id", "action_type")
        .agg(F.sum("n").alias("n"))
    )
    return pair_with_members(per_member, segment_members(tables.members, segment, on))


def weekly_funnel(tables: Tables, as_of: dt.datetime, segment: Segment = EVERYONE) -> DataFrame:
    """The segment's events this week per raw action type, largest first."""
    return funnel(_segment_events_this_week(tables, as_of, segment), "action_type", "n", "customer_count")


def weekly_conversion_rate(
    tables: Tables, as_of: dt.datetime, segment: Segment = EVERYONE
) -> DataFrame:
    """``weekly_funnel`` with each count as a percentage of the ``view`` count."""
    steps = funnel(
        _segment_events_this_week(tables, as_of, segment), "action_type", "n", "customer_count"
    )
    return rate_against(
        steps, "action_type", "customer_count", "view", "conversion_percentage"
    ).orderBy(F.desc("customer_count"), F.asc_nulls_last("action_type"))


def weekly_category_sales(
    tables: Tables, as_of: dt.datetime, segment: Segment = EVERYONE
) -> DataFrame:
    """Count and revenue of the segment's channel-attributed sales per category.

    Every sale of the two weeks combines with each catalogue row of its
    product, each members row of its member and each event of the same
    member, product and instant whose channel is selected.  Each side is
    first reduced to one row per join key with its multiplicity, so repeats
    multiply through the joins without being materialised pair by pair.
    """
    tw, lw, on = _weeks(as_of)
    span = lw.span(tw)
    sales = (
        tables.purchases.where(span.contains("transaction_at"))
        .groupBy("customer_id", "product_id", "transaction_at")
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("total").alias("sale_total"))
    )
    events = (
        segment_events(tables.member_actions.where(span.contains("action_at")), segment)
        .groupBy("customer_id", "product_id", "action_at")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    members = (
        segment_members(tables.members, segment, on)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_members"))
    )
    catalogue = tables.products.groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("n_products")
    )
    combos = (
        attribute_sales(sales, events)
        .join(members, "customer_id")
        .join(catalogue, "product_id")
        .select(
            "category",
            tw.contains("transaction_at").alias("tw"),
            (F.col("n_events") * F.col("n_members") * F.col("n_products")).alias("mult"),
            "n_sales",
            "sale_total",
        )
    )
    out = compare_periods(
        combos,
        "category",
        F.col("tw"),
        [
            ("this_week_count", "last_week_count", F.col("n_sales") * F.col("mult")),
            ("this_week_total", "last_week_total", F.col("sale_total") * F.col("mult")),
        ],
    )
    return out.select(
        "category",
        F.col("this_week_count").cast("bigint"),
        F.col("last_week_count").cast("bigint"),
        F.col("this_week_total").cast("decimal(28,2)"),
        F.col("last_week_total").cast("decimal(28,2)"),
    ).orderBy(
        F.col("this_week_count").isNull(),
        F.asc_nulls_last("category"),
        F.desc_nulls_first("this_week_count"),
        F.desc_nulls_first("last_week_count"),
    )


# Funnel steps compared per category, as raw action codes.
CONVERSION_STEPS = {"views": "view", "cart_adds": "add_to_cart", "purchases": "purchase"}


def category_weekly_conversion(
    tables: Tables, as_of: dt.datetime, segment: Segment = EVERYONE
) -> DataFrame:
    """Per product category: the segment's views, cart adds and purchase events this week.

    Cart adds and purchases are also given as a percentage of the category's
    views.  Events pair with members rows as on the rest of the page, so the
    categories' counts add up to the page's funnel counts of these steps.
    A product takes its catalogue category; products missing from the
    catalogue, or events naming no product, fall under a NULL category.

    Events are counted per member and product first, paired with members,
    then summed per product; only one row per product meets the catalogue,
    so a product holding a large share of the events is no heavier in that
    join than any other.
    """
    tw, _, on = _weeks(as_of)
    events = segment_events(
        tables.member_actions.where(
            tw.contains("action_at") & F.col("action_type").isin(list(CONVERSION_STEPS.values()))
        ),
        segment,
    )
    step_counts = [F.count_if(F.col("action_type") == code).alias(name) for name, code in CONVERSION_STEPS.items()]
    per_member = events.groupBy("customer_id", "product_id").agg(*step_counts)
    pairs = pair_with_members(per_member, segment_members(tables.members, segment, on))
    sums = [F.sum(name).alias(name) for name in CONVERSION_STEPS]
    per_product = pairs.groupBy("product_id").agg(*sums)
    catalogue = tables.products.select("product_id", "category").distinct()
    per_category = per_product.join(catalogue, "product_id", "left").groupBy("category").agg(*sums)
    return per_category.select(
        "category",
        *[F.col(name).cast("bigint").alias(name) for name in CONVERSION_STEPS],
        percent(F.col("cart_adds"), F.col("views")).alias("cart_add_percentage"),
        percent(F.col("purchases"), F.col("views")).alias("purchase_percentage"),
    ).orderBy(F.desc("views"), F.asc_nulls_last("category"))


def _published_in(tables: Tables, period) -> DataFrame:
    return tables.promotions.where(period.contains("published_at"))


def promotions_this_week(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Promotion rows published this week, all columns, whatever the segment."""
    tw, _, _ = _weeks(as_of)
    return _published_in(tables, tw)


def promotions_last_week(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Promotion rows published last week, all columns, whatever the segment."""
    _, lw, _ = _weeks(as_of)
    return _published_in(tables, lw)


# Metrics of the page that take the segment.
SEGMENT_METRICS = {
    "weekly_orders": weekly_orders,
    "weekly_buyers_by_gender": weekly_buyers_by_gender,
    "weekly_buyer_age_share": weekly_buyer_age_share,
    "weekly_channel_share": weekly_channel_share,
    "weekly_category_sales": weekly_category_sales,
    "weekly_funnel": weekly_funnel,
    "weekly_conversion_rate": weekly_conversion_rate,
}

WEEKLY_METRICS = {
    "gender_options": gender_options,
    "age_group_options": age_group_options,
    "channel_options": channel_options,
    **SEGMENT_METRICS,
    "promotions_this_week": promotions_this_week,
    "promotions_last_week": promotions_last_week,
}
