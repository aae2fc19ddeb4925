"""Member overview page: member counts, trends, demographics and all-time shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.labels import age_group, channel_label
from storemetrics.functions.periods import as_timestamp, since_last_year
from storemetrics.model import Tables
from storemetrics.operators.core import latest, monthly_distinct, share_of_total


def registered_members(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Distinct non-NULL member ids in the members table."""
    return tables.members.agg(F.count_distinct("customer_id").alias("count"))


def purchasing_members(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Distinct non-NULL buyers in the sales, whether or not they are known members."""
    return tables.purchases.agg(F.count_distinct("customer_id").alias("count"))


def monthly_new_members(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Distinct members per month of registration, from 1 January of last year on."""
    return monthly_distinct(
        tables.members, "registered_at", "customer_id", since_last_year(as_timestamp(as_of))
    )


def monthly_purchasing_members(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Distinct buyers per month of sale, from 1 January of last year on."""
    return monthly_distinct(
        tables.purchases, "transaction_at", "customer_id", since_last_year(as_timestamp(as_of))
    )


def event_summary(tables: Tables) -> DataFrame:
    """Events per raw action type and channel code: count, latest time, and
    how many have no time.

    One row per pair of codes, however many events there are.  The
    freshness, channel-share and channel-list metrics all derive from it, so
    a page job that keeps shared aggregates scans the events once for them.
    """

    def build(t: Tables) -> DataFrame:
        return t.member_actions.groupBy("action_type", "referrer").agg(
            F.count(F.lit(1)).alias("events"),
            F.max("action_at").alias("latest_at"),
            F.count_if(F.col("action_at").isNull()).alias("untimed"),
        )

    return tables.shared("event_summary", build)


def member_data_freshness(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Latest registration time; NULL if any registration time is unknown."""
    return latest(tables.members, "registered_at")


def activity_data_freshness(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Latest ``view`` event time; NULL if any view has no time, no row without views."""
    views = event_summary(tables).where(F.col("action_type") == "view")
    return latest(views.select(F.when(F.col("untimed") == 0, F.col("latest_at")).alias("action_at")), "action_at")


def members_by_gender(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Distinct members per raw gender code (counts, not shares)."""
    return tables.members.groupBy("gender").agg(
        F.count_distinct("customer_id").alias("customer_count")
    )


def member_age_share(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Share of distinct members per age band at the reporting date."""
    on = as_timestamp(as_of).date()
    counts = tables.members.groupBy(age_group("birth", on).alias("age_group")).agg(
        F.count_distinct("customer_id").alias("n")
    )
    return share_of_total(counts, "n", "customer_percentage").select(
        "customer_percentage", "age_group"
    )


def channel_purchase_share(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Share of all ``purchase`` events per raw channel code, shown by label."""
    counts = (
        event_summary(tables)
        .where(F.col("action_type") == "purchase")
        .groupBy("referrer")
        .agg(F.sum("events").alias("n"))
    )
    return share_of_total(counts, "n", "referrer_percentage").select(
        channel_label("referrer").alias("referrer"), "referrer_percentage"
    )


def _sales_by_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sales paired with every catalogue row of their product, unknown products
    kept once under a NULL category: rows and revenue per raw category.

    The catalogue is small and of fixed size, so Spark broadcasts it by its
    size statistics and the sales are never shuffled by product; each task
    then combines its rows into one per category before the only shuffle.
    """
    catalogue = products.select("product_id", "category")
    return (
        purchases.select("product_id", "total")
        .join(catalogue, "product_id", "left")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    )


def category_sales_summary(tables: Tables) -> DataFrame:
    """Rows and revenue per category, shared by the two category-share metrics."""
    return tables.shared("category_sales", lambda t: _sales_by_category(t.purchases, t.products))


def _category_shares(per_category: DataFrame, measure: str, scale: int) -> DataFrame:
    shares = share_of_total(per_category, measure, "category_percentage", scale)
    return shares.select("category", "category_percentage").orderBy(
        F.desc_nulls_first("category_percentage"), F.asc_nulls_last("category")
    )


def category_order_share(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Share of all sales rows per category, unknown products under NULL."""
    return _category_shares(category_sales_summary(tables), "orders", 0)


def category_revenue_share(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Share of all revenue per category, unknown products under NULL."""
    return _category_shares(category_sales_summary(tables), "revenue", 2)


def revenue_share_by_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``category_revenue_share`` over any sales and catalogue frames."""
    return _category_shares(_sales_by_category(purchases, products), "revenue", 2)


OVERVIEW_METRICS = {
    "registered_members": registered_members,
    "purchasing_members": purchasing_members,
    "monthly_new_members": monthly_new_members,
    "monthly_purchasing_members": monthly_purchasing_members,
    "member_data_freshness": member_data_freshness,
    "activity_data_freshness": activity_data_freshness,
    "members_by_gender": members_by_gender,
    "member_age_share": member_age_share,
    "channel_purchase_share": channel_purchase_share,
    "category_order_share": category_order_share,
    "category_revenue_share": category_revenue_share,
}
