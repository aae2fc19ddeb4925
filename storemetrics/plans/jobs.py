"""Batch and streaming jobs over a folder of source tables.

Every job takes a Spark session and the folder holding the five tables as
``<table>.parquet`` and returns a DataFrame.  The reporting time comes from
the ``as_of`` argument, else the session setting ``storemetrics.as_of``,
else a default set with :func:`set_reporting_time`, else the current time.
Jobs that write (pages, snapshots, streams, backfills) write under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.periods import as_timestamp, ntz, week_start
from storemetrics.model import EVERYONE, WOMEN_30_PLUS_FOUR_CHANNELS, Segment
from storemetrics.plans import attribution, cleaning, forecast, history, insights, journeys, mart, members
from storemetrics.plans import overview, pages, recommendations, retention, summaries, weekly, yearly
from storemetrics.sources.loader import load_folder, load_further, parquet_locations, table_row_counts
from storemetrics import streaming

AS_OF_SETTING = "storemetrics.as_of"
_default_as_of: dt.datetime | None = None


def set_reporting_time(value: dt.datetime | str | None) -> None:
    """Set the reporting time jobs use when neither argument nor setting gives one."""
    global _default_as_of
    _default_as_of = None if value is None else as_timestamp(value)


def reporting_time(spark: SparkSession, as_of: dt.datetime | str | None = None) -> dt.datetime:
    if as_of is not None:
        return as_timestamp(as_of)
    setting = spark.conf.get(AS_OF_SETTING, None)
    if setting:
        return as_timestamp(setting)
    if _default_as_of is not None:
        return _default_as_of
    return dt.datetime.now().replace(microsecond=0)


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    On a local master with no checkpoint folder configured, a fresh folder
    under the system temporary directory is set as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="storemetrics-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, "storemetrics", *parts)


def _metric_job(metric: Callable) -> Callable:
    def job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
        return metric(load_folder(spark, source_dir), reporting_time(spark, as_of))

    job.__name__, job.__doc__ = metric.__name__, metric.__doc__
    return job


def _segment_job(metric: Callable, default: Segment = EVERYONE) -> Callable:
    def job(spark: SparkSession, source_dir: str, as_of=None, segment: Segment = default) -> DataFrame:
        return metric(load_folder(spark, source_dir), reporting_time(spark, as_of), segment)

    job.__name__, job.__doc__ = metric.__name__, metric.__doc__
    return job


# Member overview page.
registered_members = _metric_job(overview.registered_members)
purchasing_members = _metric_job(overview.purchasing_members)
monthly_new_members = _metric_job(overview.monthly_new_members)
monthly_purchasing_members = _metric_job(overview.monthly_purchasing_members)
member_data_freshness = _metric_job(overview.member_data_freshness)
activity_data_freshness = _metric_job(overview.activity_data_freshness)
members_by_gender = _metric_job(overview.members_by_gender)
member_age_share = _metric_job(overview.member_age_share)
channel_purchase_share = _metric_job(overview.channel_purchase_share)
category_order_share = _metric_job(overview.category_order_share)
category_revenue_share = _metric_job(overview.category_revenue_share)

# Year-over-year page.
orders_this_year = _metric_job(yearly.orders_this_year)
orders_last_year = _metric_job(yearly.orders_last_year)
monthly_orders_yoy = _metric_job(yearly.monthly_orders_yoy)
order_value_this_year = _metric_job(yearly.order_value_this_year)
order_value_last_year = _metric_job(yearly.order_value_last_year)
monthly_order_value_yoy = _metric_job(yearly.monthly_order_value_yoy)
channel_purchases_yoy = _metric_job(yearly.channel_purchases_yoy)
category_orders_yoy = _metric_job(yearly.category_orders_yoy)
category_revenue_yoy = _metric_job(yearly.category_revenue_yoy)
product_orders_yoy = _metric_job(yearly.product_orders_yoy)

# Week-over-week page, default segment (every label).
gender_options = _metric_job(weekly.gender_options)
age_group_options = _metric_job(weekly.age_group_options)
channel_options = _metric_job(weekly.channel_options)
weekly_orders = _segment_job(weekly.weekly_orders)
weekly_orders_segment = _segment_job(weekly.weekly_orders, WOMEN_30_PLUS_FOUR_CHANNELS)
weekly_buyers_by_gender = _segment_job(weekly.weekly_buyers_by_gender)
weekly_buyer_age_share = _segment_job(weekly.weekly_buyer_age_share)
weekly_channel_share = _segment_job(weekly.weekly_channel_share)
weekly_category_sales = _segment_job(weekly.weekly_category_sales)
weekly_funnel = _segment_job(weekly.weekly_funnel)
weekly_conversion_rate = _segment_job(weekly.weekly_conversion_rate)
promotions_this_week = _metric_job(weekly.promotions_this_week)
promotions_last_week = _metric_job(weekly.promotions_last_week)
weekly_orders_segment.__name__ = "weekly_orders_segment"
weekly_orders_segment.__doc__ = weekly.weekly_orders_segment.__doc__

# Member and sale views, source checks, whole-history metrics.
member_segments = _metric_job(members.member_segments)
sale_attribution = _metric_job(members.sale_attribution)
source_validation = _metric_job(members.source_validation)
loyal_member_profile = _metric_job(members.loyal_member_profile)
weekly_orders_by_segment_cell = _metric_job(history.weekly_orders_by_segment_cell)
monthly_sales_summary = _metric_job(history.monthly_sales_summary)
purchasing_members_approx = _metric_job(history.purchasing_members_approx)
monthly_purchasing_members_approx = _metric_job(history.monthly_purchasing_members_approx)

# Retention and per-category conversion.
repeat_buyers_monthly = _metric_job(retention.repeat_buyers_monthly)
member_first_purchase_lag = _metric_job(retention.member_first_purchase_lag)
category_weekly_conversion = _segment_job(weekly.category_weekly_conversion)


# Sales by channel and by basket.
monthly_channel_revenue = _metric_job(insights.monthly_channel_revenue)
products_bought_together = _metric_job(insights.products_bought_together)

# What leads to sales and visits, returning buyers, and sales by every combination of keys.
sale_last_touch = _metric_job(journeys.sale_last_touch)
inferred_visits = _metric_job(journeys.inferred_visits)
second_purchase_curve = _metric_job(journeys.second_purchase_curve)
sales_cube = _metric_job(summaries.sales_cube)
channel_contribution = _metric_job(attribution.channel_contribution)
category_sales_forecast = _metric_job(forecast.category_sales_forecast)


def sales_mart(spark: SparkSession, source_dir: str, as_of=None, output: str | None = None) -> DataFrame:
    """Write the sales table for reports, and the rejected sales, to a new folder; return the first."""
    path = output or shared_folder(spark, "sales_mart", uuid.uuid4().hex)
    mart.write_sales_mart(load_folder(spark, source_dir), reporting_time(spark, as_of), path)
    return mart.mart_sales(spark, path)


def related_products(spark: SparkSession, source_dir: str, product_id: int = 200042) -> DataFrame:
    """Products that share baskets with the given one, directly or over other products."""
    shared_folder(spark)  # its rounds are checkpointed
    return recommendations.related_products(load_folder(spark, source_dir), product_id)


def buyer_overlap(spark: SparkSession, source_dir: str, first_day: dt.date = dt.date(2025, 1, 1),
                  last_day: dt.date = dt.date(2025, 10, 31), output: str | None = None) -> DataFrame:
    """Store daily buyers of each category in a new folder, then answer a range of days from there."""
    path = output or shared_folder(spark, "daily_buyers", uuid.uuid4().hex)
    summaries.store_daily_buyers(load_folder(spark, source_dir), path)
    return summaries.buyer_overlap(spark, path, first_day, last_day)


def sale_amount_quantiles(spark: SparkSession, source_dir: str, first_month: dt.date = dt.date(2025, 1, 1),
                          last_month: dt.date = dt.date(2025, 10, 1), output: str | None = None) -> DataFrame:
    """Store monthly sale amounts of each category in a new folder, then answer a run of months from there."""
    path = output or shared_folder(spark, "monthly_amounts", uuid.uuid4().hex)
    summaries.store_monthly_amounts(load_folder(spark, source_dir), path)
    return summaries.sale_amount_quantiles(spark, path, first_month, last_month)


def promotion_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each promoted category's sales in the weeks before and after publication."""
    covered = load_further(spark, source_dir, "promotion_categories")
    return insights.promotion_category_sales(load_folder(spark, source_dir), covered)


def visit_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week, how far visits get from viewing a product to buying it."""
    return insights.visit_funnel(load_further(spark, source_dir, "visit_events"))


def clean_sources(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write cleaned copies of the five tables to a new folder and count their rows."""
    path = output or shared_folder(spark, "clean_sources", uuid.uuid4().hex)
    return cleaning.write_clean_sources(load_folder(spark, source_dir), path)


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bind and check the five tables, then count the rows of each."""
    return table_row_counts(load_folder(spark, source_dir, check_all=True))


def weekly_promotion_orders(spark: SparkSession, source_dir: str, first_week=None, last_week=None) -> DataFrame:
    """Promotions beside purchase events, sales rows and revenue for every week."""
    return history.weekly_promotion_orders(load_folder(spark, source_dir), first_week, last_week)


def weekly_orders_backfill(
    spark: SparkSession,
    source_dir: str,
    first_week=None,
    last_week=None,
    segment: Segment = EVERYONE,
    output: str | None = None,
) -> DataFrame:
    """Backfill the weekly order count for every week and write it by week.

    The result is written partitioned by ``week_start`` with dynamic
    partition overwrite, so rerunning a range replaces only its weeks; the
    rows read back from the written weeks are returned.  Without a range, that
    of the purchase events is looked up once.
    """
    tables = load_folder(spark, source_dir)
    if first_week is None:
        first_week, last_week = history.purchase_event_span(tables, segment).first()
    result = history.weekly_orders_backfill(tables, first_week, last_week, segment)
    path = output or shared_folder(spark, "weekly_orders_backfill")
    (
        result.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_start")
        .parquet(path)
    )
    written = spark.read.schema(result.schema).parquet(path)
    in_range = F.lit(False)
    if first_week is not None:
        in_range = F.col("week_start").between(*(ntz(week_start(as_timestamp(w))) for w in (first_week, last_week)))
    return written.where(in_range).select("week_start", "orders").orderBy("week_start")


def _page_job(page: str):
    def job(spark: SparkSession, source_dir: str, as_of=None, output: str | None = None,
            segment: Segment = EVERYONE) -> DataFrame:
        tables = load_folder(spark, source_dir, check_all=True)
        path = output or shared_folder(spark, "pages")
        return pages.run_page(tables, page, reporting_time(spark, as_of), path, segment)

    job.__name__ = f"{page}_page"
    job.__doc__ = f"Build every metric of the {page.replace('_', '-')} page and write each by as_of."
    return job


member_overview_page = _page_job("member_overview")
year_over_year_page = _page_job("year_over_year")
week_over_week_page = _page_job("week_over_week")


def dashboard_refresh(spark: SparkSession, source_dir: str, as_of=None, output: str | None = None,
                      segment: Segment = EVERYONE) -> DataFrame:
    """Load the sources once, then build and write all three pages on one as_of."""
    tables = load_folder(spark, source_dir, check_all=True)
    path = output or shared_folder(spark, "pages")
    return pages.refresh_dashboard(tables, reporting_time(spark, as_of), path, segment)


def page_snapshot(spark: SparkSession, source_dir: str, as_of=None, output: str | None = None) -> DataFrame:
    """Write category revenue shares into the as_of partition and read it back."""
    tables = load_folder(spark, source_dir)
    when = reporting_time(spark, as_of)
    path = output or shared_folder(spark, "snapshots", "category_revenue_share")
    return pages.category_revenue_snapshot(spark, overview.category_revenue_share(tables), path, when)


def _stream_dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or shared_folder(spark, "streams", name, uuid.uuid4().hex)
    return os.path.join(base, "checkpoint"), os.path.join(base, "result")


def channel_purchase_share_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the events, keep purchase counts per channel, return the current shares."""
    checkpoint, result = _stream_dirs(spark, "channel_purchase_share", state_dir)
    events = streaming.read_stream(spark, "member_actions", _path(source_dir, "member_actions"),
                                   max_files_per_trigger)
    current = streaming.channel_purchase_counts(events)
    streaming.run_stream(current, result, checkpoint)
    return streaming.channel_purchase_share_from_counts(streaming.latest_result(spark, result, current.schema))


def activity_freshness_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the events, keep the latest time and count per action type."""
    checkpoint, result = _stream_dirs(spark, "activity_freshness", state_dir)
    events = streaming.read_stream(spark, "member_actions", _path(source_dir, "member_actions"),
                                   max_files_per_trigger)
    current = streaming.activity_freshness(events)
    streaming.run_stream(current, result, checkpoint)
    return streaming.latest_result(spark, result, current.schema).select("action_type", "latest_at", "events")


def monthly_purchasing_members_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the sales, keep distinct buyers per month."""
    checkpoint, result = _stream_dirs(spark, "monthly_purchasing_members", state_dir)
    sales = streaming.read_stream(spark, "purchases", _path(source_dir, "purchases"), max_files_per_trigger)
    current = streaming.monthly_buyers(sales)
    streaming.run_stream(current, result, checkpoint)
    return streaming.latest_result(spark, result, current.schema).select("month", "customer_count").orderBy("month")


def weekly_funnel_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         segment: Segment = EVERYONE) -> DataFrame:
    """Stream the events against the members table, keep each week's funnel."""
    checkpoint, result = _stream_dirs(spark, "weekly_funnel", state_dir)
    tables = load_folder(spark, source_dir)
    events = streaming.read_stream(spark, "member_actions", _path(source_dir, "member_actions"),
                                   max_files_per_trigger)

    def count(new: DataFrame) -> DataFrame:
        return streaming.weekly_funnel_counts(new, tables.members, segment)

    streaming.add_up_stream(events, count, "customer_count", result, checkpoint)
    current = streaming.latest_result(spark, result, count(tables.member_actions).schema)
    return current.select("week_start", "action_type", "customer_count")


def sale_tracking_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream sales and events, list the sales that no purchase event confirms within an hour."""
    checkpoint, result = _stream_dirs(spark, "sale_tracking", state_dir)
    sales, events = (streaming.read_stream(spark, table, _path(source_dir, table), max_files_per_trigger)
                     for table in ("purchases", "member_actions"))
    streaming.follow_sales(sales, events, result, checkpoint)
    return streaming.overdue_sales(spark, result)


def _path(source_dir: str, table: str) -> str:
    return parquet_locations(source_dir)[table].path


def category_revenue_share_from(spark: SparkSession, purchases, products) -> DataFrame:
    """Category revenue shares over sales and a catalogue at any two locations.

    Locations may be Parquet paths, catalog tables or :class:`JdbcTable`
    sources; a database source is read in parallel ranges and only read.
    """
    from storemetrics.sources.loader import conform, read_location

    sales = conform("purchases", read_location(spark, purchases))
    catalogue = conform("products", read_location(spark, products))
    return overview.revenue_share_by_category(sales, catalogue)
