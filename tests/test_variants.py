"""Small changes to the hand-made shop, each probing one rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fixtures import AS_OF, MEMBERS, PURCHASES, make_tables, rows, ts
from storemetrics.functions.labels import completed_years
from storemetrics.functions.periods import last_week, this_week
from storemetrics.functions.shares import percent
from storemetrics.model import Segment
from storemetrics.plans import overview, weekly, yearly


def test_empty_tables(spark):
    t = make_tables(spark, [], [], [], [], [])
    assert rows(overview.registered_members(t)) == [(0,)]
    assert rows(overview.purchasing_members(t)) == [(0,)]
    assert rows(yearly.orders_this_year(t, AS_OF)) == [(0,)]
    assert rows(yearly.orders_last_year(t, AS_OF)) == [(0,)]
    assert rows(yearly.order_value_this_year(t, AS_OF)) == [(None,)]
    assert rows(yearly.order_value_last_year(t, AS_OF)) == [(None,)]
    assert rows(weekly.weekly_orders(t, AS_OF)) == [("last week", 0), ("this week", 0)]
    for metric in (
        overview.member_data_freshness,
        overview.activity_data_freshness,
        overview.category_revenue_share,
        overview.channel_purchase_share,
        weekly.gender_options,
    ):
        assert rows(metric(t, AS_OF)) == []
    assert rows(yearly.category_revenue_yoy(t, AS_OF)) == []
    assert rows(weekly.weekly_category_sales(t, AS_OF)) == []
    assert rows(weekly.weekly_conversion_rate(t, AS_OF)) == []


@pytest.mark.parametrize(
    "segment, expected",
    [
        (Segment(genders=["女"]), [("last week", 0), ("this week", 2)]),
        (Segment(age_groups=["60歲以上"]), [("last week", 1), ("this week", 0)]),
        (Segment(channels=[]), [("last week", 0), ("this week", 0)]),
        (Segment(genders=["nobody"]), [("last week", 0), ("this week", 0)]),
    ],
)
def test_weekly_orders_segments(spark, segment, expected):
    assert rows(weekly.weekly_orders(make_tables(spark), AS_OF, segment)) == expected


def test_null_total_counts_in_divisor(spark):
    t = make_tables(spark, purchases=PURCHASES + [(1, 10, ts("2025-12-31 10:00:00"), None)])
    assert rows(yearly.orders_this_year(t, AS_OF)) == [(9,)]
    assert rows(yearly.order_value_this_year(t, AS_OF))[0][0] == pytest.approx(300 / 9)


def test_unknown_registration_time_is_reported(spark):
    t = make_tables(spark, members=MEMBERS + [(7, "F", dt.date(1990, 1, 1), None)])
    assert rows(overview.member_data_freshness(t)) == [(None,)]


def test_repeated_member_rows_count_again_in_segment(spark):
    t = make_tables(spark, members=MEMBERS + [MEMBERS[0]])
    assert rows(weekly.weekly_orders(t, AS_OF)) == [("last week", 1), ("this week", 5)]
    assert rows(overview.registered_members(t)) == [(6,)]


def test_zero_revenue_gives_null_shares(spark):
    t = make_tables(
        spark,
        products=[(10, "a"), (11, "b")],
        purchases=[(1, 10, AS_OF, D("10.00")), (1, 11, AS_OF, D("-10.00"))],
    )
    assert sorted(rows(overview.category_revenue_share(t)), key=str) == [("a", None), ("b", None)]


def test_leap_day_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2004, 2, 29),)], "birth date")
    got = df.select(
        completed_years("birth", dt.date(2034, 2, 28)).alias("a"),
        completed_years("birth", dt.date(2034, 3, 1)).alias("b"),
        completed_years("birth", dt.date(2004, 2, 28)).alias("c"),
        completed_years(F.col("birth"), F.lit(dt.date(2008, 2, 29))).alias("d"),
    ).collect()[0]
    assert tuple(got) == (29, 30, -1, 4)


@pytest.mark.parametrize(
    "as_of, start",
    [
        (dt.datetime(2025, 1, 1), dt.datetime(2024, 12, 23)),
        (dt.datetime(2025, 3, 17, 0, 0, 0), dt.datetime(2025, 3, 10)),
        (dt.datetime(2025, 3, 16, 23, 59, 59), dt.datetime(2025, 3, 3)),
    ],
)
def test_complete_weeks(as_of, start):
    tw = this_week(as_of)
    assert tw.start == start and tw.end == start + dt.timedelta(days=7)
    assert last_week(as_of).end == start


@pytest.mark.parametrize(
    "n, d, expected",
    [
        (201, 20000, "1.01"),
        (23, 160, "14.38"),
        (1, 3, "33.33"),
        (2, 3, "66.67"),
        (-1, 8, "-12.50"),
        (1, -8, "-12.50"),
        (5, 0, None),
        (None, 5, None),
    ],
)
def test_percent_of_counts(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    got = df.select(percent(F.col("n"), F.col("d"))).collect()[0][0]
    assert got == (None if expected is None else D(expected))


def test_percent_of_money_rounds_half_away(spark):
    df = spark.createDataFrame(
        [(D("100499.99"), D("10000000.00")), (D("-0.05"), D("10.00")), (D("0.05"), D("10.00"))],
        "n decimal(28,2), d decimal(28,2)",
    )
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"), scale=2)).collect()]
    assert got == [D("1.00"), D("-0.50"), D("0.50")]


def test_results_do_not_depend_on_session_time_zone(spark):
    t = make_tables(spark)
    before = rows(weekly.weekly_category_sales(t, AS_OF)) + rows(overview.monthly_new_members(t, AS_OF))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
    try:
        after = rows(weekly.weekly_category_sales(t, AS_OF)) + rows(overview.monthly_new_members(t, AS_OF))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
