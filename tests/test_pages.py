"""Pages, snapshots and backfills written by reporting time or week."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from conftest import data_dir
from fixtures import AS_OF, make_tables, rows
from storemetrics.plans import history, jobs, overview, pages, weekly
from storemetrics.plans.pages import PAGES


def _partitions(path):
    return sorted(p for p in os.listdir(path) if p.startswith("as_of="))


def test_page_writes_one_table_per_metric(spark, tmp_path):
    t = make_tables(spark)
    out = str(tmp_path / "pages")
    report = rows(pages.run_page(t, "member_overview", AS_OF, out))
    assert [r[0] for r in report] == list(PAGES["member_overview"])
    assert all(r[1] == AS_OF for r in report)
    counts = {r[0]: r[2] for r in report}
    assert counts["category_revenue_share"] == 4 and counts["registered_members"] == 1
    for metric in PAGES["member_overview"]:
        assert _partitions(os.path.join(out, metric)) == ["as_of=2025-03-19 12%3A00%3A00"]


def test_rerun_replaces_only_its_partition(spark, tmp_path):
    t = make_tables(spark)
    out = str(tmp_path / "pages")
    other = AS_OF + dt.timedelta(days=7)
    pages.run_page(t, "year_over_year", AS_OF, out)
    pages.run_page(t, "year_over_year", other, out)
    again = rows(pages.run_page(t, "year_over_year", AS_OF, out))
    assert len(_partitions(os.path.join(out, "orders_this_year"))) == 2
    table = spark.read.parquet(os.path.join(out, "monthly_orders_yoy"))
    assert table.count() == 4
    assert {r[0]: r[2] for r in again}["monthly_orders_yoy"] == 2


def test_dashboard_refresh_lists_every_metric(spark, tmp_path):
    t = make_tables(spark)
    report = rows(pages.refresh_dashboard(t, AS_OF, str(tmp_path / "dash")))
    assert len(report) == 32
    assert len({r[0] for r in report}) == 32
    assert {r[1] for r in report} == {AS_OF}


def test_snapshot_reads_back_its_partition(spark, tmp_path):
    t = make_tables(spark)
    path = str(tmp_path / "snap")
    share = overview.category_revenue_share(t)
    first = rows(pages.category_revenue_snapshot(spark, share, path, AS_OF))
    pages.category_revenue_snapshot(spark, share, path, AS_OF + dt.timedelta(days=1))
    second = rows(pages.category_revenue_snapshot(spark, share, path, AS_OF))
    assert sorted(first, key=str) == sorted(second, key=str)
    assert len(second) == 4 and all(r[2] == AS_OF for r in second)
    assert spark.read.parquet(path).count() == 8


def test_backfill_weeks_equal_single_weekly_runs(spark):
    t = make_tables(spark)
    first, last = dt.date(2025, 3, 3), dt.date(2025, 3, 17)
    got = rows(history.weekly_orders_backfill(t, first, last))
    assert [r[0] for r in got] == [dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 17)]
    for week_start, orders in got:
        shown = week_start + dt.timedelta(days=7)
        this_week = dict(rows(weekly.weekly_orders(t, shown)))
        assert orders == this_week["this week"]


def test_backfill_rerun_replaces_only_its_weeks(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "backfill")
    whole = rows(jobs.weekly_orders_backfill(spark, folder, output=out))
    part = rows(jobs.weekly_orders_backfill(spark, folder, dt.date(2024, 1, 1), dt.date(2024, 2, 26), output=out))
    assert len(part) == 9
    table = rows(spark.read.parquet(out).select("week_start", "orders").orderBy("week_start"))
    assert table == whole


def test_weekly_promotion_orders_matches_promotion_lists(spark):
    t = make_tables(spark)
    got = rows(history.weekly_promotion_orders(t, dt.date(2025, 3, 3), dt.date(2025, 3, 17)))
    assert [r[1] for r in got] == [1, 1, 1]
    assert got[1][2:] == (5, 5, Decimal("210.00"))
    empty = rows(history.weekly_promotion_orders(t, dt.date(2020, 1, 6), dt.date(2020, 1, 6)))
    assert empty == [(dt.datetime(2020, 1, 6), 0, 0, 0, None)]


def _sorted(df) -> list[tuple]:
    return sorted(rows(df), key=lambda r: tuple((x is None, str(x)) for x in r))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_metrics_read_shared_aggregates_once(spark):
    t = make_tables(spark)
    derived = ("activity_data_freshness", "channel_purchase_share", "category_order_share", "category_revenue_share")
    standalone = overview.channel_purchase_share(t)
    assert "InMemoryTableScan" not in _plan(standalone)
    t.keep_shared()
    try:
        results = pages.build_page(t, "member_overview", AS_OF)
        t.build_shared()
        summary = overview.event_summary(t)
        assert summary.is_cached
        for name in derived:
            assert "InMemoryTableScan" in _plan(results[name])
        assert "InMemoryTableScan" in _plan(weekly.channel_options(t))
        shared_rows = {name: _sorted(results[name]) for name in derived}
    finally:
        t.release_shared()
    assert not summary.is_cached
    assert _sorted(overview.channel_purchase_share(t)) == _sorted(standalone)
    for name in derived:
        assert _sorted(getattr(overview, name)(t)) == shared_rows[name]


def test_page_job_releases_shared_aggregates(spark, tmp_path):
    t = make_tables(spark)
    pages.run_page(t, "member_overview", AS_OF, str(tmp_path / "pages"))
    assert not overview.event_summary(t).is_cached


def test_weekly_segment_metrics_share_one_event_aggregate(spark):
    t = make_tables(spark)
    segment_metrics = (
        "weekly_orders", "weekly_buyers_by_gender", "weekly_buyer_age_share",
        "weekly_channel_share", "weekly_funnel", "weekly_conversion_rate",
    )
    alone = {name: _sorted(results_df) for name, results_df in pages.build_page(t, "week_over_week", AS_OF).items()
             if name in segment_metrics}
    t.release_shared()
    t.keep_shared()
    try:
        results = pages.build_page(t, "week_over_week", AS_OF)
        t.build_shared()
        for name in segment_metrics:
            assert "InMemoryTableScan" in _plan(results[name])
            assert _sorted(results[name]) == alone[name]
    finally:
        t.release_shared()


def test_yearly_metrics_share_monthly_and_category_aggregates(spark):
    t = make_tables(spark)
    shared = (
        "orders_this_year", "orders_last_year", "monthly_orders_yoy", "order_value_this_year",
        "order_value_last_year", "monthly_order_value_yoy", "category_orders_yoy", "category_revenue_yoy",
    )
    alone = {name: _sorted(df) for name, df in pages.build_page(t, "year_over_year", AS_OF).items() if name in shared}
    t.release_shared()
    t.keep_shared()
    try:
        results = pages.build_page(t, "year_over_year", AS_OF)
        t.build_shared()
        for name in shared:
            assert "InMemoryTableScan" in _plan(results[name])
            assert _sorted(results[name]) == alone[name]
    finally:
        t.release_shared()
