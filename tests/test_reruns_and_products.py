"""Reruns with an empty result, the order of category sales, checked source values and product and member profiles."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir
from fixtures import AS_OF, make_tables, rows, ts
from storemetrics.model import EVERYONE, Segment
from storemetrics.plans import jobs, members, pages, weekly, yearly
from storemetrics.sources.loader import conform, load_folder


def test_rerun_with_empty_result_replaces_old_rows(spark, tmp_path):
    tables = make_tables(spark)
    nobody = Segment(channels=[])
    pages.run_page(tables, "week_over_week", AS_OF, str(tmp_path / "again"), EVERYONE)
    pages.run_page(tables, "week_over_week", "2024-01-10 12:00:00", str(tmp_path / "again"), EVERYONE)
    other = rows(spark.read.parquet(str(tmp_path / "again" / "gender_options")).where("as_of < '2025-01-01'"))
    again = rows(pages.run_page(tables, "week_over_week", AS_OF, str(tmp_path / "again"), nobody))
    fresh = rows(pages.run_page(tables, "week_over_week", AS_OF, str(tmp_path / "fresh"), nobody))
    assert again == fresh
    assert other == rows(spark.read.parquet(str(tmp_path / "again" / "gender_options")).where("as_of < '2025-01-01'"))


def test_segment_is_accepted_by_weekly_jobs(spark):
    segment = Segment(genders=["女"])
    folder = data_dir("sf0.001")
    got = rows(jobs.weekly_orders(spark, folder, "2025-11-19 12:00:00", segment=segment))
    assert got == rows(weekly.weekly_orders(load_folder(spark, folder), ts("2025-11-19 12:00:00"), segment))


def test_unreadable_or_shortened_values_stop_the_job(spark):
    columns = "customer_id long, product_id {}, transaction_at timestamp_ntz, total {}"
    def sale(product, total, types):
        return conform("purchases", spark.createDataFrame([(1, product, ts("2025-01-01 00:00:00"), total)], columns.format(*types)))
    assert sale(7, Decimal("1.50"), ("int", "decimal(20,3)")).first()["total"] == Decimal("1.50")
    assert sale("7", Decimal("1.50"), ("string", "decimal(18,2)")).first()["product_id"] == 7
    with pytest.raises(Exception, match="purchases.product_id"):
        sale("x1", Decimal("1.50"), ("string", "decimal(18,2)")).collect()
    with pytest.raises(Exception, match="purchases.total"):
        sale(7, Decimal("1.005"), ("int", "decimal(20,3)")).collect()


def test_products_add_up_to_yearly_orders(spark):
    tables = load_folder(spark, data_dir("sf0.01"))
    as_of = ts("2025-11-19 12:00:00")
    found = rows(yearly.product_orders_yoy(tables, as_of))
    assert len({r[0] for r in found}) == len(found)
    assert sum(r[3] or 0 for r in found) == rows(yearly.orders_this_year(tables, as_of))[0][0]
    assert sum(r[4] or 0 for r in found) == rows(yearly.orders_last_year(tables, as_of))[0][0]


def test_loyal_members_match_brute_force(spark):
    tables = load_folder(spark, data_dir("sf0.001"))
    as_of = ts("2025-11-19 12:00:00")
    months, revenue = defaultdict(set), defaultdict(list)
    for r in tables.purchases.collect():
        months[r.customer_id].add((r.transaction_at.year, r.transaction_at.month))
        revenue[r.customer_id] += [] if r.total is None else [r.total]
    label = {r.customer_id: (r.gender_label, r.age_group) for r in members.member_segments(tables, as_of).collect()}
    want = defaultdict(lambda: [0, []])
    for customer, (gender, band) in label.items():
        group = want[gender, band, len(months.get(customer, ()))]
        group[0] += 1
        group[1] += revenue.get(customer, [])
    got = rows(members.loyal_member_profile(tables, as_of))
    assert {r[:3]: r[3:] for r in map(tuple, got)} == {k: (n, sum(t) if t else None) for k, (n, t) in want.items()}
