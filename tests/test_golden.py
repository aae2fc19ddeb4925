"""Every metric on the hand-made shop, against answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from fixtures import AS_OF, make_tables, rows, ts
from storemetrics.plans import history, members, overview, weekly, yearly


@pytest.fixture(scope="module")
def tables(spark):
    return make_tables(spark)


def unordered(df):
    return sorted(rows(df), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_member_counts(tables):
    assert rows(overview.registered_members(tables)) == [(6,)]
    assert rows(overview.purchasing_members(tables)) == [(5,)]


def test_monthly_trends(tables):
    assert rows(overview.monthly_new_members(tables, AS_OF)) == [
        (ts("2024-01-01 00:00:00"), 2),
        (ts("2025-02-01 00:00:00"), 1),
        (ts("2025-03-01 00:00:00"), 2),
    ]
    assert rows(overview.monthly_purchasing_members(tables, AS_OF)) == [
        (ts("2024-03-01 00:00:00"), 1),
        (ts("2024-12-01 00:00:00"), 1),
        (ts("2025-01-01 00:00:00"), 1),
        (ts("2025-03-01 00:00:00"), 5),
    ]


def test_freshness(tables):
    assert rows(overview.member_data_freshness(tables)) == [(ts("2025-03-18 08:00:00"),)]
    assert rows(overview.activity_data_freshness(tables)) == [(ts("2025-03-18 20:00:00"),)]


def test_demographics(tables):
    assert unordered(overview.members_by_gender(tables)) == [("F", 3), ("M", 2), ("U", 1)]
    assert unordered(overview.member_age_share(tables, AS_OF)) == [
        (D("16.67"), "0-19歲"),
        (D("16.67"), "20-29歲"),
        (D("16.67"), "30-39歲"),
        (D("16.67"), "40-49歲"),
        (D("33.33"), "60歲以上"),
    ]


def test_channel_share_keeps_each_unlabelled_code(tables):
    assert unordered(overview.channel_purchase_share(tables)) == [
        ("廣告", D("10.00")),
        ("未知", D("10.00")),
        ("直接訪問", D("40.00")),
        ("電子郵件", D("20.00")),
        (None, D("10.00")),
        (None, D("10.00")),
    ]


def test_category_shares(tables):
    assert rows(overview.category_order_share(tables)) == [
        ("food", D("40.00")),
        (None, D("30.00")),
        ("toy", D("20.00")),
        ("care", D("10.00")),
    ]
    assert rows(overview.category_revenue_share(tables)) == [
        ("food", D("62.50")),
        ("toy", D("18.75")),
        ("care", D("10.00")),
        (None, D("8.75")),
    ]


def test_yearly_counts_and_values(tables):
    assert rows(yearly.orders_this_year(tables, AS_OF)) == [(8,)]
    assert rows(yearly.orders_last_year(tables, AS_OF)) == [(2,)]
    assert rows(yearly.order_value_this_year(tables, AS_OF)) == [(37.5,)]
    assert rows(yearly.order_value_last_year(tables, AS_OF)) == [(50.0,)]
    assert rows(yearly.monthly_orders_yoy(tables, AS_OF)) == [(3, 7, 1), (12, None, 1)]
    got = rows(yearly.monthly_order_value_yoy(tables, AS_OF))
    assert [r[0] for r in got] == [3, 12]
    assert got[0][1] == pytest.approx(255 / 7) and got[0][2] == 80.0
    assert got[1][1] is None and got[1][2] == 20.0


def test_channel_purchases_yoy(tables):
    got = rows(yearly.channel_purchases_yoy(tables, AS_OF))
    assert got[0] == ("廣告", None, 1, None, D("50.00"))
    assert got[1] == ("直接訪問", 3, 1, D("37.50"), D("50.00"))
    assert got[2] == ("電子郵件", 2, None, D("25.00"), None)
    assert sorted(got[3:], key=str) == sorted(
        [("未知", 1, None, D("12.50"), None), (None, 1, None, D("12.50"), None), (None, 1, None, D("12.50"), None)],
        key=str,
    )


def test_category_yoy_splits_null_category(tables):
    assert rows(yearly.category_orders_yoy(tables, AS_OF)) == [
        (None, None, 1, None, D("50.00")),
        ("food", 3, 1, D("42.86"), D("50.00")),
        ("toy", 2, None, D("28.57"), None),
        ("care", 1, None, D("14.29"), None),
        (None, 1, None, D("14.29"), None),
    ]
    assert rows(yearly.category_revenue_yoy(tables, AS_OF)) == [
        (None, None, D("20.00"), None, D("20.00")),
        ("food", D("170.00"), D("80.00"), D("57.63"), D("80.00")),
        ("toy", D("75.00"), None, D("25.42"), None),
        ("care", D("40.00"), None, D("13.56"), None),
        (None, D("10.00"), None, D("3.39"), None),
    ]


def test_filter_lists(tables):
    assert unordered(weekly.gender_options(tables)) == [("女",), ("男",), (None,)]
    assert rows(weekly.age_group_options(tables, AS_OF)) == [
        ("0-19歲",), ("20-29歲",), ("30-39歲",), ("40-49歲",), ("60歲以上",)
    ]
    assert unordered(weekly.channel_options(tables)) == [
        ("其他網站",), ("廣告",), ("未知",), ("直接訪問",), ("社群網站",), ("電子郵件",), (None,)
    ]


def test_filter_lists_row_for_row(tables):
    assert unordered(weekly.gender_options(tables, distinct=False)) == [
        ("女",), ("女",), ("女",), ("男",), ("男",), (None,)
    ]
    assert weekly.channel_options(tables, distinct=False).count() == 14


def test_weekly_segment_metrics(tables):
    assert rows(weekly.weekly_orders(tables, AS_OF)) == [("last week", 1), ("this week", 3)]
    assert unordered(weekly.weekly_buyers_by_gender(tables, AS_OF)) == [("F", 1), ("M", 1)]
    assert rows(weekly.weekly_buyer_age_share(tables, AS_OF)) == [
        (D("50.00"), "0-19歲"),
        (D("50.00"), "20-29歲"),
    ]
    assert rows(weekly.weekly_channel_share(tables, AS_OF)) == [
        ("直接訪問", D("66.67")),
        ("電子郵件", D("33.33")),
    ]
    assert rows(weekly.weekly_funnel(tables, AS_OF)) == [
        ("purchase", 3), ("view", 2), ("add_to_cart", 1)
    ]
    assert rows(weekly.weekly_conversion_rate(tables, AS_OF)) == [
        ("purchase", 3, D("150.00")),
        ("view", 2, D("100.00")),
        ("add_to_cart", 1, D("50.00")),
    ]


def test_weekly_category_sales_counts_each_matching_event(tables):
    assert rows(weekly.weekly_category_sales(tables, AS_OF)) == [
        ("food", 3, None, D("250.00"), None),
        ("toy", 1, None, D("30.00"), None),
        ("care", None, 1, None, D("40.00")),
    ]


def test_promotions(tables):
    assert rows(weekly.promotions_this_week(tables, AS_OF)) == [(3, ts("2025-03-10 00:00:00"))]
    assert rows(weekly.promotions_last_week(tables, AS_OF)) == [(2, ts("2025-03-03 00:00:00"))]


def test_member_segments(tables):
    got = {r[0]: r[1:] for r in rows(members.member_segments(tables, AS_OF))}
    assert got[1] == ("女", 20, "20-29歲", True)
    assert got[2] == ("男", 19, "0-19歲", True)
    assert got[3] == ("女", None, "60歲以上", False)
    assert got[4] == ("男", 60, "60歲以上", True)
    assert got[5] == (None, 34, "30-39歲", False)
    assert got[6] == ("女", 45, "40-49歲", True)


def test_sale_attribution_pairs_every_event(tables):
    got = rows(members.sale_attribution(tables))
    first_sale = [r for r in got if r[2] == ts("2025-03-10 00:00:00")]
    assert sorted(r[4] for r in first_sale) == ["purchase", "view"]
    assert len(got) == 11


def test_source_validation(tables):
    got = dict(rows(members.source_validation(tables)))
    assert got == {
        "members_repeated_id": 0,
        "members_null_birth": 1,
        "members_unmapped_gender": 1,
        "purchases_repeated_row": 0,
        "purchases_unknown_member": 0,
        "purchases_unknown_product": 1,
        "purchases_unattributed": 0,
        "purchases_multi_attributed": 1,
        "actions_unmapped_referrer": 2,
        "actions_null_time": 0,
    }


def test_segment_cells_sum_to_weekly_orders(tables):
    cells = rows(history.weekly_orders_by_segment_cell(tables, AS_OF))
    assert sum(c[3] for c in cells) == 3
    assert sorted(cells) == sorted(
        [("女", "20-29歲", "直接訪問", 1), ("女", "20-29歲", "電子郵件", 1), ("男", "0-19歲", "直接訪問", 1)]
    )


def test_monthly_sales_summary(tables):
    got = rows(history.monthly_sales_summary(tables))
    assert got[-1][0] == ts("2025-03-01 00:00:00")
    assert got[-1][1:4] == (7, D("255.00"), 5)
    assert got[-1][4] == pytest.approx(255 / 7)
