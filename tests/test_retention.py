"""Repeat buyers, first-purchase lag and per-category conversion against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir
from fixtures import AS_OF, make_tables, rows, ts
from storemetrics.model import EVERYONE
from storemetrics.plans import retention, weekly
from storemetrics.sources.loader import load_folder


def month_of(t: dt.datetime) -> dt.datetime:
    return dt.datetime(t.year, t.month, 1)


def brute_repeat_buyers(purchases):
    pairs = {(c, month_of(t)) for c, _, t, _ in purchases if c is not None}
    first = {}
    for c, m in pairs:
        first[c] = min(first.get(c, m), m)
    out = defaultdict(lambda: [0, 0, 0])
    for c, m in pairs:
        out[m][0] += 1
        out[m][1 if first[c] == m else 2] += 1
    return [(m, *out[m]) for m in sorted(out)]


def brute_first_purchase_lag(members, purchases, windows=(7, 30, 90)):
    regs = {(c, r) for c, _, _, r in members if r is not None}
    sales = defaultdict(list)
    for c, _, t, _ in purchases:
        if c is not None:
            sales[c].append(t)
    times = [t for _, _, t, _ in purchases]
    out = defaultdict(lambda: [0] * (1 + 2 * len(windows)))
    for c, r in regs:
        row = out[month_of(r)]
        row[0] += 1
        for i, n in enumerate(windows):
            end = r + dt.timedelta(days=n)
            if times and min(times) <= r and end <= max(times):
                row[1 + 2 * i] += 1
                row[2 + 2 * i] += any(r <= t < end for t in sales[c])
    return [(m, *out[m]) for m in sorted(out)]


# Made-up members and sales around sign-up times; member 1 buys before and
# after signing up on the same day, member 2 exactly at the 7-day edge,
# member 3 twice in the members table, member 4 without a sign-up time,
# member 5 exactly at the 90-day edge.
LAG_MEMBERS = [
    (1, "F", None, ts("2025-01-10 15:00:00")),
    (2, "M", None, ts("2025-01-20 08:00:00")),
    (3, "F", None, ts("2025-02-01 00:00:00")),
    (3, "F", None, ts("2025-02-01 00:00:00")),
    (4, "M", None, None),
    (5, "F", None, ts("2025-02-27 23:59:59")),
]
LAG_PURCHASES = [
    (1, 10, ts("2025-01-10 10:00:00"), Decimal("1.00")),
    (1, 10, ts("2025-01-10 16:00:00"), Decimal("1.00")),
    (2, 10, ts("2025-01-27 08:00:00"), Decimal("1.00")),
    (2, 10, ts("2025-01-27 07:59:59"), None),
    (3, 11, ts("2025-03-02 23:59:59"), Decimal("1.00")),
    (3, 11, ts("2025-03-02 23:59:59"), Decimal("1.00")),
    (4, 11, ts("2025-01-01 00:00:00"), Decimal("1.00")),
    (None, 11, ts("2025-02-28 00:00:00"), Decimal("1.00")),
    (5, 11, ts("2025-02-27 23:59:58"), Decimal("1.00")),
    (5, 11, ts("2025-05-28 23:59:59"), Decimal("1.00")),
    (9, 11, ts("2025-02-28 00:00:00"), Decimal("1.00")),
]


def test_first_purchase_lag_by_hand(spark):
    tables = make_tables(spark, members=LAG_MEMBERS, purchases=LAG_PURCHASES)
    got = rows(retention.member_first_purchase_lag(tables))
    assert got == [
        (ts("2025-01-01 00:00:00"), 2, 2, 2, 2, 2, 2, 2),
        (ts("2025-02-01 00:00:00"), 2, 2, 0, 2, 1, 2, 1),
    ]
    assert got == brute_first_purchase_lag(LAG_MEMBERS, LAG_PURCHASES)


def test_repeat_buyers_by_hand(spark):
    tables = make_tables(spark, members=LAG_MEMBERS, purchases=LAG_PURCHASES)
    assert rows(retention.repeat_buyers_monthly(tables)) == [
        (ts("2025-01-01 00:00:00"), 3, 3, 0),
        (ts("2025-02-01 00:00:00"), 2, 2, 0),
        (ts("2025-03-01 00:00:00"), 1, 1, 0),
        (ts("2025-05-01 00:00:00"), 1, 0, 1),
    ]


def random_shop(seed: int, n_members: int = 40, n_sales: int = 400):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)

    def when(span_days: int) -> dt.datetime:
        return start + dt.timedelta(seconds=rng.randrange(span_days * 86400))

    members = []
    for c in range(1, n_members + 1):
        reg = None if rng.random() < 0.1 else when(300)
        members.append((c, "F", None, reg))
        if rng.random() < 0.1:
            members.append((c, "F", None, reg))
    sales = []
    for _ in range(n_sales):
        c = None if rng.random() < 0.03 else rng.randrange(1, n_members + 8)
        # A third of the sales go to member 1, the hot buyer.
        if rng.random() < 0.33:
            c = 1
        sales.append((c, 10, when(400), Decimal("1.00")))
    return members, sales


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_retention_matches_brute_force(spark, seed):
    members, sales = random_shop(seed)
    tables = make_tables(spark, members=members, purchases=sales)
    assert rows(retention.member_first_purchase_lag(tables)) == brute_first_purchase_lag(members, sales)
    assert rows(retention.repeat_buyers_monthly(tables)) == brute_repeat_buyers(sales)


def test_first_purchase_lag_rejects_short_windows(spark):
    tables = make_tables(spark)
    with pytest.raises(ValueError):
        retention.member_first_purchase_lag(tables, windows=(0, 7))


def test_category_conversion_by_hand(spark):
    tables = make_tables(spark)
    # This week: member 1 views product 10 (food) and buys it twice; member 2
    # buys product 11 (toy); member 6 views product 11 and adds it to the
    # cart.  Member 3 has no birth date and member 5 an unmapped gender, so
    # their events fall outside every segment.
    assert rows(weekly.category_weekly_conversion(tables, AS_OF)) == [
        ("food", 1, 0, 2, Decimal("0.00"), Decimal("200.00")),
        ("toy", 1, 1, 1, Decimal("100.00"), Decimal("100.00")),
    ]


def test_category_conversion_adds_up_to_funnel(spark):
    tables = load_folder(spark, data_dir("sf0.01"))
    as_of = dt.datetime(2025, 11, 19, 12)
    per_category = weekly.category_weekly_conversion(tables, as_of, EVERYONE)
    totals = per_category.groupBy().sum("views", "cart_adds", "purchases").collect()[0]
    steps = dict(rows(weekly.weekly_funnel(tables, as_of, EVERYONE)))
    assert tuple(totals) == (steps.get("view", 0), steps.get("add_to_cart", 0), steps.get("purchase", 0))
    assert totals[0] > 0


def test_empty_tables(spark):
    tables = make_tables(spark, [], [], [], [], [])
    assert rows(retention.repeat_buyers_monthly(tables)) == []
    assert rows(retention.member_first_purchase_lag(tables)) == []
    assert rows(weekly.category_weekly_conversion(tables, AS_OF)) == []


def test_category_without_views_has_no_rate(spark):
    # Made-up week: member 1 buys product 11 without viewing it.
    actions = [(1, 11, "purchase", ts("2025-03-11 10:00:00"), "direct")]
    tables = make_tables(spark, actions=actions)
    assert rows(weekly.category_weekly_conversion(tables, AS_OF)) == [("toy", 0, 0, 1, None, None)]
