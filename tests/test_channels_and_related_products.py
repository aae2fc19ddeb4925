"""Channel contributions, related products and the sales forecast against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from conftest import data_dir
from fixtures import make_tables, rows, ts
from storemetrics.model import CHANNEL_LABELS
from storemetrics.plans.attribution import channel_contribution
from storemetrics.plans.forecast import category_sales_forecast
from storemetrics.plans.recommendations import related_products
from storemetrics.sources.loader import load_folder


def plain_contribution(actions: list) -> dict:
    """Walks every member's events, then follows the chances step by step until no path is left open."""
    events = defaultdict(list)
    for a in set(actions):
        if a[0] is not None and a[3] is not None:
            events[a[0]].append((a[3], a[2] == "purchase", a[4] if a[4] in CHANNEL_LABELS else ""))
    steps = defaultdict(Counter)
    for own in events.values():
        state = "start"
        for _, sold, code in sorted(own):
            steps[state][code] += 1
            state = code
            if sold:
                steps[code]["sale"] += 1
                state = "start"
        if state != "start":
            steps[state]["none"] += 1

    def chance(without=None) -> float:
        at, sale = {"start": 1.0}, 0.0
        while sum(at.values()) > 1e-13:
            after = defaultdict(float)
            for state, share in at.items():
                for to, n in steps[state].items():
                    part = share * n / steps[state].total()
                    if to == "sale":
                        sale += part
                    elif to not in ("none", without):
                        after[to] += part
            at = after
        return sale

    whole, purchases = chance() if steps else 0, sum(c["sale"] for c in steps.values())
    return {CHANNEL_LABELS.get(c): purchases * (1 - chance(c) / whole) if whole else 0 for c in steps if c != "start"}


@pytest.mark.parametrize("case", ["odd", "busy member", "no purchase", "empty"])
def test_contribution_matches_plain_walk(spark, case):
    rng = random.Random(5)
    if case == "odd":
        tables = load_folder(spark, data_dir("odd"))
    else:
        kinds = ["view"] if case == "no purchase" else ["view", "purchase", "Purchase", None]
        actions = [(1 if rng.random() < 0.4 else rng.randrange(2, 30), rng.randrange(3), rng.choice(kinds),
                    ts("2025-01-01 22:00:00") + dt.timedelta(hours=rng.randrange(90)), rng.choice(["direct", "email", "kiosk", None]))
                   for _ in range(0 if case == "empty" else 900)]
        tables = make_tables(spark, actions=actions)
    want = plain_contribution(rows(tables.member_actions.select("customer_id", "product_id", "action_type", "action_at", "referrer")))
    got = dict(rows(channel_contribution(tables)))
    assert got == pytest.approx(want, rel=1e-9, abs=1e-9) and (got or case == "empty")


def plain_walk(sales: list, start: int) -> dict:
    baskets = defaultdict(set)
    for customer, product, at, _ in sales:
        if customer is not None and product is not None:
            baskets[customer, at.date()].add(product)
    shared = defaultdict(Counter)
    for basket in baskets.values():
        for a, b in combinations(basket, 2):
            shared[a][b] += 1
            shared[b][a] += 1
    score = {start: 1.0}
    for _ in range(150 if start in shared else 0):
        after = defaultdict(float, {start: 0.3})
        for product, share in score.items():
            for other, n in shared[product].items():
                after[other] += 0.7 * share * n / shared[product].total()
        score = after
    return {p: s for p, s in score.items() if p != start}


def test_related_products_match_plain_walk(spark):
    rng = random.Random(2)
    day = ts("2025-01-01 08:00:00")
    # a dense group, a chain of eight products that hangs on it, and a pair that nothing leads to
    dense = [(c, rng.randrange(12), day + dt.timedelta(days=rng.randrange(4)), None) for c in range(40) for _ in range(5)]
    chain = [(100 + i, 11 + i + end, day, None) for i in range(8) for end in (0, 1)]
    sales = [*dense, *dense[:20], *chain, (200, 50, day, None), (200, 51, day, None), (None, 50, day, None), (None, 1, day, None), (201, 60, day, None)]
    tables = make_tables(spark, purchases=sales)
    want = plain_walk(sales, 0)
    got = dict(rows(related_products(tables, 0)))
    assert set(got) == set(want) == set(range(1, 20)) and 0 < sum(got.values()) < 0.7
    assert got == pytest.approx(want, rel=1e-3)
    assert dict(rows(related_products(tables, 50))) == pytest.approx(plain_walk(sales, 50), rel=1e-3)
    assert rows(related_products(tables, 60)) == rows(related_products(tables, 999)) == []


@pytest.mark.parametrize("as_of", ["2024-12-04 00:00:00", "2025-07-02 09:00:00", "2025-11-19 12:00:00"])
def test_forecast_beats_last_week(spark, as_of):
    tables = load_folder(spark, data_dir("sf0.01"))
    now = ts(as_of[:10] + " 00:00:00")
    now -= dt.timedelta(days=now.weekday())
    categories = dict(rows(tables.products.select("product_id", "category")))
    counts = Counter((categories[s[1]], (s[2] - now).days // 7) for s in rows(tables.purchases) if s[1] in categories)
    got = rows(category_sales_forecast(tables, ts(as_of)))
    assert len(got) == len(set(r[:2] for r in got)) == 4 * len({c for c, week in counts if week < 0})
    ours = sum(abs(f - counts[c, (week - now).days // 7]) for c, week, f in got)
    assert ours < sum(abs(counts[c, -1] - counts[c, (week - now).days // 7]) for c, week, _ in got)
    assert all(f >= 0 for *_, f in got)


def test_forecast_ignores_later_sales_and_takes_short_histories(spark):
    sales = [(1, 10, ts("2025-03-12 09:00:00"), None), (1, 11, ts("2025-03-16 09:00:00"), None), (1, 10, ts("2025-03-12 10:00:00"), None)]
    later = [(1, 13, ts("2025-03-17 00:00:00"), None)]
    want = [(c, ts("2025-03-17 00:00:00") + dt.timedelta(days=7 * w), n) for c, n in (("food", 2.0), ("toy", 1.0)) for w in range(4)]
    for purchases in (sales, sales + later):
        assert rows(category_sales_forecast(make_tables(spark, purchases=purchases), ts("2025-03-19 12:00:00"))) == want
    assert rows(category_sales_forecast(make_tables(spark, purchases=later), ts("2025-03-19 12:00:00"))) == []
