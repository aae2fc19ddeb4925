"""Channel revenue, shared baskets and the visit funnel against plain versions, with a hot member and a hot visit."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from conftest import data_dir
from fixtures import rows
from storemetrics.functions.labels import channel_label
from storemetrics.plans import insights
from storemetrics.sources.loader import load_folder

START = dt.datetime(2025, 3, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(spark, request):
    return load_folder(spark, data_dir(request.param))


def test_products_bought_together(tables):
    baskets = defaultdict(set)
    for r in tables.purchases.collect():
        if r.customer_id is not None and r.product_id is not None:
            baskets[r.customer_id, r.transaction_at and r.transaction_at.date()].add(r.product_id)
    dated = [b for (_, day), b in baskets.items() if day]
    pairs = Counter(p for b in dated for p in combinations(sorted(b), 2))
    single = Counter(p for b in baskets.values() for p in b)
    assert sorted(rows(insights.products_bought_together(tables))) == sorted((a, b, n, single[a], single[b]) for (a, b), n in pairs.items())


def test_monthly_channel_revenue(spark, tables):
    codes = defaultdict(set)
    for r in tables.member_actions.collect():
        if r.action_type == "purchase":
            codes[r.customer_id, r.product_id, r.action_at].add(r.referrer)
    known = spark.createDataFrame([(c,) for c in {c for s in codes.values() for c in s} | {None}], "code string")
    label = dict(rows(known.select("code", channel_label("code"))))
    want = defaultdict(lambda: [0, None])
    for r in tables.purchases.collect():
        key = (r.customer_id, r.product_id, r.transaction_at)
        found = codes.get(key, set()) if None not in key else set()
        month = r.transaction_at and dt.datetime(r.transaction_at.year, r.transaction_at.month, 1)
        entry = want[month, label[next(iter(found))] if len(found) == 1 else None]
        entry[0] += 1
        entry[1] = entry[1] if r.total is None else (entry[1] or 0) + r.total
    assert sorted(rows(insights.monthly_channel_revenue(tables)), key=str) == sorted(((*k, *v) for k, v in want.items()), key=str)


def test_promotion_category_sales(spark, tables):
    catalogue = defaultdict(set)
    for r in tables.products.collect():
        if r.product_id is not None and r.category is not None:
            catalogue[r.product_id].add(r.category)
    categories = sorted(set().union(*catalogue.values()))
    published = {(r.promotion_id, r.published_at) for r in tables.promotions.collect() if r.promotion_id is not None and r.published_at}
    ids = sorted({i for i, _ in published})
    covered = [(i, categories[(i + k) % len(categories)]) for i in ids for k in (0, 1, 1)] + [(ids[0], None), (None, categories[0])]
    times = [r.transaction_at for r in tables.purchases.collect() if r.transaction_at]
    first, last, week = min(times), max(times), dt.timedelta(7)
    sales = defaultdict(list)
    for r in tables.purchases.collect():
        for category in catalogue.get(r.product_id, ()) if r.transaction_at else ():
            sales[category].append((r.transaction_at, r.total))
    want = []
    for i, category in {c for c in covered if None not in c}:
        for at in (at for j, at in published if j == i):
            orders, revenue = [], []
            for start, end in ((at - week, at), (at, at + week)):
                totals = [x for t, x in sales[category] if start <= t < end]
                known = start >= first and end <= last
                orders.append(len(totals) if known else None)
                revenue.append(sum(x for x in totals if x is not None) if known and any(x is not None for x in totals) else None)
            want.append((i, category, at, *orders, *revenue))
    found = insights.promotion_category_sales(tables, spark.createDataFrame(covered, "promotion_id long, category string"))
    assert sorted(rows(found), key=str) == sorted(want, key=str)
    assert any(r[3] for r in want)


def plain_funnel(events: list[tuple]) -> list[tuple]:
    visits = defaultdict(lambda: defaultdict(list))
    for visit, product, at, action in events:
        if None not in (visit, product, at):
            visits[visit][product].append((at, action))
    weeks = defaultdict(lambda: [0, 0, 0, 0])
    for products in visits.values():
        reached = 0
        for steps in products.values():
            at, n = dt.datetime.min, 0
            for action in ("view", "add_to_cart", "purchase"):
                at = min((t for t, a in steps if a == action and t >= at), default=None)
                if at is None:
                    break
                n += 1
            reached = max(reached, n)
        first = min(t for steps in products.values() for t, _ in steps)
        week = weeks[dt.datetime.combine(first.date() - dt.timedelta(first.weekday()), dt.time())]
        for i in range(reached + 1):
            week[i] += 1
    cent = Decimal("0.01")
    return [(w, *n, (Decimal(100 * n[3]) / n[1]).quantize(cent, ROUND_HALF_UP) if n[1] else None) for w, n in sorted(weeks.items())]


@pytest.mark.parametrize("seed", range(3))
def test_visit_funnel(spark, seed):
    rng = random.Random(seed)
    events = []
    for _ in range(4_000):  # made-up events; visit 0 has a third of them
        visit = 0 if rng.random() < 0.33 else rng.choice([None, *range(1, 60)])
        at = START + dt.timedelta(days=(visit or 0) % 30, minutes=20 * rng.randrange(12))
        action = rng.choice(["view", "add_to_cart", "purchase", "View", "search", None])
        events.append((visit, rng.choice([None, 1, 2]), rng.choice([at] * 20 + [None]), action))
    events += events[:200]
    table = spark.createDataFrame(events, "visit_id long, product_id long, action_at timestamp_ntz, action_type string").repartition(4)
    found = rows(insights.visit_funnel(table))
    assert found == plain_funnel(events) and sum(r[4] for r in found) > 10
    assert rows(insights.visit_funnel(table.limit(0))) == []
