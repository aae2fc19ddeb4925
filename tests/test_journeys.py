"""Last touches, visits, unconfirmed sales and stored summaries against plain versions, with a member who has a third of all rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import ACTIONS_SCHEMA, PURCHASES_SCHEMA, make_tables, rows, ts
from storemetrics.model import CHANNEL_LABELS
from storemetrics.operators.timelines import days_with_open_ends, run_starts
from storemetrics.plans import jobs, journeys, pages, summaries
from storemetrics.sources.loader import load_folder

BUSY = 1


@pytest.fixture(scope="module")
def shop():
    """Made-up sales and events of 40 members around month and week ends, one member holding a third of them."""
    rng = random.Random(8)

    def moment() -> dt.datetime:
        return ts("2025-02-26 00:00:00") + dt.timedelta(minutes=5 * rng.randrange(rng.choice([400, 400, 3000])))

    def member() -> int | None:
        return BUSY if rng.random() < 0.33 else rng.choice([None, *range(2, 40)])

    codes = [None, "direct", "email", "kiosk"]
    actions = [(member(), rng.choice([None, 1, 2, 3]), rng.choice(["view", "purchase", None]), moment(), rng.choice(codes)) for _ in range(3000)]
    actions += actions[:50] + [(2, 1, "view", None, "direct")]
    sales = [(member(), rng.choice([None, 1, 2, 3]), moment(), Decimal(rng.randrange(-500, 9000)).scaleb(-2)) for _ in range(900)]
    return [*sales, *sales[:30], (99, 1, ts("2025-03-01 00:00:00"), None)], actions


def known_code(codes: list) -> str | None:
    return CHANNEL_LABELS.get(codes[0]) if len(set(codes)) == 1 else None


def test_last_touch_matches_plain_search(spark, shop):
    sales, actions = shop
    want = []
    for sale in sales:
        touches = [(a[3], a[4]) for a in actions if a[0] == sale[0] is not None and a[3] and sale[2] - dt.timedelta(days=7) <= a[3] < sale[2]]
        last = max((t for t, _ in touches), default=None)
        want.append((*sale, last, known_code([c for t, c in touches if t == last]) if touches else None))
    got = rows(journeys.sale_last_touch(make_tables(spark, purchases=sales, actions=actions)))
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_last_touch_of_odd_rows(spark):
    """Made-up rows: repeats, missing members, codes that differ in an instant, and touches exactly seven days old."""
    sale, week = ts("2025-03-06 12:00:00"), dt.timedelta(days=7)
    sales = [(c, 1, sale, Decimal("1.00")) for c in (1, 1, 2, 3, 4, 5, 6, None)]
    actions = [
        *[(1, 1, "view", sale - week, "direct")] * 2,
        (2, 1, "view", sale - week - dt.timedelta(microseconds=1), "direct"),
        (3, 1, "view", sale - dt.timedelta(hours=1), "direct"), (3, 2, "view", sale - dt.timedelta(hours=1), "email"),
        (4, 1, "view", sale - dt.timedelta(days=1), "email"), (4, 1, "view", sale - dt.timedelta(hours=1), None), (4, 1, "purchase", sale, "direct"),
        (5, 1, "view", None, "direct"), (None, 1, "view", sale - dt.timedelta(hours=1), "direct"),
    ]
    got = rows(journeys.sale_last_touch(make_tables(spark, purchases=sales, actions=actions)))
    hour_before = sale - dt.timedelta(hours=1)
    touched = {1: (sale - week, CHANNEL_LABELS["direct"]), 3: (hour_before, None), 4: (hour_before, None)}
    assert sorted(map(str, got)) == sorted(str((*s, *touched.get(s[0], (None, None)))) for s in sales)
    assert {r[4:] for r in rows(journeys.sale_last_touch(make_tables(spark, purchases=sales, actions=[])))} == {(None, None)}


def test_last_touch_moves_each_event_once(spark, shop):
    found = plan(journeys.sale_last_touch(make_tables(spark, purchases=shop[0], actions=shop[1])))
    assert found.count("Exchange hashpartitioning") == 3  # events with moments, moments with a touch, sales


def test_visits_match_plain_walk(spark, shop):
    _, actions = shop
    events = defaultdict(list)
    for a in set(actions):
        if a[0] is not None and a[3] is not None:
            events[a[0]].append(a)
    want = []
    for customer, own in events.items():
        visits: list[list] = []
        for a in sorted(own, key=lambda a: a[3]):
            if not visits or a[3] - visits[-1][-1][3] >= dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(a)
        for v in visits:
            first = [a[4] for a in v if a[3] == v[0][3]]
            want.append((customer, v[0][3], v[-1][3], len(v), len({a[1] for a in v} - {None}), sum(a[2] == "purchase" for a in v), known_code(first)))
    assert max(w[2] - w[1] for w in want) > dt.timedelta(hours=12)  # the busy member's visits last past midnight
    got = rows(journeys.inferred_visits(make_tables(spark, actions=actions)))
    assert sorted(map(str, got)) == sorted(map(str, want))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visits_within_a_day_are_not_dealt_out_again(spark, shop):
    within_day = plan(journeys.inferred_visits(make_tables(spark, actions=shop[1]))).split("\n   +- ")[0]
    assert re.search(r"hashpartitioning\(customer_id#\d+L, day#", within_day)
    assert not re.search(r"hashpartitioning\([^)]*started_at", within_day)


def test_days_with_open_ends(spark):
    times = ["01-01 23:40", "01-02 00:09", "01-02 23:40", "01-03 00:10", "01-05 00:00", "01-06 23:59", "01-07 12:00", "01-08 00:00"]  # made up
    events = spark.createDataFrame([(1, ts(f"2025-{t}:00")) for t in times] + [(2, ts("2025-01-05 23:59:00"))], "member long, at timestamp_ntz")
    assert {(r.member, str(r.day)) for r in days_with_open_ends(events, "member", "at", dt.timedelta(minutes=30)).collect()} == {(1, "2025-01-01"), (1, "2025-01-02")}
    day = dt.timedelta(days=1)
    assert {str(r.day)[8:] for r in days_with_open_ends(events, "member", "at", day).collect()} == {"01", "02", "03", "06", "07", "08"}


def test_cube_copies_no_buyers_for_its_subtotals(spark, shop):
    assert "customer_id" not in plan(summaries.sales_cube(make_tables(spark, purchases=shop[0]))).split("Generate explode")[0]


def test_a_run_can_last_for_days(spark):
    hours = [(1, ts("2025-01-01 00:00:00") + dt.timedelta(hours=20 * i)) for i in range(9)] + [(1, ts("2025-02-01 00:00:00"))]
    starts = run_starts(spark.createDataFrame(hours, "member long, at timestamp_ntz"), "member", "at", dt.timedelta(days=1))
    assert {r.started_at for r in starts.collect()} == {hours[0][1], hours[-1][1]}


def unconfirmed(sales: list, actions: list) -> list:
    hour = dt.timedelta(hours=1)
    latest = max(a[3] for a in actions if a[3])
    bought = defaultdict(list)
    for a in actions:
        if a[2] == "purchase" and None not in a[:2] and a[3]:
            bought[a[:2]].append(a[3])
    return sorted(str(s) for s in sales if s[2] + hour < latest and not any(s[2] <= t <= s[2] + hour for t in bought[s[:2]]))


def test_late_events_take_sales_off_the_list(spark, shop, tmp_path):
    sales, actions = shop
    folder, state = str(tmp_path / "shop"), str(tmp_path / "state")

    def arrive(new_sales: list, new_actions: list) -> None:
        spark.createDataFrame(new_sales, PURCHASES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/purchases.parquet")
        spark.createDataFrame(new_actions, ACTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/member_actions.parquet")

    listed = []
    for i in range(3):  # each time the stream starts again from its checkpoint
        arrive(sales[i::3], actions[i::3])
        listed.append(sorted(map(str, rows(jobs.sale_tracking_stream(spark, folder, state, max_files_per_trigger=1)))))
        assert listed[i] == unconfirmed([s for k in range(i + 1) for s in sales[k::3]], [a for k in range(i + 1) for a in actions[k::3]])
    assert set(listed[0]) - set(listed[2])
    assert sorted(map(str, rows(jobs.sale_tracking_stream(spark, folder, state)))) == listed[2]


def test_new_confirmations_are_not_read_back(spark, shop, tmp_path, monkeypatch):
    folder, read, parquet = str(tmp_path / "shop"), [], DataFrameReader.parquet
    spark.createDataFrame(shop[0], PURCHASES_SCHEMA).write.parquet(f"{folder}/purchases.parquet")
    spark.createDataFrame(shop[1], ACTIONS_SCHEMA).write.parquet(f"{folder}/member_actions.parquet")
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths: read.append(paths[0]) or parquet(self, *paths))
    listed = rows(jobs.sale_tracking_stream(spark, folder, str(tmp_path / "state")))
    assert sorted(map(str, listed)) == unconfirmed(*shop)
    assert {os.path.basename(p) for p in read if "state" in p} == {"clock", "batch_id=0"}


def test_amount_quantiles_are_within_one_percent_of_rank(spark, tmp_path):
    tables = load_folder(spark, data_dir("sf0.1"))
    summaries.store_monthly_amounts(tables, str(tmp_path / "amounts"))
    found = rows(summaries.sale_amount_quantiles(spark, str(tmp_path / "amounts"), dt.date(2025, 1, 1), dt.date(2025, 10, 1)))
    category = {r.product_id: r.category for r in tables.products.collect()}
    amounts = defaultdict(list)
    for r in tables.purchases.where("total is not null and transaction_at >= '2025-01-01' and transaction_at < '2025-11-01'").collect():
        if r.product_id in category:
            amounts[category[r.product_id]].append(r.total)
    assert {r[0]: r[1] for r in found} == {c: len(a) for c, a in amounts.items()}
    for name, _, *quantiles in found:
        own = amounts[name]
        for share, value in zip((0.5, 0.95), quantiles, strict=True):
            assert value in own
            assert sum(a < value for a in own) <= (share + 0.01) * len(own)
            assert sum(a <= value for a in own) >= (share - 0.01) * len(own)


def test_merged_buyer_sketches_stay_close_to_exact_counts(spark, tmp_path):
    """Categories of 200,000 and 100,000 buyers, half of the smaller one's in both, over ten days."""
    sale = "timestamp_ntz'2025-01-01 08:00:00' + make_interval(0, 0, 0, cast(id % 10 as int))"
    a = spark.range(200_000).selectExpr("id as customer_id", "10L as product_id", f"{sale} as transaction_at", "1.00bd as total")
    b = spark.range(150_000, 250_000).selectExpr("id as customer_id", "11L as product_id", f"{sale} as transaction_at", "1.00bd as total")
    tables = make_tables(spark)
    tables._sources["purchases"] = a.unionByName(b)
    summaries.store_daily_buyers(tables, str(tmp_path / "buyers"))
    whole = rows(summaries.buyer_overlap(spark, str(tmp_path / "buyers"), dt.date(2025, 1, 1), dt.date(2025, 1, 10)))
    assert whole[0] == ("food", "toy", pytest.approx(200_000, rel=0.05), pytest.approx(100_000, rel=0.05), pytest.approx(50_000, abs=12_500))
    one_day = rows(summaries.buyer_overlap(spark, str(tmp_path / "buyers"), dt.date(2025, 1, 2), dt.date(2025, 1, 2)))
    assert one_day[0][2:] == (pytest.approx(20_000, rel=0.05), 10_000, pytest.approx(5_000, abs=1_250))


def test_failed_rerun_leaves_the_last_result(spark, tmp_path):
    path, as_of = str(tmp_path / "metric"), ts("2025-03-19 12:00:00")
    good = spark.range(20)
    pages.write_snapshot(good, path, as_of)
    with pytest.raises(Exception, match="broken"):
        pages.write_snapshot(good.select(F.when(F.col("id") == 19, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")).alias("id")), path, as_of)
    assert pages.read_snapshot(spark, path, good.schema, as_of).count() == 20
    pages.write_snapshot(good.limit(0), path, as_of)
    assert pages.read_snapshot(spark, path, good.schema, as_of).count() == 0
