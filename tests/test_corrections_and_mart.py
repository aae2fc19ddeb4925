"""Stored monthly totals after corrections, and the sales table for reports, against plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from fixtures import PURCHASES_SCHEMA, make_tables, rows, ts
from storemetrics.model import CHANNEL_LABELS
from storemetrics.plans import corrections, history, mart, members
from storemetrics.plans.cleaning import cleaned
from storemetrics.sources.loader import load_folder

AS_OF = ts("2025-11-19 12:00:00")


def summary(spark, sales: Counter) -> list:
    return [r[:4] for r in rows(history.monthly_sales_summary(make_tables(spark, purchases=list(sales.elements()))))]


def files(path: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names}


def test_corrected_totals_equal_a_recount(spark, tmp_path):
    path = str(tmp_path / "totals")
    found = rows(load_folder(spark, data_dir("odd")).purchases.select("customer_id", "product_id", "transaction_at", "total"))
    # one member, made up for the test, holds a third of all sales; the last month has a single sale
    busy = [(7, p, ts(f"2025-0{1 + p % 3}-01 00:00:00"), None) for p in range(len(found) // 2)]
    alone = (8, 1, ts("2026-02-28 23:59:59"), None)
    sales = Counter([*found, *busy, alone])
    corrections.store_monthly_totals(make_tables(spark, purchases=list(sales.elements())), path)
    assert [r[:4] for r in rows(corrections.monthly_totals(spark, path))] == summary(spark, sales)

    rng = random.Random(3)
    for batch in (1, 2):
        touched = [s for s in sales.elements() if s[2].month in (1, 3) and rng.random() < 0.4]
        withdrawn = Counter(touched) + Counter([alone] if batch == 1 else [])
        added = Counter({(*s[:3], 5 * batch): n for s, n in Counter(touched[::2]).items()}) + Counter({(9, None, ts("2019-05-05 00:00:00"), None): batch})
        changes = [(*s, 1) for s in added.elements()] + [(*s, -n) for s, n in withdrawn.items()]
        frame = spark.createDataFrame([(*c[:3], None if c[3] is None else str(c[3]), c[4]) for c in changes],
                                      "customer_id bigint, product_id bigint, transaction_at timestamp_ntz, total string, change int")
        frame = frame.withColumn("total", frame.total.cast("decimal(18,2)"))
        before = files(path)
        for _ in range(2):  # sent twice, counted once
            corrections.apply_corrections(frame, path, batch)
        sales = sales - withdrawn + Counter({tuple(r)[:4]: r.change for r in frame.where("change > 0").groupBy(*frame.columns[:4]).agg({"change": "sum"}).toDF(*frame.columns).collect()})
        totals = corrections.monthly_totals(spark, path).collect()
        assert [tuple(r)[:4] for r in totals] == summary(spark, sales)
        months = {c[2].strftime("%Y-%m") for c in changes}
        assert {r.month.strftime("%Y-%m") for r in totals if r.batch == batch} == months - {"2026-02"}
        written = files(path) - before
        assert before <= files(path) and {f.split("month=")[1][:7] for f in written if "month=" in f} <= months
    with pytest.raises(ValueError, match="too late"):
        corrections.apply_corrections(frame, path, 1)


def test_failed_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "totals")
    corrections.store_monthly_totals(make_tables(spark), path)
    before = rows(corrections.monthly_totals(spark, path))
    unknown = spark.createDataFrame([(1, 10, ts("2025-03-01 00:00:00"), None, -9)], PURCHASES_SCHEMA + ", change int")
    with pytest.raises(Exception, match="isn't among the stored ones"):
        corrections.apply_corrections(unknown, path, 1)
    assert rows(corrections.monthly_totals(spark, path)) == before
    corrections.apply_corrections(unknown.replace(-9, 1, "change"), path, 1)
    assert sum(r[1] for r in rows(corrections.monthly_totals(spark, path))) == sum(r[1] for r in before) + 1


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_mart_matches_plain_lookup(spark, tmp_path, folder):
    path = str(tmp_path / "mart")
    tables = load_folder(spark, data_dir(folder))
    mart.write_sales_mart(tables, AS_OF, path)
    clean = {name: rows(cleaned(name, table)) for name, table in tables.as_dict().items()}
    categories = {p[0]: p[1] for p in clean["products"]}
    bands = {r.customer_id: r.age_group for r in members.member_segments(tables, AS_OF).collect()}
    genders = {m[0]: {"F": "女", "M": "男"}.get(m[1]) for m in clean["members"]}
    codes = defaultdict(set)
    for customer, product, action, at, code in clean["member_actions"]:
        if action == "purchase":
            codes[customer, product, at].add(code)
    usable, rejected = [], []
    for sale in clean["purchases"]:
        reasons = ["unknown member"] * (sale[0] not in genders) + ["unknown product"] * (sale[1] not in categories)
        if reasons:
            rejected.append((*sale, reasons))
        else:
            own = codes[sale[:3]]
            usable.append((*sale, categories[sale[1]], genders[sale[0]], bands[sale[0]], CHANNEL_LABELS.get(next(iter(own))) if len(own) == 1 else None))
    assert usable and rejected
    assert sorted(map(str, rows(mart.mart_sales(spark, path)))) == sorted(map(str, usable))
    assert sorted(map(str, rows(mart.rejected_sales(spark, path)))) == sorted(map(str, rejected))
