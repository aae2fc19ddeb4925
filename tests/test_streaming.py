"""Streams fed in stages, stopped and restarted, end equal to the batch answers."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from fixtures import ACTIONS, make_tables, rows, ts
from storemetrics.plans import jobs, overview
from storemetrics.plans.history import monthly_sales_summary
from storemetrics.sources.loader import load_folder
from storemetrics.streaming import streams

PARTS = 4


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """A copy of the small tables whose facts are split into part files.

    Parts are written in file order, so the rows that arrive late in the
    source also arrive late in the stream.
    """
    src = data_dir("sf0.001")
    root = tmp_path_factory.mktemp("stream_source")
    parts = {}
    for table in ("members", "products", "purchases", "member_actions", "promotions"):
        df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
        if table in ("purchases", "member_actions"):
            staging = str(root / f"{table}_parts")
            df.coalesce(1).withColumn("_i", F.monotonically_increasing_id()).withColumn(
                "_part", (F.col("_i") % PARTS)
            ).drop("_i").repartition(PARTS, "_part").sortWithinPartitions("_part").drop("_part").write.parquet(staging)
            parts[table] = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
            os.makedirs(root / f"{table}.parquet")
        else:
            shutil.copy(os.path.join(src, f"{table}.parquet"), root / f"{table}.parquet")
    return str(root), parts


def _feed(root, parts, table, upto):
    for i, path in enumerate(parts[table][:upto]):
        target = os.path.join(root, f"{table}.parquet", f"part-{i:05d}.parquet")
        if not os.path.exists(target):
            shutil.copy(path, target)


@pytest.mark.parametrize(
    "stream, table",
    [
        ("channel_purchase_share_stream", "member_actions"),
        ("activity_freshness_stream", "member_actions"),
        ("monthly_purchasing_members_stream", "purchases"),
        ("weekly_funnel_stream", "member_actions"),
    ],
)
def test_restart_neither_recounts_nor_skips(spark, staged, tmp_path, stream, table):
    root, parts = staged
    state = str(tmp_path / "state")
    run = getattr(jobs, stream)
    _feed(root, parts, table, 2)
    run(spark, root, state_dir=state, max_files_per_trigger=1)
    _feed(root, parts, table, PARTS)
    first = rows(run(spark, root, state_dir=state, max_files_per_trigger=1))
    again = rows(run(spark, root, state_dir=state, max_files_per_trigger=1))
    assert diff(first, again) == []
    assert diff(first, _batch_answer(spark, stream)) == []


def _batch_answer(spark, stream):
    tables = load_folder(spark, data_dir("sf0.001"))
    if stream == "channel_purchase_share_stream":
        return rows(overview.channel_purchase_share(tables))
    if stream == "activity_freshness_stream":
        return rows(
            tables.member_actions.groupBy("action_type").agg(
                F.max("action_at").alias("latest_at"), F.count(F.lit(1)).alias("events")
            )
        )
    if stream == "monthly_purchasing_members_stream":
        return rows(monthly_sales_summary(tables).select("month", F.col("buyers").alias("customer_count")))
    from storemetrics.plans.weekly import weekly_funnel

    out = []
    weeks = rows(
        tables.member_actions.where(F.col("action_at").isNotNull())
        .select(F.trunc(F.to_date("action_at"), "week").alias("w"))
        .distinct()
    )
    import datetime as dt

    for (week,) in weeks:
        start = dt.datetime(week.year, week.month, week.day)
        for action_type, n in rows(weekly_funnel(tables, start + dt.timedelta(days=7))):
            out.append((start, action_type, n))
    return out


def test_busy_member_and_old_results(spark, tmp_path, monkeypatch):
    """One member holds a third of the events; of eight results the run keeps three."""
    monkeypatch.setattr(streams, "KEPT_RESULTS", 3)
    source, result = tmp_path / "source", str(tmp_path / "result")
    busy = [(1, 10, "view", ts("2025-03-04 09:00:00"), "direct")] * 40
    shop = make_tables(spark, actions=[*busy, *ACTIONS] * 2)
    shop.member_actions.repartition(8).write.parquet(str(source))
    events = streams.read_stream(spark, "member_actions", str(source), 1)

    def count(new):
        return streams.weekly_funnel_counts(new, shop.members)

    want = rows(count(shop.member_actions))
    for _ in range(2):  # a second run finds nothing new
        streams.add_up_stream(events, count, "customer_count", result, str(tmp_path / "checkpoint"))
        assert diff(rows(streams.latest_result(spark, result, count(shop.member_actions).schema)), want) == []
    assert len(glob.glob(os.path.join(result, "batch_id=*"))) == 3
    assert (ts("2025-03-03 00:00:00"), "view", 80) in want
