"""Laws the metrics must satisfy, checked on generated and on the test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from fixtures import rows
from storemetrics.model import AGE_BAND_LABELS, CHANNEL_LABELS, GENDER_LABELS, Segment, Tables
from storemetrics.operators.core import compare_periods
from storemetrics.plans import history, overview, weekly, yearly
from storemetrics.sources.loader import load_folder

AS_OF = dt.datetime(2025, 11, 19, 12, 0, 0)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keyed_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.booleans(),
        st.one_of(st.none(), st.integers(-50, 50)),
    ),
    max_size=30,
)


@SLOW
@given(keyed_rows)
def test_one_pass_comparison_equals_outer_join(spark, data):
    df = spark.createDataFrame(data, "k string, cur boolean, v int")
    got = rows(compare_periods(df, "k", F.col("cur"), [("cv", "pv", F.col("v")), ("cn", "pn", F.lit(1))]))
    cur = df.where("cur").groupBy("k").agg(F.sum("v").alias("cv"), F.count(F.lit(1)).alias("cn"))
    pri = df.where("not cur").groupBy("k").agg(F.sum("v").alias("pv"), F.count(F.lit(1)).alias("pn"))
    joined = cur.alias("c").join(pri.alias("p"), F.col("c.k") == F.col("p.k"), "full").select(
        F.coalesce("c.k", "p.k"), "cv", "pv", "cn", "pn"
    )
    assert diff(got, rows(joined)) == []


def _tables(spark) -> Tables:
    return load_folder(spark, data_dir("sf0.01"))


def test_monthly_counts_add_up_to_yearly_counts(spark):
    t = _tables(spark)
    months = rows(yearly.monthly_orders_yoy(t, AS_OF))
    assert sum(r[2] for r in months) == rows(yearly.orders_last_year(t, AS_OF))[0][0]
    summary = rows(history.monthly_sales_summary(t))
    this_year = sum(r[1] for r in summary if r[0].year == AS_OF.year)
    assert this_year == rows(yearly.orders_this_year(t, AS_OF))[0][0]
    shown = dict(rows(overview.monthly_purchasing_members(t, AS_OF)))
    assert all(shown[r[0]] == r[3] for r in summary if r[0] in shown)


segments = st.builds(
    Segment,
    st.lists(st.sampled_from(AGE_BAND_LABELS), unique=True),
    st.lists(st.sampled_from(list(GENDER_LABELS.values())), unique=True),
    st.lists(st.sampled_from(list(CHANNEL_LABELS.values())), unique=True),
)


@SLOW
@given(segments)
def test_any_segment_is_a_sum_of_cells(spark, segment):
    t = _tables(spark)
    cells = rows(history.weekly_orders_by_segment_cell(t, AS_OF))
    chosen = sum(
        c[3]
        for c in cells
        if c[0] in segment.genders and c[1] in segment.age_groups and c[2] in segment.channels
    )
    assert dict(rows(weekly.weekly_orders(t, AS_OF, segment)))["this week"] == chosen


def test_narrow_segment_never_exceeds_everyone(spark):
    t = _tables(spark)
    narrow = dict(rows(weekly.weekly_orders_segment(t, AS_OF)))
    wide = dict(rows(weekly.weekly_orders(t, AS_OF)))
    assert all(narrow[p] <= wide[p] for p in wide)


def test_repartitioning_changes_nothing(spark):
    t = _tables(spark)
    shuffled = Tables(**{k: v.repartition(5) for k, v in t.as_dict().items()})
    for metric in (yearly.category_revenue_yoy, weekly.weekly_category_sales, overview.member_age_share):
        assert diff(rows(metric(t, AS_OF)), rows(metric(shuffled, AS_OF))) == []


def test_approximate_counts_stay_close(spark):
    for scale in ("sf0.01", "odd"):
        t = load_folder(spark, data_dir(scale))
        exact = rows(overview.purchasing_members(t))[0][0]
        approx = rows(history.purchasing_members_approx(t))[0][0]
        assert abs(approx - exact) <= max(0.05 * exact, 1)
        exact_months = dict(rows(overview.monthly_purchasing_members(t, AS_OF)))
        approx_months = dict(rows(history.monthly_purchasing_members_approx(t, AS_OF)))
        assert exact_months.keys() == approx_months.keys()
        for month, n in exact_months.items():
            limit = 1 if n < 20 else 0.05 * n
            assert abs(approx_months[month] - n) <= limit


def test_repeated_sales_never_raise_the_estimate(spark):
    t = _tables(spark)
    doubled = Tables(**{**t.as_dict(), "purchases": t.purchases.unionByName(t.purchases)})
    assert rows(history.purchasing_members_approx(doubled)) == rows(history.purchasing_members_approx(t))


def test_money_shares_are_exact(spark):
    # Invented amounts chosen so that one share sits exactly on a rounding tie.
    df = spark.createDataFrame(
        [("a", Decimal("0.01")), ("b", Decimal("1.99")), ("c", Decimal("198.00"))],
        "k string, v decimal(28,2)",
    )
    from storemetrics.operators.core import share_of_total

    got = dict(rows(share_of_total(df, "v", "p", scale=2).select("k", "p")))
    assert got == {"a": Decimal("0.01"), "b": Decimal("1.00"), "c": Decimal("99.00")}
