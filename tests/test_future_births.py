"""Ages of members whose birth date lies in the future."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from storemetrics.plans.members import member_segments


@pytest.mark.parametrize(("hour", "same_day_next_year"), [(0, -1), (12, 0)])
def test_future_births_count_whole_years_down(spark, hour, same_day_next_year):
    births = [dt.date(2025, 11, 19), dt.date(2025, 11, 20), dt.date(2026, 11, 19), dt.date(2026, 11, 20), dt.date(2027, 12, 1), None]
    members = spark.createDataFrame(list(enumerate(["F"] * 6)), "customer_id long, gender string").join(
        spark.createDataFrame(list(enumerate(births)), "customer_id long, birth date"), "customer_id"
    )
    found = member_segments(SimpleNamespace(members=members), dt.datetime(2025, 11, 19, hour)).orderBy("customer_id").collect()
    assert [r.age for r in found] == [0, 0, same_day_next_year, -1, -2, None]
    assert [r.age_group for r in found] == ["0-19歲"] * 5 + ["60歲以上"]
