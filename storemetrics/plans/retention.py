"""Buyer retention: repeat buying per month and how soon new members first buy.

Both metrics reduce the sales to one row per buyer and calendar period before
anything is shuffled per buyer, so a buyer holding a large share of all sales
reaches the per-buyer step as a handful of rows.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.periods import month_start
from storemetrics.model import Tables

# Windows after sign-up, in days, within which a first purchase is counted.
FIRST_PURCHASE_WINDOWS: tuple[int, ...] = (7, 30, 90)


def repeat_buyers_monthly(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Per calendar month: distinct buyers, split into first-time and repeat buyers.

    A buyer is a repeat buyer in a month when they also bought in an earlier
    month, and a first-time buyer in the month of their earliest sale.  Sales
    without a member id name no buyer and are left out; every other sale
    counts, whether or not its member is in the members table.

    Both halves aggregate before they shuffle: the monthly buyer count from
    distinct (buyer, month) pairs, and each buyer's first month from a
    partial minimum per buyer, so a buyer with a third of all sales is one
    row per month in the first and one row per task in the second.  Only
    the two month-level results are joined.
    """
    pairs = (
        tables.purchases.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("transaction_at").alias("month"))
        .distinct()
    )
    buyers = pairs.groupBy("month").agg(F.count(F.lit(1)).alias("buyers"))
    first_time = (
        pairs.groupBy("customer_id")
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("first_time_buyers"))
    )
    return (
        buyers.join(first_time, "month", "left")
        .select(
            "month",
            F.col("buyers").cast("bigint").alias("buyers"),
            F.coalesce("first_time_buyers", F.lit(0)).cast("bigint").alias("first_time_buyers"),
            (F.col("buyers") - F.coalesce("first_time_buyers", F.lit(0))).cast("bigint").alias("repeat_buyers"),
        )
        .orderBy("month")
    )


def member_first_purchase_lag(
    tables: Tables,
    as_of: dt.datetime | None = None,
    windows: Sequence[int] = FIRST_PURCHASE_WINDOWS,
) -> DataFrame:
    """Per registration month: members, and how many bought within N days of signing up.

    Only members whose N days lie wholly between the first and the last sale
    of the history can be judged.  ``observed_N_days`` counts them, and
    ``bought_within_N_days`` counts buyers among them.  A member bought within N days when one of their sales falls in
    ``[registered_at, registered_at + N days)``; sales before sign-up do not
    count.  Members without a sign-up time have no registration month and
    are left out; a member sent twice counts once.

    Sales are first reduced to one row per member and calendar day holding
    the day's first and last sale time.  Every window is at least a day long,
    so no day is cut by both ends of a window, and a day holds a sale inside
    the window exactly when its last sale is at or after the start and its
    first sale is before the end.  A member therefore reaches the join with
    the members table as at most one row per day, however many sales they
    have.
    """
    windows = tuple(int(n) for n in windows)
    if not windows or min(windows) < 1:
        raise ValueError("windows must be whole days, at least 1")
    members = (
        tables.members.where(F.col("registered_at").isNotNull())
        .select("customer_id", "registered_at")
        .distinct()
    )
    days = (
        tables.purchases.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("buyer_id"), F.to_date("transaction_at").alias("day"))
        .agg(F.min("transaction_at").alias("first_at"), F.max("transaction_at").alias("last_at"))
    )
    start = F.col("registered_at")
    # Only days from the sign-up day to the end of the longest window can
    # hold a sale inside a window, so other days are not carried past the join.
    last_day = F.to_date(start + F.expr(f"INTERVAL {max(windows)} DAYS"))
    in_reach = (
        (F.col("buyer_id") == F.col("customer_id"))
        & (F.col("day") >= F.to_date(start))
        & (F.col("day") <= last_day)
    )

    first_sale = tables.purchases.select(F.min("transaction_at")).scalar()
    last_sale = tables.purchases.select(F.max("transaction_at")).scalar()

    def observed(n: int):
        end = start + F.expr(f"INTERVAL {n} DAYS")
        return F.coalesce((start >= F.col("first_sale")) & (end <= F.col("last_sale")), F.lit(False))

    def bought_within(n: int):
        end = start + F.expr(f"INTERVAL {n} DAYS")
        hit = (F.col("last_at") >= start) & (F.col("first_at") < end)
        return F.coalesce(F.max(hit), F.lit(False)).alias(f"within_{n}")

    per_member = (
        members.join(days, in_reach, "left")
        .groupBy("customer_id", "registered_at")
        .agg(*[bought_within(n) for n in windows])
        .withColumns({"first_sale": first_sale, "last_sale": last_sale})
    )
    # Copies of a members row share the whole row, so this is one row per member.
    counts = [F.count(F.lit(1)).alias("members")]
    for n in windows:
        counts.append(F.count_if(observed(n)).alias(f"observed_{n}_days"))
        counts.append(F.count_if(observed(n) & F.col(f"within_{n}")).alias(f"bought_within_{n}_days"))
    return (
        per_member.groupBy(month_start("registered_at").alias("registration_month"))
        .agg(*counts)
        .orderBy("registration_month")
    )


RETENTION_METRICS = {
    "repeat_buyers_monthly": repeat_buyers_monthly,
    "member_first_purchase_lag": member_first_purchase_lag,
}
