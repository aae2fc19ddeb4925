"""Member-level and sale-level views, and checks of the source data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.labels import age_band, age_group, channel_label, completed_years, gender_label
from storemetrics.functions.periods import as_timestamp, month_start
from storemetrics.model import CHANNEL_LABELS, GENDER_LABELS, Tables
from storemetrics.operators.core import attribute_sales


def member_segments(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """One row per distinct members row with labels, age, band and segment eligibility.

    A birth in the future gives minus the whole years until its day begins.
    """
    now = as_timestamp(as_of)
    on = now.date()
    # a year is whole on the same day only if that day begins no earlier than the reporting time
    whole_from = on.month * 100 + on.day + (now.time() > dt.time())
    month_and_day = F.month("birth") * 100 + F.dayofmonth("birth")
    ahead = F.year("birth") - on.year - F.when(month_and_day < whole_from, 1).otherwise(0)
    age = F.when(F.col("birth") > F.lit(on), -ahead).otherwise(completed_years("birth", on))
    label = gender_label("gender")
    return tables.members.distinct().select(
        "customer_id",
        label.alias("gender_label"),
        age.alias("age"),
        age_band(age).alias("age_group"),
        (label.isNotNull() & F.col("birth").isNotNull()).alias("segment_eligible"),
    )


def sale_attribution(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Every pair of a sale and an event of the same member, product and instant."""
    sales = tables.purchases.select("customer_id", "product_id", "transaction_at", "total")
    events = tables.member_actions.select(
        "customer_id", "product_id", "action_at", "action_type", "referrer"
    )
    return attribute_sales(sales, events).select(
        "customer_id",
        "product_id",
        "transaction_at",
        "total",
        "action_type",
        "referrer",
        channel_label("referrer").alias("channel"),
    )


def loyal_member_profile(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Members and their revenue by gender, age band and number of months with a purchase.

    Every member counts once, also without sales.  Sales are summed per
    member and month before they meet the members, so a busy buyer is a few
    rows by then.
    """
    on = as_timestamp(as_of).date()
    buyers = (
        tables.purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("transaction_at").alias("month"))
        .agg(F.sum("total").alias("total"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("months"), F.sum("total").alias("total"))
    )
    members = tables.members.select(
        "customer_id", gender_label("gender").alias("gender"), age_group("birth", on).alias("age_group")
    ).dropDuplicates(["customer_id"])
    return (
        members.join(buyers, "customer_id", "left")
        .groupBy("gender", "age_group", F.coalesce("months", F.lit(0)).cast("bigint").alias("purchase_months"))
        .agg(F.count(F.lit(1)).alias("members"), F.sum("total").cast("decimal(28,2)").alias("revenue"))
    )


def source_validation(tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows breaking the assumptions the metrics rely on; one row per check.

    Each check aggregates before it joins: sales are reduced to one row per
    member, product or (member, product, instant) first, so an id holding a
    large share of the rows stays a single row in the join.
    """
    m = tables.members
    member_stats = m.agg(
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("members_repeated_id"),
        F.count_if(F.col("birth").isNull()).alias("members_null_birth"),
        F.count_if(~F.coalesce(F.col("gender").isin(list(GENDER_LABELS)), F.lit(False))).alias(
            "members_unmapped_gender"
        ),
    )
    p = tables.purchases
    repeated = (
        p.groupBy(*p.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("purchases_repeated_row"))
    )

    def unknown(key: str, dim: DataFrame, name: str) -> DataFrame:
        per_key = p.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        known = dim.select(key).where(F.col(key).isNotNull()).distinct()
        return per_key.join(known, key, "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias(name)
        )

    keys = ["customer_id", "product_id", "transaction_at"]
    per_sale = p.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    per_event = (
        tables.member_actions.groupBy("customer_id", "product_id", F.col("action_at").alias("transaction_at"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    attributed = per_sale.join(per_event, keys, "left").agg(
        F.coalesce(F.sum(F.when(F.col("events").isNull(), F.col("n"))), F.lit(0)).alias(
            "purchases_unattributed"
        ),
        F.coalesce(F.sum(F.when(F.col("events") >= 2, F.col("n"))), F.lit(0)).alias(
            "purchases_multi_attributed"
        ),
    )
    a = tables.member_actions
    action_stats = a.agg(
        F.count_if(~F.coalesce(F.col("referrer").isin(list(CHANNEL_LABELS)), F.lit(False))).alias(
            "actions_unmapped_referrer"
        ),
        F.count_if(F.col("action_at").isNull()).alias("actions_null_time"),
    )
    checks = [
        (member_stats, ["members_repeated_id", "members_null_birth", "members_unmapped_gender"]),
        (repeated, ["purchases_repeated_row"]),
        (unknown("customer_id", m, "purchases_unknown_member"), ["purchases_unknown_member"]),
        (unknown("product_id", tables.products, "purchases_unknown_product"), ["purchases_unknown_product"]),
        (attributed, ["purchases_unattributed", "purchases_multi_attributed"]),
        (action_stats, ["actions_unmapped_referrer", "actions_null_time"]),
    ]
    parts = []
    for frame, names in checks:
        parts.append(
            frame.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations"))
                            for n in names
                        ]
                    )
                )
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
