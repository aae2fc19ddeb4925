"""What leads members to the shop and to their purchases, over the whole history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.functions.labels import channel_label
from storemetrics.model import DECLARED_COLUMNS, Tables
from storemetrics.operators.timelines import agreed, days_with_open_ends, latest_before, run_starts, with_starts_in_day

#: How long an event before a sale may have led to it.
TOUCH_DAYS = 7
#: A visit ends when so long passes without an event.
VISIT_PAUSE = dt.timedelta(minutes=30)


def sale_last_touch(tables: Tables, as_of=None) -> DataFrame:
    """Each sale with the time and channel of the member's last event in the seven days before it.

    Every sales row stays, also without such an event.  Events at the instant
    of the sale are no touch.  If several events share the last instant, the
    channel is known only if all carry the same code.
    """
    touches = tables.member_actions.where("customer_id is not null and action_at is not null").select(
        "customer_id", F.col("action_at").alias("transaction_at"), F.col("referrer").alias("code")
    )
    moments = tables.purchases.where("customer_id is not null")
    found = latest_before(moments, touches, "customer_id", "transaction_at", "code", TOUCH_DAYS)
    return tables.purchases.join(found, ["customer_id", "transaction_at"], "left").select(
        "customer_id", "product_id", "transaction_at", "total", F.col("latest_at").alias("touched_at"), channel_label("code").alias("referrer")
    )


def inferred_visits(tables: Tables, as_of=None) -> DataFrame:
    """Each member's events as visits that end with a pause of half an hour.

    Repeated events count once.  A visit's channel is that of its first
    instant, if all events then carry the same code.  Days without a visit
    that lasts past midnight are dealt out once and finished in place; only
    the others are put together across days.
    """
    known = tables.member_actions.where("customer_id is not null and action_at is not null")
    # no day is NULL here; with the condition both joins below share one shuffle of the events
    events = known.select(*DECLARED_COLUMNS["member_actions"]).distinct().withColumn("day", F.to_date("action_at")).where("day is not null")
    open_days = days_with_open_ends(known, "customer_id", "action_at", VISIT_PAUSE)
    within_day = events.join(open_days, ["customer_id", "day"], "left_anti")
    past_midnight = events.join(open_days, ["customer_id", "day"], "left_semi")
    starts = run_starts(past_midnight.select("customer_id", "action_at").distinct(), "customer_id", "action_at", VISIT_PAUSE)
    return _visits(with_starts_in_day(within_day, "customer_id", "action_at", VISIT_PAUSE), "customer_id", "day", "started_at").unionByName(
        _visits(past_midnight.join(starts, ["customer_id", "action_at"]), "customer_id", "started_at")
    )


def _visits(events: DataFrame, *visit: str) -> DataFrame:
    """A row for each visit.  Events are summed up per visit and product first, so different products need no set of their own."""
    first = F.col("action_at") == F.col("started_at")
    per_product = events.groupBy(*visit, "product_id").agg(
        F.max("action_at").alias("ended_at"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("action_type") == "purchase").alias("purchases"),
        F.count_if(first).alias("first_events"),
        agreed("referrer", first).alias("referrer"),
    )
    return (
        per_product.groupBy(*visit)
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("actions").alias("actions"),
            F.count("product_id").alias("products"),
            F.sum("purchases").alias("purchases"),
            agreed("referrer", F.col("first_events") > 0).alias("code"),
        )
        .select("customer_id", "started_at", "ended_at", "actions", "products", "purchases", channel_label("code").alias("referrer"))
    )


def second_purchase_curve(tables: Tables, as_of=None) -> DataFrame:
    """Share of buyers who have bought again after each number of days.

    Buyers who haven't returned count as at risk for as long as they have been
    observed (the Kaplan-Meier estimate).  A buyer's days of purchase, and the
    rows of the curve, are at most as many as the days of the history.
    """
    bought = tables.purchases.select("customer_id", F.to_date("transaction_at").alias("day"))
    end = bought.select(F.max("day")).scalar()
    buyers = (
        bought.where("customer_id is not null")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("day")).alias("days"))
        .select(F.col("days")[0].alias("first"), F.get("days", F.lit(1)).alias("second"))
        .withColumn("end", end)
    )
    after = F.date_diff(F.coalesce("second", "end"), "first").cast("long")
    counts = buyers.groupBy(after.alias("days")).agg(F.count(F.lit(1)).alias("buyers"), F.count("second").alias("returned"))
    at_risk = F.sum("buyers").over(Window.orderBy(F.desc("days")))
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return (
        counts.withColumn("at_risk", at_risk)
        .where("returned > 0")
        .select("days", "at_risk", "returned", (1 - stayed).alias("share_returned"))
        .orderBy("days")
    )
