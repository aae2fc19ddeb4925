"""What each channel contributes to purchases, judged from the paths that members take between channels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.functions.labels import channel_label
from storemetrics.model import CHANNEL_LABELS, DECLARED_COLUMNS, Tables

#: Stands for all codes without a label, and for no code.
UNLISTED = ""


def channel_steps(tables: Tables) -> DataFrame:
    """How often members step from one channel to the next: origin, code, sold, steps.

    A purchase ends a path, and the next event begins a new one; its origin is
    NULL.  Repeated events count once.  Events are ordered inside a day at a
    time, and a day gets the last event before it from a row per day.
    """
    code = F.when(channel_label("referrer").isNotNull(), F.col("referrer")).otherwise(UNLISTED)
    sold = F.coalesce(F.col("action_type") == "purchase", F.lit(False))
    events = (
        tables.member_actions.where("customer_id is not null and action_at is not null")
        .select(*DECLARED_COLUMNS["member_actions"])
        .distinct()
        # in the order to sort by: purchases come last in their instant
        .select("customer_id", F.to_date("action_at").alias("day"), F.struct("action_at", sold.alias("sold"), code.alias("code")).alias("event"))
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = events.groupBy("customer_id", "day").agg(F.max("event").alias("last")).withColumn("before", F.lag("last").over(by_day))
    previous = F.coalesce(F.lag("event").over(Window.partitionBy("customer_id", "day").orderBy("event")), "before")
    return (
        events.join(days.select("customer_id", "day", "before"), ["customer_id", "day"])
        .withColumn("previous", previous)
        .groupBy(F.when(~F.col("previous.sold"), F.col("previous.code")).alias("origin"), "event.code", "event.sold")
        .agg(F.count(F.lit(1)).alias("steps"))
    )


def channel_contribution(tables: Tables, as_of=None) -> DataFrame:
    """Purchases that would be lost if every step into a channel led to no sale.

    The chance of a sale is that of a Markov chain over the channels.  There
    are only as many channels as labels, and one for all other codes, so the
    chain is solved directly from its counted steps.
    """
    steps = channel_steps(tables).collect()  # at most two rows for every two channels
    codes = [c for c in (UNLISTED, *CHANNEL_LABELS) if any(s.code == c for s in steps)]
    place = {c: i for i, c in enumerate(codes)}
    begun, moves, sales = np.zeros(len(codes)), np.zeros((len(codes), len(codes))), np.zeros(len(codes))
    visits = np.zeros(len(codes))
    for s in steps:
        to = place[s.code]
        visits[to] += s.steps
        sales[to] += s.steps * s.sold
        if s.origin is None:
            begun[to] += s.steps
        else:
            moves[place[s.origin], to] += s.steps
    moves, sold = moves / visits[:, None], sales / visits  # every visit of a channel leaves it by one step

    def chance(kept: np.ndarray) -> float:
        reached = np.linalg.solve(np.eye(len(codes)) - moves * kept, sold)
        return float(begun * kept @ reached)

    whole = chance(np.ones(len(codes)))
    lost = [float(sales.sum()) * (1 - chance(np.arange(len(codes)) != i) / whole) if whole else 0.0 for i in range(len(codes))]
    rows = [(CHANNEL_LABELS.get(c), n) for c, n in zip(codes, lost)]
    return tables.member_actions.sparkSession.createDataFrame(rows, "referrer string, purchases_lost double")
