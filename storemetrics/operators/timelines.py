"""Operators on events in the order of time: the last one before a moment, and runs without a long pause.

A member can hold a large share of all events.  Moments are therefore reduced
to one row for each member and instant, and ordered inside one day or one span
of days at a time.  What a day needs from earlier ones comes from a row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def agreed(value: str, where: Column | None = None) -> Column:
    """Aggregate: the value that all rows of a group carry, or those of them in ``where``; NULL if they differ or one has none."""
    own, row = (F.col(value), F.lit(1)) if where is None else (F.when(where, F.col(value)), F.when(where, 1))
    return F.when((F.count(own) == F.count(row)) & (F.min(own) == F.max(own)), F.min(own))


def latest_before(moments: DataFrame, events: DataFrame, key: str, at: str, value: str, days: int) -> DataFrame:
    """For each different moment (key, at), the last event before it that is at most ``days`` old.

    Both sides may hold an instant several times.  Returns key, at, latest_at
    and ``value`` of the moments that have such an event; ``value`` is NULL if
    the events of that last instant differ in it.  Moments are compared with
    the events of their own span of ``days`` and of the one before, so that
    each event is moved once.
    """
    span = F.floor(F.date_diff(F.to_date(at), F.lit("1970-01-01").cast("date")) / days)
    marks = events.select(key, at, value, span.alias("span"), F.lit(True).alias("is_event")).unionByName(
        moments.select(key, at, F.explode(F.array(span, span - 1)).alias("span"), F.lit(False).alias("is_event")), allowMissingColumns=True
    )
    event = F.struct(F.col(at).alias("at"), agreed(value, F.col("is_event")).alias("value"))
    # partitioned by what the window needs, which serves the aggregate too
    instants = (
        marks.repartition(key, "span")
        .groupBy(key, "span", at)
        .agg(F.when(F.bool_or("is_event"), event).alias("event"), F.bool_or(~F.col("is_event")).alias("is_moment"))
    )
    earlier = Window.partitionBy(key, "span").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    return (
        instants.withColumn("last", F.last("event", ignorenulls=True).over(earlier))
        .where(F.col("is_moment") & (F.col("last.at") >= F.col(at) - F.expr(f"interval {days} days")))
        .groupBy(key, at)
        .agg(F.max("last").alias("last"))
        .select(key, at, F.col("last.at").alias("latest_at"), F.col("last.value").alias(value))
    )


def _length(pause: dt.timedelta) -> Column:
    if not dt.timedelta(0) < pause <= dt.timedelta(days=1):
        raise ValueError("the pause must be longer than nothing and a day at most")
    return F.expr(f"interval {int(pause.total_seconds())} seconds")


def days_with_open_ends(events: DataFrame, key: str, at: str, pause: dt.timedelta) -> DataFrame:
    """(key, day): the days at whose first or last midnight a run goes on.  Only events near midnight are compared."""
    length, day, midnight = _length(pause), F.to_date(at), F.col("midnight").cast("timestamp_ntz")
    return (
        events.select(key, at, F.explode(F.array(day, F.date_add(day, 1))).alias("midnight"))
        .where((F.col(at) > midnight - length) & (F.col(at) < midnight + length))
        .groupBy(key, "midnight")
        .agg(F.max(F.when(F.col(at) < midnight, F.col(at))).alias("before"), F.min(F.when(F.col(at) >= midnight, F.col(at))).alias("after"))
        .where(F.col("after") < F.col("before") + length)
        .select(key, F.explode(F.array(F.date_sub("midnight", 1), F.col("midnight"))).alias("day"))
        .distinct()
    )


def with_starts_in_day(events: DataFrame, key: str, at: str, pause: dt.timedelta) -> DataFrame:
    """``events``, which have their day, with started_at, where the run that each is in began; midnight ends every run."""
    in_day = Window.partitionBy(key, "day").orderBy(at)
    previous = F.lag(at).over(in_day)
    begins = F.when(previous.isNull() | (F.col(at) >= previous + _length(pause)), F.col(at))
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("begins", begins).withColumn("started_at", F.last("begins", ignorenulls=True).over(so_far)).drop("begins")


def run_starts(moments: DataFrame, key: str, at: str, pause: dt.timedelta) -> DataFrame:
    """``moments`` (key, at; one row for each instant) with started_at, where the run that each is in began.

    A run ends where ``pause`` or more passes without a moment; it may last for days.
    """
    length = _length(pause)
    moments = moments.select(key, at, F.to_date(at).alias("day"))
    in_day, by_day = Window.partitionBy(key, "day").orderBy(at), Window.partitionBy(key).orderBy("day")
    days = moments.groupBy(key, "day").agg(F.max(at).alias("last_at")).withColumn("before", F.lag("last_at").over(by_day))
    previous = F.coalesce(F.lag(at).over(in_day), F.col("before"))
    marked = (
        moments.join(days.select(key, "day", "before"), [key, "day"])
        .withColumn("previous", previous)
        .withColumn("start", F.when(F.col("previous").isNull() | (F.col(at) >= F.col("previous") + length), F.col(at)))
    )
    earlier_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(key, "day").agg(F.max("start").alias("latest")).withColumn("open", F.last("latest", ignorenulls=True).over(earlier_days))
    own = F.last("start", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.join(carried.select(key, "day", "open"), [key, "day"]).select(key, at, F.coalesce(own, "open").alias("started_at"))
