"""Metrics kept current while source rows stream in.

Each stream reads a table's Parquet files as an unbounded file source, keeps
its aggregation state in the checkpoint folder and, after every micro-batch,
writes the complete current result as a new ``batch_id`` partition of a
result table.  Partitions are moved into place when the write commits, and a
micro-batch replayed after a failure overwrites its own partition, so a
restart from the checkpoint neither recounts nor skips rows.  No watermark
is set: late rows always count in their own month or week.  Of the results that
one run writes, it keeps the newest ones and removes the others.
"""

from __future__ import annotations

import os
from collections import deque
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storemetrics.functions.labels import age_group, channel_label
from storemetrics.functions.periods import monday_of, month_start
from storemetrics.model import EVERYONE, Segment
from storemetrics.operators.core import share_of_total, segment_events
from storemetrics.sources.loader import conform

#: Results of a run that stay, so that readers can finish with one that is no longer the newest.
KEPT_RESULTS = 10


def _file_system(spark: SparkSession, path: str):
    """``path`` and its file system, in whatever store Spark reads."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file, file.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def read_stream(
    spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table's Parquet files as a stream, checked against its declared columns.

    ``path`` is a folder of part files, or a single file, in which case its
    folder is watched for files of that name only.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    file, store = _file_system(spark, path)
    if store.getFileStatus(file).isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return conform(table, reader.parquet(path))


def latest_result(spark: SparkSession, result_path: str, schema: StructType) -> DataFrame:
    """The newest complete result of a stream with rows of ``schema``; no rows if it has found none yet."""
    return _newest_result(_results(spark, result_path, schema))


def _results(spark: SparkSession, result_path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(result_path)


def _newest_result(results: DataFrame) -> DataFrame:
    return results.where(F.col("batch_id") == results.select(F.max("batch_id")).scalar()).drop("batch_id")


def _write_batch(result_path: str):
    made: deque[int] = deque()

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(result_path)
        )
        made.append(batch_id)
        if len(made) > KEPT_RESULTS:
            old, store = _file_system(batch.sparkSession, f"{result_path}/batch_id={made.popleft()}")
            store.delete(old, True)

    return write


def add_up_stream(rows: DataFrame, count: Callable[[DataFrame], DataFrame], total: str, result_path: str, checkpoint: str):
    """Process every new row of a stream, adding each micro-batch's counts to the result before it.

    ``count`` turns rows into counts ``total`` per all its other columns.  It
    runs as a batch query, so it may sum up busy keys before it joins them.
    """
    write = _write_batch(result_path)

    def update(batch: DataFrame, batch_id: int) -> None:
        counts = count(batch)
        keys = [c for c in counts.columns if c != total]
        if batch_id:
            before = _results(batch.sparkSession, result_path, counts.schema).where(F.col("batch_id") < batch_id)
            counts = counts.unionByName(_newest_result(before)).groupBy(*keys).agg(F.sum(total).alias(total))
        write(counts, batch_id)

    query = rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_stream(
    aggregated: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
):
    """Start a complete-mode stream writing its results to ``result_path``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(_write_batch(result_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def channel_purchase_counts(events: DataFrame) -> DataFrame:
    """Running count of ``purchase`` events per raw channel code."""
    return (
        events.where(F.col("action_type") == "purchase")
        .groupBy("referrer")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def channel_purchase_share_from_counts(counts: DataFrame) -> DataFrame:
    return share_of_total(counts, "n", "referrer_percentage").select(
        channel_label("referrer").alias("referrer"), "referrer_percentage"
    )


def activity_freshness(events: DataFrame) -> DataFrame:
    """Per raw action type: latest non-NULL event time and the number of events."""
    return events.groupBy("action_type").agg(
        F.max("action_at").alias("latest_at"), F.count(F.lit(1)).alias("events")
    )


def monthly_buyers(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL buyers per month of sale.

    Streaming aggregations cannot count distinct values, so (month, buyer)
    pairs are first deduplicated in state and then counted per month.
    """
    pairs = sales.select(month_start("transaction_at").alias("month"), "customer_id").dropDuplicates(
        ["month", "customer_id"]
    )
    return pairs.groupBy("month").agg(F.count("customer_id").alias("customer_count"))


def weekly_funnel_counts(events: DataFrame, members: DataFrame, segment: Segment = EVERYONE) -> DataFrame:
    """Per event week and raw action type, the segment's kept member-event pairs.

    Each week is judged as the weekly page would judge it on the Monday
    after: ages are taken at ``week_start + 7 days``.  Events are counted per
    member first, so a busy member joins as a row per week and action type.
    """
    kept_events = segment_events(events.where(F.col("action_at").isNotNull()), segment).select(
        "customer_id", "action_type", monday_of("action_at").alias("week_start")
    )
    per_member = kept_events.groupBy("customer_id", "week_start", "action_type").agg(F.count(F.lit(1)).alias("n"))
    kept_members = members.where(
        F.col("gender").isin(segment.gender_codes()) & F.col("birth").isNotNull()
    ).select("customer_id", "birth")
    shown_on = F.date_add(F.to_date("week_start"), 7)
    pairs = per_member.join(kept_members, "customer_id").where(
        age_group("birth", shown_on).isin(segment.age_group_labels())
    )
    return pairs.groupBy("week_start", "action_type").agg(F.sum("n").alias("customer_count"))
