"""Monthly sales totals that are stored once and then kept right by batches of corrections.

A correction is a sales row with ``change``: 1 adds the sale, -1 withdraws it.
A changed sale is its old row withdrawn and its new row added.

Two tables are stored: ``totals`` per month, and ``buyers``, what each member
bought in it, from which a month is worked out again when a sale is withdrawn.
A batch adds a new version of the months that it touches and leaves the files
of all others alone.  A version counts once its totals are written, in one file
at the end.  So a batch that fails has changed nothing and can be applied again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.periods import month_start
from storemetrics.model import Tables

BUYERS_SCHEMA = "customer_id bigint, orders bigint, priced bigint, revenue decimal(28,2), version string, month date"
TOTALS_SCHEMA = "month date, orders bigint, revenue decimal(28,2), buyers bigint, batch bigint, version string"
MEASURES = ("orders", "priced", "revenue")


def _month() -> Column:
    return F.to_date(month_start("transaction_at")).alias("month")


def _per_buyer(changes: DataFrame) -> DataFrame:
    return changes.groupBy(_month(), "customer_id").agg(
        F.sum("change").alias("orders"),
        F.sum(F.when(F.col("total").isNotNull(), F.col("change")).otherwise(0)).alias("priced"),
        F.sum(F.coalesce("total", F.lit(0)) * F.col("change")).cast("decimal(28,2)").alias("revenue"),
    )


def _store(per_buyer: DataFrame, path: str, batch: int, months: DataFrame | None = None) -> None:
    """Add a version of the months of ``per_buyer`` and of those ``months`` that have no sale left."""
    version = uuid.uuid4().hex
    # months are split by member, so a large one is no single task's work
    per_buyer.repartitionByRange("month", "customer_id").write.partitionBy("month").parquet(f"{path}/buyers/version={version}")
    written = per_buyer.sparkSession.read.schema(BUYERS_SCHEMA).parquet(f"{path}/buyers").where(F.col("version") == version)
    revenue = F.when(F.sum("priced") > 0, F.sum("revenue")).cast("decimal(28,2)")
    totals = written.groupBy("month").agg(F.sum("orders").alias("orders"), revenue.alias("revenue"), F.count("customer_id").alias("buyers"))
    if months is not None:
        totals = months.join(totals, "month", "left").fillna(0, ["orders", "buyers"])
    totals = totals.withColumns({"batch": F.lit(batch).cast("long"), "version": F.lit(version)})
    totals.repartition(1).write.mode("append").parquet(f"{path}/totals")  # a row per month


def _newest(spark: SparkSession, path: str) -> DataFrame:
    newest = F.max_by(F.struct("orders", "revenue", "buyers", "batch", "version"), "batch").alias("newest")
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals").groupBy("month").agg(newest).select("month", "newest.*")


def store_monthly_totals(tables: Tables, path: str) -> None:
    """Count the whole history once and write its monthly totals to the new folder ``path``."""
    _store(_per_buyer(tables.purchases.withColumn("change", F.lit(1))), path, 0)


def apply_corrections(corrections: DataFrame, path: str, batch: int) -> None:
    """Bring the totals stored in ``path`` up to date with ``corrections``: sales rows with their ``change``.

    Batches are numbered from 1 and applied in this order, one at a time.  The
    last one may be sent again and is then not counted twice; an older one is
    refused.  Withdrawing more sales of a member and month than are stored fails.
    """
    spark = corrections.sparkSession
    last = spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals").agg(F.max("batch")).first()[0] or 0
    if batch < max(last, 1):
        raise ValueError(f"batch {batch} comes too late: the last one applied is {last}")
    if batch == last:
        return
    months = corrections.select(_month()).distinct()
    # no more rows than the calendar has months; as literals they choose the folders to read
    versions = _newest(spark, path).join(months, "month").select("month", "version").collect()
    current = reduce(Column.__or__, ((F.col("month") == F.lit(v.month)) & (F.col("version") == v.version) for v in versions), F.lit(False))
    stored = spark.read.schema(BUYERS_SCHEMA).parquet(f"{path}/buyers").where(current).drop("version")
    summed = stored.unionByName(_per_buyer(corrections)).groupBy("month", "customer_id").agg(*(F.sum(m).alias(m) for m in MEASURES))
    unknown = F.raise_error(F.lit("a withdrawn sale isn't among the stored ones")).cast("long")
    orders = F.when(F.least("orders", "priced") < 0, unknown).otherwise(F.col("orders"))
    left = summed.withColumns({"orders": orders, "revenue": F.col("revenue").cast("decimal(28,2)")}).where("orders > 0")
    _store(left, path, batch, months)


def monthly_totals(spark: SparkSession, path: str) -> DataFrame:
    """The stored months that have a sale: month, orders, revenue, buyers and the batch that last changed each."""
    month = F.col("month").cast("timestamp_ntz").alias("month")
    return _newest(spark, path).where("orders > 0").select(month, "orders", "revenue", "buyers", "batch").orderBy("month")
