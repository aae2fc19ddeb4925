"""Sales that no tracked purchase confirms, kept current while sales and events stream in.

Late rows count however late, so confirmations are stored as tables and not as
state that expires.  Every micro-batch compares its new sales with all stored
confirmations of their time, and the open sales with its new confirmations.
It writes its results under its own number and a row for the clock last.  A
micro-batch that is repeated after a stop replaces its own results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How long after a sale its purchase event may come.
CONFIRM_WITHIN = "interval 1 hour"
SALE = ["customer_id", "product_id", "transaction_at", "total"]


def _hour(at: str) -> Column:
    """Hours since 1970 on the wall clock."""
    return F.date_diff(F.to_date(at), F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)


def _unconfirmed(sales: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Sales without a confirmation in time; compared hour by hour, so a busy member's sales need no task of their own."""
    hours = F.array(_hour("at"), _hour("at") - 1)
    spread = confirmations.select("customer_id", "product_id", "at", F.explode(hours).alias("hour"))
    s, c = sales.withColumn("hour", _hour("transaction_at")).alias("s"), spread.alias("c")
    same = [F.col(f"s.{x}") == F.col(f"c.{x}") for x in ("customer_id", "product_id", "hour")]
    in_time = F.col("c.at").between(F.col("s.transaction_at"), F.col("s.transaction_at") + F.expr(CONFIRM_WITHIN))
    return s.join(c, [*same, in_time], "left_anti").select(SALE)


def follow_sales(sales: DataFrame, events: DataFrame, path: str, checkpoint: str):
    """Process what has arrived in both streams and update the tables under ``path``."""
    bought = F.col("action_type") == "purchase"
    # events of other kinds only move the clock, so nothing but their time is kept
    keys = (F.when(bought, F.col(c)).alias(c) for c in ("customer_id", "product_id"))
    arrivals = sales.select(F.lit(True).alias("sold"), *SALE).unionByName(
        events.select(F.lit(False).alias("sold"), *keys, F.col("action_at").alias("at")), allowMissingColumns=True
    )

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        confirmations = batch.where("not sold and customer_id is not null and product_id is not null and at is not null").select(
            "customer_id", "product_id", "at"
        )

        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={number}")

        def earlier(name: str, batch_id: int) -> DataFrame:
            return spark.read.parquet(f"{path}/{name}/batch_id={batch_id}")

        try:
            write(confirmations.distinct(), "confirmations")
            new_sales = batch.where("sold").select(SALE)
            known, latest = confirmations, batch.agg(F.max("at").alias("latest_at"))
            if number:
                span = new_sales.agg(F.min("transaction_at").alias("first"), F.max("transaction_at").alias("last"))
                first, last = (F.lit(x).cast("timestamp_ntz") for x in span.first())
                stored = spark.read.parquet(f"{path}/confirmations").where(F.col("batch_id") < number)
                known = known.unionByName(stored.drop("batch_id")).where(F.col("at").between(first, last + F.expr(CONFIRM_WITHIN)))
                latest = latest.unionByName(earlier("clock", number - 1)).agg(F.max("latest_at").alias("latest_at"))
            still_open = _unconfirmed(new_sales, known)
            if number:
                still_open = still_open.unionByName(_unconfirmed(earlier("open", number - 1), confirmations))
            write(still_open, "open")
            write(latest.coalesce(1), "clock")
        finally:
            batch.unpersist()

    query = arrivals.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def overdue_sales(spark: SparkSession, path: str) -> DataFrame:
    """Open sales of the last finished micro-batch whose time for a confirmation is over."""
    clock = spark.read.parquet(f"{path}/clock")
    newest = clock.select(F.max("batch_id")).first()[0]
    latest = clock.where(F.col("batch_id") == newest).select("latest_at").scalar()
    still_open = spark.read.parquet(f"{path}/open/batch_id={newest}").withColumn("latest_at", latest)
    return still_open.where(F.col("latest_at") > F.col("transaction_at") + F.expr(CONFIRM_WITHIN)).select(SALE)
