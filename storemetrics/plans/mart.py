"""The sales table that reports start from: each sale once, with what is known about its product, buyer and channel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.labels import channel_label
from storemetrics.model import Tables
from storemetrics.plans.cleaning import cleaned
from storemetrics.plans.insights import sale_channels
from storemetrics.plans.members import member_segments

SALE = "customer_id bigint, product_id bigint, transaction_at timestamp_ntz, total decimal(18,2)"
MART_SCHEMA = f"{SALE}, category string, gender string, age_group string, referrer string, reasons array<string>, part string"


def write_sales_mart(tables: Tables, as_of: dt.datetime, path: str) -> None:
    """Write usable and rejected sales to the new folder ``path``, as ``part=sales`` and ``part=rejected``.

    The tables are cleaned first, so a row that was loaded twice counts once.
    A sale of an unknown member or product is rejected, with all its reasons.
    Both parts come from one pass over the sales.
    """
    clean = Tables(**{name: cleaned(name, table) for name, table in tables.as_dict().items()})
    buyers = member_segments(clean, as_of).select("customer_id", F.col("gender_label").alias("gender"), "age_group", F.lit(True).alias("member"))
    catalogue = clean.products.select("product_id", "category", F.lit(True).alias("product")).distinct()
    reasons = F.array_compact(F.array(*(F.when(F.col(found).isNull(), f"unknown {found}") for found in ("member", "product"))))
    (
        clean.purchases.join(sale_channels(clean.member_actions), ["customer_id", "product_id", "transaction_at"], "left")
        .join(catalogue, "product_id", "left")
        .join(buyers, "customer_id", "left")
        .withColumn("reasons", reasons)
        .select("customer_id", "product_id", "transaction_at", "total", "category", "gender", "age_group",
                channel_label("code").alias("referrer"), "reasons", F.when(F.size("reasons") == 0, "sales").otherwise("rejected").alias("part"))
        .write.partitionBy("part")
        .parquet(path)
    )


def mart_sales(spark: SparkSession, path: str) -> DataFrame:
    """The usable sales, one row each."""
    return spark.read.schema(MART_SCHEMA).parquet(path).where("part = 'sales'").drop("reasons", "part")


def rejected_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales set aside, with the reasons of each."""
    rejected = spark.read.schema(MART_SCHEMA).parquet(path).where("part = 'rejected'")
    return rejected.select("customer_id", "product_id", "transaction_at", "total", "reasons")
