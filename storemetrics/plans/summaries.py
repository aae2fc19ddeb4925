"""Stored summaries of sales that answer questions on any range of days or months without reading the sales again.

A summary is a sketch: of the different buyers of a category on a day, or of
its sale amounts in a month.  Sketches of several days or months are merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.periods import date_lit, month_start
from storemetrics.model import Tables

#: A buyer sketch is exact up to 2 ** 14 buyers, then within 0.8 % in most cases.
BUYERS_LG = 14
#: An amount sketch finds ranks within about 0.4 %.
AMOUNTS_K = 800
CENTS = 100
#: Parts of the merged categories; every part meets every other one in a task of its own.
PARTS = 4


def _catalogue(tables: Tables) -> DataFrame:
    return tables.products.select("product_id", "category").distinct()


def store_daily_buyers(tables: Tables, path: str) -> None:
    """Write a sketch of each day's buyers of each known category to ``path``."""
    sales = tables.purchases.where("customer_id is not null").select("customer_id", "product_id", F.to_date("transaction_at").alias("day"))
    (
        sales.join(_catalogue(tables).where("category is not null"), "product_id")
        .groupBy("day", "category")
        .agg(F.theta_sketch_agg("customer_id", BUYERS_LG).alias("buyers"))
        .repartitionByRange("day")
        .write.parquet(path)
    )


def buyer_overlap(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Buyers of each two categories, and of both, from stored days; both ends of the range are included."""
    stored = spark.read.parquet(path).where(F.col("day").between(date_lit(first_day), date_lit(last_day)))
    merged = stored.groupBy("category").agg(F.theta_union_agg("buyers", BUYERS_LG).alias("buyers")).repartition(PARTS)
    a, b = (merged.select(F.col("category").alias(f"category_{x}"), F.col("buyers").alias(f"sketch_{x}")) for x in "ab")
    return a.join(b, F.col("category_a") < F.col("category_b")).select(  # every two categories are asked for
        "category_a",
        "category_b",
        F.theta_sketch_estimate("sketch_a").alias("buyers_a"),
        F.theta_sketch_estimate("sketch_b").alias("buyers_b"),
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("buyers_both"),
    )


def store_monthly_amounts(tables: Tables, path: str) -> None:
    """Write a sketch of each month's sale amounts of each category, the NULL one included, to ``path``."""
    sales = tables.purchases.where("total is not null").select("product_id", "total", month_start("transaction_at").alias("month"))
    (
        sales.join(_catalogue(tables), "product_id")
        .groupBy("month", "category")
        .agg(F.kll_sketch_agg_bigint((F.col("total") * CENTS).cast("long"), AMOUNTS_K).alias("amounts"))
        .repartitionByRange("month")
        .write.parquet(path)
    )


def sale_amount_quantiles(spark: SparkSession, path: str, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Sales, median and 95th percentile of the amounts of each category, from stored months; both ends are included."""
    stored = spark.read.parquet(path).where(F.col("month").between(*(month_start(date_lit(m)) for m in (first_month, last_month))))
    merged = stored.groupBy("category").agg(F.kll_merge_agg_bigint("amounts", AMOUNTS_K).alias("amounts"))

    def amount(share: float):
        return (F.kll_sketch_get_quantile_bigint("amounts", F.lit(share)).cast("decimal(20,0)") / CENTS).cast("decimal(18,2)")

    return merged.select(
        "category", F.kll_sketch_get_n_bigint("amounts").alias("sales"), amount(0.5).alias("median_total"), amount(0.95).alias("p95_total")
    )


def sales_cube(tables: Tables, as_of=None) -> DataFrame:
    """Sales, revenue and distinct buyers for every combination of month, category and gender, with all subtotals.

    Sales are summed up per buyer, month and category first.  A buyer counts
    in a subtotal at the first of their rows in it, so the subtotals are taken
    from a row per combination instead of from copies of every buyer's rows.
    Buyers have one gender each, so those of all genders can be added up.
    """
    keys = {"month": "all_months", "category": "all_categories", "gender": "all_genders"}
    gender = F.when(F.col("gender") == "F", "女").when(F.col("gender") == "M", "男")
    members = tables.members.select("customer_id", gender.alias("gender")).distinct()
    per_buyer = (
        tables.purchases.groupBy("customer_id", "product_id", month_start("transaction_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
        .join(_catalogue(tables), "product_id", "left")
        .groupBy("customer_id", "month", "category")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )

    def is_first(within: list[str], order: list[str]) -> Column:
        return F.row_number().over(Window.partitionBy("customer_id", *within).orderBy(*order)) == 1

    known = F.col("customer_id").isNotNull()
    # by what is summed over: nothing, months, categories, both
    buyers = [F.count_if(known), *(F.count_if(known & F.col(first)) for first in ("first_in_category", "first_in_month", "first_of_all"))]
    combined = (
        per_buyer.withColumn("first_of_all", is_first([], ["category", "month"]))  # in the order of the next, for one sort
        .withColumn("first_in_category", is_first(["category"], ["month"]))
        .withColumn("first_in_month", is_first(["month"], ["category"]))
        .join(members, "customer_id", "left")
        .groupBy(*keys)
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.array(*buyers).alias("buyers"))
    )
    in_cube = (
        combined.select("*", F.explode(F.array(*(F.lit(n) for n in range(2 ** len(keys))))).alias("over"))
        .withColumns({all_of: F.col("over").bitwiseAND(F.lit(1 << i)) > 0 for i, all_of in enumerate(keys.values())})
        .withColumns({key: F.when(~F.col(all_of), F.col(key)) for key, all_of in keys.items()})
    )
    return in_cube.groupBy(*keys, *keys.values()).agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum(F.get("buyers", F.col("over").bitwiseAND(F.lit(3)))).alias("buyers"),
    )
