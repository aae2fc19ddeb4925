"""Products related to a given one through baskets, also several steps away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.model import Tables
from storemetrics.plans.insights import products_in_baskets, shared_baskets

#: Chance that a step of the walk returns to the given product.
RETURN = 0.3
#: Largest relative error of a score.
PRECISION = 0.0005


def related_products(tables: Tables, product_id: int) -> DataFrame:
    """Share of its steps that a random walk from ``product_id`` spends at each other product it can reach.

    A step returns to the given product or moves to one that shares a basket
    with the present one, more likely if they share many.  Visits are compared
    per basket of a product: this value is an average over the product's
    neighbours, so no value can be off by more than the largest last change
    times (1 - RETURN) / RETURN.  The rounds stop when that is within
    ``PRECISION`` of the smallest value, which also means that no product was
    newly reached.  Each round's values, one per product, are checkpointed.
    """
    pairs = shared_baskets(products_in_baskets(tables))
    both_ways = pairs.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), "baskets").unionByName(
        pairs.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), "baskets")
    ).checkpoint()
    sizes = both_ways.groupBy("product_id").agg(F.sum("baskets").alias("size")).checkpoint()
    links = both_ways.join(sizes, "product_id").select("product_id", "other", (F.col("baskets") / F.col("size")).alias("weight")).checkpoint()
    start = tables.purchases.sparkSession.createDataFrame([(product_id, RETURN)], "product_id bigint, value double")
    values = start
    while True:
        moved = links.join(values.withColumnRenamed("product_id", "other"), "other")
        values = (
            moved.select("product_id", ((1 - RETURN) * F.col("weight") * F.col("value")).alias("value"))
            .unionByName(start)
            .unionByName(values.select("product_id", F.lit(0.0).alias("value"), F.col("value").alias("old")), allowMissingColumns=True)
            .groupBy("product_id")
            .agg(F.sum("value").alias("value"), F.coalesce(F.sum("old"), F.lit(0.0)).alias("old"))
            .checkpoint()
        )
        change, least = values.agg(F.max(F.abs(F.col("value") - F.col("old"))), F.min("value")).first()
        values = values.drop("old")
        if change * (1 - RETURN) / RETURN <= PRECISION * least:
            break
    own = sizes.where(F.col("product_id") == product_id).select("size").scalar()
    found = values.join(sizes, "product_id").withColumn("own", own).where(F.col("product_id") != product_id)
    return found.select("product_id", (F.col("value") * F.col("size") / F.col("own")).alias("score"))
