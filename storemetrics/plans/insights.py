"""Metrics that join sales with channels, campaigns, baskets and tracked visits, over the whole history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.functions.labels import channel_label
from storemetrics.functions.periods import monday_of, month_start
from storemetrics.functions.shares import percent
from storemetrics.model import Tables
from storemetrics.operators.timelines import agreed

MONEY = "decimal(28,2)"
#: What a span of a visit can hold: single steps, and steps of which none is earlier than the one before.
STEPS = ("viewed", "added", "bought", "carted", "added_bought", "purchased")


def sale_channels(events: DataFrame) -> DataFrame:
    """The channel code that all ``purchase`` events of a member, product and instant carry; NULL if they differ."""
    bought = events.where(F.col("action_type") == "purchase").withColumnRenamed("action_at", "transaction_at")
    return bought.groupBy("customer_id", "product_id", "transaction_at").agg(agreed("referrer").alias("code"))


def monthly_channel_revenue(tables: Tables, as_of=None) -> DataFrame:
    """Sales and revenue per month and channel; every sale counts once.

    A sale has a channel if all ``purchase`` events of its member, product and
    instant carry the same known code.  Both sides are summed up per member,
    product and instant before they are joined.
    """
    keys = ["customer_id", "product_id", "transaction_at"]
    sales = tables.purchases.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    return (
        sales.join(sale_channels(tables.member_actions), keys, "left")
        .groupBy(month_start("transaction_at").alias("month"), channel_label("code").alias("referrer"))
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"))
        .orderBy("month", F.asc_nulls_last("referrer"))
    )


def promotion_category_sales(tables: Tables, covered: DataFrame) -> DataFrame:
    """Per promotion and category in ``covered``, the category's sales in the weeks before and after publication.

    A week that isn't wholly inside the sales history has no figures.  Sales
    are summed up per category and instant first, and meet only the promotions
    whose two weeks touch their day.
    """
    week = F.expr("interval 7 days")
    published = tables.promotions.where("published_at is not null").select("promotion_id", "published_at").distinct()
    pairs = covered.where("category is not null").select("promotion_id", "category").distinct().join(published, "promotion_id")
    start, end = F.col("published_at") - week, F.col("published_at") + week
    days = F.sequence(F.to_date(start), F.to_date(end))
    catalogue = tables.products.where("category is not null").select("product_id", "category").distinct()
    sales = (
        tables.purchases.select("product_id", "transaction_at", "total")
        .join(catalogue, "product_id")
        .groupBy("category", "transaction_at")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
        .withColumn("day", F.to_date("transaction_at"))
    )
    at = F.col("transaction_at")
    before, after = (at >= start) & (at < F.col("published_at")), (at >= F.col("published_at")) & (at < end)
    found = (
        pairs.withColumn("day", F.explode(days))
        .join(sales, ["category", "day"])
        .groupBy("promotion_id", "category")
        .agg(*(F.sum(F.when(span, F.col(value))).alias(f"{value}_{name}")
               for value in ("orders", "revenue") for name, span in (("before", before), ("after", after))))
    )
    first, last = (tables.purchases.select(f("transaction_at")).scalar() for f in (F.min, F.max))
    known = pairs.withColumn("first", first).withColumn("last", last)
    observed = {
        "before": (start >= F.col("first")) & (F.col("published_at") <= F.col("last")),
        "after": (F.col("published_at") >= F.col("first")) & (end <= F.col("last")),
    }
    return known.join(found, ["promotion_id", "category"], "left").select(
        "promotion_id",
        "category",
        "published_at",
        *(F.when(seen, F.coalesce(f"orders_{name}", F.lit(0))).alias(f"orders_{name}") for name, seen in observed.items()),
        *(F.when(seen, F.col(f"revenue_{name}")).cast(MONEY).alias(f"revenue_{name}") for name, seen in observed.items()),
    )


def products_in_baskets(tables: Tables) -> DataFrame:
    """Each basket's products: what a member buys on one day, each product once.

    So a basket is never larger than the range of products.
    """
    bought = tables.purchases.where("customer_id is not null and product_id is not null")
    return bought.select("customer_id", F.to_date("transaction_at").alias("day"), "product_id").distinct()


def shared_baskets(bought: DataFrame) -> DataFrame:
    """Baskets that hold both product_a and the larger product_b, if there are any."""
    other = bought.withColumnRenamed("product_id", "product_b")
    return (
        bought.withColumnRenamed("product_id", "product_a")
        .join(other, ["customer_id", "day"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def products_bought_together(tables: Tables, as_of=None) -> DataFrame:
    """Baskets that hold both of two products, for every two that ever share one."""
    bought = products_in_baskets(tables)
    pairs = shared_baskets(bought)
    single = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    of_a = single.select(F.col("product_id").alias("product_a"), F.col("n").alias("baskets_a"))
    of_b = single.select(F.col("product_id").alias("product_b"), F.col("n").alias("baskets_b"))
    return pairs.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b"
    )


def joined_spans(spans: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One span per ``keys`` from its shorter ones in ``order``: when it starts and which steps it holds one after the other."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def earlier(step: str) -> Column:
        return F.coalesce(F.max(step).over(before), F.lit(False))

    placed = (
        spans.withColumn("view_before", earlier("viewed"))
        .withColumn("add_before", earlier("added"))
        .withColumn("carted", F.expr("carted or (view_before and added)"))
        .withColumn("carted_before", earlier("carted"))
        .withColumn("purchased", F.expr("purchased or (view_before and added_bought) or (carted_before and bought)"))
        .withColumn("added_bought", F.expr("added_bought or (add_before and bought)"))
    )
    return placed.groupBy(*keys).agg(F.min("started").alias("started"), *(F.max(c).alias(c) for c in STEPS))


def visit_funnel(visits: DataFrame) -> DataFrame:
    """Per week, visits that viewed a product, then put it in the cart, then bought it.

    A visit belongs to the week it starts in.  Events are put in order inside
    each hour first and the hours after that, so a visit with a large share of
    all events isn't sorted in one task.
    """
    product = ["visit_id", "product_id"]
    instants = (
        visits.where("visit_id is not null and product_id is not null and action_at is not null")
        .groupBy(*product, F.col("action_at").alias("started"))
        .agg(*(F.coalesce(F.max(F.col("action_type") == action), F.lit(False)).alias(step)
               for step, action in (("viewed", "view"), ("added", "add_to_cart"), ("bought", "purchase"))))
        .withColumn("hour", F.date_trunc("hour", "started"))
        .withColumn("carted", F.expr("viewed and added"))
        .withColumn("added_bought", F.expr("added and bought"))
        .withColumn("purchased", F.expr("carted and bought"))
    )
    hours = joined_spans(instants, [*product, "hour"], "started")
    reached = ("viewed", "carted", "purchased")
    per_visit = joined_spans(hours, product, "hour").groupBy("visit_id").agg(
        F.min("started").alias("started"), *(F.max(c).alias(c) for c in reached)
    )
    return (
        per_visit.groupBy(monday_of("started").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("visits"), *(F.count_if(c).alias(c) for c in reached))
        .withColumn("purchase_percentage", percent(F.col("purchased"), F.col("viewed")))
        .orderBy("week_start")
    )
