"""Sales per category expected in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.periods import WEEK, as_timestamp, monday_of, ntz, week_start
from storemetrics.model import Tables

#: Weeks that a forecast looks back on, and weeks that it covers.
HISTORY, AHEAD = 26, 4


def category_sales_forecast(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Expected sales of each category in the current week and the three after it.

    A category keeps its mean weekly sales of the last half year, which evens
    out chance, and takes part in the trend that all sales together follow.
    Only whole weeks since the first sale count, and only sales before this
    week.  A category without recent sales is expected to have none.
    """
    now = week_start(as_timestamp(as_of))
    catalogue = tables.products.select("product_id", "category").distinct()
    before = F.floor(F.date_diff(F.lit(now.date()), F.to_date(monday_of("transaction_at"))) / 7)
    weekly = (
        tables.purchases.where(F.col("transaction_at") < ntz(now))
        .groupBy("product_id", before.alias("before"))
        .agg(F.count(F.lit(1)).alias("sales"))
        .join(catalogue, "product_id")
        .groupBy("category", "before")
        .agg(F.sum("sales").alias("sales"))
    )
    # the week of the first sale began before it, so it counts only if it is the only one
    weeks = weekly.select(F.least(F.lit(HISTORY), F.greatest(F.lit(1), F.max("before") - 1))).scalar()
    recent = weekly.withColumn("weeks", weeks).withColumn("sales", F.when(F.col("before") <= F.col("weeks"), F.col("sales")).otherwise(0))
    level = recent.groupBy("category").agg((F.sum("sales") / F.max("weeks")).alias("level"))
    totals = recent.where("before <= weeks").groupBy("before").agg(F.sum("sales").alias("sales"))
    line = totals.agg(F.struct(F.regr_slope("sales", -F.col("before")).alias("slope"), F.avg("sales").alias("mean"), F.avg(-F.col("before")).alias("middle")))
    growth = 1 + F.col("line.slope") * (F.col("ahead") - F.col("line.middle")) / F.col("line.mean")
    return (
        level.withColumn("line", line.scalar())
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))))
        .select(
            "category",
            (ntz(now) + F.make_dt_interval(F.col("ahead") * 7)).alias("week_start"),
            (F.col("level") * F.greatest(F.coalesce(growth, F.lit(1.0)), F.lit(0.0))).alias("forecast"),
        )
        .orderBy("category", "week_start")
    )
