"""Year-over-year page: this calendar year beside the previous one.

Each comparison scans the facts once for the span of both years and splits
the rows with conditional sums, instead of aggregating each year separately
and outer-joining the two results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.functions.labels import channel_label
from storemetrics.functions.periods import as_timestamp, last_year, month_start, this_year
from storemetrics.functions.shares import percent, ratio
from storemetrics.model import Tables
from storemetrics.operators.core import compare_periods


def _years(as_of):
    as_of = as_timestamp(as_of)
    return this_year(as_of), last_year(as_of)


def _monthly_sales(tables: Tables, as_of) -> DataFrame:
    """Sales rows and revenue per calendar month of this year and last:
    ``month_start``, ``this_year``, ``rows`` and ``revenue``.

    The page's six order metrics derive from this one aggregate, so a page
    job that keeps shared aggregates reads the two years of sales once.  A
    metric that needs one year filters on ``this_year``, which Spark pushes
    below the aggregate to the Parquet reader as a time range.
    """
    ty, ly = _years(as_of)

    def build(t: Tables) -> DataFrame:
        return (
            t.purchases.where(ly.span(ty).contains("transaction_at"))
            .groupBy(month_start("transaction_at").alias("month_start"), ty.contains("transaction_at").alias("this_year"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("total").alias("revenue"))
        )

    return tables.shared(f"monthly_sales {as_timestamp(as_of)}", build)


def _year_months(tables: Tables, as_of, current: bool) -> DataFrame:
    months = _monthly_sales(tables, as_of)
    return months.where(F.col("this_year") if current else ~F.col("this_year"))


def _order_count(tables: Tables, as_of, current: bool) -> DataFrame:
    return _year_months(tables, as_of, current).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("count")
    )


def orders_this_year(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Sales rows in the calendar year of the reporting time."""
    return _order_count(tables, as_of, True)


def orders_last_year(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Sales rows in the calendar year before."""
    return _order_count(tables, as_of, False)


def _order_value(tables: Tables, as_of, current: bool) -> DataFrame:
    return _year_months(tables, as_of, current).agg(
        ratio(F.sum("revenue"), F.sum("rows")).alias("avg_order_value")
    )


def order_value_this_year(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Revenue divided by all sales rows of this year, NULL totals in the divisor."""
    return _order_value(tables, as_of, True)


def order_value_last_year(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Revenue divided by all sales rows of last year."""
    return _order_value(tables, as_of, False)


def _both_years(df: DataFrame, ts: str, as_of) -> tuple[DataFrame, F.Column]:
    ty, ly = _years(as_of)
    return df.where(ly.span(ty).contains(ts)), ty.contains(ts)


def monthly_orders_yoy(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Sales rows per month number, this year beside last, for months sold last year."""
    months = _monthly_sales(tables, as_of).select(F.month("month_start").alias("month"), "this_year", "rows")
    out = compare_periods(
        months,
        "month",
        F.col("this_year"),
        [("this_year_count", "last_year_count", F.col("rows"))],
        keep="prior",
    )
    return out.select(
        F.col("month").cast("int").alias("month"),
        F.col("this_year_count").cast("bigint"),
        F.col("last_year_count").cast("bigint"),
    ).orderBy("month")


def monthly_order_value_yoy(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Revenue per sales row per month number, this year beside last."""
    months = _monthly_sales(tables, as_of).select(
        F.month("month_start").alias("month"), "this_year", "rows", "revenue"
    )
    out = compare_periods(
        months,
        "month",
        F.col("this_year"),
        [("ty_total", "ly_total", F.col("revenue")), ("ty_rows", "ly_rows", F.col("rows"))],
        keep="prior",
    )
    return out.select(
        F.col("month").cast("int").alias("month"),
        ratio(F.col("ty_total"), F.col("ty_rows")).alias("this_year_avg_value"),
        ratio(F.col("ly_total"), F.col("ly_rows")).alias("last_year_avg_value"),
    ).orderBy("month")


def _with_year_shares(df: DataFrame, ty: str, ly: str, scale: int = 0) -> DataFrame:
    """Each year's value as a percentage of that year's sum over all rows."""
    totals = df.select(F.struct(F.sum(ty).alias("ty"), F.sum(ly).alias("ly"))).scalar()
    return (
        df.withColumn("_totals", totals)
        .withColumn("this_year_percentage", percent(F.col(ty), F.col("_totals.ty"), scale))
        .withColumn("last_year_percentage", percent(F.col(ly), F.col("_totals.ly"), scale))
        .drop("_totals")
    )


def channel_purchases_yoy(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """``purchase`` events per channel label, this year beside last, with shares.

    Rows are grouped by raw code; codes without a label are never matched
    across years, so each gives one row per year it appears in.
    """
    events = tables.member_actions.where(F.col("action_type") == "purchase")
    rows, current = _both_years(events, "action_at", as_of)
    rows = rows.select("referrer", current.alias("ty"))
    out = compare_periods(
        rows,
        "referrer",
        F.col("ty"),
        [("this_year_count", "last_year_count", F.lit(1))],
        unmatched=channel_label("referrer").isNull(),
    )
    out = _with_year_shares(out, "this_year_count", "last_year_count")
    return out.select(
        channel_label("referrer").alias("referrer"),
        F.col("this_year_count").cast("bigint"),
        F.col("last_year_count").cast("bigint"),
        "this_year_percentage",
        "last_year_percentage",
    ).orderBy(
        F.desc_nulls_first("this_year_count"),
        F.asc_nulls_last("referrer"),
        F.desc_nulls_first("last_year_count"),
    )


def _category_sales(tables: Tables, as_of) -> DataFrame:
    """Sales rows and revenue per raw category of known products and year.

    The fixed-size catalogue is joined where the sales are read (Spark
    broadcasts it by its size statistics), so the only shuffle carries one
    row per category and year from each task.  Both category comparisons
    derive from this aggregate, shared within a page job.
    """

    def build(t: Tables) -> DataFrame:
        rows, current = _both_years(t.purchases, "transaction_at", as_of)
        paired = rows.select("product_id", "total", current.alias("ty")).join(
            t.products.select("product_id", "category"), "product_id"
        )
        return paired.groupBy("category", "ty").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("total").alias("revenue")
        )

    return tables.shared(f"category_sales_by_year {as_timestamp(as_of)}", build)


def _category_years(tables: Tables, as_of, measure: str) -> DataFrame:
    """Per raw category of known products: this year's and last year's measure."""
    return compare_periods(_category_sales(tables, as_of), "category", F.col("ty"), [("ty_v", "ly_v", F.col(measure))])


def category_orders_yoy(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Sales rows per known category, this year beside last, with shares."""
    out = _with_year_shares(_category_years(tables, as_of, "rows"), "ty_v", "ly_v")
    return out.select(
        "category",
        F.col("ty_v").cast("bigint").alias("this_year_count"),
        F.col("ly_v").cast("bigint").alias("last_year_count"),
        "this_year_percentage",
        "last_year_percentage",
    ).orderBy(
        F.desc_nulls_first("this_year_count"),
        F.asc_nulls_last("category"),
        F.desc_nulls_first("last_year_count"),
    )


def category_revenue_yoy(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Revenue per known category, this year beside last, with shares."""
    out = _with_year_shares(_category_years(tables, as_of, "revenue"), "ty_v", "ly_v", scale=2)
    return out.select(
        "category",
        F.col("ty_v").cast("decimal(28,2)").alias("this_year_total"),
        F.col("ly_v").cast("decimal(28,2)").alias("last_year_total"),
        "this_year_percentage",
        "last_year_percentage",
    ).orderBy(
        F.desc_nulls_first("this_year_total"),
        F.asc_nulls_last("category"),
        F.desc_nulls_first("last_year_total"),
    )


def product_orders_yoy(tables: Tables, as_of: dt.datetime) -> DataFrame:
    """Sales rows and revenue per product, this year beside last.

    Products that the catalogue lacks stay, and sales without a product share
    one row.  A year without sales rows of a product is NULL there, not 0.
    """
    sales, current = _both_years(tables.purchases, "transaction_at", as_of)
    this_year = F.coalesce(current, F.lit(False))
    per_product = sales.groupBy("product_id").agg(
        F.count_if(this_year).alias("ty"),
        F.count_if(~this_year).alias("ly"),
        F.sum(F.when(this_year, F.col("total"))).alias("ty_total"),
        F.sum(F.when(~this_year, F.col("total"))).alias("ly_total"),
    )
    catalogue = tables.products.select("product_id", "product_name", "category").dropDuplicates(["product_id"])
    return per_product.join(catalogue, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        F.nullif("ty", F.lit(0)).alias("this_year_count"),
        F.nullif("ly", F.lit(0)).alias("last_year_count"),
        F.col("ty_total").cast("decimal(28,2)").alias("this_year_total"),
        F.col("ly_total").cast("decimal(28,2)").alias("last_year_total"),
    )


YEARLY_METRICS = {
    "orders_this_year": orders_this_year,
    "orders_last_year": orders_last_year,
    "monthly_orders_yoy": monthly_orders_yoy,
    "order_value_this_year": order_value_this_year,
    "order_value_last_year": order_value_last_year,
    "monthly_order_value_yoy": monthly_order_value_yoy,
    "channel_purchases_yoy": channel_purchases_yoy,
    "category_orders_yoy": category_orders_yoy,
    "category_revenue_yoy": category_revenue_yoy,
}
