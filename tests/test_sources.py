"""Binding and checking the source tables, from files and through JDBC."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import rows
from storemetrics.model import DECLARED_COLUMNS, TABLE_NAMES
from storemetrics.plans import jobs
from storemetrics.sources.loader import (
    JdbcTable,
    SourceSchemaError,
    conform,
    load_folder,
    read_jdbc,
    table_row_counts,
)


def test_declared_types(spark):
    tables = load_folder(spark, data_dir("sf0.001"))
    for name, df in tables.as_dict().items():
        types = dict(df.dtypes)
        for column, want in DECLARED_COLUMNS[name].items():
            assert types[column] == want, (name, column)


def test_row_counts_keep_every_row(spark):
    folder = data_dir("odd")
    got = dict(rows(table_row_counts(load_folder(spark, folder))))
    for name in TABLE_NAMES:
        assert got[name] == spark.read.parquet(os.path.join(folder, f"{name}.parquet")).count()


def test_missing_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "F")], "customer_id bigint, gender string")
    with pytest.raises(SourceSchemaError) as err:
        conform("members", df)
    assert err.value.table == "members" and err.value.column == "birth"


def test_uncastable_column_is_refused(spark):
    df = spark.createDataFrame(
        [(1, 2, dt.date(2020, 1, 1), D("1.00"))],
        "customer_id bigint, product_id bigint, transaction_at date, total decimal(18,2)",
    ).withColumn("transaction_at", F.array(F.lit(1)))
    with pytest.raises(SourceSchemaError) as err:
        conform("purchases", df)
    assert err.value.column == "transaction_at"


def test_castable_columns_are_cast_and_others_pass(spark):
    df = spark.createDataFrame(
        [(1, "cat", "extra")], "PRODUCT_ID int, category string, product_name string"
    )
    out = conform("products", df)
    assert out.dtypes == [("product_id", "bigint"), ("category", "string"), ("product_name", "string")]


def _derby(spark, tmp_path):
    db = str(tmp_path / "shop_db")
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    return db, f"jdbc:derby:{db}"


def test_jdbc_ranges_read_every_row_once(spark, tmp_path):
    db, url = _derby(spark, tmp_path)
    # Made-up sales: split values below, inside and above the bounds, and NULL.
    sales = spark.createDataFrame(
        [(cid, 10, dt.datetime(2025, 1, 1), D("1.00")) for cid in [None, -5, 1, 2, 3, 50, 51, 999, None]],
        "customer_id bigint, product_id bigint, transaction_at timestamp_ntz, total decimal(18,2)",
    )
    sales.write.jdbc(url + ";create=true", "purchases")
    source = JdbcTable(url, "purchases", "customer_id", 1, 50, 4)
    df = conform("purchases", read_jdbc(spark, source))
    assert df.rdd.getNumPartitions() == 4
    got = sorted(rows(df.select("customer_id")), key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(-5,), (1,), (2,), (3,), (50,), (51,), (999,), (None,), (None,)]
    assert dict(df.dtypes)["transaction_at"] == "timestamp_ntz"


def test_jdbc_category_shares_equal_parquet(spark, tmp_path):
    folder = data_dir("sf0.001")
    db, url = _derby(spark, tmp_path)
    for table in ("purchases", "products"):
        spark.read.parquet(os.path.join(folder, f"{table}.parquet")).write.jdbc(url + ";create=true", table)
    got = jobs.category_revenue_share_from(
        spark,
        JdbcTable(url, "purchases", "product_id", 200500, 207000, 3),
        JdbcTable(url, "products", "product_id", 200500, 207000, 2),
    )
    want = jobs.category_revenue_share(spark, folder)
    assert sorted(rows(got), key=str) == sorted(rows(want), key=str)
