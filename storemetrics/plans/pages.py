"""Dashboard pages as batch jobs: every metric of a page on one reporting time.

Each metric is written as its own Parquet table under the output folder,
partitioned by ``as_of``.  A write replaces just the partition of its own
``as_of``, also by an empty result, and only once the new rows are complete.
So a metric that fails leaves its last good result readable.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from storemetrics.functions.periods import as_timestamp, ntz
from storemetrics.model import EVERYONE, Segment, Tables
from storemetrics.plans.overview import OVERVIEW_METRICS
from storemetrics.plans.weekly import SEGMENT_METRICS, WEEKLY_METRICS
from storemetrics.plans.yearly import YEARLY_METRICS

PAGES: dict[str, Mapping[str, Callable]] = {
    "member_overview": OVERVIEW_METRICS,
    "year_over_year": YEARLY_METRICS,
    "week_over_week": WEEKLY_METRICS,
}

PAGE_RESULT_SCHEMA = StructType(
    [
        StructField("metric", StringType(), False),
        StructField("as_of", TimestampNTZType(), False),
        StructField("row_count", LongType(), False),
    ]
)


def build_page(
    tables: Tables, page: str, as_of: dt.datetime, segment: Segment = EVERYONE
) -> dict[str, DataFrame]:
    """Every metric of ``page`` as a lazy DataFrame, all on the same ``as_of``."""
    as_of = as_timestamp(as_of)
    out = {}
    for name, metric in PAGES[page].items():
        if name in SEGMENT_METRICS:
            out[name] = metric(tables, as_of, segment)
        else:
            out[name] = metric(tables, as_of)
    return out


def write_snapshot(df: DataFrame, path: str, as_of: dt.datetime) -> None:
    """Make ``df`` the content of the ``as_of`` partition of ``path``, even if it has no rows.

    The old content stays until the new one is complete: rows are written aside
    and moved into place when the job commits.  An empty result needs no more
    work when it replaces the partition.
    """
    rows = df.drop("as_of").persist()
    try:
        if rows.isEmpty():
            empty = df.sparkSession.createDataFrame([], rows.schema)
            empty.write.mode("overwrite").parquet(os.path.join(path, "as_of=" + str(as_of).replace(":", "%3A")))
        else:
            partition = rows.withColumn("as_of", ntz(as_of)).write.partitionBy("as_of").mode("overwrite")
            partition.option("partitionOverwriteMode", "dynamic").parquet(path)
    finally:
        rows.unpersist()


def read_snapshot(spark: SparkSession, path: str, schema: StructType, as_of: dt.datetime) -> DataFrame:
    """The rows of one ``as_of`` partition of a snapshot table.

    The schema is given, with ``as_of`` as ``timestamp_ntz``, so the
    partition value is parsed as a wall-clock time and the filter prunes to
    one partition.
    """
    full = StructType(
        [f for f in schema.fields if f.name != "as_of"] + [StructField("as_of", TimestampNTZType())]
    )
    return spark.read.schema(full).parquet(path).where(F.col("as_of") == ntz(as_of))


def write_page(
    results: Mapping[str, DataFrame], path: str, as_of: dt.datetime, parallel: int = 4
) -> DataFrame:
    """Write each metric to ``<path>/<metric>`` and report the rows written.

    Metrics are small aggregates that each leave most of a cluster idle, so up
    to ``parallel`` of them are submitted at once from separate threads.  If
    any write fails the call fails after the others finish.  Returns one row
    per metric, in page order: ``metric``, ``as_of`` and ``row_count``, read
    back from the written partition.
    """
    as_of = as_timestamp(as_of)
    spark = next(iter(results.values())).sparkSession

    def publish(item):
        name, df = item
        target = os.path.join(path, name)
        write_snapshot(df, target, as_of)
        return name, as_of, read_snapshot(spark, target, df.schema, as_of).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(publish, results.items()))
    return spark.createDataFrame(rows, PAGE_RESULT_SCHEMA)


def _write_sharing(tables: Tables, build: Callable[[], dict[str, DataFrame]], path: str,
                   as_of: dt.datetime) -> DataFrame:
    """Build metrics with shared aggregates kept, write them, then drop the aggregates."""
    tables.keep_shared()
    try:
        results = build()
        tables.build_shared()
        return write_page(results, path, as_of)
    finally:
        tables.release_shared()


def run_page(
    tables: Tables, page: str, as_of: dt.datetime, path: str, segment: Segment = EVERYONE
) -> DataFrame:
    """Build and write one page; metrics derived from one aggregate share its scan."""
    return _write_sharing(tables, lambda: build_page(tables, page, as_of, segment), path, as_of)


def refresh_dashboard(
    tables: Tables, as_of: dt.datetime, path: str, segment: Segment = EVERYONE
) -> DataFrame:
    """Build and write all three pages on one ``as_of``; fails if any metric fails.

    Every metric is written into its own table's ``as_of`` partition, so a
    rerun after a failure rewrites the same partitions and leaves the same
    tables as one clean run.
    """
    as_of = as_timestamp(as_of)

    def build() -> dict[str, DataFrame]:
        results: dict[str, DataFrame] = {}
        for page in PAGES:
            results.update(build_page(tables, page, as_of, segment))
        return results

    return _write_sharing(tables, build, path, as_of)


def category_revenue_snapshot(
    spark: SparkSession, df: DataFrame, path: str, as_of: dt.datetime
) -> DataFrame:
    """Write one metric into its ``as_of`` partition and read that partition back."""
    as_of = as_timestamp(as_of)
    write_snapshot(df, path, as_of)
    return read_snapshot(spark, path, df.schema, as_of)
