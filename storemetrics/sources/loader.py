"""Binding the five source tables: from files, the catalog or a database.

Each table is checked against its declared columns before any metric runs:
a missing column, or one whose type cannot be cast to the declared type,
stops the job with an error naming the table and the column.  Declared
columns of another castable type are cast; every other column passes
through, and no row is dropped, merged or altered.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Mapping, Union

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from storemetrics.model import DECLARED_COLUMNS, FURTHER_COLUMNS, TABLE_NAMES, Tables


class SourceSchemaError(ValueError):
    """A source table lacks a declared column or holds it in an unusable type."""

    def __init__(self, table: str, column: str, problem: str):
        super().__init__(f"table {table!r}, column {column!r}: {problem}")
        self.table = table
        self.column = column


@dataclass(frozen=True)
class CatalogTable:
    """A table registered in the session catalog, such as ``db.members``."""

    name: str


@dataclass(frozen=True)
class ParquetFiles:
    """Parquet data at a path: one file or a folder of part files."""

    path: str


@dataclass(frozen=True)
class JdbcTable:
    """A table read through JDBC in parallel ranges of a numeric split column.

    Spark's partitioned read sends rows below ``lower_bound`` and rows with a
    NULL split value to the first range and rows at or above ``upper_bound``
    to the last, so the ranges together read every row exactly once.  Only
    SELECT statements are issued; nothing is written to the database.
    """

    url: str
    table: str
    split_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int = 1
    properties: Mapping[str, str] | None = None


Location = Union[str, ParquetFiles, CatalogTable, JdbcTable]


def parquet_locations(folder: str) -> dict[str, ParquetFiles]:
    """The five tables as ``<folder>/<table>.parquet``."""
    return {name: ParquetFiles(os.path.join(folder, f"{name}.parquet")) for name in TABLE_NAMES}


def read_location(spark: SparkSession, location: Location) -> DataFrame:
    if isinstance(location, str):
        location = ParquetFiles(location)
    if isinstance(location, ParquetFiles):
        return spark.read.parquet(location.path)
    if isinstance(location, CatalogTable):
        return spark.table(location.name)
    if isinstance(location, JdbcTable):
        return read_jdbc(spark, location)
    raise TypeError(f"unsupported location {location!r}")


def read_jdbc(spark: SparkSession, source: JdbcTable) -> DataFrame:
    reader = (
        spark.read.format("jdbc")
        .option("url", source.url)
        .option("dbtable", source.table)
        .option("preferTimestampNTZ", "true")
    )
    # some drivers hold a whole range in memory unless told how many rows to fetch
    for key, value in ({"fetchsize": "10000"} | dict(source.properties or {})).items():
        reader = reader.option(key, value)
    if source.split_column is not None:
        reader = (
            reader.option("partitionColumn", source.split_column)
            .option("lowerBound", str(source.lower_bound))
            .option("upperBound", str(source.upper_bound))
            .option("numPartitions", str(source.num_partitions))
        )
    df = reader.load()
    # Databases often fold unquoted identifiers to upper case.
    return df.toDF(*[c.lower() for c in df.columns])


def conform(table: str, df: DataFrame) -> DataFrame:
    """Check ``df`` against the declared columns of ``table`` and cast where needed."""
    declared = (DECLARED_COLUMNS | FURTHER_COLUMNS)[table]
    present = {c.lower(): c for c in df.columns}
    types = dict(df.dtypes)
    exprs = []
    for name in df.columns:
        want = declared.get(name.lower())
        if want is None or _same_type(types[name], want):
            exprs.append(F.col(f"`{name}`"))
        else:
            exprs.append(_checked_cast(table, name, types[name], want).alias(name.lower()))
    for column in declared:
        if column not in present:
            raise SourceSchemaError(table, column, "declared column is missing")
    try:
        out = df.select(*exprs)
    except AnalysisException as err:
        bad = [c for c in declared if not _castable(df, present[c], declared[c])]
        column = bad[0] if bad else next(iter(declared))
        raise SourceSchemaError(table, column, f"cannot be read as {declared[column]}") from err
    renames = {present[c]: c for c in declared if present[c] != c}
    for old, new in renames.items():
        out = out.withColumnRenamed(old, new)
    return out


def _checked_cast(table: str, name: str, actual: str, want: str) -> Column:
    """The column as its declared type; a value that this would lose or alter stops the job."""
    value = F.col(f"`{name}`")
    cast = value.try_cast(want)
    if actual == "string":
        changed = value.try_cast("decimal(38,18)") != cast if want.startswith("decimal") else F.lit(False)
    else:
        changed = ~cast.cast(actual).eqNullSafe(value)
    lost = value.isNotNull() & (cast.isNull() | changed)
    message = F.concat(F.lit(f"{table}.{name.lower()} cannot be read as {want}: "), value.cast("string"))
    return F.when(lost, F.raise_error(message).cast(want)).otherwise(cast)


def _same_type(actual: str, want: str) -> bool:
    return _parse_datatype_string(actual) == _parse_datatype_string(want)


def _castable(df: DataFrame, column: str, want: str) -> bool:
    try:
        df.select(F.col(f"`{column}`").cast(want)).schema
        return True
    except AnalysisException:
        return False


def load_tables(spark: SparkSession, locations: Mapping[str, Location], check_all: bool = False) -> Tables:
    """Bind the five tables to their locations.

    Each table is read and checked when first used, before any metric on it
    runs; with ``check_all`` all five are read and checked now.
    """
    missing = [t for t in TABLE_NAMES if t not in locations]
    if missing:
        raise ValueError(f"no location given for tables {missing}")

    def loader(table: str):
        return lambda: conform(table, read_location(spark, locations[table]))

    tables = Tables(**{t: loader(t) for t in TABLE_NAMES})
    if check_all:
        for name, df in tables.as_dict().items():
            given = {c.lower(): t for c, t in read_location(spark, locations[name]).dtypes}
            cast = [c for c, want in DECLARED_COLUMNS[name].items() if not _same_type(given[c], want)]
            if cast:  # casts are worked out only where a column is used
                df.select(*cast).write.format("noop").mode("overwrite").save()
    return tables


def load_folder(spark: SparkSession, folder: str, check_all: bool = False) -> Tables:
    """The five tables of a folder holding ``<table>.parquet`` for each."""
    return load_tables(spark, parquet_locations(folder), check_all)


def load_further(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the tables beside the five, from ``<folder>/<table>.parquet``."""
    return conform(table, spark.read.parquet(f"{folder}/{table}.parquet"))


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.as_dict().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
