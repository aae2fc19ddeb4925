"""Cleaned copies of the source tables: codes spelled one way, repeated rows removed."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.model import Tables

OUTER_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
UPPER, LOWER = string.ascii_uppercase, string.ascii_lowercase
#: Code columns of each table with the letters to replace and their replacements.
CODES = {
    "members": {"gender": (LOWER, UPPER)},
    "products": {"category": (UPPER, LOWER)},
    "member_actions": {"action_type": (UPPER, LOWER), "referrer": (UPPER, LOWER)},
}


def _clean(code: str, letters: tuple[str, str]) -> Column:
    return F.translate(F.regexp_replace(code, OUTER_SPACE, ""), *letters)


def _clean_codes(name: str) -> dict[str, Column]:
    return {c: _clean(c, letters) for c, letters in CODES.get(name, {}).items()}


def cleaned(name: str, table: DataFrame) -> DataFrame:
    """The rows of source table ``name`` with codes spelled one way, each different row once."""
    return table.withColumns(_clean_codes(name)).distinct()


def write_clean_sources(tables: Tables, folder: str) -> DataFrame:
    """Write each table's copy to ``<folder>/<table>.parquet``, which must not exist yet.

    Of rows equal in every column after cleaning one is kept.  Returns
    table_name, rows_read, rows_written and rows_recoded (rows with a code that
    cleaning changed) of each table.
    """
    counts = []
    for name, table in tables.as_dict().items():
        path = f"{folder}/{name}.parquet"
        cleaned(name, table).write.parquet(path)
        changed = reduce(Column.__or__, (~F.col(c).eqNullSafe(new) for c, new in _clean_codes(name).items()), F.lit(False))
        read = table.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(changed).alias("rows_recoded"))
        written = table.sparkSession.read.schema(table.schema).parquet(path).select(F.count(F.lit(1))).scalar()
        counts.append(read.select(F.lit(name).alias("table_name"), "rows_read", written.alias("rows_written"), "rows_recoded"))
    return reduce(DataFrame.unionByName, counts)
