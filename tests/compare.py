"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from storemetrics.model import FURTHER_COLUMNS, TABLE_NAMES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, *FURTHER_COLUMNS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("o", v)


def _key(row):
    return tuple((x is None, str(_norm(x)[1]) if x is not None else "") for x in row)


def _same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False) -> list[str]:
    """Differences between two results as multisets (or as sequences when ``ordered``)."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = list(spark_rows) if ordered else sorted(spark_rows, key=_key)
    b = list(ref_rows) if ordered else sorted(ref_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_same_value(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: spark={x} reference={y}")
            if len(problems) > 5:
                break
    return problems
