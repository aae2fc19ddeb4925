"""Code-to-label mappings, ages and age bands."""

from __future__ import annotations

import datetime as dt
from typing import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storemetrics.model import AGE_BAND_EDGES, AGE_BAND_LABELS, CHANNEL_LABELS, GENDER_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """The label of an exactly matching code; any other value, and NULL, give NULL."""
    code = _col(code)
    expr = None
    for key, text in mapping.items():
        expr = (F.when(code == key, text) if expr is None else expr.when(code == key, text))
    return expr if expr is not None else F.lit(None).cast("string")


def gender_label(code: Column | str) -> Column:
    return label(code, GENDER_LABELS)


def channel_label(code: Column | str) -> Column:
    return label(code, CHANNEL_LABELS)


def completed_years(birth: Column | str, on: Column | dt.date) -> Column:
    """Whole years from ``birth`` to the date ``on``.

    A birthday counts as reached once the month and day are reached, so a
    29 February birth completes a year on 1 March in common years.  Future
    births give negative ages; a NULL birth gives NULL.
    """
    birth = _col(birth)
    if isinstance(on, dt.date):
        on_year = F.lit(on.year)
        on_md = F.lit(on.month * 100 + on.day)
    else:
        on_year = F.year(on)
        on_md = F.month(on) * 100 + F.dayofmonth(on)
    birth_md = F.month(birth) * 100 + F.dayofmonth(birth)
    not_yet = F.when(birth_md > on_md, 1).otherwise(0)
    return (on_year - F.year(birth) - not_yet).cast("int")


def age_band(
    age: Column | str,
    edges: Sequence[int] = AGE_BAND_EDGES,
    labels: Sequence[str] = AGE_BAND_LABELS,
) -> Column:
    """Band label of an age; a NULL age falls through to the last band."""
    age = _col(age)
    expr = F.when(age < edges[0], labels[0])
    for edge, text in zip(edges[1:], labels[1:-1]):
        expr = expr.when(age < edge, text)
    return expr.otherwise(labels[-1])


def age_group(birth: Column | str, on: Column | dt.date) -> Column:
    return age_band(completed_years(birth, on))
