"""Columns of a table beside those that an operator adds, and its rows a few at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that are worked on at once.
SLICE = 512


def others(table: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``table`` whose names, in any case, are not among ``replaced``; names may hold dots."""
    names = {name.lower() for name in replaced}
    return [F.col("`" + c.replace("`", "``") + "`") for c in table.columns if c.lower() not in names]


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what is made of a batch takes little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)
