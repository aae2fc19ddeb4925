"""Dealing documents into consecutive ranges of ``doc_id`` with about as much text each.

The starts of the ranges are ids that occur, found from approximate
percentiles over a sample in which a document appears once for every so many
bytes of its text.  Documents with the same id share a range; null ids come
last.  Where a range starts never changes a result, only how the work is dealt.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that a document counts for beside its text.
ROW_BYTES = 16
#: Times that a range's worth of text appears in the sample.
SAMPLES = 256


def text_bytes() -> Column:
    """Bytes of a document's text and its row."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def range_starts(docs: DataFrame, range_bytes: int) -> list[int]:
    """Ascending first ids of ranges with about ``range_bytes`` of text; empty if no id is known."""
    sizes = docs.where("doc_id is not null").select("doc_id", text_bytes().alias("bytes"))
    row = sizes.agg(F.min("doc_id").alias("least"), F.sum("bytes").alias("bytes")).first()
    if row["least"] is None:
        return []
    ranges = math.ceil(row["bytes"] / range_bytes)
    if ranges == 1:
        return [row["least"]]
    # a hash of the id rounds the share of a sampling step up or down
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("bytes") * SAMPLES / range_bytes + chance).cast("int")
    sample = sizes.select("doc_id", F.explode(F.array_repeat(F.lit(0), times)))
    shares = [i / ranges for i in range(1, ranges)]
    inner = sample.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * ranges))).first()[0]
    return sorted({row["least"], *(inner or [])})


def range_of(starts: list[int], doc_id: Column) -> Column:
    """Number of the range that holds ``doc_id``."""
    firsts = np.array(starts[1:], "int64")

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        unknown = ids.isna().to_numpy()
        where = np.searchsorted(firsts, ids.fillna(0).to_numpy("int64"), "right")
        return pd.Series(np.where(unknown, len(firsts), where).astype("int32"))

    return place(doc_id)


def tasks_for(ranges: int) -> int:
    """Tasks that ``ranges`` ranges are dealt to: four each on average, so that tasks stay level as ranges grow in number."""
    return math.ceil(ranges / 4) or 1
