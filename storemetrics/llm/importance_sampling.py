"""Drawing documents whose words resemble those of a target collection.

Every run of words falls into a bucket by its checksum.  A document weighs what
its buckets gain, which is how much commoner they are in the target than in all
documents.  Weights with seeded Gumbel noise are ranked, so the highest are a
draw without replacement in proportion to the weights' exponentials.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.llm.plain_words import spaced_words
from storemetrics.plans.jobs import shared_folder

#: monotonically_increasing_id puts the partition above these bits and the row's place in it below.
PLACE_BITS = 33


@functools.cache
def _runs(words: int) -> regex.Pattern:
    """Every so many words in a row, each beginning at a word's start."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1))


def hashed_runs(words: bytes, most_words: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``most_words`` of the words, repeats included."""
    found = (crc32(run[0]) for n in range(1, most_words + 1) for run in _runs(n).finditer(words, overlapped=True))
    return np.fromiter(found, np.int64) % buckets


def _hashed(docs: DataFrame, most_words: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, buckets) of each row; the buckets of a text's runs as small integers."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:
                words = spaced_words(text.as_py())
                counts.append(words.count(b" ") + 1 if words else 0)
                found.append(hashed_runs(words, most_words, buckets).astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(found, pa.binary())], names=["doc_id", "n_words", "buckets"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, n_words long, buckets binary")


def _counts(hashed: DataFrame, buckets: int) -> list[int]:
    """How many runs each bucket has."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch["buckets"]:
                total += np.bincount(np.frombuffer(own.as_py(), kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = [0] * buckets
    for row in hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def _gains(source: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of a nat by which each bucket is commoner in the target, rounded down."""
    all_source, all_target = float(sum(source) + len(source)), float(sum(target) + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target, strict=True)])


def importance_ranks(
    docs: DataFrame, target: DataFrame, most_words: int = 1, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Rank documents (doc_id, text) by how well they suit the texts of ``target``, with seeded noise.

    Returns doc_id, n_words, n_features (runs of words), weight and score of
    each row of ``docs``, and rank: 1, 2, ... for the best ``percent`` of those
    with ``least_words`` words or more, null for others.  Of equal scores the
    smaller doc_id comes first, null last.  Null and empty texts have no words
    and weight 0; other columns are ignored.
    """
    shared_folder(docs.sparkSession)
    hashed = _hashed(docs, most_words, buckets).checkpoint()
    of_target = _hashed(target.select(F.lit(0).alias("doc_id"), "text"), most_words, buckets)
    gains = _gains(_counts(hashed, buckets), _counts(of_target, buckets))
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(own.as_py(), kind) for own in batch["buckets"]]
            sizes, weights = [len(own) for own in found], [int(gains[own].sum()) for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    scored = hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn("score", F.col("weight") + noise)
    return _ranked(scored, F.col("n_words") >= least_words, percent)


def _ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add rank, from each row's place in its sorted partition and the rows of the partitions before."""
    ordered = scored.orderBy(F.when(eligible, 0).otherwise(1), F.desc("score"), F.asc_nulls_last("doc_id"))
    placed = ordered.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("part", F.shiftright("place", PLACE_BITS))
    sizes = placed.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(eligible).alias("eligible"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    before = sizes.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    most = sizes.select(F.expr(f"sum(eligible) * {percent} div 100")).scalar()
    return placed.join(F.broadcast(before), "part").select(*scored.columns, F.when(rank <= most, rank).alias("rank"))


def drawn_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose doc_id has a rank."""
    return docs.join(ranks.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
