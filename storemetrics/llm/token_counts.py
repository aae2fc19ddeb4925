"""Exact token counts of a corpus for every context limit.

Documents are aggregated by encoded length.  Sums over the histogram from the
longest length down then answer, for any limit, how many documents are longer
and how many tokens truncation leaves, without another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemetrics.llm.word_ids import WordIds
from storemetrics.plans.jobs import shared_folder

#: Lengths whose sums are made in one task.
BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(tokens, documents) of every encoded length; null and empty texts have length 0."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(tokenizer_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.count(text.as_py()) for text in batch["text"]], pa.int64())], names=["tokens"]
            )

    return docs.select("text").mapInArrow(measure, "tokens long").groupBy("tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit.

    tokens, documents (of just this length), documents_up_to, share_up_to (so
    the q-quantile of the lengths is the least ``tokens`` with share_up_to >=
    q), documents_over, tokens_over (all tokens of longer documents),
    truncated_total (tokens left if every document is cut at this length) and
    total_tokens.  For a limit L between two lengths the truncated total is
    that of the next lower length plus documents_over times the difference.
    The histogram is checkpointed, so the texts are encoded once.
    """
    shared_folder(histogram.sparkSession)
    histogram = histogram.checkpoint()
    block = F.floor(F.col("tokens") / BLOCK).alias("block")
    rows = histogram.select("tokens", "documents", block)
    sums = (F.sum("documents").alias("n"), F.sum(F.col("tokens") * F.col("documents")).alias("t"))
    blocks = rows.groupBy("block").agg(*sums)
    above = (
        blocks.select(F.col("block").alias("higher"), "n", "t")
        .join(blocks.select("block"), F.col("higher") > F.col("block"), "right")
        .groupBy("block")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_above"), F.coalesce(F.sum("t"), F.lit(0)).alias("t_above"))
    )
    total = blocks.agg(F.sum("n").alias("n_all"), F.sum("t").alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = rows.join(above, "block").select(
        "tokens",
        "documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("n_above")).alias("documents_over"),
        (F.coalesce(F.sum(F.col("tokens") * F.col("documents")).over(longer), F.lit(0)) + F.col("t_above")).alias("tokens_over"),
    )
    up_to = F.col("n_all") - F.col("documents_over")
    return suffix.join(F.broadcast(total)).select(
        "tokens",
        "documents",
        up_to.alias("documents_up_to"),
        (up_to / F.col("n_all")).alias("share_up_to"),
        "documents_over",
        "tokens_over",
        (F.col("total_tokens") - F.col("tokens_over") + F.col("tokens") * F.col("documents_over")).alias("truncated_total"),
        "total_tokens",
    )
