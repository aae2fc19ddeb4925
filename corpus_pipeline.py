"""From raw documents to packed training sequences.

``run`` applies the stages in order to the ``documents`` of a folder.  Each
stage takes what its predecessor wrote.  All but the last return documents with
all their columns, whatever these are called.  Equal rows are documents of their
own, except where near duplicates are removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.llm import language_id, packing, simhash, substring_dedup, toxicity
from storemetrics.llm.columns import others
from storemetrics.llm.queries import WORD_TOKENIZER, read_table, tokenizer_file
from storemetrics.plans.jobs import shared_folder


def _texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row) of each document; no column in ``row`` can clash with one that an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored below the toxic threshold, learned from ``labels``; null and empty texts stay."""
    lexicon = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(_texts(docs), lexicon).where(F.col("toxicity") < toxicity.REJECT_FROM).select("row.*")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones are in; drop null texts and those without a letter.

    If no document has a language, all with a letter stay.
    """
    found = language_id.identify_languages(_texts(docs), language_id.learn_languages(docs))
    return found.where(~F.col("lang_rejected")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group; texts without words are one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document has, and count n_chars anew; null texts stay null."""
    rest = F.struct(*others(docs, "text")).alias("row")
    cut = substring_dedup.remove_repeated_passages(docs.select("doc_id", "text", rest), window=13)
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048; a text without tokens is its end token alone."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), sequence_tokens=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages and return the packed sequences, read from the shared folder they are written to."""
    result = read_table(spark, sf_dir, "documents")
    folder = shared_folder(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, result, sf_dir).write.parquet(f"{folder}/{name}")
        result = spark.read.parquet(f"{folder}/{name}")
    return result
