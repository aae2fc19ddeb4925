"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.llm import (
    centroid_clusters, document_fingerprints, embedding_dedup, html_text, importance_sampling, language_id, licence_scan, packing, piece_codec,
    simhash, substring_dedup, token_counts, toxicity,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Phrases that say under which terms a text may be used.
TERMS = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 13 or more words that an earlier document has leaves of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeated_passages(docs, window=13)
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their likeness."""
    return document_fingerprints.fingerprint_documents(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Document and token totals for every context limit."""
    histogram = token_counts.length_histogram(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))
    return token_counts.context_limits(histogram)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.learn_languages(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.REJECT_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.9 or more, and its group."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return embedding_dedup.link_near_vectors(vectors, least_cosine=0.9)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def varied_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids under merge dropout, and a digest of the text that they decode to."""
    encoded = piece_codec.encode_documents(read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL), dropout=0.1, seed=0)
    return encoded.select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster of eight, with the spread of its cluster and of all and a digest of the centroid."""
    assigned, centroids = centroid_clusters.cluster_vectors(read_table(spark, folder, "embeddings"), clusters=8, rounds=10)
    digests = [(i, centroid_clusters.centroid_digest(c)) for i, c in enumerate(centroids)]
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    all_spread = spread.select(F.sum("cluster_inertia")).scalar()
    clusters = spread.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").withColumn("inertia", all_spread)
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document names its terms of use, and the licences it is under."""
    found = licence_scan.scan_licences(read_table(spark, folder, "documents"), TERMS)

    def labels(*places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{p}.label") for p in places)))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        labels("places").alias("base_labels"),
        labels("places", "notices").alias("labels"),
        "score",
    )


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and score for likeness to the benchmark's texts, and its rank if it is drawn."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ranks = importance_sampling.importance_ranks(docs, target, most_words=1, buckets=10_000, percent=10, least_words=20, seed=2024)
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
