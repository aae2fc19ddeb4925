"""Near-duplicate documents by SimHash.

A pair of 64-bit fingerprints that differ in at most ``d`` bits agrees in at
least ``8 - d`` of its 8 positional bytes.  The inverted index is therefore
keyed on every choice of ``8 - d`` byte positions with their bytes: two
fingerprints meet in a posting list exactly when their count of shared
positional bytes reaches that minimum.  With d = 2 the bytes outside the key
leave a list at most 65,536 different fingerprints, whatever the corpus, so no
list needs a cap.  Pairs in a list are then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storemetrics.llm.graph import connected_components, local_roots
from storemetrics.plans.jobs import shared_folder

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: Posting lists up to this length are compared pair by pair, longer ones by looking up neighbours.
SHORT = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit i is set if over half of the shingles' hashes have it set; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    shingles = map(joined.__getitem__, map(slice, starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[at : at + BLOCK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint as a signed long) of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def near_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join every two fingerprints at most ``max_bits`` apart.

    A row of the result need not be such a pair itself: from each batch of
    posting lists come only enough links to keep its groups together.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: wider distances leave posting lists unbounded")
    keys = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [k - (1 << 64) if k >> 63 else k for k in keys]
    # small rows end up in few tasks, and each of them becomes as many as there are keys
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = distinct.repartition(tasks, "fingerprint").select(
        "fingerprint",
        F.explode(F.array(*(F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(k)).alias("held"))
                            for i, k in enumerate(signed)))).alias("key"),
    )
    lists = (
        entries.groupBy("key.positions", "key.held")
        .agg(F.collect_list("fingerprint").alias("posting"))
        .where(F.size("posting") > 1)
        .select("posting")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posting = batch["posting"]
            values, at = np.unique(posting.flatten().to_numpy().view(np.uint64), return_inverse=True)
            ends = np.cumsum(posting.value_lengths().to_numpy())
            left, right = _close_pairs(values, at, ends, max_bits)
            root = local_roots(len(values), left, right)
            moved = root != np.arange(len(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[moved].view(np.int64)), pa.array(values[root[moved]].view(np.int64))], names=["a", "b"]
            )

    return lists.mapInArrow(verify, "a long, b long")


def _close_pairs(values: np.ndarray, at: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of values that are in one list and at most ``max_bits`` apart, as two arrays."""
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    lefts, rights = [], []
    short = np.repeat(sizes <= SHORT, sizes)
    last = np.repeat(ends, sizes)
    here = np.flatnonzero(short)
    for apart in range(1, int(min(SHORT, sizes.max(initial=1)))):
        here = here[here + apart < last[here]]
        a, b = at[here], at[here + apart]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        lefts.append(a[near])
        rights.append(b[near])
    flips = [sum(1 << i for i in bits) for n in range(1, max_bits + 1) for bits in combinations(range(64), n)]
    for start, end in zip(starts[sizes > SHORT], ends[sizes > SHORT], strict=True):
        own = np.sort(at[start:end])
        known = values[own]
        free = int(np.bitwise_or.reduce(known ^ known[0]))
        for flip in flips:
            if flip & ~free:
                continue
            wanted = known ^ np.uint64(flip)
            where = np.minimum(np.searchsorted(known, wanted), len(own) - 1)
            near = np.flatnonzero((known[where] == wanted) & (known < wanted))
            lefts.append(own[near])
            rights.append(own[where[near]])
    return np.concatenate([np.zeros(0, np.int64), *lefts]), np.concatenate([np.zeros(0, np.int64), *rights])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: doc_id, text_hash, fingerprint (a
    signed long), component_id (the smallest doc_id of the group) and
    first_text_hash (the text_hash of the group's first row by doc_id, then by
    text_hash).  Null doc_ids come after all others; a group of only such rows
    has a null component_id.  Null and empty texts have fingerprint 0.
    """
    shared_folder(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    distinct = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("group_first"))
    named = rooted.join(firsts, "root").select("fingerprint", "group_first")
    return marked.join(named, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("group_first.doc_id").alias("component_id"),
        F.col("group_first.text_hash").alias("first_text_hash"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the first document of each near-duplicate group only, all columns unchanged.

    Of rows that are equal in doc_id and text one is kept.  Texts are shuffled
    once: finding the firsts and removing repeated rows use the same keys.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)

    def keys(doc_id: str, text_hash: Column) -> list[Column]:
        return [F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("id"), F.col(doc_id).isNull().alias("unknown"), text_hash.alias("text_hash")]

    firsts = groups.select(*keys("component_id", F.col("first_text_hash"))).distinct()
    rows = docs.select(F.struct("*").alias("row"), *keys("doc_id", F.xxhash64("text")))
    return rows.join(firsts, firsts.columns, "left_semi").dropDuplicates(firsts.columns).select("row.*")
