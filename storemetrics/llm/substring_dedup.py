"""Removal of passages that an earlier document already has.

Every window of consecutive words gets a Rabin-Karp hash.  Documents are dealt
into ranges of doc_id, and each range sends every hash once, whatever the
number of its documents with that passage, to the task that counts it.  Back
come the hashes that an earlier range has too.  With the repeats inside the
range they say which windows to remove; overlapping windows merge into
intervals as long as they can be.

Windows are compared by 64-bit hashes: among 10**10 different windows less
than three pairs are expected to be taken for equal by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from storemetrics.llm.columns import others
from storemetrics.llm.id_ranges import range_of, range_starts, tasks_for
from storemetrics.llm.rolling import corpus_windows

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Text of a range of documents; a task needs about twenty times as much memory.
RANGE_BYTES = 4 << 20


def _pack(ascending: np.ndarray) -> bytes:
    """Ascending hashes as steps, most significant bytes together: these are zero and compress."""
    return np.diff(ascending, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(">u8")
    return np.cumsum(steps.ravel().astype(np.uint64), dtype=np.uint64)


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without its words start..end-1 of each span and the white space after them."""
    data = text.encode()
    at = [m.start() for m in WORD.finditer(data)] + [len(data)]
    kept, last = [], 0
    for start, end in spans:
        kept.append(data[last : at[start]])
        last = at[end]
    return b"".join([*kept, data[last:]]).decode()


def remove_repeated_passages(docs: DataFrame, window: int = 13, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Remove each word covered by a window whose words also start in a document of smaller doc_id.

    Words are runs of anything but ASCII white space, compared unchanged;
    windows are judged on the input, not on what is left.  Returns the rows
    and columns of ``docs`` with ``text`` cut (white space between kept words
    stays as it is), and n_words, n_removed and removed, the maximal intervals
    [start, end) of removed words.  A null text stays null and has no words.
    Rows with the same doc_id don't count as repeats of each other, nor do
    rows with a null doc_id, which come after all others.  Columns of ``docs``
    named like an added one are replaced; the others come back unchanged.

    Each range sends a row to every bucket of hashes, so tasks with more memory
    than usual should get a larger ``range_bytes`` on very large corpora.
    """
    docs = docs.select(others(docs, "n_words", "n_removed", "removed"))
    starts = range_starts(docs, range_bytes)
    buckets = max(1, len(starts))
    tasks = tasks_for(buckets)
    row = F.struct(*others(docs, "text")).alias("row")
    placed = docs.select("doc_id", "text", row, range_of(starts, docs["doc_id"]).alias("_range")).repartition(tasks, "_range")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch["_range"].to_numpy()
            for number in np.unique(ranges):
                texts = batch["text"].filter(pa.array(ranges == number))
                hashes = np.unique(corpus_windows((t.as_py() for t in texts), window)[1])
                bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                edges = np.searchsorted(bucket, np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full.astype("int32")), pa.array(np.full(len(full), number, "int32")),
                     pa.array([_pack(hashes[edges[i] : edges[i + 1]]) for i in full], pa.binary())],
                    names=["bucket", "_range", "hashes"],
                )

    def repeated(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("_range")
        parts = [_unpack(x.as_py()) for x in sent["hashes"]]
        ranges = np.repeat(sent["_range"].to_numpy(), [len(x) for x in parts])
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        hashes, ranges = hashes[order], ranges[order]
        run = np.concatenate([[0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1])
        first = np.repeat(ranges[run], np.diff(np.append(run, len(hashes))))
        later = ranges > first
        hashes, ranges = hashes[later], ranges[later]
        order = np.argsort(ranges, kind="stable")
        hashes, ranges = hashes[order], ranges[order]
        numbers, at = np.unique(ranges, return_index=True)
        return pa.table({
            "_range": pa.array(numbers, pa.int32()),
            "hashes": pa.array([_pack(np.unique(x)) for x in np.split(hashes, at[1:])] if len(numbers) else [], pa.binary()),
        })

    def remove(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        texts = rows["text"].to_pylist()
        counts, hashes, at = corpus_windows(texts, window)
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(_unpack(x.as_py()) for x in earlier["hashes"])]))
        repeats = _contains(known, hashes) | _has_smaller(hashes, _order(rows["doc_id"], counts)[at])
        change = np.zeros(int(counts.sum()) + 1, np.int64)
        np.add.at(change, at[repeats], 1)
        np.add.at(change, at[repeats] + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        ends = np.cumsum(counts)
        n_removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.concatenate([[0], ends])])
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for i in np.flatnonzero(n_removed):
            own = np.diff(gone[ends[i] - counts[i] : ends[i]].astype(np.int8), prepend=0, append=0)
            spans[i] = list(zip(np.flatnonzero(own == 1).tolist(), np.flatnonzero(own == -1).tolist(), strict=True))
            texts[i] = _cut(texts[i], spans[i])
        return pa.table(
            [rows["row"], pa.array(texts, pa.string()), pa.array(counts), pa.array(n_removed.astype(np.int64)),
               pa.array([[{"start": a, "end": b} for a, b in x] for x in spans],
                        pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            names=["row", "text", "n_words", "n_removed", "removed"],
        )

    earlier = (
        placed.mapInArrow(send, "bucket int, _range int, hashes binary")
        .repartition(tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(repeated, "_range int, hashes binary")
        .repartition(tasks, "_range")
    )
    found = StructType([
        placed.schema["row"], StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType()),
        StructField("removed", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))),
    ])
    cut = placed.groupBy("_range").cogroup(earlier.groupBy("_range")).applyInArrow(remove, found)
    own = (F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)
    return cut.select(*own, "n_words", "n_removed", "removed")


def _contains(ascending: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(wanted), bool)
    return ascending[np.minimum(np.searchsorted(ascending, wanted), len(ascending) - 1)] == wanted


def _order(doc_ids: pa.ChunkedArray, counts: np.ndarray) -> np.ndarray:
    """For every word, the place of its document's id among all ids, nulls last."""
    known = doc_ids.is_valid().to_numpy()
    ids = doc_ids.fill_null(0).to_numpy()
    place = np.full(len(ids), len(ids))
    place[known] = np.unique(ids[known], return_inverse=True)[1]
    return np.repeat(place, counts)


def _has_smaller(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the same hash occurs at a smaller place."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.lexsort((places, hashes))
    ordered = hashes[order]
    run = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
    least = np.empty(len(hashes), np.int64)
    least[order] = np.repeat(places[order][run], np.diff(np.append(run, len(hashes))))
    return places > least
