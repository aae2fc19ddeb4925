"""Packing documents into training sequences of a fixed number of tokens.

First-fit decreasing: the longest piece first, each into the first sequence
with room for it.  A tournament tree over the free room of the sequences finds
that sequence in logarithmic time.  Documents are dealt at random, by a seeded
hash, into groups that are packed independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.columns import in_slices
from storemetrics.llm.id_ranges import tasks_for, text_bytes
from storemetrics.llm.word_ids import WordIds

#: Text of a group on average; its tokens are in memory together.
GROUP_BYTES = 4 << 20
#: Sequence numbers that each group may use.
GROUP_SEQUENCES = 1 << 32
END_OF_DOCUMENT = 1
RESULT = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)


def first_fit_decreasing(lengths: list[int], room: int) -> list[int]:
    """The number of the sequence that takes each piece; none is longer than ``room``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)  # free[i] is the larger of free[2i] and free[2i + 1]
    chosen = [0] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need, node = lengths[piece], 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        chosen[piece] = node - leaves
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return chosen


def fill_up(lengths: list[int], chosen: list[int], room: int) -> list[tuple[int, int, int, int]]:
    """Cut the pieces of the emptiest sequences to fill the gaps of the others.

    Returns (piece, start in it, length, sequence); at most one sequence keeps a gap.
    """
    used: dict[int, int] = {}
    held: dict[int, list[tuple[int, int, int]]] = {}
    for piece, sequence in enumerate(chosen):
        used[sequence] = used.get(sequence, 0) + lengths[piece]
        held.setdefault(sequence, []).append((piece, 0, lengths[piece]))
    fullest = sorted((s for s in used if used[s] < room), key=lambda s: (-used[s], s))
    low, high = 0, len(fullest) - 1
    while low < high:
        taker, giver = fullest[low], fullest[high]
        piece, start, length = held[giver].pop()
        moved = min(length, room - used[taker])
        held[taker].append((piece, start, moved))
        used[taker] += moved
        used[giver] -= moved
        if moved < length:
            held[giver].append((piece, start + moved, length - moved))
        low += used[taker] == room
        high -= not used[giver]
    return [(*part, sequence) for sequence, parts in held.items() for part in parts]


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, seed: int = 0) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text), ended by token 1, into sequences.

    Returns a row per piece of a document: doc_id, start (the document's
    tokens before the piece), length, doc_tokens, sequence_id, offset (the
    sequence's tokens before it) and token_ids as little-endian 32-bit
    integers.  Pieces of a sequence follow each other without a gap.  One
    sequence of a group may stay short.  A null or empty text is its end token
    alone; repeated rows are packed as often as they occur.
    """
    groups = math.ceil((docs.agg(F.sum(text_bytes())).first()[0] or 1) / GROUP_BYTES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in in_slices(batches):
            rows, starts, totals, parts = [], [], [], []
            for row, text in enumerate(batch["text"]):
                tokens = ids.encode(text.as_py()) + end
                for at in range(0, len(tokens), 4 * sequence_tokens):
                    rows.append(row)
                    starts.append(at // 4)
                    totals.append(len(tokens) // 4)
                    parts.append(tokens[at : at + 4 * sequence_tokens])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(parts, pa.binary())],
                names=["doc_id", "start", "doc_tokens", "token_ids"],
            )

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("doc_tokens", "ascending")])
        parts = group["token_ids"].to_pylist()
        lengths = [len(x) // 4 for x in parts]
        pieces = fill_up(lengths, first_fit_decreasing(lengths, sequence_tokens), sequence_tokens)
        number: dict[int, int] = {}
        used: dict[int, int] = {}
        sequences, offsets = [], []
        for _, _, length, sequence in pieces:
            sequences.append(key[0].as_py() * GROUP_SEQUENCES + number.setdefault(sequence, len(number)))
            offsets.append(used.get(sequence, 0))
            used[sequence] = offsets[-1] + length
        rows = np.array([p[0] for p in pieces], np.int64)
        starts = np.array([p[1] for p in pieces], np.int64)
        return pa.table({
            "doc_id": group["doc_id"].take(pa.array(rows)),
            "start": pa.array(group["start"].to_numpy()[rows] + starts),
            "length": pa.array([p[2] for p in pieces], pa.int64()),
            "doc_tokens": group["doc_tokens"].take(pa.array(rows)),
            "sequence_id": pa.array(sequences, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
            "token_ids": pa.array([parts[i][4 * s : 4 * (s + n)] for i, s, n, _ in pieces], pa.binary()),
        })

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, start long, doc_tokens long, token_ids binary"
    )
    dealt = F.pmod(F.xxhash64("doc_id", "start", "doc_tokens", F.lit(seed)), F.lit(groups))
    return pieces.withColumn("group", dealt).repartition(tasks_for(groups), "group").groupBy("group").applyInArrow(pack, RESULT)
