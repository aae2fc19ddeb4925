"""Varied segmentations of text with a SentencePiece BPE model, and back.

Encoding keeps an agenda of merges, best first.  Each merge that comes up is
skipped if its hash is below the dropout rate.  The hash is keyed by the seed,
the text and the merge's number in it, so every occurrence of a word has skips
of its own, and a text gets the same pieces wherever and however often it is
encoded.

From the hashes follows how many merges are done before each skipped one, and
from SentencePiece's own segmentation how many each word has.  So only words with
a skip are segmented anew.  What a word with one skip becomes depends on nothing
but the merges done before it, and is kept under them.
"""

from __future__ import annotations

import functools
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, count, repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

SPACE = "▁"
#: Words with skips kept by a task with their pieces; at most about 60 MB.
MOST_WORDS = 200_000
#: Longer words hardly come up again, so they are not kept.
LONGEST_KEPT = 24
#: More merges than any text has.
NEVER = 1 << 62
PLACE_BITS = 32
PLACES = (1 << PLACE_BITS) - 1
#: Merges of a text whose hashes are worked out at once, at most.
HASHED = 1 << 16


def _hashes(key: int, start: int, count: int) -> np.ndarray:
    """Hashes of consecutive numbers under a key, spread evenly over 64 bits."""
    mixed = (np.arange(start, start + count, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


class _PackedIds(dict):
    """The ids of each piece as bytes; a character that is no piece has those of its bytes."""

    def __init__(self, ids: dict[str, int], byte_ids: dict[int, int]):
        super().__init__((piece, i.to_bytes(4, "little")) for piece, i in ids.items())
        self.byte_ids = byte_ids

    def __missing__(self, char: str) -> bytes:
        return b"".join(self.byte_ids[b].to_bytes(4, "little") for b in char.encode())


class PieceCodec:
    """Encodes and decodes whole texts; dropout 0 gives the model's own segmentation."""

    def __init__(self, path: str, dropout: float = 0.1, seed: int = 0):
        self.model = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}
        self.merges = sorted((p for p in self.ids if len(p) > 1), key=lambda p: (-model.get_score(self.ids[p]), self.ids[p]))
        self.rank = {p: n for n, p in enumerate(self.merges)}
        self.order = {p: n << PLACE_BITS for p, n in self.rank.items()}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        self.packed = _PackedIds(self.ids, self.byte_ids)
        self.texts = [b""] * size
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.texts[i] = bytes([byte])
        # of each piece: characters, merges that made it, and whether a space is its first and last character
        self.chars = np.zeros(size, int)
        self.merged = np.zeros(size, int)
        self.opens, self.closes = np.zeros(size, bool), np.zeros(size, bool)
        for piece, i in self.ids.items():
            self.chars[i], self.merged[i] = len(piece), len(piece) - 1
            self.opens[i], self.closes[i] = piece[0] == SPACE, piece[-1] == SPACE
        for byte, i in self.byte_ids.items():
            self.chars[i] = byte & 0xC0 != 0x80  # a character counts at its first byte
        self.dropout = dropout
        self.seed = seed
        #: By word and the merges done before its only skip: how many are done after it, and the ids.
        self.known: dict[tuple[str, int], tuple[int, bytes]] = {}

    def _gaps(self, text: str) -> Iterator[int]:
        """How many merges to do before each one to skip."""
        if not self.dropout:
            yield from repeat(NEVER)
        key, size = xxh64_intdigest(text.encode(), self.seed), min(HASHED, len(text) + 1)
        last = -1
        for start in count(0, size):
            skipped = np.flatnonzero((_hashes(key, start, size) >> np.uint64(11)) < self.dropout * 2.0**53)
            for number in (start + skipped).tolist():
                yield number - last - 1
                last = number

    def segment(self, word: str, gap: int, gaps: Iterator[int]) -> tuple[list[str], int]:
        """The pieces that merging leaves, and what is left of the last gap.

        Single characters may be unknown to the model.
        """
        order, merges = self.order, self.merges
        parts, size = list(word), len(word)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        # an entry of the agenda is the merge's rank and the place of its left part, in one number
        agenda = [order[pair] + i for i in range(size - 1) if (pair := word[i : i + 2]) in order]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            number, i = entry >> PLACE_BITS, entry & PLACES
            j, merged = after[i], merges[number]
            if j == size or not parts[i] or parts[i] + parts[j] != merged:
                continue
            if not gap:
                gap = next(gaps)
                continue
            gap -= 1
            parts[i], parts[j] = merged, ""
            after[i] = right = after[j]
            if right < size:
                before[right] = i
                if (pair := merged + parts[right]) in order:
                    heappush(agenda, order[pair] + i)
            left = before[i]
            if left >= 0 and (pair := parts[left] + merged) in order:
                heappush(agenda, order[pair] + left)
        return [p for p in parts if p], gap

    def _segment_short(self, word: str, gap: int, gaps: Iterator[int]) -> tuple[list[str], int]:
        """The same by looking through all merges for the best one each time, which is faster for a short word."""
        rank, merges = self.rank.get, self.merges
        none = len(merges)
        parts = list(word)
        agenda = list(map(rank, map(add, word, word[1:]), repeat(none)))
        while agenda and (best := min(agenda)) != none:
            i = agenda.index(best)
            if not gap:
                gap = next(gaps)
                agenda[i] = none
                continue
            gap -= 1
            parts[i] = merged = merges[best]
            del parts[i + 1], agenda[i]
            if i < len(agenda):
                agenda[i] = rank(merged + parts[i + 1], none)
            if i:
                agenda[i - 1] = rank(parts[i - 1] + merged, none)
        return parts, gap

    def _ids(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.packed.__getitem__, pieces))

    def _vary(self, word: str, gap: int, gaps: Iterator[int]) -> tuple[bytes, int]:
        """The ids of a word in which a merge is skipped after ``gap`` others, and what is left of the last gap."""
        following = next(gaps)
        found = self.known.get((word, gap))
        if found and found[0] <= following:
            return found[1], following - found[0]
        segment = self.segment if len(word) > LONGEST_KEPT else self._segment_short
        pieces, left = segment(word, gap, chain((following,), gaps))
        ids = self._ids(pieces)
        after = len(word) - len(pieces) - gap
        if after < following and len(word) <= LONGEST_KEPT:  # no second skip
            if len(self.known) >= MOST_WORDS:
                self.known.clear()
            self.known[word, gap] = after, ids
        return ids, left

    def _encode_part(self, part: str, gap: int, gaps: Iterator[int]) -> tuple[list[bytes], int]:
        """The ids of a space and ``part``, which has no space marks, in pieces of bytes, and what is left of the last gap."""
        ids = np.array(self.model.encode(part), "<i4") if part else np.frombuffer(self._ids([SPACE]), "<i4")
        plain, found = ids.tobytes(), []
        # no piece has a space after another character, so words are merged each by itself
        first = self.opens[ids]
        first[1:] &= ~self.closes[ids[:-1]]
        first[:1] = True
        starts = [*np.flatnonzero(first).tolist(), len(ids)]
        merges = np.append(0, np.cumsum(self.merged[ids]))[starts].tolist()
        chars = np.append(0, np.cumsum(self.chars[ids]))[starts].tolist()
        part = SPACE + part.replace(" ", SPACE)
        at = 0
        while (skipped := bisect_right(merges, merges[at] + gap) - 1) < len(starts) - 1:
            found.append(plain[4 * starts[at] : 4 * starts[skipped]])
            gap -= merges[skipped] - merges[at]
            at = skipped + 1
            varied, gap = self._vary(part[chars[skipped] : chars[at]], gap, gaps)
            found.append(varied)
        found.append(plain[4 * starts[at] :])
        return found, gap - merges[-1] + merges[at]

    def encode(self, text: str) -> np.ndarray:
        found: list[bytes] = []
        gaps = self._gaps(text)
        gap = next(gaps)
        mark = np.array([self.byte_ids[b] for b in SPACE.encode()], "<i4").tobytes()
        for i, part in enumerate((" " + text).split(SPACE) if text else []):  # a text's own space marks are kept as bytes
            start, space, rest = part.partition(" ")
            if i:
                pieces, gap = self.segment(start, gap, gaps)
                found += mark, self._ids(pieces)
            if space:
                ids, gap = self._encode_part(rest, gap, gaps)
                found += ids
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode()[1:]


@functools.cache
def piece_codec(path: str, dropout: float, seed: int) -> PieceCodec:
    """The worker's own codec."""
    return PieceCodec(path, dropout, seed)


def encode_documents(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """(doc_id, token_ids, text) of each row of ``docs``, the text decoded from the ids.

    A null text gives null, an empty one no ids; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path, dropout, seed)
        for batch in batches:
            ids = [codec.encode(text.as_py()) if text.is_valid else None for text in batch["text"]]
            texts = [None if own is None else codec.decode(own) for own in ids]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())], names=["doc_id", "token_ids", "text"]
            )
        codec.known.clear()  # an idle worker would hold it

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, token_ids array<int>, text string")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with the text that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path, 0.0, 0)
        for batch in batches:
            texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, text string")
