"""Rabin-Karp hashes of every window of consecutive words."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd, so that multiplying by it modulo 2**64 loses nothing.
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of hashes[i:i + size] for every i that leaves room for it."""
    count = max(0, len(hashes) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for i in range(size):
        rolled = rolled * BASE + hashes[i : i + count]
    return rolled


def corpus_windows(texts: Iterable[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of several texts: each one's number of words, the hash of each window
    inside one text, and the position of its first word among all words."""
    found = [word_hashes(text.encode().split()) if text else np.zeros(0, np.uint64) for text in texts]
    counts = np.array([len(x) for x in found], np.int64)
    hashes = window_hashes(np.concatenate([np.zeros(0, np.uint64), *found]), size)
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= ends[: len(hashes)])
    return counts, hashes[starts], starts
