"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once.  The high bits of the hash choose
one of the bins, which keeps its least value.  An empty bin takes the value of
the first filled bin in an order of its own (optimal densification), the same
order for every document.  Only the low bits of each value are stored, packed;
``likeness`` takes off the share of bins that agree by chance.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np

from storemetrics.llm.rolling import window_hashes, word_hashes

SHINGLE_WORDS = 5
BINS = 512
BITS = 4


@functools.cache
def _orders(bins: int) -> np.ndarray:
    """rank[i, j]: how late empty bin i looks at bin j."""
    return np.argsort(np.random.default_rng(1).random((bins, bins)), axis=1).argsort(axis=1).astype(np.int32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def fingerprint(text: str | None, bins: int = BINS, bits: int = BITS) -> str:
    """Hexadecimal fingerprint; a text of fewer than five words is one shingle, one without words all zeros."""
    words = word_hashes(text.encode().split()) if text else np.zeros(0, np.uint64)
    if not len(words):
        return "0" * (bins * bits // 4)
    hashes = _mixed(window_hashes(words, min(SHINGLE_WORDS, len(words))))
    shift = np.uint64(64 - (bins - 1).bit_length())
    where = (hashes >> shift).astype(np.int64)
    values = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(values, where, hashes & ((np.uint64(1) << shift) - np.uint64(1)))
    filled = np.zeros(bins, bool)
    filled[where] = True
    if not filled.all():
        sources, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
        chosen = sources[_orders(bins)[np.ix_(empty, sources)].argmin(axis=1)]
        values[empty] = _mixed(values[chosen] + empty.astype(np.uint64))
    low = (_mixed(values) & np.uint64((1 << bits) - 1)).astype(np.uint8)
    return np.packbits(np.unpackbits(low.reshape(-1, 1), axis=1)[:, 8 - bits :]).tobytes().hex()


def likeness(left: Iterable[str], right: Iterable[str], bits: int = BITS) -> np.ndarray:
    """Estimated share of common shingles, 0 to 1, of each pair of fingerprints."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8) for x in (left, right))
    if not len(a):
        return np.zeros(0)
    differs = np.unpackbits(a ^ b).reshape(len(left), -1, bits).any(axis=2)
    chance = 2.0**-bits
    return np.clip((1 - differs.mean(axis=1) - chance) / (1 - chance), 0, 1)
