"""Interpolated Kneser-Ney models of character sequences, one per language.

A text is a run of lower-case letters with one space between words.  A model
set knows sequences of one to four characters, packed into 64 bits.  Each
order is an ascending array of sequences with a row of log-probabilities, one per
language, so a single search serves every language.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

import numpy as np

ORDER = 4
SPACE = 0x20
#: Texts are read in pieces of so many characters.
BLOCK = 1 << 18


@functools.cache
def _letters() -> np.ndarray:
    """What each code point counts as: itself if it is a letter, else a space."""
    table = np.fromiter((i if chr(i).isalpha() else SPACE for i in range(0x10000)), np.uint32)
    return np.append(table, 0xFFFF).astype(np.uint64)


def sequences(text: str) -> np.ndarray:
    """Every four characters of ``text`` in a row, packed; none if it has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _letters()[np.minimum(codes, 0x10000)]
    space = chars == SPACE
    chars = chars[~(space & np.concatenate([[True], space[:-1]]))]
    if not len(chars):
        return np.zeros(0, np.uint64)
    end = [] if chars[-1] == SPACE else [SPACE]
    chars = np.concatenate([[SPACE] * (ORDER - 1), chars, end]).astype(np.uint64)
    count = len(chars) - ORDER + 1
    packed = np.zeros(count, np.uint64)
    for i in range(ORDER):
        packed = packed << np.uint64(16) | chars[i : i + count]
    return packed


def _tail(packed: np.ndarray, order: int) -> np.ndarray:
    return packed & np.uint64((1 << 16 * order) - 1)


@dataclass
class Sequences:
    """Packed sequences in ascending order with a row of values, one per language."""

    packed: np.ndarray
    rows: np.ndarray

    def find(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each sequence is, and whether it is there."""
        at = np.minimum(np.searchsorted(self.packed, packed), len(self.packed) - 1)
        return at, self.packed[at] == packed


@dataclass
class CharModels:
    """languages[i] is the language of column i."""

    languages: list[str]
    known: list[Sequences] = field(default_factory=list)  # log-probability of the last character, by order
    backoff: list[Sequences] = field(default_factory=list)  # log of what a context leaves to the next lower order
    unseen: float = -np.log(0x10000)

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, packed: np.ndarray, counts: np.ndarray) -> CharModels:
        """From how often each language has each sequence of four characters."""
        models = cls(languages)
        tables = [(language, packed, counts.astype(float))]
        for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters before a sequence
            language, packed, _ = tables[-1]
            pairs, before = np.unique(np.stack([language.astype(np.uint64), _tail(packed, order)]), axis=1, return_counts=True)
            tables.append((pairs[0].astype(np.int64), pairs[1], before.astype(float)))
        for order, (language, packed, counts) in enumerate(reversed(tables), 1):
            models._add(order, language, packed, counts)
        return models

    def _add(self, order: int, language: np.ndarray, packed: np.ndarray, counts: np.ndarray) -> None:
        grams, gram = np.unique(packed, return_inverse=True)
        contexts, context = np.unique(grams >> np.uint64(16), return_inverse=True)
        once, twice = (np.bincount(language[counts == n], minlength=len(self.languages)) + 1.0 for n in (1, 2))
        discount = np.clip(once / (once + 2 * twice), 0.1, 0.9)
        table = np.zeros((len(grams), len(self.languages)))
        table[gram, language] = counts
        total = np.zeros((len(contexts), len(self.languages)))
        np.add.at(total, context, table)
        left = np.zeros_like(total)
        np.add.at(left, context, np.minimum(table, discount))
        share = np.where(total > 0, left / np.maximum(total, 1), 1.0)
        lower = np.exp(self._log_likelihoods(grams, order - 1))
        own = np.maximum(table - discount, 0) / np.maximum(total, 1)[context]
        self.backoff.append(Sequences(contexts, np.log(share).astype(np.float32)))
        self.known.append(Sequences(grams, np.log(own + share[context] * lower).astype(np.float32)))

    def _log_likelihoods(self, packed: np.ndarray, order: int) -> np.ndarray:
        """Of the last character of each sequence after the order - 1 before it, by language."""
        if order == 0:
            return np.full((len(packed), len(self.languages)), self.unseen, np.float32)
        packed = _tail(packed, order)
        at, there = self.known[order - 1].find(packed)
        found = self.known[order - 1].rows[at]
        missing = np.flatnonzero(~there)
        if len(missing):
            rest = packed[missing]
            at, there = self.backoff[order - 1].find(rest >> np.uint64(16))
            left = np.where(there[:, None], self.backoff[order - 1].rows[at], 0)
            found[missing] = left + self._log_likelihoods(rest, order - 1)
        return found

    def cross_entropies(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of characters scored and the mean nats per character, by language."""
        packed = sequences(text or "")
        total = np.zeros(len(self.languages))
        for at in range(0, len(packed), BLOCK):
            # repeats are looked up once, and in ascending order one search ends near the next
            different, times = np.unique(packed[at : at + BLOCK], return_counts=True)
            total -= times @ self._log_likelihoods(different, ORDER)
        return len(packed), total / max(1, len(packed))
