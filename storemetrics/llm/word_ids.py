"""Token ids of whole texts, found word by word.

The tokenizer never joins characters across a space or a line break, so the
ids of a text are those of its words in order.  Words repeat, so each task
keeps the ids it has found; the store is emptied when full, which costs time
but changes no result.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from tokenizers import Tokenizer

MOST_WORDS = 1_000_000

#: A run of Latin letters that lower-casing maps one to one, then punctuation.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įĲ-ňŊ-ſ]+)([.,;:!?]*)")


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(printable))
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Maps a word to its token ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.marks: dict[str, bytes] = {}
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = np.array(ids, "<u4").tobytes()
        elif plain[2] or not plain[1].islower():
            found = self[plain[1].lower()] + (self._mark(plain[2]) if plain[2] else b"")
        else:
            text = word.encode().decode("latin-1").translate(self.letters)
            found = np.array([token.id for token in self.model.tokenize(text)], "<u4").tobytes()
        if len(self) >= MOST_WORDS:
            self.clear()
            self[""] = b""
        self[word] = found
        return found

    def _mark(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = np.array(self.tokenizer.encode(marks, add_special_tokens=False).ids, "<u4").tobytes()
        return self.marks[marks]

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null."""
        return b"".join(map(self.__getitem__, _words(text)))

    def count(self, text: str | None) -> int:
        return sum(map(len, map(self.__getitem__, _words(text)))) // 4


def _words(text: str | None) -> list[str]:
    return text.replace("\n", " ").split(" ") if text else []


@functools.cache
def _tokenizer(path: str) -> Tokenizer:
    """The worker's own tokenizer; stores of words are not kept beyond a task, as idle workers would hold them."""
    return Tokenizer.from_file(path)
