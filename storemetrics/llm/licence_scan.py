"""Licence notices in documents, by an index of the notices' rare words with their positions.

The index holds, for every phrase that a notice must have, the word that the
fewest documents use.  A document's own rare licence words are looked up in it.
Each hit says where the notice would begin.  Where all of its phrases agree on
that, give or take some inserted words, the phrases are compared word by word.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.plain_words import spaced_words

#: The labels of common licences, each with notices.  Every notice is given by
#: the phrases it must have, in order, with an ellipsis for the words between.
NOTICES = {
    "agpl": ["gnu affero general public license"],
    "apache": [
        "apache license",
        "you may not use this file except in compliance with the license ... software distributed under the license is distributed on an as is basis",
    ],
    "bsd": [
        "bsd license",
        "redistribution and use in source and binary forms ... redistributions of source code must retain the above copyright notice",
    ],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"],
    "cc0": ["cc0", "creative commons zero"],
    "isc": ["isc license", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["lesser general public license", "library general public license"],
    "mit": [
        "mit license",
        "permission is hereby granted free of charge to any person obtaining a copy ... to deal in the software without restriction",
    ],
    "mpl": ["mozilla public license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}
GAP = "..."
#: Words that may be missing or inserted between the phrases of a notice.
SLACK = 60


@dataclass(frozen=True)
class Phrase:
    words: tuple[bytes, ...]
    rarest: int  # the place in it of the word that the fewest documents use


@dataclass(frozen=True)
class Notice:
    label: str
    phrases: tuple[Phrase, ...]
    rarity: float  # sum of the words' inverse document frequencies


def _phrases(notice: str) -> list[tuple[bytes, ...]]:
    return [tuple(spaced_words(part.encode()).split()) for part in notice.split(GAP)]


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and of those that have each word of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            found[b""] += len(batch)
            for text in batch["text"]:
                for word in vocabulary.intersection(spaced_words(text.as_py()).split()):
                    found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, n long")
    known = {bytes(r["word"]): r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return known.pop(b"", 0), known


class NoticeIndex:
    """Finds notices in the words of a text through their rarest words."""

    def __init__(self, notices: Mapping[str, list[str]], documents: int, frequencies: Mapping[bytes, int]):
        def rarity(word: bytes) -> float:
            return math.log((documents + 1) / (frequencies.get(word, 0) + 1))

        self.notices = []
        for label, texts in notices.items():
            for text in texts:
                phrases = _phrases(text)
                rarest = [max(range(len(p)), key=lambda i, p=p: rarity(p[i])) for p in phrases]
                self.notices.append(Notice(label, tuple(map(Phrase, phrases, rarest)), sum(rarity(w) for p in phrases for w in p)))
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)  # by rare word: notice and phrase
        for number, notice in enumerate(self.notices):
            for place, phrase in enumerate(notice.phrases):
                self.postings[phrase.words[phrase.rarest]].append((number, place))

    def find(self, words: list[bytes]) -> Iterator[tuple[Notice, int]]:
        """Every place at which a notice begins, by the number of its first word."""
        starts: dict[tuple[int, int], list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.postings:
                for number, place in self.postings[word]:
                    starts[number, place].append(at - self.notices[number].phrases[place].rarest)
        for (number, place), begins in starts.items():
            notice = self.notices[number]
            if place or any((number, other) not in starts for other in range(len(notice.phrases))):
                continue
            there = [[at for at in starts[number, k] if at >= 0 and tuple(words[at : at + len(p.words)]) == p.words] for k, p in enumerate(notice.phrases)]
            for begin in there[0]:
                end = begin + len(notice.phrases[0].words)
                for phrase, places in zip(notice.phrases[1:], there[1:], strict=True):
                    follows = bisect_left(places, end)
                    if follows == len(places) or places[follows] > end + SLACK:
                        break
                    end = places[follows] + len(phrase.words)
                else:
                    yield notice, begin


def scan_licences(docs: DataFrame, phrases: Mapping[str, str], notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """Find ``phrases`` (by label) and known licence notices in documents (doc_id, text).

    Returns for each row doc_id, n_words, places (label and first word, from 0,
    of every place of a phrase), notices (the same of every notice) and score:
    how unlikely it is, from 0 to 1, that the surest of them stands there by
    chance, judged by the words' rarity among all documents.  Null and empty
    texts have no words and score 0; other columns are ignored.
    """
    sought = {**{("phrase", label): [text] for label, text in phrases.items()}, **{("notice", label): texts for label, texts in notices.items()}}
    vocabulary = {word for texts in sought.values() for text in texts for phrase in _phrases(text) for word in phrase}
    index = NoticeIndex(sought, *document_frequencies(docs, vocabulary))
    found_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, scores = [], {"phrase": [], "notice": []}, []
            for text in batch["text"]:
                words = spaced_words(text.as_py()).split()
                hits = sorted(((*notice.label, at), notice.rarity) for notice, at in index.find(words))
                for kind, all_found in found.items():
                    all_found.append([{"label": label, "word": at} for (own, label, at), _ in hits if own == kind])
                sizes.append(len(words))
                by_chance = len(words) * math.exp(-max((rarity for _, rarity in hits), default=0))
                scores.append(1 / (1 + by_chance) if hits else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(x, found_type) for x in found.values()), pa.array(scores, pa.float64())],
                names=["doc_id", "n_words", "places", "notices", "score"],
            )

    kind = "array<struct<label: string, word: bigint>>"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, n_words long, places {kind}, notices {kind}, score double")
