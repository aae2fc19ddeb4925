"""Toxicity of documents by a lexicon learned from labelled ones.

The lexicon holds words and stems that set toxic documents apart.  Misspelled
forms are found too, unless clean documents use them.  The words around a find
say whether it is abuse or a quotation of it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.columns import others
from storemetrics.llm.fuzzy_lexicon import FuzzyLexicon, Term
from storemetrics.plans.jobs import shared_folder

STEM_LENGTHS = range(4, 9)
LEAST_PRECISION = 0.8
#: Terms that may get into the lexicon by chance, for each number of documents a term is in.
BY_CHANCE = 0.3
#: How many times the documents of its commonest continuation a stem must be in.
BRANCHING = 1.3
#: What one misspelling leaves of a term's evidence.
MISSPELLED = 0.1
#: What is left in a quotation of the toxicity that a term gives a text.
QUOTED = 0.3
#: Words looked at on either side of a find.
WINDOW = 6
#: Score from which a document counts as toxic.
REJECT_FROM = 0.7
MOST_WORDS = 500_000

#: Odds that a text is toxic before its terms are known.
ODDS = 0.05
#: Clean documents added to those that have a term, as none may be known.
UNSEEN = 0.05
SCHEMA = pa.schema([("term", pa.string()), ("before", pa.string()), ("clean", pa.int64())])

#: Stands for every word in the counts.
ALL_WORDS = ""
#: Begins words of clean documents in the counts that are more than a run of letters; they are no terms.
SPELLED = " "

#: Bits by which documents without a label are left out early, and how many Spark puts in one bitmap.
PLACES, BITMAP = 1 << 27, 1 << 15

LETTERS = re.compile(r"[^\W\d_]+")
AROUND = re.compile(r"^[\W_]+|[\W_]+$")
OPENING, CLOSING, ENDS = "\"'“„«‘‚»", "\"'”“»’‘«", ".,;:!?"
CLOSING_SET = frozenset(CLOSING)
REPORTING = frozenset(
    "said says wrote writes called calls quote quoted word term insult slur "
    "dit écrit appelé mot terme insulte sagte schrieb nannte wort zitat begriff dijo escribió llamó palabra término insulto".split()
)
DIRECT = frozenset("you your you're u ur du dich dein ihr tu toi vous ton votre tú eres usted vosotros".split())


def _terms(text: str) -> dict[str, str]:
    """The different words and stems (marked by a final *) of a text, with the word before the first of each."""
    found: dict[str, str] = {}
    before = ""
    for word in LETTERS.findall(text.lower()):
        if word not in found:
            found[word] = before
            for n in STEM_LENGTHS:
                if len(word) > n:
                    found.setdefault(f"{word[:n]}*", before)
        before = word
    return found


def _forms(written: str) -> set[str]:
    """What to look up for a word as written: its runs of letters, and all of it, as a digit or sign can stand for a letter."""
    written = written.lower()
    return {*LETTERS.findall(written), AROUND.sub("", written)} - {""}


def _mostly_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is in ``ids``, and a few others: a document stays if the hash of its id is one of theirs."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    bitmaps = (
        ids.select(place.alias("place"))
        .groupBy(F.floor(F.col("place") / BITMAP).alias("number"))
        .agg(F.bitmap_construct_agg(F.col("place") % BITMAP).alias("bits"))
    )
    taken = np.zeros((PLACES // BITMAP, BITMAP // 8), np.uint8)
    for number, bits in bitmaps.collect():
        taken[number] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(taken.ravel())

    @F.pandas_udf("boolean")
    def is_taken(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return docs.where(is_taken(place))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> FuzzyLexicon | None:
    """Learn from documents (doc_id, text) whose label (doc_id, toxic) is 0 or 1; None if none is toxic.

    Every different text is used once; it is toxic if any of its labels says so.
    """
    shared_folder(docs.sparkSession)
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest")).where("text is not null and doc_id is not null")
    # texts are much larger than their digests, so the labels are settled first and each text is moved once
    chosen = (
        texts.select("doc_id", "digest")
        .join(known, "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .checkpoint()
    )
    size = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if not size.get(1):
        return None
    labelled = _mostly_in(texts, chosen).join(chosen, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"]).select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"term": list(clean), "before": [None] * len(clean), "clean": list(clean.values())}, SCHEMA)

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                found = _terms(text.as_py())
                clean[ALL_WORDS] += 0 if toxic else len(LETTERS.findall(text.as_py()))
                if toxic:
                    yield pa.RecordBatch.from_pydict(
                        {"term": list(found), "before": list(found.values()), "clean": [0] * len(found)}, SCHEMA)
                else:
                    clean.update(found.keys())
                    clean.update({SPELLED + form for word in set(text.as_py().split()) for form in _forms(word) if not form.isalpha()})
                if len(clean) > MOST_WORDS:
                    yield counted()
                    clean.clear()
        yield counted()

    # Copies of a toxic document repeat the word before a term; where terms are used anew it varies.
    counts = (
        labelled.mapInArrow(count, "term string, before string, clean long")
        .groupBy("term")
        .agg(F.count_distinct("before").alias("toxic"), F.sum("clean").alias("clean"))
        .persist()
    )
    both = F.col("toxic") + F.col("clean")
    rivals = {r["n"]: r["terms"] for r in counts.where(~F.col("term").startswith(SPELLED)).groupBy(both.alias("n")).agg(F.count("*").alias("terms")).collect()}
    telling = counts.where((F.col("toxic") > 1) & (F.col("toxic") >= LEAST_PRECISION * both))
    rate = size[1] / sum(size.values())
    # many terms are in equally many documents, so the test is made once for each pair of numbers
    sure = [
        (r["toxic"], r["clean"])
        for r in telling.select("toxic", "clean").distinct().collect()
        if rivals[r["toxic"] + r["clean"]] * _chance(r["toxic"], r["toxic"] + r["clean"], rate) <= BY_CHANCE
    ]
    passed = docs.sparkSession.createDataFrame(sure, "toxic long, clean long")
    candidates = {r["term"]: (r["toxic"], r["clean"]) for r in telling.join(F.broadcast(passed), ["toxic", "clean"]).collect()}
    words = counts.where(F.col("term") == ALL_WORDS).first()["clean"] + 1
    terms = [
        Term(t.rstrip("*"), t.endswith("*"), candidates[t][0] / size[1], (candidates[t][1] + UNSEEN) / words, _edits(t))
        for t in _choose(candidates)
    ]
    lexicon = FuzzyLexicon(terms)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = {number for term in batch["term"] for edits, number in lexicon.matches(term.as_py().removeprefix(SPELLED)) if edits}
            yield pa.RecordBatch.from_arrays([pa.array(close, pa.int32())], names=["term"])

    clean_words = counts.where((F.col("clean") > 0) & (F.col("term") != ALL_WORDS) & ~F.col("term").endswith("*")).select("term")
    clean_words = clean_words.coalesce(docs.sparkSession.sparkContext.defaultParallelism)  # each task works out the lexicon's steps anew
    ambiguous = {r["term"] for r in clean_words.mapInArrow(near, "term int").distinct().collect()}
    counts.unpersist()
    return FuzzyLexicon([replace(t, edits=0) if i in ambiguous else t for i, t in enumerate(terms)])


def _edits(term: str) -> int:
    """Misspellings to allow, if no clean document has words that close to the term."""
    return 0 if term.endswith("*") or len(term) < 5 else 1 if len(term) < 9 else 2


def _chance(toxic: int, documents: int, rate: float) -> float:
    """How likely a term is in so many toxic documents if it has nothing to do with toxicity."""
    if rate == 1:
        return 1.0
    chance = 0.0
    for k in range(toxic, documents + 1):
        ways = math.lgamma(documents + 1) - math.lgamma(k + 1) - math.lgamma(documents - k + 1)
        exactly = math.exp(ways + k * math.log(rate) + (documents - k) * math.log1p(-rate))
        chance += exactly
        if k > rate * documents and exactly <= 1e-17 * chance:  # the rest is less still
            break
    return chance


def _choose(candidates: dict[str, tuple[int, int]]) -> list[str]:
    """The words, and the stems that continue in many ways, without the stems that a chosen one covers.

    Words stay beside their stem, as only words are found misspelled.
    """
    continued: Counter[str] = Counter()
    for term, (toxic, _) in candidates.items():
        word = term.rstrip("*")
        for n in STEM_LENGTHS:
            if n < len(word):
                continued[f"{word[:n]}*"] = max(continued[f"{word[:n]}*"], toxic)
    stems = {t for t, (toxic, _) in candidates.items() if t.endswith("*") and toxic >= BRANCHING * continued[t]}
    covered = {t for t in stems if any(f"{t[:n]}*" in stems for n in STEM_LENGTHS if n < len(t) - 1)}
    return sorted(t for t in candidates if t not in covered and (t in stems or not t.endswith("*")))


class _Finds(dict):
    """Maps a word as written to (term number, edits), or None."""

    def __init__(self, lexicon: FuzzyLexicon):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[int, int] | None:
        finds = filter(None, map(self.lexicon.find, _forms(word)))
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = found = min(finds, key=lambda f: (f[1], f[0]), default=None)
        return found


def _is_quotation(words: list[str], at: int) -> bool:
    """Whether quotation marks enclose the find and the words around it report rather than address."""
    before, after = words[max(0, at - WINDOW) : at + 1], words[at : at + WINDOW + 1]
    if not any(w[0] in OPENING for w in before) or not any(w.rstrip(ENDS)[-1:] in CLOSING_SET for w in after):
        return False
    near = [w.strip(OPENING + CLOSING + ENDS).lower() for w in before[:-1] + after[1:]]
    return sum(w in REPORTING for w in near) + 1 > sum(w in DIRECT for w in near)


def score_toxicity(docs: DataFrame, lexicon: FuzzyLexicon | None) -> DataFrame:
    """``docs`` with toxicity (0 to 1), the chance that some term in the text is meant as abuse.

    A column of that name in ``docs`` is replaced; the others come back unchanged.

    Only ``text`` is looked at.  Texts without a term, null and empty ones
    included, have a low score, as have all texts if there is no lexicon.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon or FuzzyLexicon([]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finds = _Finds(shared.value)
        for texts in batches:
            yield pd.Series([_score(text, finds) for text in texts], dtype="float64")

    return docs.select(*others(docs, "toxicity"), score("text").alias("toxicity"))


def _score(text: str | None, finds: _Finds) -> float:
    words = text.split() if text else []
    found = list(map(finds.__getitem__, words))
    meant: dict[int, float] = {}
    quoted: dict[int, float] = {}
    if any(found):
        for at, find in enumerate(found):
            if find:
                number, edits = find
                term = finds.lexicon.terms[number]
                # a long clean text is likelier to have the term by chance
                evidence = math.log1p(MISSPELLED**edits * term.toxic / (term.clean * len(words)))
                into = quoted if _is_quotation(words, at) else meant
                into[number] = max(evidence, into.get(number, 0))
    abuse = _probability(sum(meant.values()))
    return abuse + QUOTED * (_probability(sum((quoted | meant).values())) - abuse)


def _probability(evidence: float) -> float:
    return 1 / (1 + math.exp(-evidence) / ODDS)
