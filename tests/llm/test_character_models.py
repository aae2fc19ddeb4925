"""Character models and misspelled terms against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from storemetrics.llm import language_id
from storemetrics.llm.char_models import ORDER, CharModels, Sequences, sequences
from storemetrics.llm.fuzzy_lexicon import FuzzyLexicon, Term

UNSEEN = 1 / 0x10000


def padded(text: str) -> str:
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    return " " * (ORDER - 1) + " ".join(letters.split()) + " " if letters.split() else ""


class PlainKneserNey:
    """Interpolated Kneser-Ney on one language's texts, by dictionaries."""

    def __init__(self, texts: list[str]):
        grams = [t[i : i + ORDER] for t in map(padded, texts) for i in range(len(t) - ORDER + 1)]
        self.counts = {ORDER: Counter(grams)}
        for n in range(ORDER - 1, 0, -1):
            self.counts[n] = Counter(g[1:] for g in self.counts[n + 1])
        self.discount, self.after = {}, {n: defaultdict(dict) for n in self.counts}
        for n, counts in self.counts.items():
            once, twice = (1 + sum(c == k for c in counts.values()) for k in (1, 2))
            self.discount[n] = min(0.9, max(0.1, once / (once + 2 * twice)))
            for gram, c in counts.items():
                self.after[n][gram[:-1]][gram[-1]] = c

    def chance(self, gram: str) -> float:
        n = len(gram)
        if not n:
            return UNSEEN
        lower = self.chance(gram[1:])
        after = self.after[n].get(gram[:-1])
        if not after:
            return lower
        total, discount = sum(after.values()), self.discount[n]
        return max(after.get(gram[-1], 0) - discount, 0) / total + sum(min(c, discount) for c in after.values()) / total * lower

    def cross_entropy(self, text: str) -> float:
        text = padded(text)
        chances = [self.chance(text[i : i + ORDER]) for i in range(len(text) - ORDER + 1)]
        return -sum(map(math.log, chances)) / len(chances)


def test_models_match_plain_kneser_ney(spark):
    rng = random.Random(9)
    letters = {"aa": "abcdeé ", "bb": "cdefgß "}  # made-up languages
    texts = {k: ["".join(rng.choices(v, k=rng.randint(20, 200))) for _ in range(30)] for k, v in letters.items()}
    texts["aa"].append("zq")  # seen once
    model = language_id.learn_languages(spark.createDataFrame([(t, k) for k, v in texts.items() for t in v], "text string, lang string"))
    plain = [PlainKneserNey(texts[k]) for k in model.models.languages]
    for text in ["abc de", "zq zq", "Xyz 12 é", "fg ß!", texts["bb"][0], "abc de é " * 30_000]:
        assert model.models.cross_entropies(text)[1] == pytest.approx([p.cross_entropy(text) for p in plain], rel=1e-4)


def test_repeats_in_a_text_are_looked_up_once(monkeypatch):
    packed, times = np.unique(sequences("ab ab abc"), return_counts=True)
    models = CharModels.fit(["aa"], np.zeros(len(packed), int), packed, times)
    looked_up, find = [], Sequences.find
    monkeypatch.setattr(Sequences, "find", lambda self, packed: looked_up.append(len(packed)) or find(self, packed))
    length, entropy = models.cross_entropies("ab " * 1000)
    assert length == 3000 and looked_up == [5]  # the text's first two sequences are padded
    assert entropy == pytest.approx(PlainKneserNey(["ab ab abc"]).cross_entropy("ab " * 1000), rel=1e-4)
    assert [models.cross_entropies(text)[0] for text in (None, "", "12 !")] == [0, 0, 0]


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_matches_plain_edit_distance():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcd"), rng.integers(5, 9))) for _ in range(60)]
    allowed = {w: i % 3 for i, w in enumerate(words)}
    lexicon = FuzzyLexicon([Term(w, False, 0.5, 0.1, n) for w, n in allowed.items()])
    for word in ["".join(rng.choice(list("abcde"), rng.integers(4, 10))) for _ in range(400)] + words:
        want = {(edits_between(word, t.text)) for t in lexicon.terms if edits_between(word, t.text) <= t.edits}
        assert {edits for edits, _ in lexicon.matches(word)} >= ({min(want)} if want else set())
        assert all(edits_between(word, lexicon.terms[n].text) == edits <= lexicon.terms[n].edits for edits, n in lexicon.matches(word))
