"""Language identification of documents by character models of each language.

The models are counted from every labelled document and hold every sequence of
characters in them, so they grow until all that a language uses are known.  A
text gets the language with the lowest cross-entropy per character.  How far that language must lead,
and how high its cross-entropy may be, is calibrated on every different labelled text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.char_models import CharModels, sequences
from storemetrics.llm.columns import others

UNKNOWN = "und"
#: Sharpnesses of the score that are tried.
SHARPNESSES = 2.0 ** np.arange(-3, 5)
#: Characters of a language counted before they are summed; a worker needs some 40 bytes for each.
BLOCK = 1 << 20
#: Deviations from its language's usual cross-entropy beyond which a text is rejected.
REJECT_DEVIATIONS = 8.0
#: Least deviation in nats per character; texts in two known languages stay within eight of it.
LEAST_DEVIATION = 0.2


@dataclass
class LanguageModel:
    models: CharModels
    sharpness: float = 1.0  # of the score: how much a lead of one nat per character tells, by root of length
    usual: np.ndarray | None = None  # mean cross-entropy of each language's own documents
    spread: np.ndarray | None = None  # its standard deviation times the root of the length
    floor: np.ndarray | None = None  # its standard deviation among long documents

    def score(self, length: int, entropy: np.ndarray) -> tuple[int, float, bool]:
        """The best language's number, how sure it is (0 to 1), and whether the text is in no known language."""
        best = int(entropy.argmin())
        lead = (entropy[best] - entropy) * self.sharpness * np.sqrt(length)
        sure = float(1 / np.exp(np.maximum(lead, -700)).sum())
        if self.usual is None:
            return best, sure, False
        deviation = self.floor[best] + self.spread[best] / np.sqrt(length)
        return best, sure, bool(entropy[best] > self.usual[best] + REJECT_DEVIATIONS * deviation)


def count_sequences(labelled: DataFrame) -> DataFrame:
    """(lang, packed, n): how often each language's texts have each four characters in a row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def add_up(lang: str) -> None:
            packed, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            if lang in totals:
                both = np.concatenate([totals[lang][0], packed])
                packed, at = np.unique(both, return_inverse=True)
                n = np.bincount(at, np.concatenate([totals[lang][1], n])).astype(np.int64)
            totals[lang] = packed, n
            sizes[lang] = 0

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                found = sequences(text.as_py())
                waiting[lang].append(found)
                sizes[lang] += len(found)
                if sizes[lang] > BLOCK:
                    add_up(lang)
        for lang in list(waiting):
            add_up(lang)
        for lang, (packed, n) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n)), pa.array(packed.view(np.int64)), pa.array(n, pa.int64())],
                names=["lang", "packed", "n"],
            )

    found = labelled.select("lang", "text").mapInArrow(count, "lang string, packed long, n long")
    return found.groupBy("lang", "packed").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame) -> LanguageModel | None:
    """Learn from every row of ``docs`` with text and lang; None if there is none."""
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    table = count_sequences(labelled).select("lang", "packed", "n").toArrow()
    if not table.num_rows:
        return None
    names = sorted(set(table["lang"].to_pylist()))
    language = np.array([names.index(x) for x in table["lang"].unique().to_pylist()])[
        table["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    ]
    model = LanguageModel(CharModels.fit(names, language, table["packed"].to_numpy().view(np.uint64), table["n"].to_numpy()))
    _calibrate(model, labelled)
    return model


def _scored_texts(labelled: DataFrame, model: LanguageModel) -> DataFrame:
    """Every different text of each language once: its length, the cross-entropy in its own language, and the loss at each sharpness."""
    names, losses = model.models.languages, [f"loss_{i}" for i in range(len(SHARPNESSES))]
    shared = labelled.sparkSession.sparkContext.broadcast(model.models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                length, entropy = shared.value.cross_entropies(text.as_py())
                own = entropy[names.index(lang)]
                lead = (entropy - own) * np.sqrt(length)
                rows.append((length, own, *np.log(np.exp(np.minimum(-SHARPNESSES[:, None] * lead, 50)).sum(1))))
            scores = np.array(rows, float).reshape(len(rows), 2 + len(losses))
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["digest"], *map(pa.array, scores.T)], names=["lang", "digest", "length", "own", *losses])

    # copies are told by their digests, so no text is shuffled
    scored = labelled.select("lang", "text", F.unhex(F.sha2("text", 256)).alias("digest")).mapInArrow(
        run, "lang string, digest binary, " + ", ".join(f"{c} double" for c in ("length", "own", *losses))
    )
    return scored.where("length > 0").dropDuplicates(["lang", "digest"])


def _calibrate(model: LanguageModel, labelled: DataFrame) -> None:
    names = model.models.languages
    weighted = F.col("length") * F.col("own")
    found = (
        _scored_texts(labelled, model)
        .groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("texts"),
            F.sum("length").alias("length"),
            F.sum(weighted).alias("total"),
            F.sum(weighted * F.col("own")).alias("squares"),
            F.array(*(F.sum(f"loss_{i}") for i in range(len(SHARPNESSES)))).alias("losses"),
        )
        .collect()
    )
    if found:
        model.sharpness = float(SHARPNESSES[np.sum([r["losses"] for r in found], axis=0).argmin()])
    model.usual, model.spread, model.floor = np.full(len(names), np.inf), np.zeros(len(names)), np.zeros(len(names))
    for r in found:
        i = names.index(r["lang"])
        model.usual[i] = r["total"] / r["length"]
        off = max(0.0, r["squares"] - r["total"] * model.usual[i])
        model.floor[i] = max(LEAST_DEVIATION, np.sqrt(off / r["length"]))
        model.spread[i] = max(1.0, np.sqrt(off / r["texts"]))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1) and lang_rejected.

    Columns of these names in ``docs`` are replaced; the others come back
    unchanged.  Only ``text`` is looked at.  A text that is null or has no
    letter is ``und`` with score 0 and rejected.  If no language is known, the
    others are ``und`` too but not rejected, as nothing speaks against them.
    A rejected text with letters keeps the nearest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for text in texts:
            length, entropy = known.models.cross_entropies(text) if known else (len(sequences(text or "")), None)
            if length and known:
                best, sure, rejected = known.score(length, entropy)
                rows.append((known.models.languages[best], sure, rejected))
            else:
                rows.append((UNKNOWN, 0.0, not length))
        return pd.DataFrame(rows, columns=["lang_pred", "lang_score", "lang_rejected"])

    added = ("lang_pred", "lang_score", "lang_rejected")
    return docs.select(*others(docs, *added), predict("text").alias("lang_found")).select(
        *others(docs, *added), *(F.col("lang_found")[name].alias(name) for name in added)
    )
