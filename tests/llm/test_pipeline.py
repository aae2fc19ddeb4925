"""The corpus pipeline on whole, odd and empty tables, and columns whose names operators use themselves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from storemetrics.llm import language_id, substring_dedup, toxicity
from storemetrics.llm.queries import read_table

CLASHING = "_range string, n_words string, removed int, lang_pred string, toxicity string, row int, id int, text_hash int, `a.b` int"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"
OWN = ("r", "w", 1, "p", "t", 2, 3, 4, 5)


def staged(spark, folder, docs):
    """What each stage returns, written and read again."""
    found = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        found.append(docs)
    return found


@pytest.fixture()
def tables(spark, tmp_path):
    """Makes documents and labels of made-up texts, each twice, some with a passage that others share."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=30))

    def make(languages: list[str | None], count: int = 60):
        texts = [" ".join(rng.choices(words, k=80)) + (f" {passage}" if i % 3 == 0 else "") for i in range(count)]
        rows = [(i, t, languages[i % len(languages)], "s", len(t), *OWN) for i, t in enumerate(texts)] * 2
        rows += [(1000, None, "aa", None, None, *OWN), (1001, "", "aa", "s", 0, *OWN), (1002, "12 !", None, "s", 4, *OWN)] if count else []
        docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(i, 1, 0) for i in range(0, count, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path), read_table(spark, str(tmp_path), "documents")

    return make


@pytest.mark.parametrize("languages", [["aa"], [None]])
def test_stages_keep_columns_and_clean_documents(spark, tables, languages):
    folder, docs = tables(languages)
    *filtered, packed = staged(spark, folder, docs)
    for result in filtered:
        assert result.schema == docs.schema
        assert {tuple(r)[5:] for r in result.collect()} == {OWN}
    toxic, known, single, cut = ({r.doc_id: r for r in x.collect()} for x in filtered)
    assert len(toxic) == 63 and filtered[0].count() == docs.count()
    assert known.keys() == set(range(60)) == single.keys()  # a text without a letter is in no language
    assert filtered[2].count() == 60
    assert {i for i in cut if cut[i].text != single[i].text} == set(range(3, 60, 3))
    assert all(r.n_chars == len(r.text) for r in cut.values())
    assert {r.doc_id for r in packed.collect()} == set(range(60))


def test_empty_tables_pass_through(spark, tables):
    folder, docs = tables(["aa"], 0)
    assert [x.count() for x in staged(spark, folder, docs)] == [0] * 5


def test_repeated_keys_and_nulls(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 0


def test_operators_return_own_columns_unchanged(spark, tables):
    _, docs = tables(["aa"])
    for result, added in (
        (language_id.identify_languages(docs, language_id.learn_languages(docs)), {"lang_pred"}),
        (toxicity.score_toxicity(docs, None), {"toxicity"}),
        (substring_dedup.remove_repeated_passages(docs), {"text", "n_words", "removed"}),
    ):
        own = [F.col(f"`{c}`") for c in docs.columns if c not in added]
        assert result.select(own).exceptAll(docs.select(own)).isEmpty() and result.count() == docs.count()
        assert len(set(result.columns)) == len(result.columns)
