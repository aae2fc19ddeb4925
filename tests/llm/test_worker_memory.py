"""Memory that a Python worker takes for a batch of rows; the texts are made up."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa
import pytest

from storemetrics.llm import language_id, packing


@pytest.fixture
def task(spark, monkeypatch):
    """Calls ``build`` with a table of no rows and returns what it runs in the workers."""
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    found = []
    plain = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, *rest: found.append(run) or plain(self, run, *rest))

    def capture(build):
        build(docs)
        return found.pop()

    return capture


def peak(run, batch: pa.RecordBatch) -> int:
    tracemalloc.start()
    try:
        for _ in run(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_languages_are_counted_in_little_memory(task):
    batch = pa.record_batch({"lang": ["en"] * 400, "text": ["some plain words " * 600] * 400})
    assert peak(task(language_id.count_sequences), batch) < 60 << 20


def test_packing_holds_the_tokens_of_few_documents(task):
    encode = task(lambda docs: packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    batch = pa.record_batch({"doc_id": range(5000), "text": ["some plain words " * 100] * 5000})
    found = list(encode(iter([batch])))
    assert sum(b.num_rows for b in found) == 5000
    assert max(b.nbytes for b in found) < 2 << 20
