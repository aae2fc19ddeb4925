"""Clusters of vectors, licence notices and importance sampling against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from storemetrics.llm import centroid_clusters, importance_sampling, licence_scan, queries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, n_words string, `a.b` int"


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int, list[float | None] | None]]:
    rng = random.Random(2)
    found = [(i, [rng.gauss(0, 1) + 3 * (i % 5) for _ in range(64)]) for i in range(300)]
    found += [(400 + i, found[7][1]) for i in range(100)] + [(3000, found[8][1])] * 3
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [math.inf] + [1.0] * 63]
    return found + [(900 + i, v) for i, v in enumerate(odd)]


def test_clusters_match_plain_kmeans(spark, vectors, tmp_path):
    whole = {}
    for i, v in vectors:
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = np.array([math.floor(1024 * np.float32(x).item()) for x in v], object)
    rows = [i for i, _ in vectors if i in whole]
    first = sorted(rows, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:8]
    centroids = [whole[i] for i in first]

    def assign() -> dict[int, tuple[int, int]]:
        return {i: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(10):
        cluster = assign()
        for k in range(len(centroids)):
            mine = [whole[i] for i in rows if cluster[i][1] == k]
            if mine:
                centroids[k] = sum(mine) // len(mine)
    want = assign()
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.vector_clusters(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.distance, r.cluster) for r in got) == sorted((i, *want[i]) for i in rows)
    for r in got:
        assert r.inertia == sum(want[i][0] for i in rows)
        assert r.cluster_inertia == sum(want[i][0] for i in rows if want[i][1] == r.cluster)
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_search_drops_no_equally_near_centroid():
    rng = np.random.default_rng(4)
    rows, centroids = rng.integers(-2, 3, (500, 64)), rng.integers(-2, 3, (20, 64))
    centroids[9] = centroids[3]
    distances = ((rows[:, None] - centroids) ** 2).sum(2)
    cluster, squares = centroid_clusters.nearest(centroid_clusters.transform(rows), centroid_clusters.transform(centroids))
    assert (cluster == distances.argmin(1)).all() and (squares == 64 * distances.min(1)).all()


def test_no_vectors_give_no_clusters(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assigned, centroids = centroid_clusters.cluster_vectors(empty)
    assert assigned.collect() == [] and centroids == []
    with pytest.raises(Exception, match="64 bits"):
        centroid_clusters.cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<float>"))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts with licence lines in odd spellings among them."""
    rng = random.Random(3)
    words = ["by", "license", "general", "all", "rights", "Straße", "cc", "public", "9", "日本", "notice", *(f"w{i}" for i in range(300))]
    notes = ["CC-BY", "cc. by by", "GNU General\nPublic License", "all all rights_reserved", "Released under the MIT License.", "cc By-nc 4.0"]
    found: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \t.;"), (4, "cc by"), (None, "all rights reserved " * 30), (None, None)]
    found += [(10 + i, " ".join([*rng.choices(words, k=rng.randint(1, 90)), rng.choice(notes), *rng.choices(words, k=9)])) for i in range(120)]
    return [*found, (700, "x cc by " * 20_000), *((800 + i, found[9][1]) for i in range(20))]


def test_licence_phrases_match_a_plain_search(spark, texts, tmp_path):
    spark.createDataFrame([(i, t, "own", 1) for i, t in texts], DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    want = []
    for i, text in texts:
        words = words_of(text)
        found = [(at, label) for p, label in phrases.items() for at in range(len(words)) if tuple(words[at : at + len(p)]) == p]
        places = [at for at, _ in found]
        want.append((i, len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))))
    rows = queries.document_licences(spark, str(tmp_path)).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in rows)
    own = {r.doc_id: r for r in rows}
    for i, text in texts:
        labels = {*own[i].labels.split(",")} - {""}
        assert {*own[i].base_labels.split(",")} - {""} <= labels and 0 <= own[i].score <= 1
        assert ("mit" in labels) == ("mit license" in " ".join(words_of(text)))
        assert (own[i].score > 0) == bool(own[i].labels)


def test_notices_need_all_phrases_in_order(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of {} , to deal in the Software without restriction"
    whole, swapped = grant.format("this software"), "to deal in the software without restriction. " + grant[:80]
    rows = [(1, whole), (2, swapped), (3, grant.format("x " * 200)), (4, f"some words before\n {whole} and {whole}")]
    docs = spark.createDataFrame([*rows, *((i, "nothing of the kind") for i in range(5, 50))], "doc_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.notices] for r in licence_scan.scan_licences(docs, {}).collect()}
    assert {i: x for i, x in found.items() if x} == {1: [("mit", 0)], 4: [("mit", 3), ("mit", 4 + len(words_of(whole)))]}


def test_importance_ranks_match_a_plain_version(spark, texts, tmp_path):
    target = [(1, "general public license by all"), (2, None), (3, "rights w1 w2 w3 Straße")]
    spark.createDataFrame([(i, t, "own", 1) for i, t in texts], DOCS).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(target, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def buckets(rows: list) -> Counter:
        return Counter(crc32(w.encode()) % 10000 for _, text in rows for w in words_of(text))

    source, wanted = buckets(texts), buckets(target)
    size, all_wanted = sum(source.values()), sum(wanted.values())
    scored = []
    for i, text in texts:
        found = [crc32(w.encode()) % 10000 for w in words_of(text)]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (size + 10000) / ((source[b] + 1) * (all_wanted + 10000)))) for b in found)
        drawn = (int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(drawn)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {r: n for n, r in enumerate(able[: len(able) // 10], 1)}
    got = queries.target_like_documents(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((*r, rank.get(r))) for r in scored)


def test_runs_of_words_overlap_and_drawn_documents_keep_their_columns(spark, texts):
    found = importance_sampling.hashed_runs(b"a bb a c", 3, 1 << 32)
    assert found.tolist() == [crc32(x) for x in (b"a", b"bb", b"a", b"c", b"a bb", b"bb a", b"a c", b"a bb a", b"bb a c")]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in texts], DOCS)
    ranks = importance_sampling.importance_ranks(docs, docs.limit(3), most_words=2, buckets=100, percent=50)
    drawn = importance_sampling.drawn_documents(docs, ranks)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in ranks.collect() if r.rank} - {None}
    assert importance_sampling.importance_ranks(docs.limit(0), docs.limit(0)).collect() == []
