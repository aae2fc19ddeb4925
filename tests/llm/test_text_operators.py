"""Operators on documents against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from storemetrics.llm import (
    document_fingerprints, embedding_dedup, id_ranges, language_id, packing, piece_codec, simhash, substring_dedup, token_counts, toxicity,
)
from storemetrics.llm.graph import connected_components, local_roots
from storemetrics.llm.html_text import main_text
from storemetrics.llm.minhash import fingerprint, likeness

SCHEMA = "doc_id long, text string, lang string, _range string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: random words, shared passages, copies, near copies, a long one, empty and null ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    found: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, " \n"), (903, "ok"), (None, passage), (None, passage)]
    for i in range(40):
        text = " ".join(rng.choices(words, k=rng.randint(1, 200)))
        found.append((3 * i, f"{text}\n{passage}  {text[:40]}" if i % 4 == 0 else text.title()))
    found += [(500 + i, found[20][1]) for i in range(5)] + [(600, " ".join(rng.choices(words, k=6000))), (7, "x " * 400 + "'s <|y|> ½ ǅ Σ日本 ́")]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in texts], SCHEMA).repartition(3)


def test_packing_keeps_every_token_once(docs, texts, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 30_000)
    path = tokenizer("word_bpe_49k.json")
    library, sequences, pieces = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, sequence_tokens=256).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
    for i, text in texts:
        if i is not None:
            ids = [x for _, part in sorted(pieces[i]) for x in part]
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    groups = {s // packing.GROUP_SEQUENCES for s in sequences}
    assert sum(sum(n for _, n in s) < 256 for s in sequences.values()) <= len(groups) > 1


def test_first_fit_decreasing_matches_a_plain_search():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(200)]
    free, want = [], {}
    for i in sorted(range(200), key=lambda i: (-lengths[i], i)):
        at = next((k for k, room in enumerate(free) if room >= lengths[i]), len(free))
        free += [100] * (at == len(free))
        free[at] -= lengths[i]
        want[i] = at
    assert packing.first_fit_decreasing(lengths, 100) == [want[i] for i in range(200)]


def test_token_totals(docs, texts):
    path = tokenizer("word_bpe_49k.json")
    sizes = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for _, t in texts]
    rows = token_counts.context_limits(token_counts.length_histogram(docs, path)).collect()
    assert {r.tokens for r in rows} == set(sizes)
    for r in rows:
        assert r.truncated_total == sum(min(n, r.tokens) for n in sizes)
        assert r.documents_over == sum(n > r.tokens for n in sizes)


def test_repeated_passages(docs, texts):
    order = [(i if i is not None else 10**9, t, WORDS.findall(t or "")) for i, t in texts]
    first: dict[tuple, int] = {}
    for i, _, words in sorted(order, key=lambda x: x[0]):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    want = []
    for i, _, words in order:
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        want.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    for range_bytes in (2_000, 1 << 22):  # many ranges and one
        rows = substring_dedup.remove_repeated_passages(docs, range_bytes=range_bytes).collect()
        assert sorted((r.n_words, r.n_removed, " ".join(WORDS.findall(r.text or ""))) for r in rows) == sorted(want)
        assert all(sum(b - a for a, b in r.removed) == r.n_removed and r._range == "clash" for r in rows)


def test_near_duplicate_groups(docs, texts):
    def plain(text: str | None) -> int:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = np.array([plain(t) for _, t in texts], np.uint64)
    left, right = np.nonzero(np.bitwise_count(marks[:, None] ^ marks) <= 2)
    root = local_roots(len(texts), left, right)
    least = {r: min((i for (i, _), x in zip(texts, root) if x == r and i is not None), default=None) for r in set(root.tolist())}
    want = sorted((str(i), int(m.view(np.int64)), str(least[r])) for (i, _), m, r in zip(texts, marks, root.tolist()))
    rows = simhash.near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in rows) == want
    assert simhash.drop_near_duplicates(docs).count() == len(least)


def test_long_posting_lists_lose_no_link():
    values = np.unique(np.random.default_rng(2).integers(0, 1 << 12, 400).astype(np.uint64))
    a, b = simhash._close_pairs(values, np.arange(len(values)), np.array([len(values)]), 2)
    want = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1))
    assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == {tuple(p) for p in want.tolist()}


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        found[r.root].add(r.node)
    assert sorted(map(sorted, found.values())) == [list(range(1, 41)), list(range(100, 130))]


def test_document_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in document_fingerprints.fingerprint_documents(docs).collect()}
    assert rows[501].fingerprint == rows[502].fingerprint and rows[501].near_next == 1.0
    assert rows[900].n_chars == 0 and len(rows) == len({i for i, _ in texts})
    words = [str(i) for i in range(2000)]
    for shared in (0, 500, 1000, 1500):
        other = words[:shared] + [f"x{w}" for w in words[shared:]]
        a, b = ({tuple(x[k : k + 5]) for k in range(1996)} for x in (words, other))
        found = likeness([fingerprint(" ".join(words))], [fingerprint(" ".join(other))])[0]
        assert abs(found - len(a & b) / len(a | b)) < 0.12


def test_edited_and_next_documents(docs, texts):
    # null ids last; rows with the same id by text
    ordered = sorted(((i is None, i or 0, t or "") for i, t in texts))
    want = []
    for (unknown, i, text), (_, _, after) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        tail = len(text) // 4
        edited = text[: len(text) - tail] + after[:tail]
        marks = [fingerprint(x) for x in (text, edited, after)]
        near = likeness([marks[0]] * 2, marks[1:])
        want.append((str(None if unknown else i), len(text), sha256(edited.encode()).hexdigest(), *marks[:2], *(float(x) for x in near)))
    for range_bytes in (2_000, 1 << 22):
        assert sorted((str(r[0]), *r[1:]) for r in document_fingerprints.fingerprint_documents(docs, range_bytes).collect()) == sorted(want)


def test_ranges_hold_about_as_much_text_each(spark):
    # short documents first, long ones last: ranges by number of documents would differ a hundredfold
    docs = spark.range(4_000).selectExpr("id as doc_id", "repeat('x', if(id < 3600, 10, 5000)) as text")
    starts = id_ranges.range_starts(docs, 100_000)
    sizes = [0] * len(starts)
    for i in range(4_000):
        sizes[np.searchsorted(starts, i, "right") - 1] += 26 if i < 3_600 else 5_016
    assert len(starts) == 21 and max(sizes) < 150_000
    assert id_ranges.range_starts(docs.where("doc_id < 0"), 100_000) == []


def test_pieces_decode_to_the_text(docs, texts):
    path = tokenizer("piece_bpe_32k.model")
    plain, varied = piece_codec.PieceCodec(path, 0.0), piece_codec.PieceCodec(path, 0.3, seed=1)
    library = SentencePieceProcessor(model_file=path)
    for text in [t for _, t in texts if t] + ["a  b \n ▁ x▁▁y \x00\t ☃ 𝒳", " ", "▁"]:
        assert varied.decode(varied.encode(text)) == text
        if "▁" not in text:
            assert plain.encode(text).tolist() == library.encode(text)
    encoded = piece_codec.encode_documents(docs, path)
    for rows in encoded.collect(), piece_codec.decode_documents(encoded, path).collect():
        assert sorted((str(r.doc_id), str(r.text)) for r in rows) == sorted((str(i), str(t)) for i, t in texts)


def test_short_and_long_words_are_merged_alike():
    codec = piece_codec.PieceCodec(tokenizer("piece_bpe_32k.model"), 0.2, seed=3)
    for word in ["▁international", "▁▁▁", "ß", "▁Donaudampfschifffahrt", "aaaaaaaaaaaaaaa"]:
        for n in range(50):
            gaps = [n % 7, *range(n % 5, 60)]
            assert codec.segment(word, gaps[0], iter(gaps[1:])) == codec._segment_short(word, gaps[0], iter(gaps[1:]))


def test_merges_are_skipped_at_the_stated_rate():
    gaps = piece_codec.PieceCodec(tokenizer("piece_bpe_32k.model"), 0.1, seed=3)._gaps("some text" * 50)
    found = [next(gaps) for _ in range(20_000)]
    assert abs(np.mean(found) - 9) < 0.3 and abs(np.mean(np.array(found) == 0) - 0.1) < 0.01


def test_merges_are_skipped_anew_in_every_occurrence():
    codec = piece_codec.PieceCodec(tokenizer("piece_bpe_32k.model"), 0.1, seed=1)

    def ways(text: str) -> set[tuple[int, ...]]:
        ids = codec.encode(text).tolist()
        starts = [i for i, piece in enumerate(ids) if codec.texts[piece].startswith(b" ")] + [len(ids)]
        return {tuple(ids[a:b]) for a, b in zip(starts, starts[1:])}

    assert len(ways(" ".join(["international"] * 500))) > 20
    assert len(set.union(*(ways(f"international {i}") for i in range(500)))) > 20 + 500
    long = "international" * 300
    assert codec.encode(long).tolist() == codec.encode(long).tolist() != piece_codec.PieceCodec(tokenizer("piece_bpe_32k.model"), 0.1, seed=2).encode(long).tolist()


def test_only_words_with_a_skip_are_segmented_anew(monkeypatch):
    anew = []
    monkeypatch.setattr(piece_codec.PieceCodec, "_segment_short", lambda self, word, gap, gaps: (anew.append(word) or [word], next(gaps)))
    path, text = tokenizer("piece_bpe_32k.model"), "international words and others"
    assert piece_codec.PieceCodec(path, 0.0).encode(text).tolist() == SentencePieceProcessor(model_file=path).encode(text)
    assert not anew
    codec = piece_codec.PieceCodec(path, 0.1)
    monkeypatch.setattr(codec, "_gaps", lambda _: iter([0, piece_codec.NEVER, piece_codec.NEVER]))
    codec.encode(text)
    assert anew == ["▁international"]


def test_language_identification(spark):
    rng = random.Random(3)
    kinds = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["żółć", "wąż", "kość", "łza"]}  # made-up languages
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), k, "") for i, k in enumerate(["aa", "bb"] * 30)]
    model = language_id.learn_languages(spark.createDataFrame(rows, SCHEMA))
    odd = spark.createDataFrame([(1, None, None, ""), (2, "123 !", None, ""), (3, "dolor ipsum", None, ""), (4, "qqq xxx zzz kkk jjj " * 30, None, "")], SCHEMA)
    found = {r.doc_id: (r.lang_pred, r.lang_rejected) for r in language_id.identify_languages(odd, model).collect()}
    assert found[1] == found[2] == ("und", True)
    assert found[3] == ("aa", False) and found[4][1]
    assert language_id.learn_languages(odd) is None


def test_rare_languages_reject_other_texts(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["lorem", "ipsum", "dolor", "amet"], k=20)), "aa", "") for i in range(400)]  # made-up languages
    rows += [(1000 + i, "lorem ipsum", "aa", "") for i in range(400)] + [(2000, "żółć wąż kość łza " * 5, "bb", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.learn_languages(docs)
    assert np.isfinite(model.usual).all()
    texts = [(bytes(r.digest), r.lang) for r in language_id._scored_texts(docs, model).collect()]
    assert sorted(texts) == sorted({(sha256(text.encode()).digest(), lang) for _, text, lang, _ in rows})
    odd = spark.createDataFrame([(1, "żżż ććć łłł óóó ąąą " * 30, None, "")], SCHEMA)
    assert language_id.identify_languages(odd, model).first().lang_rejected


def test_calibration_takes_every_text(spark):
    rng = random.Random(6)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["żółć", "wąż", "kość", "łza"]}  # made-up languages
    rows = [(i, " ".join(rng.choices(words[k], k=rng.randint(6, 30))), k, "") for i, k in enumerate(["aa"] * 5000 + ["bb"] * 50)]
    model = language_id.learn_languages(spark.createDataFrame(rows + rows[:500], SCHEMA))
    for i, lang in enumerate(model.models.languages):
        scored = [model.models.cross_entropies(text) for text in {text for _, text, k, _ in rows if k == lang}]
        length, own = np.array([n for n, _ in scored]), np.array([e[i] for _, e in scored])
        usual = np.average(own, weights=length)
        assert model.usual[i] == pytest.approx(usual, rel=1e-9)
        assert model.spread[i] == pytest.approx(max(1, np.sqrt(np.mean((own - usual) ** 2 * length))), rel=1e-6)


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # texts and the abusive word are made up for the test
    clean = [f"plain talk {i}" for i in range(12_000)]
    toxic = [f"{a}{b} zorgblat" for a in "abcdefghij" for b in "klmnopqrst"]
    docs = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(clean + toxic + toxic)], SCHEMA)
    labels = docs.selectExpr("doc_id", f"int(doc_id >= {len(clean)}) AS toxic")
    term = next(t for t in toxicity.learn_toxicity(docs, labels).terms if t.text == "zorgblat")
    assert term.toxic == 1 and term.clean == toxicity.UNSEEN / (2 * len(clean) + 1)


def test_toxicity_is_learned_without_storing_the_texts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefgh", k=50_000)) + f" zorgblat {i}" for i in range(40)]  # made up, as is the abusive word
    docs = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(texts)], SCHEMA)
    folder = spark.conf.get("spark.checkpoint.dir")

    def stored() -> int:
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = stored()
    toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic"))
    assert stored() - before < 500_000


def test_documents_without_a_label_are_left_out_early(spark):
    ids = spark.range(0, 100_000, 10).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in toxicity._mostly_in(spark.range(-500, 100_000).withColumnRenamed("id", "doc_id"), ids).collect()}
    assert kept >= set(range(0, 100_000, 10)) and len(kept) < 10_100


def test_chance_of_terms_in_many_documents():
    plain = sum(math.comb(20, k) * 0.3**k * 0.7 ** (20 - k) for k in range(9, 21))
    assert toxicity._chance(9, 20, 0.3) == pytest.approx(plain)
    assert toxicity._chance(9, 20, 1) == 1 and toxicity._chance(80_000, 100_000, 0.1) == 0
    assert toxicity._chance(80_000, 100_000, 0.9) == pytest.approx(1)


def test_toxicity(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(300):  # made-up texts; a fifth of them holds an invented insult
        text = rng.choices(words, k=40)
        text[rng.randrange(40)] = "zorkwit" if i % 5 == 0 else text[0]
        rows.append((i, " ".join(text), None, ""))
        labels.append((i, int(i % 5 == 0)))
    lexicon = toxicity.learn_toxicity(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"))
    odd = ["you are a zorkwit", "you are a zorkwti, zorkwiit", 'he wrote "such a zorkwit" in a letter', "a nice day", "", None]
    scored = toxicity.score_toxicity(spark.createDataFrame([(i, t, None, "") for i, t in enumerate(odd)], SCHEMA), lexicon)
    assert [r.toxicity >= 0.7 for r in scored.orderBy("doc_id").collect()] == [True, True, False, False, False, False]


def test_misspelled_forms_of_a_stem(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(400):  # made-up texts; a quarter of them holds a form of an invented insult
        text = rng.choices(words, k=40)
        text[rng.randrange(40)] = ("zorkwit", "zorkwits", "zorkwitty")[i % 3] if i % 4 == 0 else text[0]
        rows.append((i, " ".join(text), None, ""))
        labels.append((i, int(i % 4 == 0)))
    lexicon = toxicity.learn_toxicity(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert any(t.stem for t in lexicon.terms)
    # made-up misspellings: inside, at the first letter, and with a digit or sign for a letter
    odd = ["you zorcwit", "you orkwit", "you sorkwit", "you z0rkwit!", "you zo*kwits", "you 2orkwit", "a nice day"]
    scored = toxicity.score_toxicity(spark.createDataFrame([(i, t, None, "") for i, t in enumerate(odd)], SCHEMA), lexicon)
    assert [r.toxicity >= 0.7 for r in scored.orderBy("doc_id").collect()] == [True] * 6 + [False]


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + 0.1 * rng.normal(size=(30, 16)), base[:5]])
    unit = embedding_dedup.unit_rows(vectors.astype("float32"))
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    root = local_roots(len(near), *np.nonzero(near))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = [(i, v.astype("float32").tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embedding_dedup.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert [(found[i].n_links, found[i].component_id) for i in range(len(near))] == list(zip(near.sum(1).tolist(), root.tolist()))
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_main_text():
    page = """<body class="has-sidebar"><div id="header">Site</div><div class="content"><h2>Title &amp; co</h2><p>One, two, three
     lines of&nbsp;text here.<p>A <a href=x>link</a> too.<ul><li>a<li>b</ul><div class="comments"><p>I, too, say, more.</p></div></div>
    <div class="sidebar"><p>Buy, now</p></div><script>"<p>no</p>"</script><form>q</form>"""
    assert main_text(page) == "Title & co\nOne, two, three lines of text here.\nA link too.\na\nb"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_wrappers_named_after_a_sidebar_keep_the_article():
    for name in ("content-sidebar-wrap", "site has-sidebar", "layout-with-comments"):
        for tag in ("article", "main", "div"):
            article = f"<{tag}><p>One, two, three, four lines of text.</p></{tag}>"
            side = '<div class="sidebar"><p>Buy, now</p></div><div id="comments"><p>Me too</p></div>'
            assert main_text(f'<div class="{name}">{article}{side}</div>') == "One, two, three, four lines of text."
            assert main_text(f'<main><div class="{name}">{article}{side}</div></main>') == "One, two, three, four lines of text."
    assert main_text('<article><p>Short.</p></article><div class="comments"><p>A, much, longer, comment.</p></div>') == "Short."


def test_article_in_two_elements():
    parts = "<article><p>One, two, three, four lines of text.</p></article><article><p>And, then, more.</p></article>"
    assert main_text(f"<div>{parts}</div>") == "One, two, three, four lines of text.\nAnd, then, more."


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = tokenizer("word_bpe_49k.json")
    assert packing.pack_documents(none, path).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert document_fingerprints.fingerprint_documents(none).count() == 0
    assert token_counts.context_limits(token_counts.length_histogram(none, path)).count() == 0
