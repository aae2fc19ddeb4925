"""What is kept of articles whose markup has misleading names, and how the time grows on odd pages."""

from __future__ import annotations

import time

import pytest

from storemetrics.llm.html_text import main_text

FILLER = "<p>The rivers of the north, wide and slow, carry little sand, and the towns on their banks trade in wool.</p>"


@pytest.mark.parametrize(
    "markup, text",
    [
        ('<p>See <a href="/hidden/valley">the valley</a> today</p>', "See the valley today"),
        ('<p>See <a href="/watch?id=share">this film</a> today</p>', "See this film today"),
        ('<p title="the hidden truth">Some words</p>', "Some words"),
        ('<p data-hidden="false">Some words</p>', "Some words"),
        ('<h2 id="related-work">Earlier studies</h2>', "Earlier studies"),
        ("<h2 id=search>How they searched</h2>", "How they searched"),
        ('<p>The <span class="notice">word</span> stays</p>', "The word stays"),
        ("<p hidden>Gone</p><p>Some words</p>", "Some words"),
        ('<div class="share-box"><p>Tell your friends</p></div><p>Some words</p>', "Some words"),
        ('<p class="ad">Buy now</p><p>Some words</p>', "Some words"),
    ],
)
def test_names_inside_the_article(markup, text):
    lines = main_text(f"<body><article>{FILLER}{markup}{FILLER}</article></body>").split("\n")
    assert lines[1:-1] == [text]


@pytest.mark.parametrize(
    "page",
    [
        lambda n: "<div>word " * n,
        lambda n: "<div class=sidebar>word " * n,
        lambda n: "<!" * n,
        lambda n: "<span>word " * n,
        lambda n: "<ul><li>word, " * n,
    ],
)
def test_time_grows_with_the_page(page):
    def seconds(n: int) -> float:
        best = 1e9
        for _ in range(3):
            began = time.process_time()
            main_text(page(n))
            best = min(best, time.process_time() - began)
        return best

    assert seconds(20_000) < 30 * seconds(2_000) + 0.2
