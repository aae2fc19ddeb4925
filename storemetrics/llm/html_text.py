"""The main text of web pages.

Blocks of text give points for their length and commas to the elements around
them, less the further out these are and the more of the text is links.  The
element with the most points holds the article; neighbours of it that read like
more of the article are kept too.  Elements named like a sidebar or comments are
left out, unless they are wrapped around the article.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from html import unescape
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.columns import others

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<whole>script|style|noscript|template|textarea|select|svg|math|iframe|object|canvas|title)\b.*?(?:</(?P=whole)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>[^<>\"']+|\"[^\"<>]*\"|'[^'<>]*'|[\"'])*)/?>"
    r"|<[!?/][^<>]*>",
    re.S | re.I,
)
#: A name with its value, so that what looks like a name inside of a value is passed over.
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that hold one paragraph; others hold several.
PARAGRAPHS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 li dd dt figcaption caption tr".split())
#: An opening tag ends an open element of the first set unless one of the second set is between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
ARTICLE = frozenset({"article", "main"})
#: Elements whose class and id say nothing about where their text belongs, beside inline ones.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NEVER_TEXT = frozenset("nav footer aside form button dialog menu head".split())
NEVER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Words in a class or id that mark what isn't part of the article.
NEVER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adsense|advert\w*|banner|breadcrumbs?|comments?|commentlist|cookies?|consent|disclaimer|disqus|footer"
    r"|gdpr|login|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|overlay|pager|pagination|popup|promos?"
    r"|promoted|promotion|recommended|related|replies|reply|respond|search|share|sharing|sidebar|signup|skip|social|sponsor"
    r"|sponsored|subscribe|toolbar|widgets?)(?=$|[\s_-])",
    re.I,
)
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead|topbar)(?=$|[\s_-])", re.I)
#: Elements around a block that get points from it; the share of those further out is next to nothing.
MOST_LEVELS = 100
#: Share of the best element's points from which a neighbour is kept.
NEIGHBOUR = 0.2
LINKED = 0.33


def _values(attributes: str) -> Iterator[tuple[str, str]]:
    """Names in lower case and values of a tag's attributes, in order."""
    return ((name.lower(), "".join(values)) for name, *values in ATTRIBUTE.findall(attributes))


def _never_text(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NEVER_TEXT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ARTICLE or tag in ("html", "body"):
        return False
    for name, value in _values(attributes):
        if name == "role" and value.lower() in NEVER_ROLES:
            return True
        elif name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
        elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
    return False


def _named_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a class or id says that the element isn't part of the article."""
    if not attributes or tag in ARTICLE or tag in HEADINGS or tag in ("html", "body") or tag not in BLOCKS:
        return False
    names = [value for name, value in _values(attributes) if name in ("class", "id")]
    return any(NEVER_NAMES.search(n) or not in_article and HEADER_NAMES.search(n) for n in names)


def _points(text: str, linked: float) -> float:
    return (1 + text.count(",") + min(3, len(text) / 100)) * (1 - linked)


class _Page:
    """The elements of a page by number, and its blocks of text outside of what is never text."""

    def __init__(self, html: str):
        self.tags, self.parents, self.holders = ["html"], [-1], [0]  # holders: the block element that text belongs to
        self.dropped, self.linked, self.in_article = [False], [False], [False]
        self.aside = [-1]  # the innermost element around, or the element itself, that is named as no part of the article
        self.blocks: list[tuple[int, str, float]] = []  # element, text, share of it in links
        self.open, self.waiting = [0], []
        self.ends: dict[int, int] = {}  # the first element after a closed one that isn't in it
        at = 0
        for token in TOKEN.finditer(html):
            self._text(html[at : token.start()])
            at = token.end()
            if token["tag"]:
                self._tag(token["tag"].lower(), bool(token["end"]), token["attributes"])
        self._text(html[at:])
        self._end_block()
        if len(set(self.aside)) > 1:
            self._drop_asides()

    def _text(self, text: str) -> None:
        if text and not self.dropped[self.open[-1]]:
            self.waiting.append((text, self.linked[self.open[-1]]))

    def _end_block(self) -> None:
        if self.waiting:
            text = " ".join(unescape("".join(t for t, _ in self.waiting)).split())
            if text:
                size = sum(len(t) for t, _ in self.waiting)
                self.blocks.append((self.holders[self.open[-1]], text, sum(len(t) for t, in_link in self.waiting if in_link) / size))
            self.waiting = []

    def _close(self, depth: int) -> None:
        if any(self.tags[n] in BLOCKS for n in self.open[depth:]):
            self._end_block()
        self.ends.update(dict.fromkeys(self.open[depth:], len(self.tags)))
        del self.open[depth:]

    def _tag(self, tag: str, end: bool, attributes: str) -> None:
        if tag in ("br", "td", "th"):
            self._text(" ")
        if end:
            for depth in range(len(self.open) - 1, 0, -1):
                own = self.tags[self.open[depth]]
                if own == tag:
                    return self._close(depth)
                if own in BLOCKS and tag not in BLOCKS:
                    return None  # an inline end tag doesn't reach out of its block
            return None
        if tag in ENDS:
            ended, limits = ENDS[tag]
            for depth in range(len(self.open) - 1, 0, -1):
                own = self.tags[self.open[depth]]
                if own in limits:
                    break
                if own in ended:
                    self._close(depth)
        if tag in BLOCKS:
            holder = self.holders[self.open[-1]]
            if self.tags[holder] == "p":
                self._close(self.open.index(holder))
            self._end_block()
        if tag in VOID:
            return None
        parent, number = self.open[-1], len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.holders.append(number if tag in BLOCKS else self.holders[parent])
        aside = _named_aside(tag, attributes, self.in_article[parent])
        self.dropped.append(self.dropped[parent] or _never_text(tag, attributes, self.in_article[parent]))
        self.aside.append(number if aside else self.aside[parent])
        self.linked.append(self.linked[parent] or tag == "a")
        self.in_article.append(self.in_article[parent] or tag in ARTICLE)
        self.open.append(number)
        return None

    def _asides(self, element: int) -> Iterator[int]:
        while (element := self.aside[element]) >= 0:
            yield element
            element = self.parents[element]

    def _drop_asides(self) -> None:
        """Drop the blocks in elements named as no part of the article, but not in those that are around it.

        These have an article element in them.  In a page without one, and
        inside of one, they have most of the points.
        """
        points: dict[int, float] = {}
        total = 0.0
        for element, text, linked in self.blocks:
            own = _points(text, linked)
            total += own
            if (aside := self.aside[element]) >= 0:
                points[aside] = points.get(aside, 0) + own
        for aside in range(len(self.tags) - 1, 0, -1):  # from the inside out, as inner elements have higher numbers
            outer = self.aside[self.parents[aside]]
            if aside in points and outer >= 0:
                points[outer] = points.get(outer, 0) + points[aside]
        articles = [e for e, tag in enumerate(self.tags) if tag in ARTICLE and not self.dropped[e]]
        wrappers: set[int] = set()
        for e in articles:
            for aside in self._asides(e):
                if aside in wrappers:
                    break
                wrappers.add(aside)
        most = {aside for aside, own in points.items() if own > total / 2}
        kept = {-1}
        for aside in sorted(points):
            if self.aside[self.parents[aside]] in kept and (aside in most if self.in_article[aside] or not articles else aside in wrappers):
                kept.add(aside)
        self.blocks = [b for b in self.blocks if self.aside[b[0]] in kept]

    def around(self, element: int) -> Iterator[int]:
        """The block elements that the element is in, itself included, from the inside out."""
        while element >= 0:
            element = self.holders[element]
            yield element
            element = self.parents[element]

    def within(self, element: int, outer: int) -> bool:
        return outer <= element < self.ends.get(outer, len(self.tags))


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line; empty if there is none."""
    page = _Page(html or "")
    points: dict[int, float] = {}
    for element, text, linked in page.blocks:
        own = _points(text, linked)
        outer = (e for e in page.around(element) if page.tags[e] not in PARAGRAPHS)
        for level, e in enumerate(islice(outer, MOST_LEVELS), 1):
            points[e] = points.get(e, 0) + own / level
    if not points:
        return ""
    best = max(points, key=lambda e: (points[e], e))
    best = next((e for e in page.around(best) if page.tags[e] in ARTICLE), best)
    parent = page.parents[best]
    children = [e for e, own in enumerate(page.parents) if own == parent]
    kept = []
    for element, text, linked in page.blocks:
        if page.within(element, best):
            kept.append(text)
        elif parent >= 0 and page.within(element, parent) and element != parent:
            neighbour = children[bisect_right(children, element) - 1]
            if page.tags[best] in ARTICLE and page.tags[neighbour] not in ARTICLE:
                continue  # what isn't marked as an article beside one that is
            if points.get(neighbour, 0) >= NEIGHBOUR * points[best] or page.tags[neighbour] in PARAGRAPHS and linked < LINKED:
                kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, its article without menus, notices, adverts, comments and the like.

    Character references are decoded and white space inside a block becomes
    one space.  A null or empty page has an empty text.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select(*others(pages, "html", "text"), text("html").alias("text"))
