"""Extract the main text of web pages.

Each paragraph gives points for its length and commas to the element that holds
it, and half of them to the next one up. Links discount an element's points. The
best element is the article, together with the siblings that go with it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that can stand inside a line of text. All others end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
                      small span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks of text, which give their points to the element around them.
TEXT = HEADINGS | frozenset("p pre blockquote li dd dt td th caption figcaption address".split())
#: An element that begins inside an open one of the first kind ends it, unless one of the second lies between.
ENDED = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
         "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}

#: Never part of an article.
OTHER_TAGS = frozenset("""title script style noscript template iframe object svg math canvas audio video nav header
                          footer aside form dialog menu button select textarea datalist""".split())
OTHER_ROLES = frozenset("""navigation banner contentinfo complementary search form dialog alertdialog alert status
                           menu menubar toolbar""".split())
#: Words in the class or id of such elements.
OTHER_WORDS = re.compile(
    r"(?:ads?|adsense|advert\w*|banner|breadcrumbs?|comment\w*|consent|cookies?|disclaimer|disqus|footer|gdpr|header|"
    r"login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|pager|pagination|popup|"
    r"promo\w*|related|repl(?:y|ies)|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar)", re.I)
#: ``content-with-sidebar`` isn't a sidebar.
ASIDE_WORDS = frozenset("with without has no".split())
HIDDEN = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
COMMAS = re.compile("[,،、，]")
#: What is left of a tag where a page was cut off.
CUT_TAG = re.compile("</?[a-z]", re.I)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the article of ``html`` as ``text``, in place of ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out, as are pages' hidden parts. Character references are
    decoded. White space inside a block of text becomes one space, and so do the
    ends of blocks. Markup needn't be sound: missing end tags are understood.

    A null or empty page, and one without text beside links, has an empty
    ``text``. All other columns and repeated rows stay; a column ``text`` is
    replaced.
    """
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", text(F.coalesce("html", F.lit("")))).drop("html")


def main_text(html: str) -> str:
    page = Page()
    page.feed(html)
    page.close()
    return " ".join(page.blocks[k].text for k in page.article())


class Element:
    """An element and the blocks of text within it: ``first`` to before ``past``."""

    __slots__ = ("tag", "parent", "first", "past", "other", "points")

    def __init__(self, tag: str, parent: Element | None, first: int, other: bool):
        self.tag, self.parent, self.first, self.other = tag, parent, first, other
        self.past, self.points = first, 0.0


class Block:
    """Text without an end of block inside it, and how many characters are links."""

    __slots__ = ("element", "text", "linked")

    def __init__(self, element: Element, text: str, linked: int):
        self.element, self.text, self.linked = element, text, linked


class Page(HTMLParser):
    """Reads a page into elements and blocks of text, both in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None, 0, False)]
        self.elements, self.blocks = self.open[:], []
        self.n_open = Counter()
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            if self.n_open["p"]:
                self._close("p")
            if tag in ENDED:
                self._end_earlier(*ENDED[tag])
        if tag in EMPTY:
            return
        element = Element(tag, self.open[-1], len(self.blocks), is_other(tag, dict(attrs)))
        if element.other and tag in INLINE:
            self._end_block()
            element.first = len(self.blocks)
        self.open.append(element)
        self.elements.append(element)
        self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only empty elements may end like this; others stay open.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if not self.n_open[tag]:
            return
        if tag in INLINE:
            inner = next(e for e in reversed(self.open) if e.tag == tag or e.tag not in INLINE)
            if inner.tag != tag:
                return
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.n_open["a"]:
            self.linked += len(data.strip())

    def close(self) -> None:
        if CUT_TAG.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while self.open:
            self.open.pop().past = len(self.blocks)

    def _close(self, tag: str) -> None:
        while True:
            element = self.open[-1]
            if element.other:
                self._end_block()
            self.open.pop()
            element.past = len(self.blocks)
            self.n_open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_earlier(self, ended: str, between: str) -> None:
        ended, between = ended.split(), between.split()
        if any(self.n_open[tag] for tag in ended):
            found = next((e.tag for e in reversed(self.open) if e.tag in ended or e.tag in between), None)
            if found in ended:
                self._close(found)

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            holder = next(e for e in reversed(self.open) if e.tag not in INLINE or e.other)
            self.blocks.append(Block(holder, text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def article(self) -> list[int]:
        """The numbers of the blocks that make up the article."""
        kept = [True] * len(self.blocks)
        done = 0
        for element in self.elements:
            if element.other and element.past > done:
                kept[element.first:element.past] = [False] * (element.past - element.first)
                done = element.past
        for block, keep in zip(self.blocks, kept):
            if keep and block.element.tag not in HEADINGS:
                self._pass_points(block)
        size = [0, *accumulate(keep * len(block.text) for block, keep in zip(self.blocks, kept))]
        linked = [0, *accumulate(keep * block.linked for block, keep in zip(self.blocks, kept))]

        def links(element: Element) -> float:
            n = size[element.past] - size[element.first]
            return (linked[element.past] - linked[element.first]) / n if n else 1.0

        for element in self.elements:
            element.points *= 1 - links(element)
        best = max(self.elements, key=lambda e: e.points)
        if not best.points:
            return []
        around = best
        while around and around.tag != "article":
            around = around.parent
        parts = [around] if around else [e for e in self.elements if e is best or e.parent is best.parent and (
            e.points >= best.points / 5 or e.tag in HEADINGS
            or e.tag in TEXT and links(e) < 0.25 and size[e.past] - size[e.first] >= 80)]
        return [k for part in parts for k in range(part.first, part.past) if kept[k]]

    @staticmethod
    def _pass_points(block: Block) -> None:
        points = 1 + len(COMMAS.findall(block.text)) + len(block.text) / 100
        element = block.element
        if element.tag in TEXT and element.parent:
            element = element.parent
        element.points += points
        if element.parent:
            element.parent.points += points / 2


def is_other(tag: str, attrs: dict[str, str | None]) -> bool:
    """Whether an element's tag, role or names say that it isn't the article."""
    if tag in OTHER_TAGS or (attrs.get("role") or "").lower() in OTHER_ROLES:
        return True
    if not attrs or tag in ("html", "body", "main", "h1"):
        return False
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or HIDDEN.search(attrs.get("style") or ""):
        return True
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = re.split(r"[-_:]+|(?<=[a-z])(?=[A-Z])", name)
        if any(OTHER_WORDS.fullmatch(word) for word in words) and not ASIDE_WORDS.intersection(words):
            return True
    return False
