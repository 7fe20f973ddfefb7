"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser streams over a page once. Its events become lines, one for each block
of text, with the number of tags in the line and the region (the article, or else the outermost
container) that holds it. Parts that are marked as navigation, notices, adverts, comments and the
like carry no lines, unless a mark turns out to cover the page's only article. The text-to-tag ratios are
smoothed within each region by a Gaussian, lines are split into two clusters of their logarithms by a
threshold, and the regions that reach the upper one are the content, as are all articles but teasers,
whose headings lead elsewhere. They are returned whole, short lines included.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlens.llm.common import table

#: Elements that never hold a page's main text.
_ASIDE = frozenset(
    "aside button canvas datalist dialog footer form head header iframe input label menu nav noscript "
    "object option script select style svg template textarea title video audio".split()
)
#: Words in a class, id or role that mark an element as something other than main text.
_MARKS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice popup promo promoted promotion related replies reply "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
_BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 "
    "h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Items that end where the next one begins, and the elements that hold them.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
_LISTS = frozenset("ul ol menu dl table".split())
#: Reader comments may hold most of a page's text, but never count.
_COMMENTS = frozenset("comment comments disqus replies reply".split())
#: First words of class names that tell what a page has or is about, as in ``has-sidebar`` or ``tag-cookies``.
_QUALIFIERS = frozenset("has with without no tag category topic".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPLIT = re.compile(r"[^a-z0-9]+|(?<=[a-z])(?=[0-9])")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Width of the Gaussian, in lines.
SMOOTHING = 1.0
#: From this many characters a tag on, a line is plain text, and a longer one says no more.
PARAGRAPH = 80
#: Lines whose clusters differ by less than this factor are all of one kind.
APART = 3


class _Place(NamedTuple):
    """What holds for text inside an open element."""

    tag: str = ""
    hidden: bool = False  # in an element that never holds main text
    marks: tuple[int, ...] = ()  # enclosing elements with a word of _MARKS
    region: int = 0
    article: str = ""  # the article or main element around it
    heading: bool = False
    link: bool = False


class _Line(NamedTuple):
    text: str
    tags: int
    place: _Place


class _Lines(HTMLParser):
    """Collects ``lines``; ``titled`` has the marks that cover an article or a main heading, ``headings`` whether those of a region are links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open: list[_Place] = []
        self.parts: list[str] = []
        self.tags = self.regions = self.marks = 0
        self.titled: set[int] = set()
        self.headings: dict[int, bool] = {}

    def _place(self) -> _Place:
        return self.open[-1] if self.open else _Place()

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(text, self.tags, self._place()))
        self.parts, self.tags = [], 0

    def _close_implied(self, tag: str) -> None:
        """End elements whose end tag may be left out: a paragraph before any block, an item before the next one."""
        for ends, within in ((("p",), _BLOCKS | _ASIDE), (_SIBLINGS.get(tag, ()), _LISTS)):
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k].tag in ends:
                    del self.open[k:]
                    break
                if self.open[k].tag in within:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS or tag in _ASIDE:
            self._end_line()
            self._close_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in _VOID:
            return
        place = self._place()
        hidden, mark = self._marked(attrs) if attrs and tag not in ("html", "body") else (False, False)
        marks, region, article = place.marks, place.region, place.article
        if mark:
            self.marks += 1
            marks += (self.marks,)
        if tag in ("article", "main", "h1"):
            self.titled.update(marks)
        if tag in ("article", "main") and article in ("", "main") or not region and tag in ("div", "section", "table", "center"):
            self.regions += 1
            region, article = self.regions, tag if tag in ("article", "main") else ""
        heading = place.heading or tag in _HEADINGS
        self.open.append(_Place(tag, place.hidden or hidden or tag in _ASIDE, marks, region, article, heading, place.link or tag == "a"))

    @staticmethod
    def _marked(attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element is never shown or holds reader comments, and whether it has another mark."""
        words = set()
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True, False
            if value and name in ("class", "id", "role"):
                for token in value.split():
                    parts = _SPLIT.split(_CAMEL.sub(" ", token).lower())
                    if parts[0] not in _QUALIFIERS:
                        words.update(parts)
        return not words.isdisjoint(_COMMENTS), not words.isdisjoint(_MARKS)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS or tag in _ASIDE:
            self._end_line()
        self.tags += 1
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                del self.open[k:]  # also closes what was left open inside
                break

    def handle_data(self, data: str) -> None:
        place = self._place()
        if not place.hidden:
            self.parts.append(data)
            if place.heading and data.strip():
                self.headings[place.region] = self.headings.get(place.region, True) and place.link

    def content(self) -> list[_Line]:
        """Lines outside marked elements.

        A page whose articles are all marked has its layout named by such words: then marks that cover an article or main
        heading and most of the text do not count.
        """
        clear = [x for x in self.lines if not x.place.marks]
        if not self.titled or any(x.place.article for x in clear):
            return clear
        size = Counter()
        for x in self.lines:
            for mark in x.place.marks:
                size[mark] += len(x.text)
        half = sum(len(x.text) for x in self.lines) / 2
        layout = {m for m in self.titled if size[m] > half}
        return [x for x in self.lines if layout.issuperset(x.place.marks)]


def _smooth(values: np.ndarray) -> np.ndarray:
    reach = min(len(values) - 1, int(3 * SMOOTHING))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    return np.convolve(values, kernel, "same")[: len(values)] / np.convolve(np.ones(len(values)), kernel, "same")[: len(values)]


def _threshold(values: np.ndarray) -> float:
    """Midpoint of two clusters of logarithms, found by moving their centres from the extremes; the lowest value if they are one."""
    low, high = values.min(), values.max()
    for _ in range(20):
        middle = (low + high) / 2
        above = values > middle
        if not above.any() or above.all():
            break
        new = values[~above].mean(), values[above].mean()
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2 if high - low >= np.log(APART) else values.min()


def main_text(html: str | None) -> str:
    """The main text of a page: blocks in page order, joined by an empty line; empty if there is none."""
    parser = _Lines()
    if html:
        cut = html.rfind("<")  # a page that breaks off inside a tag
        if cut >= 0 and html.find(">", cut) < 0 and re.match(r"</?[a-zA-Z!]", html[cut:]):
            html = html[:cut]
        parser.feed(html)
        parser.close()
        parser._end_line()
    lines = parser.content()
    if not lines:
        return ""
    region = np.array([x.place.region for x in lines])
    ratio = np.array([min(len(x.text) / max(x.tags, 1), PARAGRAPH) for x in lines])
    for r in np.unique(region):
        ratio[region == r] = _smooth(ratio[region == r])
    ratio = np.log(ratio)
    reached = set(region[ratio >= _threshold(ratio)].tolist())
    articles = {x.place.region for x in lines if x.place.article}
    articles = {r for r in articles if not parser.headings.get(r)} or articles  # without teasers
    reached = articles if articles else reached
    return "\n\n".join(x.text for x in lines if x.place.region in reached)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add the main text to web pages (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, its length in code points. A null or empty
    page, or one without main text, gives an empty text. Every row stands for itself.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.record_batch(
                {
                    "page_id": batch.column(0), "url": batch.column(1),
                    "text": pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.string()),
                    "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                }
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_pages(table(spark, folder, "pages"))
