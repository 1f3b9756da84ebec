"""Main text of web pages, by the density of text among tags.

A streaming parser cuts a page into lines, one for each block element.  A line's ratio of
text to tags is high in running text and low in menus and headers.  Smoothing the ratios
along the page with a Gaussian and splitting them by a threshold gives the lines of the
content (Weninger, Hsu and Han, 2010).  The smallest element that holds all of that text and
every article element is returned whole, without the parts in it that are marked as something else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.words import schema_with

#: Elements whose text never is prose of the page.
HIDDEN = frozenset("script style noscript template iframe object svg canvas head title select textarea button".split())
#: Elements that frame the article or interrupt it.
FRAME = frozenset("nav footer aside form dialog menu".split())
#: Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an end tag of theirs may lack; the next of its kind, or of a group, ends them.
CLOSES = {
    "p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
#: Words in the class, id or role of an element that is not part of the article.
NOT_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|"
    r"footer|masthead|topbar|toolbar|header|cookies?|consent|gdpr|notice|notices|alert|popup|modal|overlay|newsletter|"
    r"subscribe|signup|login|search|share|sharing|social|related|recommended|recirc|comments?|replies|disqus|"
    r"discussion|respond|widget|pagination|pager|copyright|legal|hidden|contentinfo|complementary)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Blocks that hold a piece of an article at most.
NO_REGION = frozenset("p li h1 h2 h3 td pre blockquote".split())
_SPACE = re.compile(r"\s+")


class Line:
    """Text of one block, the tags met in it, and the innermost block element around it."""

    __slots__ = ("text", "tags", "at")

    def __init__(self, at: int) -> None:
        self.text: list[str] = []
        self.tags = 0
        self.at = at


class _Open(NamedTuple):
    """An open element: whether its text is skipped, whether an article or main element holds it, and its innermost block."""

    name: str
    number: int
    skip: bool
    in_article: bool
    block: int


class _PageLines(HTMLParser):
    """Collects the lines and elements of a page while it is parsed.

    Elements are numbered from 1 as they open, so an element's number is higher than that of
    the one around it, which `parents` names.  Number 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines = [Line(0)]
        self.names = [""]
        self.parents = [0]
        self.marked: set[int] = set()
        self.shown: set[int] = set()
        self._open = [_Open("", 0, False, False, 0)]
        self._open_names: Counter[str] = Counter()

    def _close(self, place: int) -> None:
        closed = self._open[place:]
        del self._open[place:]
        self._open_names.subtract(element.name for element in closed)
        if any(element.name not in INLINE for element in closed):
            self.lines.append(Line(self._open[-1].block))

    def _close_before(self, tag: str) -> None:
        """End the element that the start of this one ends."""
        ended = CLOSES.get(tag, ())
        if any(self._open_names[name] for name in ended):
            for place in range(len(self._open) - 1, 0, -1):
                name = self._open[place].name
                if name in ended:
                    self._close(place)
                    return
                if name not in INLINE and name not in CLOSES:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1].tags += 1
        if tag in VOID:
            if tag in ("br", "hr") and not self._open[-1].skip:
                self.lines[-1].text.append(" ")
            return
        self._close_before(tag)
        around = self._open[-1]
        marks = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
        hidden = any(key == "hidden" or (key == "aria-hidden" and value == "true") for key, value in attrs)
        marked = tag not in ("html", "body", "main", "article", "header") and bool(NOT_ARTICLE.search(marks))
        skip = (
            around.skip or hidden or tag in HIDDEN or tag in FRAME
            or (tag == "header" and not around.in_article) or (marked and tag in INLINE)
        )
        number = len(self.names)
        self.names.append(tag)
        self.parents.append(around.number)
        if marked:
            self.marked.add(number)
        if not skip:
            self.shown.add(number)
        in_article = around.in_article or tag in ("article", "main")
        self._open.append(_Open(tag, number, skip, in_article, around.block if tag in INLINE else number))
        self._open_names[tag] += 1
        if tag not in INLINE:
            self.lines.append(Line(number))

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if self._open_names[tag]:
            place = len(self._open) - 1
            while self._open[place].name != tag:
                place -= 1
            self._close(place)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].skip:
            self.lines[-1].text.append(data)

    def held(self, own: Iterable[tuple[int, float]]) -> list[float]:
        """For every element, the sum of what is given for it and for all elements in it."""
        total = [0.0] * len(self.names)
        for number, value in own:
            total[number] += value
        for number in range(len(total) - 1, 0, -1):
            total[self.parents[number]] += total[number]
        return total

    def within(self, elements: Collection[int]) -> list[bool]:
        """For every element, whether it is one of the given ones or in one."""
        inside = [number in elements for number in range(len(self.names))]
        for number in range(1, len(inside)):
            inside[number] = inside[number] or inside[self.parents[number]]
        return inside


def _dense(ratios: np.ndarray, deviation: float = 1.0) -> np.ndarray:
    """Which lines belong to the content: smoothed ratios in the upper of two clusters.

    Ratios count by their logarithm, so one very long paragraph does not outshine the others.
    """
    ratios = np.log1p(ratios)
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * deviation**2))
    smooth = np.convolve(np.pad(ratios, 3), kernel / kernel.sum(), mode="valid")
    threshold = smooth.mean()
    for _ in range(20):
        upper = smooth >= threshold
        if upper.all():
            break
        new = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if abs(new - threshold) < 1e-6:
            break
        threshold = new
    return smooth >= min(threshold, smooth.max())


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none.

    Character references are decoded and white space inside a block becomes one space.
    Menus, site headers, footers, sidebars, forms, adverts, notices and comments are left
    out wherever they are marked so; nothing of the article's own blocks is dropped,
    however short they are.
    """
    if not html:
        return ""
    page = _PageLines()
    page.feed(html)
    page.close()
    lines = [(line, text) for line in page.lines if (text := _SPACE.sub(" ", "".join(line.text)).strip())]
    if not lines:
        return ""
    sizes = np.array([len(text) for _, text in lines], dtype=float)
    content = _dense(sizes / np.array([max(1, line.tags) for line, _ in lines]))
    apart = page.within(_apart(page, [line.at for line, _ in lines], np.where(content, sizes, 0.0).tolist()))
    lines = [(line, text) for line, text in lines if not apart[line.at]]
    if not lines:
        return ""
    content = _dense(np.array([len(text) / max(1, line.tags) for line, text in lines]))
    in_article = page.within({number for number, name in enumerate(page.names) if name == "article"})
    kept = page.within({_article(page, [line.at for (line, _), own in zip(lines, content, strict=True) if own or in_article[line.at]])})
    return " ".join(text for line, text in lines if kept[line.at])


def _apart(page: _PageLines, places: list[int], weights: list[float]) -> set[int]:
    """Elements marked as something else that do not just wrap the article.

    A wrapper holds a main heading or a main element, or half of the dense text and every
    article element.
    """
    if not page.marked:
        return set()
    lines = page.held((place, 1) for place in places)
    weight = page.held(zip(places, weights, strict=True))
    articles = page.held((number, 1) for number in page.shown if page.names[number] == "article")
    main = page.held(
        (number, 1) for number, name in enumerate(page.names) if (name == "main" and lines[number]) or (name == "h1" and number in page.shown))
    return {number for number in page.marked
            if not (main[number] > (page.names[number] == "h1" and number in page.shown))
            and not (weight[number] >= 0.5 * weight[0] and articles[number] == articles[0])}


def _article(page: _PageLines, places: list[int]) -> int:
    """The element around all given lines: the innermost article or main element that holds
    them, else the smallest block, or 0 for the whole page."""
    lines = page.held((place, 1) for place in places)
    holding = [number for number in range(1, len(lines)) if lines[number] == lines[0]]
    marked = [n for n in holding if page.names[n] in ("article", "main")]
    blocks = [n for n in holding if page.names[n] not in NO_REGION and page.names[n] not in INLINE]
    return max(marked or blocks, default=0)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add text, the main text of html, to the columns of `pages` (html and any others).

    A null or empty page has an empty text.  A column named text that `pages` already has
    is replaced.
    """
    pages = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py()) for html in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return pages.mapInArrow(extract, schema_with(pages, "text string"))
