"""Main text of web pages.

The page is read as a stream of parser events into lines, one for each block.
Each line has a text-to-tag ratio; ratios are smoothed by a Gaussian and split
into two clusters. The lines of the high cluster show which element of the page
holds the content, and all blocks of the article around it are the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.session import ship_package

#: Elements without text of the page's own.
SKIPPED = frozenset("head script style noscript template nav footer aside form button select textarea "
                    "iframe object svg canvas audio video dialog menu".split())
#: Of these, the ones that never wrap a page's article.
EMBEDDED = frozenset("head script style noscript template button select textarea iframe object svg canvas audio video".split())
#: Words that mark menus, notices, adverts and comments as the first or last word of a class, id or role.
FURNITURE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|discussion|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pagination|popup|promo\w*|related|"
    r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|subscription|toolbar|widget", re.I)
#: Names with one of these say what an element holds or lacks, as "has-sidebar" does.
MODIFIERS = frozenset("has with no without".split())
#: Ids that mark comments inside an article too. Others there may be made from headings, such as "related-work".
COMMENT_IDS = re.compile(r"comments?|disqus\w*", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = ("main", "article")
CONTAINERS = frozenset("html body main article section div td".split())
BLOCKS = CONTAINERS | SKIPPED | frozenset(
    "header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre figure "
    "figcaption address hr details summary fieldset legend center".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start ends an open element of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}


def _names_furniture(names: str) -> bool:
    """Whether one of the names, separated by spaces, marks what isn't the article's."""
    for name in names.split():
        words = [word for word in re.split("[-_]+", name) if word]
        if words and (FURNITURE.fullmatch(words[0]) or FURNITURE.fullmatch(words[-1]) and MODIFIERS.isdisjoint(words)):
            return True
    return False


class _Element(NamedTuple):
    """An open element. Elements are numbered in page order; -1 stands for none."""
    tag: str
    number: int
    container: int  # the innermost container, this one included
    skipped: int  # the innermost skipped element, this one included
    embedded: bool


_PAGE = _Element("", -1, -1, -1, False)


class _Line(NamedTuple):
    text: str
    tags: int
    container: int
    skipped: int


class _Lines(HTMLParser):
    """Collects the blocks of a page outside embedded elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.kinds: list[str] = []  # of each element: tag, container around it,
        self.around: list[int] = []
        self.ends: list[int] = []  # and number of the last element in it
        self._skipped_around: dict[int, int] = {}
        self._found: list[_Line] = []
        self._open: list[_Element] = [_PAGE]
        self._count: Counter[str] = Counter()  # open elements by tag
        self._articles: dict[str, list[int]] = {tag: [] for tag in ARTICLES}  # skipped element around each
        self._text, self._tags = [], 0

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self._found.append(_Line(text, self._tags, self._open[-1].container, self._open[-1].skipped))
        self._text, self._tags = [], 0

    def finish(self) -> None:
        self.close()
        self.end_line()
        while len(self._open) > 1:
            self._end_element()

    def lines(self) -> list[_Line]:
        """The blocks, once the page is read.

        If every main or article element is inside skipped ones, those around the
        first may be no frame but wrap the page. They do if they hold a main element
        or a single article (comments and teasers are articles too, but many) and
        more text than the rest, or if there is no other text."""
        around = [skipped for tag in ARTICLES for skipped in self._articles[tag]]
        wrappers = {-1}
        if around and -1 not in around:
            number = around[0]
            while number != -1:
                wrappers.add(number)
                number = self._skipped_around[number]
        outside = sum(len(line.text) for line in self._found if line.skipped == -1)
        inside = sum(len(line.text) for line in self._found if line.skipped != -1 and line.skipped in wrappers)
        single = bool(self._articles["main"]) or len(around) > 0 and around.count(around[0]) == 1
        if outside and not (single and inside > outside):
            wrappers = {-1}
        return [line for line in self._found if line.skipped in wrappers]

    def _end_element(self) -> str:
        element = self._open.pop()
        self._count[element.tag] -= 1
        self.ends[element.number] = len(self.kinds) - 1
        return element.tag

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
        if tag in SKIPPED or tag == "header" and not in_article or any(key == "hidden" for key, _ in attrs):
            return True
        if tag in HEADINGS or tag in ("html", "body", *ARTICLES):
            return False
        values = {key: value or "" for key, value in attrs if key in ("class", "id", "role")}
        name = values.pop("id", "")
        by_id = COMMENT_IDS.fullmatch(name) is not None if in_article else _names_furniture(name)
        return by_id or _names_furniture(" ".join(values.values()))

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        if tag not in BLOCKS:
            if tag in ("br", "img"):
                self._text.append(" ")
            return
        self.end_line()
        if tag in VOID:
            return
        ends = SELF_CLOSING.get(tag, ())
        while self._open[-1].tag in ends or self._open[-1].tag == "p":
            self._end_element()
        outer, number = self._open[-1], len(self.kinds)
        skipped, embedded = outer.skipped, outer.embedded or tag in EMBEDDED
        if self._is_furniture(tag, attrs, any(self._count[article] for article in ARTICLES)):
            self._skipped_around[number] = skipped
            skipped = number
        if tag in ARTICLES and not embedded:
            self._articles[tag].append(skipped)
        self.kinds.append(tag)
        self.around.append(outer.container)
        self.ends.append(number)
        self._count[tag] += 1
        self._open.append(_Element(tag, number, number if tag in CONTAINERS else outer.container, skipped, embedded))

    def handle_endtag(self, tag):
        self._tags += 1
        if tag not in BLOCKS:
            return
        self.end_line()
        if self._count[tag]:
            while self._end_element() != tag:
                pass

    def handle_data(self, data):
        if not self._open[-1].embedded:
            self._text.append(data)


def _content_lines(lines: list[_Line]) -> np.ndarray:
    """Which lines belong to the cluster of high smoothed text-to-tag ratios."""
    ratios = np.array([len(line.text) / (line.tags + 1) for line in lines])
    weights = np.exp(-0.5 * np.arange(-2, 3) ** 2.0)
    smooth = (np.convolve(ratios, weights, "full") / np.convolve(np.ones(len(ratios)), weights, "full"))[2:-2]
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        border = (low + high) / 2
        above = smooth >= border
        if above.all():
            break
        new = smooth[~above].mean(), smooth[above].mean()
        if new == (low, high):
            break
        low, high = new
    return above


def main_text(html: str | None) -> str:
    """The blocks of the main text, in page order with an empty line between."""
    parser = _Lines()
    parser.feed(html or "")
    parser.finish()
    lines = parser.lines()
    if not lines:
        return ""
    # The innermost container of the first and the last content element, in page order, holds all between.
    chosen = [line.container for line, content in zip(lines, _content_lines(lines)) if content]
    region, last = min(chosen), max(chosen)
    while region != -1 and parser.ends[region] < last:
        region = parser.around[region]
    # An article or main element around it, the outermost, is the region instead.
    number = region
    while number != -1:
        if parser.kinds[number] in ARTICLES:
            region = number
        number = parser.around[number]
    return "\n\n".join(line.text for line in lines if region == -1 or region <= line.container <= parser.ends[region])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, its main text and the length of it in
    characters. A null page counts as empty and has an empty text."""
    ship_package(pages.sparkSession)
    result = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])

    @F.pandas_udf(result)
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for pages_html in batches:
            texts = [main_text(html) for html in pages_html]
            yield pd.DataFrame({"text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", extracted("html").alias("t")).select("page_id", "url", "t.*")
