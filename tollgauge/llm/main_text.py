"""Extract the main text of web pages.

The standard library's parser streams a page as events, from which the page is cut into lines:
one per block of text, with the number of tags in it. Prose has much text per tag, menus and
teasers have little. These ratios are smoothed over neighbouring lines with a Gaussian and
split at a threshold; the lines above it tell which element of the page is the article. All
of that element is kept but for what its markup names as something else, so that short
paragraphs of the article stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.storage import table

SPREAD = 1.0  # of the Gaussian, in lines
MOST_TEXT = 0.9  # of the text above the threshold, what the article's element holds at least

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
CELLS = frozenset(["td", "th"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Elements that never hold text of an article.
OTHER_TAGS = frozenset("""aside audio button canvas datalist dialog footer head iframe math menu nav noscript object
    script select style svg template textarea title video""".split())
OWN_KIND = HEADINGS | {"article", "form", "header", "main"}
# Words in the class, id or role of elements that hold something else than the article.
OTHER_WORDS = frozenset("""ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr hidden masthead
    menu modal nav navbar navigation newsletter notice outbrain pager pagination popup promo promoted promotion
    related replies reply respond search share sharing sidebar signup skyscraper social sponsor sponsored subscribe
    subscription taboola toolbar widget""".split())
NEGATIONS = frozenset(["has", "no", "not", "with", "without"])  # as in "no-sidebar"
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# What an element closes when it starts, and the elements out of which it doesn't reach.
CLOSES = {"li": (["li"], ["ul", "ol"]), "dt": (["dt", "dd"], ["dl"]), "dd": (["dt", "dd"], ["dl"]),
          "td": (["td", "th"], ["tr", "table"]), "th": (["td", "th"], ["tr", "table"]), "tr": (["tr"], ["table"])}

# What an element's text is.
ARTICLE, IN_FORM, IN_HEADER, OTHER = range(4)


def _names_other(attributes: dict[str, str | None]) -> bool:
    """Whether an element's attributes say that it isn't part of an article."""
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    for name in " ".join(attributes.get(key) or "" for key in ("class", "id", "role")).split():
        words = [word.lower() for word in NAME_WORD.findall(name)]
        if not OTHER_WORDS.isdisjoint(words) and NEGATIONS.isdisjoint(words):
            return True
    return False


class _Page(HTMLParser):
    """Cuts a page into lines and remembers the elements that hold them.

    Elements are numbered as they start, so parents come before their children; 0 is the page.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.kinds, self.in_link, self.lines_before = [""], [0], [ARTICLE], [False], [0]
        self.open = [0]
        self.lines: list[tuple[int, str, int, bool]] = []  # element, text, tags, whether all text is in links
        self.words, self.line_tags, self.only_links, self.skipped = [], 0, True, False
        # Browsers take what starts with "<![" for a comment, and an open comment for the rest of the page.
        html = html.replace("<![", "<!")
        self.feed(html + "-->" if html.rfind("<!--") > html.rfind("-->") else html)
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text or self.skipped:  # a line of something else keeps its place, without its text
            holder = self.open[-1]
            while self.tags[holder] in INLINE:
                holder = self.parents[holder]
            self.lines.append((holder, text, self.line_tags, self.only_links))
            self.line_tags = 0
        self.words, self.only_links, self.skipped = [], True, False

    def _close(self, names: list[str], within: list[str] | None = None) -> None:
        """Close the innermost open element of these names, but none out of ``within`` (by default: any block)."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                del self.open[depth:]
                return
            if tag not in INLINE if within is None else tag in within:
                return

    def _kind(self, tag: str, attributes: dict[str, str | None]) -> int:
        above = self.kinds[self.open[-1]]
        if above == OTHER or tag in OTHER_TAGS:
            return OTHER
        if tag in ("html", "body") or not attributes and tag not in OWN_KIND:
            return above
        articles = [e for e in self.open if self.tags[e] in ("article", "main")]
        if tag == "main":  # some sites wrap the whole page in a form
            return ARTICLE
        if _names_other(attributes):
            return OTHER
        if tag == "article":  # within the text of another one, it is a reader's comment
            begun = any(self.tags[e] == "article" and self.lines_before[e] < len(self.lines) for e in articles)
            return OTHER if begun else ARTICLE
        if tag == "header" or attributes.get("id") == "header":
            return IN_HEADER if articles else OTHER
        if tag in HEADINGS and above == IN_HEADER:
            return ARTICLE
        return IN_FORM if tag == "form" else above

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.tags[self.open[-1]] == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in CELLS or tag == "br":
            self.words.append(" ")
        elif tag not in INLINE:
            self._end_line()
            self._close(["p"])
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        self.line_tags += 1
        if tag not in VOID:
            kind, parent = self._kind(tag, dict(attrs)), self.open[-1]
            self.open.append(len(self.tags))
            self.tags.append(tag)
            self.parents.append(parent)
            self.kinds.append(kind)
            self.in_link.append(tag == "a" or self.in_link[parent])
            self.lines_before.append(len(self.lines))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._close([tag])
        else:
            if tag not in CELLS:
                self._end_line()
            self._close([tag], [])

    def handle_data(self, data: str) -> None:
        if self.kinds[self.open[-1]] == ARTICLE:
            self.words.append(data)
            self.only_links &= self.in_link[self.open[-1]] or not data.strip()
        elif data.strip():
            self.skipped = True


def _is_prose(lines: list[tuple[int, str, int, bool]]) -> np.ndarray:
    """Whether the smoothed text-to-tag ratio of each line reaches the threshold, their standard deviation."""
    ratios = np.array([len(text) / max(tags, 1) for _, text, tags, _ in lines])
    steps = np.arange(-3, 4)
    weights = np.exp(-((steps / SPREAD) ** 2) / 2)
    smooth = np.convolve(ratios, weights / weights.sum())[3:-3]
    return (ratios > 0) & (smooth >= smooth.std())


def _path(page: _Page, element: int) -> list[int]:
    path = [element]
    while path[-1]:
        path.append(page.parents[path[-1]])
    return path


def extract(html: str | None) -> str:
    """The main text of one page, a line per block; empty if it has none."""
    page = _Page(html or "")
    lines = page.lines
    if not any(text for _, text, _, _ in lines):
        return ""
    prose = _is_prose(lines)
    weights = [0] * len(page.tags)
    for i in np.flatnonzero(prose):
        weights[lines[i][0]] += len(lines[i][1])
    for element in range(len(weights) - 1, 0, -1):
        weights[page.parents[element]] += weights[element]
    # Elements that each hold more than half of the text lie within one another: the last is the innermost.
    region = max(e for e, weight in enumerate(weights) if weight >= MOST_TEXT * weights[0])
    path = _path(page, region)
    marked = [e for e in path if page.tags[e] == "article"] or [e for e in path if page.tags[e] == "main"]
    if marked:
        region = marked[-1]
    else:  # the headline may stand before the element with the text
        headlines = [holder for holder, text, _, _ in lines if text and page.tags[holder] == "h1" and holder < region]
        if headlines:
            region = next(e for e in _path(page, headlines[-1]) if e in path)
    inside = [False] * len(weights)
    inside[region] = True
    for element in range(region + 1, len(weights)):
        inside[element] = inside[page.parents[element]]
    # Without markup for the article, blocks of links alone count as menus.
    return "\n".join(text for holder, text, _, only_links in lines
                     if text and inside[holder] and (marked or not only_links))


def _extract_all(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield pd.Series([extract(page) for page in html], dtype=object)


def main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page as a column, or replace the column of that name.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments. Character references are decoded, white space within a block
    is one space, and blocks are joined by line breaks in the order of the page. NULL and empty
    pages and pages without an article have an empty text. Each row stands for itself, so
    repeated rows stay.
    """
    return pages.withColumn(text, F.pandas_udf(_extract_all, "string")(F.col(html)))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages, with its length in code points."""
    texts = main_text(table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
