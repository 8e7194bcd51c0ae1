"""Main text of web pages from the ratio of text to tags.

Parser events become lines of text, each with its number of tags. The ratio of
characters to tags is smoothed over neighbouring lines and lines above a
threshold are taken as content. The smallest article element that holds nearly
all of them is the article, or else the smallest section, widened to the sections
around it that add content lines or headings; it is returned whole, without what
its tags or names mark as something else. Where only the whole page holds the
content, the ratio chooses the lines as well (see ``flat_region``).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.shared import read_table, ship_by_value

SMOOTHING_LINES = 1.0  # standard deviation of the smoothing, in lines
CONTENT_SHARE = 0.5  # content lines have this share of the mean smoothed ratio
ARTICLE_SHARE = 0.8  # the article holds this share of the characters in content lines

HIDDEN_SHARE = 0.5  # what holds more of the content characters is not beside the article

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
HOLDERS = {"body", "main", "article", "section", "div", "td"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NOT_TEXT = set("head script style noscript template nav footer aside button select textarea iframe object svg "
               "canvas audio video dialog menu".split())
SECTIONS = set("html body main article section div header footer nav aside form table td th ul ol dl blockquote".split())
#: Words in class, id or role that mark an element as something beside the article.
ASIDE_NAMES = set("ad ads advert advertisement advertising banner sponsor sponsored promo promotion comment comments "
                  "reply replies respond disqus cookie cookies consent gdpr notice notification alert sidebar aside nav "
                  "navigation navbar menu breadcrumb breadcrumbs footer share sharing social related recommended "
                  "newsletter subscribe subscription signup login popup modal overlay widget pagination pager "
                  "complementary contentinfo search".split())
#: Those of them that may also be what a part of an article is about.
TOPIC_NAMES = set("banner notice notification alert promotion menu navigation share sharing social related recommended "
                  "subscription signup login widget overlay search".split())
PAGE_HEAD = {"header", "masthead", "topbar"}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

ship_by_value(__name__)


class PageLines(HTMLParser):
    """Collects (text, tags, path) for each line of text outside the marked elements.

    ``path`` holds the numbers of the enclosing sections, negative for article elements. Missing end tags are
    made up for as browsers do: a new paragraph or list item ends the last one. Elements that only their names or a
    form mark as something else are left out unless ``shown`` has their number; without ``shown`` all of them stay,
    and ``marked`` and the paths name them.
    """

    def __init__(self, shown: set[int] | None = None):
        super().__init__(convert_charrefs=True)
        self.shown, self.marked, self.unsure = shown, set(), set()
        self.open: list[tuple[str, int, bool]] = []
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.headings: set[int] = set()
        self.links: set[int] = set()  # lines whose text is all in links
        self.body = 0
        self.text: list[str] = []
        self.linked = True
        self.tags = self.elements = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(-number if tag == "article" else number for tag, number, _ in self.open
                         if tag in HOLDERS or number in self.marked)
            if any(tag in HEADINGS for tag, _, _ in self.open):
                self.headings.add(len(self.lines))
            if self.linked:
                self.links.add(len(self.lines))
            self.lines.append((text, max(self.tags, 1), path))
            self.tags = 0
        self.text, self.linked = [], True

    def leave(self, tag: str, within: set[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_line()
            self.leave("p", SECTIONS)
        if tag in VOID:
            return
        if tag == "li":
            self.leave("li", {"ul", "ol"})
        elif tag == "body":
            self.open, self.body = [], self.elements + 1
        self.elements += 1
        hidden = bool(self.open) and self.open[-1][2] or tag in NOT_TEXT or "hidden" in dict(attrs)
        if not hidden and self.is_aside(tag, dict(attrs)):
            if self.shown is None:
                self.marked.add(self.elements)
            else:
                hidden = self.elements not in self.shown
        if hidden:
            self.end_line()
        self.open.append((tag, self.elements, hidden))

    def is_aside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "main", "article"):
            return False
        # The id of a heading or paragraph is made from its own words.
        keys = ("class", "role") if tag == "p" or tag in HEADINGS else ("class", "id", "role")
        names = {name.lower() for key in keys for name in NAME.findall(attrs.get(key) or "")}
        in_article = any(tag in ("main", "article") for tag, _, _ in self.open)
        if in_article and tag != "form" and names - ASIDE_NAMES and not names & (ASIDE_NAMES - TOPIC_NAMES):
            # Such as "search-engines": what the element holds will tell.
            if names & TOPIC_NAMES and tag not in HEADINGS:
                self.unsure.add(self.elements)
                return True
            return False
        return (tag == "form" or bool(names & ASIDE_NAMES)
                or not in_article and bool((names | {tag}) & PAGE_HEAD))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE or self.open and self.open[-1][0] == tag and self.open[-1][2]:
            self.end_line()
        self.leave(tag, set() if tag in SECTIONS else SECTIONS)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            self.linked = self.linked and (any(tag == "a" for tag, _, _ in self.open) or data.isspace())


def smoothed(ratios: np.ndarray, deviation: float = SMOOTHING_LINES) -> np.ndarray:
    """Gaussian smoothing; at the ends, the lines there are share the full weight."""
    reach = np.arange(-int(3 * deviation), int(3 * deviation) + 1)
    kernel = np.exp(-reach ** 2 / (2 * deviation ** 2))
    near = slice(len(kernel) // 2, len(kernel) // 2 + len(ratios))
    return np.convolve(ratios, kernel)[near] / np.convolve(np.ones(len(ratios)), kernel)[near]


def read_page(html: str, shown: set[int] | None = None) -> PageLines:
    page = PageLines(shown)
    page.feed(html)
    page.close()
    page.end_line()
    return page


def content_held(lines: list[tuple[str, int, tuple[int, ...]]]) -> tuple[np.ndarray, dict[int, float], float]:
    """The places of the content lines, their characters by enclosing element, and all their characters."""
    sizes = np.array([len(text) for text, _, _ in lines], float)
    ratios = smoothed(sizes / [tags for _, tags, _ in lines])
    content = np.flatnonzero(ratios >= CONTENT_SHARE * ratios.mean())
    held: dict[int, float] = {}
    for i in content:
        for element in lines[i][2]:
            held[element] = held.get(element, 0) + sizes[i]
    return content, held, sizes[content].sum()


def telling_lines(lines: list[tuple[str, int, tuple[int, ...]]], links: set[int]) -> list[int]:
    """The places of lines that have the ratio of content themselves, whatever is around them, and are no links."""
    own = np.array([len(text) / tags for text, tags, _ in lines])
    return [i for i in np.flatnonzero(own >= CONTENT_SHARE * own.mean()).tolist() if i not in links]


def flat_region(page: PageLines) -> list[int]:
    """The places of the article's lines on a page without any section of its own for it.

    They run from the first to the last telling line, with the headings right before, without lists of links. If
    most of the text lies in the body itself, the sections after its last line are beside the article.
    """
    lines, rich = page.lines, telling_lines(page.lines, page.links)
    if not rich:
        return list(range(len(lines)))
    direct = [i for i in rich if len(lines[i][2]) < 2]
    if sum(len(lines[i][0]) for i in direct) > HIDDEN_SHARE * sum(len(lines[i][0]) for i in rich):
        rich = direct
    start = min((h for h in page.headings if h < rich[0] and not page.links & set(range(h, rich[0]))), default=rich[0])
    return [i for i in range(start, rich[-1] + 1) if i not in page.links or not page.links & {i - 1, i + 1}]


def article_beside(lines: list[tuple[str, int, tuple[int, ...]]], element: int) -> bool:
    """Whether an article element has text outside ``element`` and none in it."""
    inside, outside = ({e for _, _, path in lines if (element in path) == within for e in path if e < 0}
                       for within in (True, False))
    return bool(outside - inside)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = read_page(html or "")
    if page.marked and page.lines:
        _, held, total = content_held(page.lines)
        telling = {e for i in telling_lines(page.lines, page.links) for e in page.lines[i][2]} if page.unsure else set()
        page = read_page(html, {e for e in page.marked if e in page.unsure & telling or held.get(e, 0) > HIDDEN_SHARE * total
                                and not article_beside(page.lines, e)})
    lines = page.lines
    if not lines:
        return ""
    content, held, total = content_held(lines)
    # Elements are numbered in page order, so the last one that holds enough is the innermost.
    enough = [e for e, size in held.items() if size >= ARTICLE_SHARE * total]
    article = max(enough, key=lambda e: (e < 0, abs(e)), default=None)
    if article is not None and article > 0:
        telling = [lines[i][2] for i in sorted({*content.tolist(), *page.headings})]
        around = next(path for path in telling if article in path)
        for section in reversed(around[:around.index(article)]):
            if any(section in path and article not in path for path in telling):
                article = section
    if article is None or article == page.body:
        return "\n".join(lines[i][0] for i in flat_region(page))
    return "\n".join(text for text, _, path in lines if article in path)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``."""
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in column], dtype=object)

    return pages.withColumn("text", extract("html"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length; null or empty pages have an empty text.

    Repeated rows get equal texts; an empty table gives no rows.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
