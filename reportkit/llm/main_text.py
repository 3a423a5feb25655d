"""The main text of web pages, found by how much text stands between the tags.

The parser's events cut a page into lines, one for each block. Menus, adverts, forms and the like
are known by their elements and class names. What is left is judged by its text-to-tag ratio:
ratios are smoothed over neighbouring lines, and a threshold splits them into two clusters. Every
region of the page with a line in the upper cluster is kept whole, short paragraphs included, and
so is what stands between such regions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reportkit.llm.columns import free_name, with_text_struct

#: Characters given to the parser at once.
FEED_CHARACTERS = 1 << 16
#: Standard deviation, in lines, of the smoothing.
SMOOTHING = 1.0

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter "
                   "nobr output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("aside audio button canvas datalist dialog fieldset footer form frameset head iframe math menu nav noframes "
                  "noscript object script select style svg template textarea title video".split())
#: Words in a class, ID or role that mark menus, adverts, notices, comments and other surroundings.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr hidden login masthead menu "
    "menubar menus modal nav navbar navigation newsletter notice notices notification outbrain overlay pager pagination popup "
    "promo promoted promotion rail recommended related replies responses search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription taboola teaser teasers toolbar tracking widget widgets".split())
#: An element that starts ends an open one of these kinds, unless an element of the second group lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}

#: Elements that divide a page into regions, unless they lie inside an article.
REGIONS = frozenset("article body center div main section td".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """An open element: its region, and whether it belongs to the surroundings of the main text."""

    tag: str
    region: int
    in_article: bool
    aside: bool


@dataclass
class Line:
    """One block of a page."""

    region: int
    in_article: bool
    parts: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _is_aside(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article or tag == "article" and in_article:
        return True  # an article within an article is a reader's comment
    if tag in ("html", "body", "main"):
        return False
    if not attrs:
        return False
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or re.search(r"display:\s*none", attrs.get("style") or ""):
        return True
    names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    words = [word.lower() for word in _WORD.findall(names)]
    return any(word in ASIDE_WORDS for word in words) or "header" in words and not in_article


class PageLines(HTMLParser):
    """Collects the lines of a page that may be main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [Element("", 0, False, False)]
        self.regions = 0
        self.links = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag not in INLINE:
            self.fresh = True
            self._end_implied(tag)
        elif self.lines and not self.fresh:
            self.lines[-1].tags += 1
        if tag in VOID:
            return
        parent = self.open[-1]
        if parent.aside:
            self.open.append(Element(tag, parent.region, False, True))
        else:
            aside = _is_aside(tag, dict(attrs), parent.in_article)
            in_article = parent.in_article or tag in ("article", "main") and not aside
            divides = tag in REGIONS and not parent.in_article
            self.regions += divides
            self.open.append(Element(tag, self.regions if divides else parent.region, in_article, aside))
        self.links += tag == "a"

    def _end_implied(self, tag: str) -> None:
        ended, bounds = ENDS.get(tag, ({"p"}, {"table", "button", "object"}))
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in ended:
                self._close(place)
            elif self.open[place].tag in bounds or ended == {"p"} and self.open[place].tag not in INLINE:
                return

    def _close(self, place: int) -> None:
        self.links -= sum(element.tag == "a" for element in self.open[place:])
        del self.open[place:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                return self._close(place)
            if tag in INLINE and self.open[place].tag not in INLINE:
                return None  # a stray end tag closes no block

    def handle_data(self, data: str) -> None:
        here = self.open[-1]
        if here.aside:
            return
        if self.fresh:
            self.lines.append(Line(here.region, here.in_article))
            self.fresh = False
        self.lines[-1].parts.append(data)
        if self.links:
            self.lines[-1].linked += len(data)


def smoothed(values: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """Means of neighbouring values under a Gaussian weight; the ends use the neighbours they have."""
    reach = int(3 * deviation) + 1
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    around = lambda x: np.convolve(x, weights)[reach : reach + len(x)]
    return around(values) / around(np.ones(len(values)))


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Which values lie above the threshold that splits them into the two tightest clusters; all if they are equal."""
    ordered = np.sort(values)
    count = np.arange(1, len(ordered))
    below, total = np.cumsum(ordered)[:-1], ordered.sum()
    if not len(count) or ordered[0] == ordered[-1]:
        return np.ones(len(values), bool)
    # the spread between the clusters is largest where the spread within them is smallest
    between = count * (len(ordered) - count) * (below / count - (total - below) / (len(ordered) - count)) ** 2
    between[ordered[1:] == ordered[:-1]] = -1
    return values >= ordered[np.argmax(between) + 1]


def main_text(html: str | None) -> str:
    """The main text of one page: blocks in page order joined by a space, or an empty string.

    Character references are decoded and white space inside a block becomes one space. If the
    page marks an article, only lines inside it count.
    """
    html = html or ""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match("</?[a-zA-Z]", html[last : last + 3]):
        html = html[:last]  # the page breaks off within a tag
    page = PageLines()
    for start in range(0, len(html), FEED_CHARACTERS):
        page.feed(html[start : start + FEED_CHARACTERS])
    page.close()
    lines = [(line, text) for line in page.lines if (text := line.text)]
    if any(line.in_article for line, _ in lines):
        lines = [(line, text) for line, text in lines if line.in_article]
    if not lines:
        return ""
    ratio = np.array([max(0, len(text) - line.linked) / line.tags for line, text in lines])
    if not ratio.any():
        return ""
    dense = np.flatnonzero(upper_cluster(smoothed(ratio)))
    chosen = {lines[i][0].region for i in dense}
    return " ".join(text for i, (line, text) in enumerate(lines) if line.region in chosen or dense[0] < i < dense[-1])


def _extract(pages: pa.Array) -> dict[str, object]:
    texts = [main_text(html) for html in pages.to_pylist()]
    return {"text": pa.array(texts, pa.string()), "n_chars": [len(text) for text in texts]}


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """`pages` with the columns `text` and `n_chars` (its code points), or free names like them.

    Every row is kept, repeated ones included. Null and empty pages, and pages of menus alone,
    have an empty text. A page is read whole, however long, by one task. `keep` names the columns
    to carry along, all by default.
    """
    kept = pages.columns if keep is None else keep
    found = free_name(pages, "found")
    rows = with_text_struct(pages, html, found, "text string, n_chars long", _extract, kept)
    text, size = (free_name(pages.select(*kept), name) for name in ("text", "n_chars"))
    return rows.select(*kept, rows[found]["text"].alias(text), rows[found]["n_chars"].alias(size))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address, main text and its length of every page."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"), keep=["page_id", "url"])
