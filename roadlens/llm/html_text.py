"""The main text of web pages.

The standard library's parser turns a page into lines, one for each block of text, without
building a tree. A line's ratio of text to tags is high in an article and low in menus and
other furniture. Smoothing the ratios over neighbouring lines with a Gaussian keeps short
paragraphs with the long ones around them, and a threshold between the two clusters of
smoothed ratios tells which regions of the page hold content. A selected region is returned
whole, but for the parts that its own markup names as something else.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlens.llm.frames import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody tfoot thead "
    "title tr ul".split()
)
REGIONS = frozenset("article body div main section table td".split())
# Elements whose text is never part of an article.
FURNITURE = frozenset(
    "applet aside audio button canvas datalist dialog footer form head iframe map math menu nav noembed noframes noscript object "
    "script select style svg template textarea title video".split()
)
# Names of classes, ids and roles that mark such parts.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted related respond search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# These end by themselves where another one of the group starts, up to the given element.
ENDED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
# Weights of a line's neighbours, by distance: a Gaussian one line wide.
KERNEL = np.exp(-0.5 * np.arange(-3, 4) ** 2.0)
KERNEL /= KERNEL.sum()


@dataclass(slots=True)
class Element:
    """An open element and what it means for the text inside."""

    tag: str
    region: int
    furniture: bool
    linked: bool


@dataclass(slots=True)
class Line:
    """A block of text; one of page furniture only has its place."""

    text: str
    region: int
    tags: int
    linked: int


def _names_furniture(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            for word in value.lower().split():
                ends = re.split("[-_]+", word)
                # A layout "with-sidebar" isn't one, and an article is only what its whole name says.
                if word in FURNITURE_NAMES or (
                    tag not in ("article", "main", "body", "html") and ends[0] not in ("has", "no", "with") and not FURNITURE_NAMES.isdisjoint((ends[0], ends[-1]))
                ):
                    return True
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
    return False


class PageLines(HTMLParser):
    """Collects the lines of a page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # Tag and enclosing region of every region, in the order of their starts.
        self.regions: list[tuple[str, int]] = [("", -1)]
        self._open = [Element("", 0, False, False)]
        self._count: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._linked = 0

    def end_line(self) -> None:
        here = self._open[-1]
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(Line("" if here.furniture else text, here.region, self._tags, self._linked))
            self._tags = 0
        self._parts, self._linked = [], 0

    def _close(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all inside, unless ``within`` is nearer."""
        if not any(self._count[tag] for tag in tags):
            return
        at = len(self._open) - 1
        while self._open[at].tag not in tags:
            if self._open[at].tag in within:
                return
            at -= 1
        for element in self._open[at:]:
            self._count[element.tag] -= 1
        del self._open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
            self._close({"p"}, REGIONS)
        elif tag in ("br", "td", "th", "img"):
            self._parts.append(" ")
        if tag in VOID:
            return
        if tag in ENDED_BY_NEXT:
            self._close(*ENDED_BY_NEXT[tag])
        outer = self._open[-1]
        region = outer.region
        page_header = tag == "header" and not (self._count["article"] or self._count["main"])
        furniture = outer.furniture or tag in FURNITURE or page_header or (bool(attrs) and _names_furniture(tag, attrs))
        if furniture != outer.furniture:
            self.end_line()
        if tag in REGIONS:
            region = len(self.regions)
            self.regions.append((tag, outer.region))
        self._open.append(Element(tag, region, furniture, outer.linked or tag == "a"))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS or self._open[-1].furniture:
            self.end_line()
        if tag not in VOID:
            self._close({tag})

    def handle_data(self, data: str) -> None:
        self._parts.append(data)
        if self._open[-1].linked:
            self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a comment; the parser raises an error for kinds that it doesn't know."""
        return self.parse_bogus_comment(i, report)


def content_lines(lines: list[Line]) -> np.ndarray:
    """Which lines are in the upper cluster of smoothed text-to-tag ratios."""
    own = np.array([max(len(line.text) - line.linked, 0) / max(line.tags, 1) for line in lines])
    smooth = np.convolve(np.pad(own, 3), KERNEL, "valid")
    low, high = smooth.min(), smooth.max()
    while True:
        upper = smooth >= (low + high) / 2
        centres = smooth[~upper].mean() if not upper.all() else low, smooth[upper].mean()
        if centres == (low, high):
            break
        low, high = centres
    return upper & np.array([bool(line.text) for line in lines])


def _selected(lines: list[Line], regions: list[tuple[str, int]]) -> list[Line]:
    """All lines of the regions that hold the content."""
    content = content_lines(lines)
    sizes = np.array([len(line.text) for line in lines]) * content
    places = np.array([line.region for line in lines])
    for wanted in ("article", "main"):
        # Articles are taken whole if most of the content is in them.
        owners = np.full(len(regions), -1)
        for i, (tag, outer) in enumerate(regions):
            if outer >= 0:
                owners[i] = owners[outer]
            if tag == wanted and owners[i] < 0:
                owners[i] = i
        owner = owners[places]
        if 2 * sizes[owner >= 0].sum() > sizes.sum():
            chosen = np.isin(owner, owner[content & (owner >= 0)])
            return [line for line, kept in zip(lines, chosen) if kept]
    weights, counts = np.bincount(places, sizes, len(regions)), np.bincount(places, sizes > 0, len(regions))
    for i in range(len(regions) - 1, 0, -1):
        weights[regions[i][1]] += weights[i]
        counts[regions[i][1]] += counts[i]
    inside, core = np.zeros(len(regions), bool), 0
    for i, (_, outer) in enumerate(regions):
        if outer == core and 3 * weights[i] > 2 * weights[0] and counts[i] > 1:
            core = i
    for i, (_, outer) in enumerate(regions):
        inside[i] = i == core or (outer >= 0 and inside[outer])
    return [line for line in lines if inside[line.region] and line.linked < len(line.text)]


def main_text(html: str) -> str:
    """The lines of a page's article, joined by line ends; empty if there are none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not any(line.text for line in page.lines):
        return ""
    return "\n".join(line.text for line in _selected(page.lines, page.regions) if line.text)


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page as ``text_col``, which replaces such a column.

    Character references are decoded, white space within a block becomes one space, and the
    blocks of the article follow in page order, each on its own line. Null and empty pages,
    and those without an article, have an empty text. Broken markup is read as far as
    it makes sense, and no text is cut short.
    """
    return pages.withColumn(text_col, _main_texts(F.col(html_col)))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its length."""
    pages = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
