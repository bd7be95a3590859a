"""Main text of web pages.

The standard library's parser streams a page's tags and text; every block becomes one line with its ratio
of text to tags. Smoothed over neighbouring lines, high ratios mark where the prose is, and the element
that holds it (an ``article`` or ``main`` where there is one) is the content region. All of the region's
lines are returned, short ones too, except those in elements that say they are something else.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.arrow import map_texts

#: Elements that never hold article text.
ASIDE_TAGS = frozenset("nav header footer aside form script style noscript template head title button select "
                       "textarea menu dialog iframe object svg canvas audio video".split())
#: Whole class names and roles of elements that are not part of the article around them.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising adsbygoogle ad-banner ad-container ad-slot "
                        "ad-wrapper sponsored promo sidebar nav navbar navigation breadcrumb breadcrumbs comments "
                        "comments-area comment-list commentlist comment-respond disqus newsletter newsletter-signup share "
                        "sharing share-buttons social-share sharedaddy related related-posts related-articles "
                        "comment user-comment reader-comments notice site-notice cookie-notice cookie-banner "
                        "cookie-consent complementary contentinfo".split())
#: Further class names, roles and ids that mark a part of the page as long as no article is open.
PAGE_NAMES = ASIDE_NAMES | frozenset("menu header masthead footer cookie cookies consent banner subscribe popup modal "
                                     "dialog replies social login signup search promotion sponsor".split())
#: Elements that lay out a page. The ids of others often repeat a heading's words.
LAYOUT_TAGS = frozenset("div ul ol table".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
                        "small span strong sub sup time tt u var wbr br".split())
REGION_TAGS = frozenset(("article", "main"))
CONTAINER_TAGS = frozenset("body div section main article html".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose start ends an open paragraph, and those that a paragraph can't end from inside.
ENDS_PARAGRAPH = HEADING_TAGS | frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form header hr li "
    "main menu nav ol p pre search section summary table ul".split())
PARAGRAPH_LIMITS = frozenset("button caption object table td template th".split())
#: Elements that end others left open, and the elements in which they look for them.
ENDS_ITEM = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (frozenset(("td", "th")), frozenset(("tr", "table"))),
    "th": (frozenset(("td", "th")), frozenset(("tr", "table"))),
    "tr": (frozenset(("tr",)), frozenset(("table",))),
    "thead": (frozenset(("thead", "tbody", "tfoot")), frozenset(("table",))),
    "tbody": (frozenset(("thead", "tbody", "tfoot")), frozenset(("table",))),
    "tfoot": (frozenset(("thead", "tbody", "tfoot")), frozenset(("table",))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
}
SMOOTHING = 1.0


@dataclass(slots=True)
class Element:
    """An element of the page, its number of ancestors, and the outermost ``article`` or ``main`` around it."""

    tag: str
    parent: Element | None
    depth: int
    aside: bool
    in_region: bool
    region: Element | None


@dataclass(slots=True)
class Line:
    """A block's text, the tags since the line before, and the element it ends in."""

    text: str
    tags: int
    element: Element


class LineParser(HTMLParser):
    """Collects a page's lines. Elements left open end where HTML says so, or with the element around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [Element("", None, 0, False, False, None)]
        self.counts = Counter()  # open elements by tag
        self.texts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1]))
            self.tags = 0
        self.texts = []

    def _is_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        in_region = self.open[-1].in_region
        if tag in ASIDE_TAGS:
            return not (tag == "header" and in_region)  # an article's own header holds its title
        if tag in ("html", "body", "main") or tag == "article" and not in_region:
            return False
        values = {name: (value or "").lower().split() for name, value in attrs}
        names = values.get("class", []) + values.get("role", [])
        if "hidden" in values or not (ASIDE_NAMES if in_region else PAGE_NAMES).isdisjoint(names):
            return True
        # a section's id is made from its heading, so it says what the text is about
        return not in_region and tag in LAYOUT_TAGS and "section" not in names and not PAGE_NAMES.isdisjoint(values.get("id", []))

    def _close(self, tags: frozenset[str], limits: frozenset[str]) -> None:
        """End the innermost open element of ``tags`` that isn't outside of one of ``limits``."""
        if not any(self.counts[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self._close_from(k)
                return
            if self.open[k].tag in limits:
                return

    def _close_from(self, depth: int) -> None:
        self.end_line()
        self.counts.subtract(element.tag for element in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in ENDS_PARAGRAPH:
            self._close(frozenset(("p",)), PARAGRAPH_LIMITS)
        if tag in ENDS_ITEM:
            self._close(*ENDS_ITEM[tag])
        if tag in INLINE_TAGS and not attrs or tag in VOID_TAGS:
            if tag == "br":
                self.texts.append(" ")
            elif tag not in INLINE_TAGS:
                self.end_line()
            if tag in VOID_TAGS:
                return
        outer = self.open[-1]
        aside = outer.aside or self._is_aside(tag, attrs)
        if tag not in INLINE_TAGS or aside != outer.aside:
            self.end_line()
        element = Element(tag, outer, outer.depth + 1, aside, outer.in_region or tag in REGION_TAGS, outer.region)
        if tag in REGION_TAGS and not aside and outer.region is None:
            element.region = element
        self.open.append(element)
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        depth = next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag) if self.counts[tag] else None
        if depth is None:
            if tag not in INLINE_TAGS:
                self.end_line()
        elif tag not in INLINE_TAGS or self.open[-1].aside != self.open[depth - 1].aside:
            self._close_from(depth)
        else:
            self.counts.subtract(element.tag for element in self.open[depth:])
            del self.open[depth:]

    def handle_data(self, data: str) -> None:
        self.texts.append(data)


def smoothed_ratios(lines: list[Line]) -> np.ndarray:
    """Characters per tag of every line (asides: 0), smoothed by a Gaussian over the neighbouring lines."""
    ratios = np.array([0.0 if line.element.aside else len(line.text) / max(1, line.tags) for line in lines])
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[len(reach) // 2:len(reach) // 2 + len(lines)]


def content_threshold(ratios: np.ndarray) -> float:
    """The value that best parts the ratios into two clusters: each is nearer to its own cluster's mean."""
    low, high = float(ratios.min()), float(ratios.max())
    while True:
        middle = (low + high) / 2
        above = ratios >= middle
        if above.all():
            return middle
        means = float(ratios[~above].mean()), float(ratios[above].mean())
        if means == (low, high):
            return middle
        low, high = means


def shared_element(elements: list[Element]) -> Element:
    """The innermost element around all of these."""
    shared, seen = elements[0], {id(elements[0])}
    for element in elements[1:]:
        while element.depth > shared.depth and id(element) not in seen:
            seen.add(id(element))
            element = element.parent
        if id(element) in seen:
            continue  # it leads to the shared element, as one before it did
        while shared.depth > element.depth:
            shared = shared.parent
        while element is not shared:
            element, shared = element.parent, shared.parent
        seen.add(id(shared))
    return shared


def _container(element: Element) -> Element:
    """The element that lays out the block this one belongs to."""
    while element.parent and element.tag not in CONTAINER_TAGS:
        element = element.parent
    return element


def content_lines(lines: list[Line]) -> list[Line]:
    """The lines of the article.

    Lines whose smoothed ratio is in the upper of two clusters are content. The outermost ``article`` or ``main``
    elements with content hold the article; on a page without them, it is the innermost element around all content,
    with the headings right before it.
    """
    ratios = smoothed_ratios(lines)
    text = [k for k, line in enumerate(lines) if not line.element.aside]
    if not text:
        return []
    ratios = np.log1p(ratios)  # one very long paragraph doesn't hide the others
    least = content_threshold(ratios)
    content = [k for k in text if ratios[k] >= least] or text
    marked = {id(lines[k].element.region) for k in content if lines[k].element.region}
    if marked:
        return [lines[k] for k in text if id(lines[k].element.region) in marked]
    region, inside = shared_element([_container(lines[k].element) for k in content]), {}

    def is_inside(element: Element) -> bool:
        path = []
        while id(element) not in inside and element is not region and element.depth > region.depth:
            path.append(element)
            element = element.parent
        known = inside.get(id(element), element is region)
        inside.update((id(e), known) for e in path)
        return known

    chosen = [k for k in text if is_inside(lines[k].element)]
    first = text.index(chosen[0])
    while first and lines[text[first - 1]].element.tag in HEADING_TAGS:
        first -= 1
        chosen.insert(0, text[first])
    return [lines[k] for k in chosen]


def main_text(html: str) -> str:
    """The page's article: its blocks in order, one a line; empty if there is none."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return "\n".join(line.text for line in content_lines(parser.lines)) if parser.lines else ""


def extract_text(pages: DataFrame, html_col: str = "html", *keep: str) -> DataFrame:
    """Columns ``keep`` of every page, its main ``text`` and ``n_chars`` (code points).

    Null and empty pages, and pages of nothing but menus and the like, have an empty text. Repeated rows
    each get their row.
    """
    kept = pages.select(*keep).schema.fields
    schema = T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    source = "_html"

    def start():
        def columns(part: pa.RecordBatch) -> list:
            texts = [main_text(html or "") for html in part.column(source).to_pylist()]
            return [*(part.column(k) for k in range(len(kept))), texts, [len(t) for t in texts]]
        return columns

    return map_texts(pages.select(*keep, F.col(html_col).cast("string").alias(source)), source, schema, start)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"), "html", "page_id", "url")
