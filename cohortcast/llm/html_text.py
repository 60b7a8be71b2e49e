"""Main text of web pages: text density per line finds the content region, page structure cleans it.

A streaming parser turns a page into lines, one per block element, with their text and their
number of tags.  The text-to-tag ratio of the lines is smoothed with a Gaussian; lines above a
threshold form the content clusters.  The smallest element that holds nearly all of their text is
the content region.  Every line in it counts, short ones too, except those in navigation, notices,
forms and other parts that are not the article.  Without an article element, content clusters beside
the region are added, each with the smallest element around it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math nobr q
    rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr""".split())
#: Elements that never hold article text.
UNREAD = frozenset("""head script style noscript template iframe object canvas svg audio video select textarea button
    title nav header footer aside form menu dialog""".split())
#: Of these, the ones that also end up around a whole article: page-wide forms, menus left open.
WRAPPERS = frozenset("form nav".split())
#: Words in class, id and role that mark parts outside the article.
MARKED = frozenset("""ad ads advert advertisement adverts advertising adsense sponsor sponsored promo promotion banner
    sidebar nav navbar navigation menu breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice alert
    popup modal overlay newsletter subscribe subscription signup login share sharing social comment comments commentlist
    disqus discussion replies respond reply responses related recommended pagination pager toolbar search complementary
    contentinfo header""".split())
#: With one of these beside it, "header" names the heading of the article itself.
OWN_HEADER = frozenset("article entry post".split())
#: Elements that can be the content region; others are lines within it.
REGIONS = frozenset("html body main article section div td".split())
HEADINGS = frozenset("h1 h2 h3".split())
#: Elements whose start ends an open paragraph.
CLOSES_P = frozenset("""address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
#: An open element of the first kind ends where one of its own kind starts, within the listed parents.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",),
            "option": ("select",)}
#: Elements that an article uses for parts of its own: their class can mark such a part, their id only names a place.
CONTAINERS = frozenset("div section ul ol dl table figure details".split())
#: Share of a page's dense text that a part around an article element must hold to count as content.
MOST = 0.5
#: Whether text in an element is read; an article or main element lifts only the weaker ban.
READ, WRAPPED, BANNED, NEVER = 0, 1, 2, 3
_PART = re.compile(r"[a-z]+")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")


def is_marked(tag: str, attributes: list, in_article: bool) -> bool:
    """Whether class, id or role name a part outside the article, or the element is hidden.

    Within an article, headings, paragraphs and the like are text whatever they are called.
    """
    if is_hidden(attributes):
        return True
    if in_article and tag not in CONTAINERS:
        return False
    for name, value in attributes:
        if value and (name in ("class", "role") or name == "id" and not in_article):
            words = MARKED.intersection(_PART.findall(_HUMP.sub(" ", value).lower()))
            if words and not (words == {"header"} and OWN_HEADER.intersection(_PART.findall(value.lower()))):
                return True
    return False


def is_hidden(attributes: list) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attributes)


class _Lines(HTMLParser):
    """Collects lines as (text, tags, innermost element, is a heading), without the parts never read.

    Elements are numbered from 1 in page order, and ``parents`` has the element around each; 0 is the
    page.  Elements in ``content`` are read although their name or kind speaks against them; with
    ``doubtful``, all such elements are.
    """

    def __init__(self, content: frozenset = frozenset(), doubtful: bool = False):
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, number, whether their text is read, is a heading, is in an article.
        self.open: list[tuple[str, int, int, bool, bool]] = [("", 0, READ, False, False)]
        self.count: Counter = Counter()
        self.lines: list[tuple[str, int, int, bool]] = []
        self.parts: list[str] = []
        self.parents = [0]
        self.tags = 0
        self.regions: set[int] = {0}
        self.articles: set[int] = set()
        self.content, self.doubtful = content, doubtful
        self.doubted: set[int] = set()
        self.unread = 0

    def end_line(self):
        text = " ".join("".join(self.parts).split())
        if text:
            _, element, _, heading, _ = self.open[-1]
            self.lines.append((text, self.tags, element, heading))
            self.tags = 0
        self.parts.clear()

    def sums(self, sizes: np.ndarray) -> list[float]:
        """Per element, the sizes of all lines within it."""
        held = np.bincount([line[2] for line in self.lines], sizes, len(self.parents)).tolist()
        for i in range(len(held) - 1, 0, -1):
            held[self.parents[i]] += held[i]
        return held

    def within(self, chosen: set[int]) -> list[bool]:
        """Per element, whether it is or lies in one of ``chosen``."""
        inside = [0 in chosen]
        for i in range(1, len(self.parents)):
            inside.append(inside[self.parents[i]] or i in chosen)
        return inside

    def handle_starttag(self, tag, attributes):
        self.tags += 1
        if tag == "br" or tag == "hr":
            self.parts.append(" ")
        if tag in CLOSES_P:
            self.close_tag("p", ("",))
        if tag in SIBLINGS:
            self.close_tag(tag, SIBLINGS[tag])
        if tag not in INLINE and tag != "br":
            self.end_line()
        if tag in VOID:
            return
        made = len(self.parents)
        _, around, state, heading, in_article = self.open[-1]
        self.parents.append(around)
        if tag in REGIONS:
            self.regions.add(made)
        marked = tag not in ("html", "body") and is_marked(tag, attributes, in_article and state == READ)
        if tag in ("article", "main"):
            self.articles.add(made)
            in_article = True
        if tag in UNREAD and tag not in WRAPPERS and not (tag == "header" and in_article) or marked and is_hidden(attributes):
            state = NEVER
        elif marked or tag in WRAPPERS:
            self.doubted.add(made)
            if not self.doubtful and made not in self.content:
                state = max(state, BANNED if marked else WRAPPED)
        elif tag in ("article", "main") and state == WRAPPED:
            state = READ
        self.open.append((tag, made, state, heading or tag in HEADINGS, in_article))
        self.count[tag] += 1

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)

    def close_tag(self, tag, within=("",)):
        if not self.count[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                if tag not in INLINE:
                    self.end_line()
                self.count.subtract(entry[0] for entry in self.open[k:])
                del self.open[k:]
                return
            if self.open[k][0] in within or self.open[k][0] in ("table", "article", "main") and tag in ("p", *INLINE):
                return

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in VOID:
            self.close_tag(tag)

    def handle_data(self, data):
        if self.open[-1][2] == READ:
            self.parts.append(data)
        elif self.open[-1][2] != NEVER:
            self.unread += len(data.strip())


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing; beyond the ends the outermost values go on."""
    radius = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, radius, "edge"), kernel / kernel.sum(), "valid")


def _parsed(html: str, **options) -> _Lines:
    parser = _Lines(**options)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def _dense(lines: list, sigma: float) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the lines, and which of them belong to content clusters."""
    sizes = np.array([len(line[0]) for line in lines], float)
    density = smooth(sizes / np.array([max(1, line[1]) for line in lines]), sigma)
    return sizes, density >= min(density.std(), density.max())


def _content_in_doubt(html: str, has_article: bool, sigma: float, share: float) -> frozenset:
    """Elements that hold the main content although their name or kind speaks against it.

    That takes most of the dense text around an article element, or nearly all of it on a page that
    shows no article element elsewhere.
    """
    parser = _parsed(html, doubtful=True)
    if not parser.lines:
        return frozenset()
    sizes, dense = _dense(parser.lines, sigma)
    held = parser.sums(sizes * dense)
    in_article = [0.0] * len(held)  # text that lies in an article within the element
    for i in range(len(held) - 1, 0, -1):
        in_article[parser.parents[i]] += held[i] if i in parser.articles and i not in parser.doubted else in_article[i]
    return frozenset(i for i in parser.doubted if in_article[i] > MOST * held[0]
                     or not has_article and held[i] >= share * held[0])


def main_text(html: str | None, sigma: float = 1.0, share: float = 0.9) -> str:
    """The article of one page: its blocks in page order, joined by one space."""
    if not html:
        return ""
    parser = _parsed(html)
    if parser.unread > sum(len(line[0]) for line in parser.lines):
        in_article = parser.within(parser.articles)
        content = _content_in_doubt(html, any(in_article[line[2]] for line in parser.lines), sigma, share)
        if content:
            parser = _parsed(html, content=content)
    lines = parser.lines
    if not lines:
        return ""
    sizes, dense = _dense(lines, sigma)
    held = parser.sums(sizes * dense)
    enough = [i for i in parser.regions if held[i] >= share * held[0]]
    region = max([i for i in enough if i in parser.articles] or enough)  # ids grow inwards along a path
    regions, chosen = {region}, set()
    if region not in parser.articles:
        inside, around = parser.within(regions), {0}
        i = region
        while i:
            around.add(i)
            i = parser.parents[i]
        # Beside the region, the outermost element of each cluster, narrowed to the one that holds the same text.
        outermost, narrowest = [0] * len(held), {}
        for i in range(1, len(held)):
            outermost[i] = outermost[parser.parents[i]] or (i if i in parser.regions and i not in around else 0)
            if outermost[i] and i in parser.regions and held[i] == held[outermost[i]]:
                narrowest[outermost[i]] = i
        for k in np.flatnonzero(dense).tolist():
            element = lines[k][2]
            if not inside[element]:
                if outermost[element]:
                    regions.add(narrowest[outermost[element]])
                else:
                    chosen.add(k)
    inside = parser.within(regions)
    chosen.update(k for k, line in enumerate(lines) if inside[line[2]])
    for k in sorted(chosen):
        while k and lines[k - 1][3] and k - 1 not in chosen:  # a title often stands just before its text
            k -= 1
            chosen.add(k)
    return " ".join(lines[k][0] for k in sorted(chosen))


def extract_main_text(pages: DataFrame, html: str = "html", sigma: float = 1.0, share: float = 0.9) -> DataFrame:
    """``pages`` with columns ``text`` (main text, empty if there is none) and ``n_chars`` (its code points).

    Character references are decoded and white space inside a block becomes one space.  Null and
    empty pages and pages without article text give an empty text; broken markup is read as far as
    it goes; existing columns of the two names are replaced.
    """

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, sigma, share) for page in column], dtype=object)

    return pages.withColumn("text", extracted(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
