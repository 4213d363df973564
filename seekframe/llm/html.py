"""Main text of web pages.

A page is read as a stream of parser events and cut into lines at block
elements.  Each line has a text-to-tag ratio; the ratios are smoothed by a
Gaussian over neighbouring lines and clustered by a threshold into content and
the rest.  The regions of a page that hold content are its article and main
elements and regions outside them that hold much text, or else the smallest element around all
content lines.  The result is all text from the title or first region to the end
of the last, short lines included, outside menus, notices, adverts, forms,
comments and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold the article's own text.
OUTSIDE = frozenset("head script style noscript template nav header footer aside form button select textarea iframe object svg canvas menu dialog audio video".split())
#: A start tag of one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: These close an open element of the same kind.
REPEATS = frozenset("li dt dd tr td th option".split())
#: Elements that hold one piece of text and are no region of a page.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr td th figure figcaption".split()) | INLINE
CODE = frozenset(("pre", "code"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
#: A region outside the articles is content if it holds at least this part of the longest article's text.
REGION_SHARE = 0.25
ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu menubar".split())
#: Words that name boilerplate in a class or id; those of TOPICS are also what articles write about, and so turn up in ids made from their headings.
TOPICS = r"alert|consent|header|notices?|navigation|login|related|replies|respond|sharing|share|social|banner|foot|comment|menus?|promotions?|sponsors|signup|subscribe"
WIDGETS = (
    r"ads?|adv|advert\w*|sponsor\w*|promo\w*|cookies?|cookie(?:bar|banner|consent|notice)|popup|modal|sidebar\w*|nav|navbar\w*|navigat\w*|menu\w*|breadcrumbs?|masthead|notice\w*"
    r"|footer|comments|commentlist|disqus\w*|newsletter|pagination|pager")
#: Words that only say which part of a page or widget an element is.
PARTS = r"area|articles?|bar|body|bottom|box|buttons?|container|content|form|icons?|inner|items?|left|links?|lists?|main|outer|page|posts?|primary|right|secondary|section|side|site|slot|thread|top|unit|widget|wrap|wrapper|\d+"
TOPIC, NAMED, PART = (re.compile(x, re.I) for x in (TOPICS, f"{TOPICS}|{WIDGETS}", PARTS))
SURE, DOUBTFUL = 2, 1


def boilerplate_name(names: list[str], in_article: bool) -> int:
    """SURE if one of ``names`` (classes and id) is that of a known widget as a
    whole, DOUBTFUL if one only holds such a word, else 0."""
    found = 0
    for name in names:
        words = [w for w in re.split(r"[-_]+", name.lower().replace("side-bar", "sidebar")) if w]
        named = [w for w in words if NAMED.fullmatch(w)]
        if named:
            whole = all(NAMED.fullmatch(w) or PART.fullmatch(w) for w in words)
            topic = in_article and len(words) == 1 and TOPIC.fullmatch(name)
            found = max(found, SURE if whole and not topic else DOUBTFUL)
    return found


class Lines(HTMLParser):
    """Lines of a page outside boilerplate: text, tags in it, and the elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # name, number, outside the article
        self.names = ["page"]
        self.doubtful: set[int] = set()  # elements that only their lines can tell from boilerplate
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []  # text, tags, elements around it
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, tuple(number for _, number, _ in self.open)))
        self.text, self.tags = [], 0

    def leave(self, name: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                if any(x[0] not in INLINE for x in self.open[i:]):
                    self.end_line()
                del self.open[i:]
                return

    def handle_starttag(self, name: str, attributes: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        inside = bool(self.open) and self.open[-1][2]  # of boilerplate, where each end tag must find its own start
        if name == "a" and any(x[0] == "a" for x in self.open):
            self.leave("a")
        if name in INLINE and not attributes and not inside and name != "code":
            return
        if name == "br":
            self.text.append(" ")
            return
        given = dict(attributes)
        in_article = name in ARTICLES or any(x[0] in ARTICLES for x in self.open)
        names = (given.get("class") or "").split()
        if name not in HEADINGS:  # a heading's id is made from its text
            names += (given.get("id") or "").split()
        # classes of code say what its words are in the language
        in_code = name in CODE or any(x[0] in CODE for x in self.open)
        named = 0 if name in ("html", "body", "main") or in_code else boilerplate_name(names, in_article)
        outside = (
            name in OUTSIDE and not (name == "header" and in_article) or "hidden" in given
            or (given.get("role") or "").lower() in ROLES or named == SURE
        )
        if name in INLINE and not outside and not inside and name != "code":
            return
        if name not in INLINE:
            self.end_line()
        if name in ENDS_PARAGRAPH and any(x[0] == "p" for x in self.open):
            self.leave("p")
        if name in REPEATS and self.open and self.open[-1][0] == name:
            self.leave(name)
        if name not in VOID:
            self.names.append(name)
            if named == DOUBTFUL and name not in HEADINGS:
                self.doubtful.add(len(self.names) - 1)
            self.open.append((name, len(self.names) - 1, outside or bool(self.open) and self.open[-1][2]))

    def handle_startendtag(self, name: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(name, attributes)
        if name not in VOID and self.open and self.open[-1][0] == name:
            self.leave(name)

    def handle_endtag(self, name: str) -> None:
        self.tags += 1
        if name == "br":
            self.text.append(" ")
        elif name == "p" and not any(x[0] == "p" for x in self.open):
            self.end_line()
        elif name not in INLINE or any(x[0] == name for x in self.open):
            self.leave(name)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def smoothed(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    weights = np.exp(-0.5 * np.arange(-radius, radius + 1) ** 2 / (radius / 2) ** 2)
    return np.convolve(np.pad(ratios, radius, mode="edge"), weights / weights.sum(), "valid")


def main_text(html: str | None) -> str:
    """The article's text: lines trimmed, white space in them as one space,
    joined by one space; empty if there is none.  Broken markup is read as far
    as it goes."""
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    own = np.array([len(text) / max(1, tags) for text, tags, _ in page.lines])
    ratios = smoothed(own)
    least = min(ratios.std(), ratios.max())
    long, content = own >= least, ratios >= least
    if page.doubtful:  # such an element stays if it holds content
        told = {n for (_, _, around), counts in zip(page.lines, long | content) if counts for n in around}
        stays = np.array([page.doubtful.intersection(around) <= told for _, _, around in page.lines])
        page.lines = [line for line, kept in zip(page.lines, stays) if kept]
        long, content = long[stays], content[stays]
    first, last = content_range(page, long, content)
    return " ".join(text for text, _, _ in page.lines[first : last + 1])


def content_range(page: Lines, long: np.ndarray, content: np.ndarray) -> tuple[int, int]:
    """First and last line of the page's content; ``long`` lines have a high
    ratio by themselves, ``content`` lines with their neighbours."""
    around = [(0, *numbers) for _, _, numbers in page.lines]
    kinds = [[page.names[n] for n in numbers] for numbers in around]
    content = content | long
    articles = {next(n for n in around[i] if page.names[n] in ARTICLES) for i in np.flatnonzero(content) if ARTICLES & set(kinds[i])}
    if articles:
        size = Counter()
        for (text, _, _), numbers in zip(page.lines, around):
            size.update(dict.fromkeys(numbers, len(text)))
        least = REGION_SHARE * max(size[n] for n in articles)
        # the widest element around a line that holds no article is its region
        above = {n for i, numbers in enumerate(around) if articles & set(numbers) for n in numbers}
        region = [next((n for n in numbers if n not in above), numbers[-1]) for numbers in around]
        held = [i for i, numbers in enumerate(around) if articles & set(numbers) or long[i] and (size[region[i]] if region[i] not in above else len(page.lines[i][0])) >= least]
    else:
        common = set.intersection(*(set(around[i]) for i in np.flatnonzero(content)))
        region = max(n for n in common if page.names[n] not in TEXT_BLOCKS)
        held = [i for i, numbers in enumerate(around) if region in numbers]
    first, last = held[0], held[-1]
    titles = [i for i, names in enumerate(kinds[: last + 1]) if "h1" in names]
    if titles and titles[-1] < first:
        first = titles[-1]
    while first and HEADINGS & set(kinds[first - 1]):
        first -= 1
    return first, last


def extract_text(pages: DataFrame, *, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns of every row, ``text`` (never null) and ``n_chars``, its
    code points.  A null or empty page has an empty text; repeated rows stay."""
    schema = T.StructType([*(pages.schema[c] for c in keep), T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema.names)

    return pages.select(*keep, F.col(html).cast("string").alias("html_text")).mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("bigint"))
