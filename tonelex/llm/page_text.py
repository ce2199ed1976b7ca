"""Main text of web pages by the text-to-tag ratio of their lines.

Pages are read as a stream of parser events.  Each block of text is a line; its
ratio is its characters per tag.  Ratios are smoothed along the page by a Gaussian,
and lines above the page's threshold form the content regions.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
SKIPPED = set("nav footer aside form script style noscript template button select textarea iframe svg head menu dialog "
              "object canvas audio video".split())
# Words that name boilerplate in class, id and role attributes.
SKIPPED_NAMES = set("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments contentinfo "
                    "cookie cookies consent copyright disqus footer masthead menu modal nav navbar navigation newsletter notice "
                    "pagination popup promo promoted related replies responses reviews search share sharing sidebar social sponsor "
                    "sponsored subscribe toolbar widget".split())
# First words of names that tell what a layout holds or lacks, as in "has-sidebar".
LAYOUT_NAMES = set("has no with without".split())
REGIONS = set("article main section div td body".split())
# Blocks of running text.  Only a whole name marks one as boilerplate: a paragraph "share-prices" is no share button.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption".split())


class Place(NamedTuple):
    """Where a line stands."""

    region: tuple[int, bool] | None      # its number and whether it is a marked article; None for boilerplate
    named: int                           # innermost element named like boilerplate; 0 for none
    article: int                         # innermost <article>; 0 for none
    title: bool                          # whether it is part of an <h1>


class LineReader(HTMLParser):
    """Collects the lines of a page: text, number of tags, and the place each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, Place]] = []
        self.open: list[tuple[str, Place]] = [("", Place((0, False), 0, 0, False))]
        self.open_tags: Counter[str] = Counter()
        self.text: list[str] = []
        self.tags = self.regions = self.articles = 0
        self.outer = [0]                                         # of each named element, the named element around it
        self.titles: list[int] = []                              # the named element around each <h1>
        self.with_article, self.with_title = {0}, {0}            # named elements that hold an <article> or <main>, or an <h1>

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` of any content, as browsers do; the parser itself stops at words it doesn't know."""
        return self.rawdata.find(">", i) + 1 or -1

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.open[-1][1]))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.text.append(" " if tag == "br" else "")
        else:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self.open[-1][0] == tag:
            self.open_tags[self.open.pop()[0]] -= 1              # its end tag was left out
        region, named, article, title = self.open[-1][1]
        names = {part for name, value in attrs if name in ("class", "id", "role") and value for part in value.lower().split()}
        if tag not in TEXT_BLOCKS:
            names = {w for part in names if (words := re.split(r"[^a-z]+", part))[0] not in LAYOUT_NAMES for w in words}
        # Markup has two ways to say that something is a comment on an article: an article inside it, and an item type.
        reply = tag == "article" and article or any(name in ("itemprop", "itemtype") and (value or "").lower().endswith("comment")
                                                    for name, value in attrs)
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        if region is not None:
            in_article = region[1]
            if tag in SKIPPED or hidden or tag == "header" and not in_article:
                region = None
            else:
                if tag == "h1":
                    self.titles.append(named)
                    self.mark(self.with_title, named)
                if reply or tag not in ("body", "html", "article", "main") and (names & SKIPPED_NAMES or "header" in names and not in_article):
                    self.outer.append(named)
                    named = len(self.outer) - 1
                if tag in ("article", "main"):
                    self.mark(self.with_article, named)
                if tag == "article":
                    self.articles += 1
                    article = self.articles
                if tag in REGIONS and not in_article:
                    self.regions += 1
                    region = (self.regions, tag in ("article", "main"))
        self.open.append((tag, Place(region, named, article, title or tag == "h1")))
        self.open_tags[tag] += 1

    def mark(self, holders: set[int], named: int) -> None:
        while named not in holders:
            holders.add(named)
            named = self.outer[named]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if self.open_tags[tag]:                                  # each element is passed once, as what lies above is closed too
            while True:
                closed = self.open.pop()[0]
                self.open_tags[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def layout_elements(reader: LineReader) -> set[int]:
    """Elements named like boilerplate that in truth hold the page's article, and 0 for the page itself.

    A layout is often named after a part of it ("sidebar-right").  Such an element is
    opened if it holds an article, or the page's only title, that outweighs all text
    outside of named elements by its text-to-tag ratios.  The search goes on inside it,
    where comments and the like stay closed.  Once an article stands free, only its own
    parts can be opened.
    """
    opened = {0}
    while True:
        closed_by = [0]                                          # the outermost element that is not open; 0 for none
        for named in range(1, len(reader.outer)):
            closed_by.append(closed_by[reader.outer[named]] or (0 if named in opened else named))
        holders = reader.with_article if opened & set(reader.titles) else reader.with_article | reader.with_title
        free, articles, closed = 0.0, set(), defaultdict(float)
        for text, tags, place in reader.lines:
            if place.region is None:
                continue
            ratio, element = len(text) / max(tags, 1), closed_by[place.named]
            if not element:
                free += ratio
                articles |= {place.article} - {0}
            elif element in holders and not place.title:
                closed[element, place.article] += ratio
        weight, element = max(((w, e) for (e, a), w in closed.items() if not articles or a in articles), default=(0.0, 0))
        if weight <= free:
            return opened
        opened.add(element)


def main_text(html: str | None, width: float = 1.0) -> str:
    """The article of a page: its blocks in page order, joined by an empty line; empty if there is none.

    Null or empty input, and pages of boilerplate alone, give an empty text.  Malformed and very long pages are read
    to their end, in time that grows with their length.  ``width``
    is the standard deviation of the smoothing, in lines.  A content region is kept
    whole, as an article's short lines belong to it.
    """
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    if not reader.lines:
        return ""
    opened = layout_elements(reader)
    lines = [(text, tags, place.region if place.named in opened else None) for text, tags, place in reader.lines]
    ratios = np.array([len(text) / max(tags, 1) if region else 0.0 for text, tags, region in lines])
    reach = int(3 * width)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    smooth = np.convolve(np.pad(ratios, reach), weights / weights.sum(), "valid")
    above = smooth >= min(smooth.std(), smooth.max())
    content = {region for (_, _, region), high in zip(lines, above, strict=True) if high and region}
    if any(article for _, article in content):                   # marked articles leave no doubt about the rest
        content = {region for region in content if region[1]}
    return "\n\n".join(text for text, _, region in lines if region in content)


def main_text_column(html: str) -> Column:
    """The main text of a column of pages."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)
    return texts(F.col(html))


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
