"""The main text of web pages, found by its text-to-tag ratio.

The standard library's parser streams a page's events into blocks of text.  Each block has a ratio
of characters to tags; smoothing these ratios with a Gaussian and cutting them at a threshold marks
where running text is dense.  The content is the page's main and article elements or, without them, the
smallest region that leaves out neither dense text nor its headings.  Every block in it is kept, short ones too.
Menus, notices, adverts, forms, comments and the like are left out by their elements and names wherever they stand.  A
longer name that only begins like one of these, as ``related-work``, counts only where there is no running text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.llm.texts import text_slices

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
REGIONS = frozenset(["body", "main", "article", "section", "div", "td"])
OUTSIDE_TEXT = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: Class names, ids and roles, or their leading words, that mark what is not the article.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu nav navbar"
    " navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe toolbar".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
"""Elements without content or end tag."""
_CELLS, _ROWS = frozenset(["td", "th"]), frozenset(["tbody", "thead", "tfoot", "caption"])
#: Open elements that a start tag ends, and the elements that shield those around them.
ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(_CELLS, (_CELLS, frozenset(["table", "tr"]))),
    "tr": (_CELLS | {"tr", "caption"}, frozenset(["table"])),
    **dict.fromkeys(_ROWS, (_CELLS | _ROWS | {"tr"}, frozenset(["table"]))),
}
ENDS_PARAGRAPH = BLOCKS - _CELLS - _ROWS - {"tr", "html", "body", "legend"}
SHIELDS = frozenset(["table", "td", "th", "caption"])
SMOOTHING = 2
"""Standard deviation, and reach, of the Gaussian in blocks."""
ARTICLE_SHARE = 0.9
"""Part of the dense text that a page's main and article elements must hold to be its content."""
RUNNING_TEXT = 40
"""Characters a tag from which an element holds running text rather than lists of links or short notes."""

_NAME = re.compile(r"([a-z]+)(\S*)")


class Block(NamedTuple):
    region: int
    """The innermost region around it."""
    text: str
    tags: int
    rank: int
    """1 to 6 for headings, 7 for other text."""
    named: int
    """The innermost element around it whose name says that it is not the article, or 0."""


class PageReader(HTMLParser):
    """Collects a page's blocks, and which regions are main or article elements.

    Regions, and elements with telling names, are numbered as they open; ``parents`` and ``named_parents`` give the one
    around each, so that deep nesting costs no more than its tags.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.articles: set[int] = set()
        self.rank = 7
        self.open: list[tuple[str, int, int]] = []
        self.named = 0
        self.named_parents = [0]
        self.loosely_named: set[int] = set()
        self.times_open: Counter[str] = Counter()
        self.region = 0
        self.parents = [0]
        self.pieces: list[str] = []
        self.tags = 0
        self.outside: int | None = None
        self.in_article = False

    def find_open(self, tags: frozenset[str], shields: frozenset[str]) -> int | None:
        """The place of the innermost open element of ``tags`` that no shield encloses."""
        if any(map(self.times_open.__getitem__, tags)):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in tags:
                    return at
                if self.open[at][0] in shields:
                    break
        return None

    def close_from(self, at: int) -> None:
        """End an open element and all in it."""
        if self.named != self.open[at][2]:
            self.end_block()
        _, self.region, self.named = self.open[at]
        self.times_open.subtract(tag for tag, _, _ in self.open[at:])
        del self.open[at:]
        if self.outside is not None and self.outside >= at:
            self.outside = None

    def end_implied(self, tag: str) -> None:
        """End the elements whose end tags may be left out before ``tag``."""
        pairs = [(frozenset(["p"]), SHIELDS)] if tag in ENDS_PARAGRAPH else []
        for ended, shields in [*pairs, ENDS[tag]] if tag in ENDS else pairs:
            while (at := self.find_open(ended, shields)) is not None:
                if self.outside is None:
                    self.end_block()
                self.close_from(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_implied(tag)
        if tag not in VOID:
            self.open.append((tag, self.region, self.named))
            if not self.in_article and tag in ("main", "article") and not self.is_outside(tag, attrs):
                self.end_block()
                self.outside, self.named = None, 0  # an element before the article was never closed
            self.times_open[tag] += 1
            if self.outside is None and self.is_outside(tag, attrs):
                self.end_block()
                self.outside = len(self.open) - 1
            elif self.outside is None and (names := self.outside_names(tag, attrs)):
                self.end_block()
                self.named_parents.append(self.named)
                self.named = len(self.named_parents) - 1
                if all(rest and word not in ("comment", "comments") for word, rest in names):
                    self.loosely_named.add(self.named)
        if self.outside is not None:
            return
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
            self.tags = 1
            self.rank = int(tag[1]) if tag in HEADINGS else 7
            if tag in REGIONS:
                self.parents.append(self.region)
                self.region = len(self.parents) - 1
                if tag in ("main", "article"):
                    self.in_article = True
                    self.articles.add(self.region)
        elif tag == "br":
            self.pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        # The end tag of an element in the text, as </b>, leaves the blocks around it open.
        shields = BLOCKS if tag not in BLOCKS | OUTSIDE_TEXT else SHIELDS if tag in ("p", "li", "dt", "dd", "div") else frozenset(["table"]) if tag in ENDS else frozenset()
        at = self.find_open(frozenset([tag]), shields)
        if at is None and self.outside is not None and self.open[self.outside][0] == tag:
            at = self.outside
        if self.outside is not None and (at is None or at >= self.outside):
            if at is not None:
                self.close_from(at)
            return
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        if at is not None:
            self.close_from(at)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.outside is None:
            self.tags += 1
            self.pieces.append(" " * (tag == "br"))

    def handle_data(self, data: str) -> None:
        if self.outside is None:
            self.pieces.append(data)

    def is_outside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in OUTSIDE_TEXT or tag == "header" and not self.in_article:
            return True
        return tag not in ("html", "body", "main") and any(k == "hidden" for k, _ in attrs)

    def outside_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> list[tuple[str, str]]:
        """Names of the element that begin with one of ``OUTSIDE_WORDS``, as that word and the rest."""
        if not attrs or tag in HEADINGS or tag in ("html", "body", "main", "article"):
            return []
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
        return [m.groups() for m in map(_NAME.match, names) if m and m[1] in OUTSIDE_WORDS]

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(self.region, text, self.tags, self.rank, self.named))
        self.pieces.clear()
        self.tags = 0
        self.rank = 7


def dense_blocks(ratios: np.ndarray) -> np.ndarray:
    """Which blocks lie in dense text: their smoothed ratio reaches the ratios' spread, or the mean if that is lower."""
    reach = np.arange(-SMOOTHING, SMOOTHING + 1)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    padded = np.pad(ratios, SMOOTHING, mode="edge")
    smooth = np.convolve(padded, kernel / kernel.sum(), mode="valid")
    return smooth >= min(smooth.mean(), ratios.std() or np.inf)


def dense_sizes(blocks: list[Block]) -> list[int]:
    """The characters of each block that lies in dense text, 0 for the others."""
    sizes = np.array([len(b.text) for b in blocks])
    return (sizes * dense_blocks(sizes / np.maximum(1, [b.tags for b in blocks]))).tolist()


def totals(parents: list[int], own: list[float]) -> list[float]:
    """Each element's own amount and that of all elements within it."""
    totals = own.copy()
    for number in range(len(parents) - 1, 0, -1):
        totals[parents[number]] += totals[number]
    return totals


def within(parents: list[int], marked: Container[int]) -> list[bool]:
    """Which elements are ``marked`` or stand in one that is."""
    inside = [0 in marked]
    for number in range(1, len(parents)):
        inside.append(number in marked or inside[parents[number]])
    return inside


def in_content(blocks: list[Block], reader: PageReader) -> list[bool]:
    """Which blocks stand in the part of the page that holds all of its content."""
    parents, sizes = reader.parents, dense_sizes(blocks)
    # Main and article elements, with all in them, hold the content if they hold nearly all dense text.
    in_article = within(parents, reader.articles)
    held = sum(size for block, size in zip(blocks, sizes) if in_article[block.region])
    if held and held >= ARTICLE_SHARE * sum(sizes):
        return [in_article[block.region] for block in blocks]

    own, own_rank = [0] * len(parents), [8] * len(parents)
    for block, size in zip(blocks, sizes):
        own[block.region] += size
        own_rank[block.region] = min(own_rank[block.region], block.rank)
    weight, rank, inner = totals(parents, own), own_rank.copy(), [[] for _ in parents]
    for number in range(len(parents) - 1, 0, -1):
        rank[parents[number]] = min(rank[parents[number]], rank[number])
        if rank[number] < 8:
            inner[parents[number]].append(number)
    chosen = 0
    while chosen not in reader.articles and inner[chosen]:
        best = max(reversed(inner[chosen]), key=weight.__getitem__)
        # A heading outside belongs to the content unless a higher one stands inside.
        beside = min([own_rank[chosen], *(rank[n] for n in inner[chosen] if n != best)])
        if weight[best] < weight[chosen] or beside < 7 and beside <= rank[best]:
            break
        if not weight[best] and own_rank[chosen] < 8:
            break
        chosen = best
    inside = within(parents, {chosen})
    return [inside[block.region] for block in blocks]


def without_named(blocks: list[Block], reader: PageReader) -> list[Block]:
    """Blocks outside the elements that are named as surroundings.

    An element with most of the dense text is content whatever its name, unless an article stands beside it.  So is
    running text whose name only begins like that of surroundings.
    """
    if not any(b.named for b in blocks):
        return blocks
    sizes, parents = dense_sizes(blocks), reader.named_parents
    dense, chars, tags = ([0] * len(parents) for _ in range(3))
    for block, size in zip(blocks, sizes):
        dense[block.named] += size
        chars[block.named] += len(block.text)
        tags[block.named] += block.tags
    dense, chars, tags = (totals(parents, own) for own in (dense, chars, tags))
    total = sum(sizes)
    in_article = within(reader.parents, reader.articles)
    article = sum(size for b, size in zip(blocks, sizes) if not b.named and in_article[b.region])
    content = [True] * len(parents)
    for number in range(1, len(parents)):
        main_part = 2 * dense[number] > total and article <= (1 - ARTICLE_SHARE) * total
        running = number in reader.loosely_named and chars[number] >= RUNNING_TEXT * tags[number]
        content[number] = content[parents[number]] and (main_part or running)
    return [b for b in blocks if content[b.named]]


def main_text(html: str) -> str:
    """The text of a page's content region, one block a line; empty if the page has none."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    blocks = without_named(reader.blocks, reader)
    return "\n".join(block.text for block, inside in zip(blocks, in_content(blocks, reader)) if inside) if blocks else ""


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The main text of every page: ``id``, ``text`` and ``n_chars``.

    One row comes out for each row of ``pages``, repeated rows and null ids included; other columns
    are left behind, whatever their names.  A null page, or one without text, gives an empty text.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches, "html"):
            texts = [main_text(s) for s in sources]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64()),
            })

    return rows.mapInArrow(extract, f"id {rows.schema['id'].dataType.simpleString()}, text string, n_chars bigint")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page with its address."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    # The address travels as part of the id, so that no join is needed.
    named = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_main_text(named, "page").select("id.page_id", "id.url", "text", "n_chars")
