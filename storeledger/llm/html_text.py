"""Main text of web pages from a flat list of text blocks.

A page is cut into blocks of text at its block-level tags. A decision tree tells
article text from menus, notices and the like by each block's number of words
and share of linked words, those of the blocks beside it, and whether the page
marks the region as an article or as something around it. The tree is trained on
the small labelled table below whenever a job starts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.tables import read_table

#: Tags that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Tags whose content isn't shown as text.
HIDDEN_TAGS = frozenset("head script style template noscript textarea select button svg object iframe".split())
#: Tags that hold what surrounds an article.
AROUND_TAGS = frozenset("nav footer aside menu dialog".split())
#: Words in a class or an identifier that mark such content.
AROUND_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adsbygoogle|adverts?|advertisement|alerts?|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar|"
    r"newsletter|notices?|notification|popup|promo|related|share|sidebar|social|sponsored|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names of page-wide wrappers that only say what stands beside the content, such as content-sidebar-wrap or has-sidebar.
WRAPPER_NAMES = re.compile(
    r"(?<![^\s])(?:[\w-]*[_-])?(?:content|has|with|without|no)[_-](?:[\w-]*[_-])?(?:sidebar|nav|navbar|menu)(?:[_-][\w-]*)?(?![^\s])",
    re.IGNORECASE,
)
#: Words that mark content of its own, in which an article element is a comment or a teaser.
CLOSED_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|comments?|promo|related|sidebar|sponsored|widget)(?:$|[\s_-])", re.IGNORECASE
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: In a closed region nothing starts an article; its blocks count as surroundings.
CLOSED, AROUND, PLAIN, ARTICLE = -2, -1, 0, 1

FEATURES = ("region", "words", "links", "words_before", "links_before", "words_after", "links_after")
#: Labelled blocks: region, words and share of linked words of the block, the one before and the one after, then 1 for main text.
LABELLED_BLOCKS = [
    (1, 9, 0.0, 0, 0.0, 80, 0.0, 1),
    (1, 85, 0.0, 9, 0.0, 40, 0.0, 1),
    (1, 40, 0.1, 85, 0.0, 1, 0.0, 1),
    (1, 1, 0.0, 40, 0.0, 60, 0.0, 1),
    (1, 1, 0.0, 1, 0.0, 1, 0.0, 1),
    (1, 2, 1.0, 30, 0.0, 30, 0.0, 1),
    (1, 3, 0.0, 12, 1.0, 6, 1.0, 1),
    (1, 12, 0.5, 3, 0.0, 0, 0.0, 1),
    (1, 300, 0.0, 0, 0.0, 12, 0.2, 1),
    (1, 6, 0.0, 1, 1.0, 2, 1.0, 1),
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (-1, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (-1, 2, 1.0, 1, 1.0, 9, 0.0, 0),
    (-1, 12, 0.0, 1, 1.0, 9, 0.0, 0),
    (-1, 90, 0.0, 20, 0.0, 35, 0.0, 0),
    (-1, 45, 0.0, 90, 0.0, 50, 0.0, 0),
    (-1, 15, 0.1, 60, 0.0, 0, 0.0, 0),
    (-1, 4, 0.0, 30, 0.0, 5, 0.5, 0),
    (-1, 250, 0.0, 3, 0.0, 200, 0.0, 0),
    (-1, 8, 0.0, 85, 0.0, 40, 0.0, 0),
    (-1, 180, 0.0, 1, 1.0, 2, 1.0, 0),
    (-1, 400, 0.0, 0, 0.0, 0, 0.0, 0),
    (-1, 60, 0.0, 75, 0.0, 10, 0.0, 0),
    (-1, 200, 0.2, 50, 0.0, 30, 0.0, 0),
    (-1, 30, 0.0, 55, 0.0, 5, 0.0, 0),
    (-1, 25, 0.0, 5, 0.0, 70, 0.0, 0),
    (-1, 150, 0.0, 120, 0.0, 90, 0.0, 0),
    (0, 60, 0.0, 8, 0.0, 70, 0.0, 1),
    (0, 70, 0.05, 60, 0.0, 55, 0.0, 1),
    (0, 35, 0.1, 70, 0.0, 2, 1.0, 1),
    (0, 22, 0.0, 4, 1.0, 45, 0.0, 1),
    (0, 180, 0.2, 1, 1.0, 3, 0.0, 1),
    (0, 8, 0.0, 1, 1.0, 60, 0.0, 1),
    (0, 6, 0.0, 50, 0.0, 48, 0.0, 1),
    (0, 11, 0.0, 45, 0.0, 33, 0.1, 1),
    (0, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (0, 2, 1.0, 1, 1.0, 2, 1.0, 0),
    (0, 3, 1.0, 2, 1.0, 8, 0.0, 0),
    (0, 14, 0.9, 60, 0.0, 3, 1.0, 0),
    (0, 40, 0.8, 3, 1.0, 2, 1.0, 0),
    (0, 5, 0.0, 2, 1.0, 3, 1.0, 0),
    (0, 9, 0.0, 3, 1.0, 0, 0.0, 0),
    (0, 4, 0.0, 5, 0.5, 2, 1.0, 0),
    (0, 7, 0.4, 4, 0.0, 4, 0.0, 0),
    (0, 3, 0.0, 0, 0.0, 1, 1.0, 0),
]


class Block(NamedTuple):
    text: str
    words: int
    links: float
    region: int


class _Blocks(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[tuple[str, bool]] = []
        self.open: list[tuple[str, int]] = []
        self.hidden: list[str] = []
        self.in_link = 0

    @property
    def region(self) -> int:
        return self.open[-1][1] if self.open else PLAIN

    def end_block(self) -> None:
        text = " ".join("".join(part for part, _ in self.parts).split())
        if text:
            linked = sum(len(part.split()) for part, in_link in self.parts if in_link)
            n = len(text.split(" "))
            self.blocks.append(Block(text, n, min(1.0, linked / n), max(self.region, AROUND)))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            elif tag == "body":  # a head that was never closed
                self.hidden = []
        elif tag in HIDDEN_TAGS:
            self.hidden.append(tag)
        if self.hidden:
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag not in VOID_TAGS:
                self.open.append((tag, self.region_of(tag, attrs)))
        elif tag == "br":
            self.parts.append((" ", False))
        elif tag == "a":
            self.in_link = 1

    def region_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if self.region == CLOSED or tag in AROUND_TAGS:
            return CLOSED
        if tag in ("article", "main"):
            return ARTICLE
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        own_names = WRAPPER_NAMES.sub(" ", names)
        if tag not in ("html", "body") and AROUND_WORDS.search(own_names):
            return CLOSED if CLOSED_WORDS.search(own_names) else AROUND
        if self.region == AROUND:
            return AROUND
        if tag == "form" and self.region == ARTICLE:  # asks for something, unless it holds an article element
            return AROUND
        if tag == "form" or own_names != names:  # may span the page: its blocks are judged by their words and links
            return PLAIN
        return CLOSED if tag == "header" and self.region == PLAIN else self.region

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag in BLOCK_TAGS:
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break
                if tag == "p":  # a stray end tag closes nothing around it
                    break
        elif tag == "a":
            self.in_link = 0

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append((data, bool(self.in_link)))


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in its order, white space within each made single."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row of ``FEATURES`` for each block."""
    sizes = np.array([(0, 0), *[(b.words, b.links) for b in blocks], (0, 0)], float)
    regions = np.array([[b.region] for b in blocks], float).reshape(-1, 1)
    return np.hstack([regions, sizes[1:-1], sizes[:-2], sizes[2:]])


class Split(NamedTuple):
    feature: int
    at_most: float
    low: Split | bool
    high: Split | bool


def train_tree(features: np.ndarray, labels: np.ndarray, depth: int = 5) -> Split | bool:
    """A decision tree that splits where the Gini impurity falls most, until leaves are pure or ``depth`` is used up."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for at_most in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= at_most
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(at_most), low)
    if best is None:
        return bool(share >= 0.5)
    _, feature, at_most, low = best
    return Split(
        feature,
        at_most,
        train_tree(features[low], labels[low], depth - 1),
        train_tree(features[~low], labels[~low], depth - 1),
    )


def classify(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    low = features[:, tree.feature] <= tree.at_most
    return np.where(low, classify(tree.low, features), classify(tree.high, features))


def block_tree() -> Split | bool:
    """The tree trained on ``LABELLED_BLOCKS``."""
    table = np.array(LABELLED_BLOCKS, float)
    return train_tree(table[:, :-1], table[:, -1])


def main_text(html: str, tree: Split | bool) -> str:
    blocks = page_blocks(html)
    if not blocks:
        return ""
    return "\n".join(b.text for b, main in zip(blocks, classify(tree, block_features(blocks)), strict=True) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages``.

    A null or empty page, or one without main text, gives an empty text. Markup
    that is cut off or not closed is read as far as it goes. Repeated rows stay;
    columns other than ``page_id``, ``url`` and ``html`` are left out.
    """
    tree = block_tree()

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html or "", tree) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    source = pages.select("page_id", "url", F.col("html").cast("string"))
    kinds = dict(source.dtypes)
    found = source.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
