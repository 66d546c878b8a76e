"""Main text of web pages: flat text blocks, told apart by a small decision tree.

A page becomes a list of text blocks without nesting. Each has its number of words and share
of linked words, those of the blocks before and after it, and its place: in the part that the
page marks as its main one, outside it or in a part marked as something else, or in a page
that marks nothing. The tree is trained on the labelled table below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSIDE, UNMARKED, OUTSIDE = 1, 0, -1

# Labelled blocks: words, link share, words before, link share before, words after, link share
# after, place, and whether the block belongs to the main text. Made up for typical pages.
EXAMPLES = np.array([
    (9, 0.0, 0, 0.0, 60, 0.0, INSIDE, 1), (60, 0.0, 9, 0.0, 45, 0.1, INSIDE, 1), (1, 0.0, 80, 0.0, 2, 0.0, INSIDE, 1),
    (3, 1.0, 70, 0.0, 50, 0.0, INSIDE, 1), (12, 0.5, 3, 1.0, 0, 0.0, INSIDE, 1), (2, 0.0, 1, 0.0, 1, 0.0, INSIDE, 1),
    (250, 0.02, 12, 0.0, 0, 0.0, INSIDE, 1), (6, 1.0, 5, 1.0, 6, 1.0, INSIDE, 1), (25, 0.3, 8, 0.0, 9, 0.0, INSIDE, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, OUTSIDE, 0), (2, 1.0, 1, 1.0, 11, 0.0, OUTSIDE, 0), (11, 0.0, 2, 1.0, 9, 0.0, OUTSIDE, 0),
    (40, 0.0, 250, 0.0, 12, 0.2, OUTSIDE, 0), (120, 0.0, 60, 0.0, 30, 0.0, OUTSIDE, 0), (8, 0.3, 90, 0.0, 0, 0.0, OUTSIDE, 0),
    (5, 0.0, 40, 0.0, 70, 0.0, OUTSIDE, 0), (30, 0.1, 25, 0.0, 18, 0.0, OUTSIDE, 0), (3, 0.0, 3, 0.0, 3, 0.0, OUTSIDE, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, UNMARKED, 0), (2, 1.0, 1, 1.0, 3, 1.0, UNMARKED, 0), (4, 1.0, 2, 1.0, 8, 0.0, UNMARKED, 0),
    (14, 0.9, 3, 1.0, 5, 1.0, UNMARKED, 0), (22, 0.7, 60, 0.0, 4, 1.0, UNMARKED, 0), (3, 0.0, 2, 1.0, 4, 1.0, UNMARKED, 0),
    (6, 0.0, 4, 0.5, 3, 0.0, UNMARKED, 0), (5, 0.2, 4, 0.3, 0, 0.0, UNMARKED, 0), (2, 0.0, 6, 0.0, 1, 0.0, UNMARKED, 0),
    (2, 1.0, 2, 1.0, 70, 0.0, UNMARKED, 0), (1, 1.0, 1, 1.0, 35, 0.0, UNMARKED, 0), (12, 0.8, 4, 1.0, 80, 0.0, UNMARKED, 0),
    (45, 0.0, 6, 0.0, 70, 0.0, UNMARKED, 1), (80, 0.1, 45, 0.0, 30, 0.0, UNMARKED, 1), (30, 0.0, 80, 0.1, 4, 0.0, UNMARKED, 1),
    (18, 0.2, 40, 0.0, 35, 0.0, UNMARKED, 1), (140, 0.0, 3, 1.0, 2, 1.0, UNMARKED, 1), (7, 0.0, 3, 1.0, 60, 0.0, UNMARKED, 1),
    (4, 0.0, 55, 0.0, 48, 0.0, UNMARKED, 1), (6, 0.0, 2, 1.0, 90, 0.0, UNMARKED, 1), (25, 0.0, 5, 0.0, 5, 0.0, UNMARKED, 1),
])

# Elements whose content is never text of the page.
DROPPED = "script|style|noscript|template|title|iframe|svg|select|button|textarea|object|canvas"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({DROPPED})\b(?:[^>]*/>|[^>]*>.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)""",
    re.I | re.S,
)
# Elements inside a line; any other element starts and ends blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that may stay open; they mark no part of a page.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option html body head h1 h2 h3 h4 h5 h6".split())
MAIN_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset("nav aside footer form dialog menu".split())
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden\b|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
MAIN_NAMES = frozenset("article content entry main post story".split())
# Whole names: one like "content-sidebar-wrap" or "category-social" says nothing of the sort.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog discussion disqus footer form login masthead menu modal nav navbar navigation newsletter"
    " notice notification overlay pagination popup promo promoted promotion recommended related replies reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe subscription toolbar widget"
    " comment-list comments-area cookie-banner cookie-notice main-nav nav-menu related-posts share-buttons site-footer site-header"
    " site-nav social-links".split()
)


@dataclass
class Block:
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    place: int = UNMARKED
    text: str = ""
    words: int = 0


# How an element was marked as another part than the main text: not, by a class or id, or by more than that.
NOT, NAMED, SURE = 0, 1, 2


def _part(tag: str, attributes: str, parent: tuple[int, int]) -> tuple[int, int]:
    """Whether an element lies in a part other than the main text, and how clearly it is the main part.

    2 is for elements that say so by their tag, 1 by their names. What lies in another part
    stays there, except for an outermost article or main element: the classes and ids around
    it, and its own, don't count. Nor do those of an inner one that also has a name of the main
    part. A header counts as another part unless it is that of the article.
    """
    other, main = parent
    outermost = tag in MAIN_TAGS and main < 2
    if outermost and other == NAMED:
        other = NOT
    words = set()
    if attributes:
        for kind, value in NAMES.findall(attributes):
            value = value.strip("\"'").lower()
            words.update(re.split(r"[^a-z]+", value))
            names = set(value.split())
            if names & OTHER_NAMES or not main and "header" in names:
                itself = outermost or tag in MAIN_TAGS and names & MAIN_NAMES
                other = max(other, SURE if kind.lower() == "role" else NOT if itself else NAMED)
        if HIDDEN.search(attributes):
            other = SURE
    if tag in OTHER_TAGS or not main and tag == "header":
        other = SURE
    return other, max(main, 2 if tag in MAIN_TAGS else 1 if words & MAIN_NAMES else 0)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without empty ones."""
    found, open_parts, clear = [], [("", (NOT, 0))], []
    now, in_link, at = Block(), False, 0

    def close() -> Block:
        nonlocal now
        now.text = " ".join("".join(now.pieces).split())
        if now.text:
            now.words = now.text.count(" ") + 1
            found.append(now)
            clear.append(open_parts[-1][1])
        now = Block()
        return now

    def read(piece: str) -> None:
        piece = unescape(piece) if "&" in piece else piece
        now.pieces.append(piece)
        if in_link:
            now.linked += len(piece.split())

    for tag in TAG.finditer(html):
        if tag.start() > at:
            read(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag[2]
        if name == "br":
            now.pieces.append(" ")
        if name in INLINE or name in VOID and name != "hr":
            continue
        close()
        if name in LOOSE or name in VOID:
            continue
        if not tag[2]:
            open_parts.append((name, _part(name, tag[4], open_parts[-1][1])))
        elif any(name == x for x, _ in open_parts):
            while open_parts.pop()[0] != name:
                pass
    if at < len(html):
        read(html[at:])
    close()
    clearest = max((main for other, main in clear if not other), default=0)
    for block, (other, main) in zip(found, clear, strict=True):
        block.place = OUTSIDE if other or main < clearest else INSIDE if clearest else UNMARKED
    return found


@dataclass(frozen=True)
class Split:
    """A node of the tree: rows with a feature up to ``bound`` go to ``low``, the others to ``high``."""

    feature: int
    bound: float
    low: Split | bool
    high: Split | bool


def grow(rows: np.ndarray) -> Split | bool:
    """A decision tree over rows of features and a label, split by the lowest Gini impurity."""
    labels = rows[:, -1]
    if (labels == labels[0]).all():
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= bound
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            best = min(best, (impurity, feature, float(bound)))
    _, feature, bound = best
    low = rows[:, feature] <= bound
    if low.all() or not low.any():
        return bool(labels.mean() > 0.5)
    return Split(feature, bound, grow(rows[low]), grow(rows[~low]))


@lru_cache(maxsize=1)
def block_tree() -> Split | bool:
    return grow(EXAMPLES)


def main_text(html: str | None) -> str:
    """The blocks of the main text, joined by spaces; empty for a page that is null or has none."""
    found = blocks(html or "")
    edge = (0, 0.0)
    sizes = [edge, *((b.words, b.linked / b.words) for b in found), edge]
    kept = []
    for i, block in enumerate(found, 1):
        features, node = (*sizes[i], *sizes[i - 1], *sizes[i + 1], block.place), block_tree()
        while isinstance(node, Split):
            node = node.low if features[node.feature] <= node.bound else node.high
        if node:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``; every row gives one row."""
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    schema = pages.select(*kept, F.lit("").alias(text_col)).schema

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch[html_col]], pa.string())
            yield pa.record_batch([*(batch[c] for c in kept), texts], [*kept, text_col])

    return pages.select(*kept, html_col).mapInArrow(of_batches, schema)
