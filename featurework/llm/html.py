"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut into flat text blocks.  Each block is described by its number of words and
its link density, by those of the blocks before and after it, and by what its enclosing
elements say they are.  A decision tree, fitted on the labelled pages of
``html_examples``, tells main text from menus, notices, adverts and comments.

Every page is one row and is treated alone, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.llm import html_examples
from featurework.session import read_table

#: Elements whose text is never shown as prose.
HIDDEN = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object", "textarea",
          "select", "button", "datalist"}
#: Hidden elements that only their own end tag ends, as their content is no markup or no part of the page.
RAW = {"script", "style", "title", "iframe", "textarea", "template"}
#: Elements that hold blocks and tell what the blocks are.
CONTAINERS = {"article", "main", "nav", "header", "footer", "aside", "form", "div", "section", "ul", "ol",
              "dl", "table", "details", "dialog", "menu", "fieldset", "figure", "blockquote"}
#: Other elements that begin a new block.
BREAKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "pre",
          "hr", "body", "html", "head", "address", "figcaption", "legend", "summary", "center"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "track", "area", "base", "col", "embed"}
SIDE_ELEMENTS = {"nav", "footer", "aside", "menu", "dialog"}
#: Words in a class, id or role by which pages mark what is not the article.
SIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disclaimer", "footer", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "promotion", "recommended", "related", "replies",
    "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
#: Names that tell what readers wrote; even the longest thread of comments is not the article.
READER_NAMES = {"comment", "comments", "replies", "respond"}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names that tell about layout or subject, not about what an element is.
_LAYOUT = re.compile(r"\b(?:has|with|no|without|category|tag|topic|type|format|status)[-_][\w-]+", re.I)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "side", "article",
            "heading")


class _Blocks(HTMLParser):
    """Collects (text, words, words in links, hint, in the article, heading, labelled).

    An element whose name or kind hints at a side part gets a number; a block has that of the innermost
    one around it, and -1 where it surely is in a side part.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self.opened: Counter[str] = Counter()
        self.hints = [0]
        self.hidden = ""
        self.inside: Counter[str] = Counter()
        self.in_link = self.own_label = False
        self.heading = False
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            if (tag in CONTAINERS or tag in BREAKS) and tag not in VOID:
                self.inside[tag] += 1
            return
        if tag in HIDDEN:
            self.hidden, self.inside = tag, Counter()
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in CONTAINERS or tag in BREAKS:
            self.end_block()
            labelled = any(name == "data-main" for name, _ in attrs)
            self.own_label = labelled
            self.heading = len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            if tag in CONTAINERS:
                _, hint, article, label = self.open[-1]
                names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
                marks = {x.lower() for x in _NAME.findall(_LAYOUT.sub("", names))} if names else set()
                if hint < 0 or tag in SIDE_ELEMENTS or tag == "header" and not article or marks & READER_NAMES:
                    hint = -1
                elif tag == "form" or tag not in ("article", "main") and marks & SIDE_NAMES:
                    self.hints.append(hint)
                    hint = len(self.hints) - 1
                self.open.append((tag, hint, article or tag in ("article", "main"), label or labelled))
                self.opened[tag] += 1
            else:
                self.opened[tag] = 1

    def handle_startendtag(self, tag, attrs):
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.hidden and tag != self.hidden:
            if self.hidden in RAW:
                return
            if self.inside[tag]:
                self.inside[tag] -= 1
                return
            # The end of an element around the hidden one also ends that.
            if not self.opened[tag]:
                return
        if self.hidden:
            ended, self.hidden = self.hidden, ""
            if tag == ended:
                return
        if tag == "a":
            self.in_link = False
        elif tag in CONTAINERS:
            self.end_block()
            if self.opened[tag]:
                closed = ""
                while closed != tag:
                    closed = self.open.pop()[0]
                    self.opened[closed] -= 1
        elif tag in BREAKS:
            self.end_block()
            self.opened[tag] = 0

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.split())

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            _, hint, article, label = self.open[-1]
            self.blocks.append((text, text.count(" ") + 1, self.linked, hint, article, self.heading,
                                label or self.own_label))
        self.parts, self.linked = [], 0
        self.in_link = self.own_label = self.heading = False


def text_blocks(html: str | None) -> list[tuple]:
    """Flat text blocks of a page in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    side = side_parts(parser.hints, parser.blocks)
    return [(*b[:3], b[3] < 0 or side[b[3]], *b[4:]) for b in parser.blocks]


def side_parts(around: list[int], blocks: list[tuple]) -> list[bool]:
    """Which of the elements that hint at a side part are one; ``around`` has the next one around each.

    An element that holds most of the page's words outside links is the page itself, whatever its name.
    """
    prose = [0] * len(around)
    for _, words, linked, hint, *_ in blocks:
        prose[max(hint, 0)] += max(words - linked, 0) if hint >= 0 else 0
    for k in range(len(around) - 1, 0, -1):
        prose[around[k]] += prose[k]
    side = [False] * len(around)
    for k in range(1, len(around)):
        side[k] = side[around[k]] or 2 * prose[k] <= prose[0]
    return side


def block_features(blocks: list[tuple]) -> np.ndarray:
    """One row per block, in the order of ``FEATURES``."""
    words = np.array([b[1] for b in blocks], float)
    links = np.minimum(np.array([b[2] for b in blocks], float) / words, 1.0)
    own = np.column_stack([words, links])
    edge = np.zeros((1, 2))
    marks = np.array([b[3:6] for b in blocks], float)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), marks])


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 8) -> tuple | float:
    """A binary decision tree by Gini impurity: (feature, threshold, below, above) or a share."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(x.shape[1]):
        order = np.argsort(x[:, feature], kind="stable")
        values, hits = x[order, feature], np.cumsum(y[order])
        for cut in np.flatnonzero(values[1:] > values[:-1]):
            n, k = cut + 1, hits[cut]
            rest, kept = len(y) - n, hits[-1] - hits[cut]
            impurity = k * (n - k) / n + kept * (rest - kept) / rest
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(values[cut] + values[cut + 1]) / 2
    if best is None:
        return share
    _, feature, threshold = best
    below = x[:, feature] < threshold
    return (feature, threshold, fit_tree(x[below], y[below], depth - 1), fit_tree(x[~below], y[~below], depth - 1))


def tree_scores(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """Share of main text in the leaf that each row falls into."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, threshold, low, high = tree
    below = x[:, feature] < threshold
    scores = np.empty(len(x))
    scores[below], scores[~below] = tree_scores(low, x[below]), tree_scores(high, x[~below])
    return scores


@lru_cache(maxsize=1)
def main_text_tree() -> tuple | float:
    """The tree fitted on the labelled example pages."""
    pages = [text_blocks(page) for page in html_examples.PAGES]
    labels = np.array([b[6] for blocks in pages for b in blocks], float)
    return fit_tree(np.vstack([block_features(blocks) for blocks in pages]), labels)


def main_text(html: str | None, tree: tuple | float) -> str:
    """The main-text blocks of one page, joined by an empty line."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    keep = tree_scores(tree, block_features(blocks)) >= 0.5
    return "\n\n".join(b[0] for b, kept in zip(blocks, keep) if kept)


def extract_main_text(html: Column) -> Column:
    """Main text of an HTML column; null, empty and text-free pages give an empty string."""
    tree = main_text_tree()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, tree))

    return extract(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length in characters for every row of ``pages``."""
    pages = read_table(spark, root, "pages")
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
