"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut at its block tags into flat blocks of text. Each block is described by
its own words and link density, those of the blocks before and after it, and the kind
of element it stands in. A decision tree, grown from the labelled blocks in
``labelled_blocks.csv``, tells article text from the rest.

Scripts, styles, comments and markup never become text. Character references are
decoded, white space inside a block becomes one space, and the article blocks are
joined in page order by one space. Null or empty pages give an empty text.
"""

from __future__ import annotations

import csv
import html
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fennec.llm.words import slices

#: Elements whose content is never shown as running text.
SILENT = ("script", "style", "noscript", "template", "svg", "math", "iframe", "object", "head", "title",
          "textarea", "select", "button", "canvas", "audio", "video")
#: Elements that do not break a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track",
        "wbr"}
#: Elements that frame a page rather than carry its article.
FRAMES = {"nav", "aside", "footer", "header", "form", "menu", "dialog", "fieldset"}
#: Names in class, id and role attributes that mark such frames. Only whole names count: a wrapper
#: called has-sidebar or content-sidebar-wrap holds the article too.
FRAME_WORDS = {
    "ad", "ads", "adbox", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "comment-body", "comment-content", "comment-form",
    "comment-list", "comment-respond", "comments-area", "cookie-banner", "cookie-consent", "cookie-notice",
    "main-menu", "main-nav", "main-navigation", "nav-links", "nav-menu", "newsletter-signup", "page-footer",
    "post-navigation", "related-articles", "related-posts", "search-form", "share-buttons", "sidebar-left",
    "sidebar-primary", "sidebar-right", "site-footer", "site-header", "site-navigation", "social-links",
    "social-share", "widget-area"}
ARTICLES = {"article", "main"}
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "framed", "article",
            "article_page")

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^>]*+>""",
                  re.S)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")
_NUMBER = re.compile(r"[-_]*\d+$")
#: How sure it is that an element is a frame: by its class or id or as a form, which may wrap the
#: whole page, or by its kind or role.
_NAMED, _CERTAIN = 1, 2
#: An element whose end tag is missing ends where a sibling begins: siblings, and what holds them.
_SIBLINGS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
             "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
             "body": (("head",), ())}
_RAW = ("script", "style", "title", "textarea", "iframe", "noscript")


@dataclass
class Block:
    """A run of text between block tags, and how many of its words are in links."""

    text: str
    words: int
    linked: int
    framed: bool
    article: bool


def _frame(name: str, attributes: str) -> int:
    """Whether an element frames the page: 0, ``_NAMED`` or ``_CERTAIN``."""
    found = _NAMED if name == "form" else 0
    if name in FRAMES and not found:
        return _CERTAIN
    for kind, *values in _MARKS.findall(attributes) if attributes else ():
        if any(_NUMBER.sub("", mark).replace("_", "-") in FRAME_WORDS for mark in "".join(values).lower().split()):
            found = max(found, _CERTAIN if kind.lower() == "role" else _NAMED)
    return found


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; broken markup is read leniently."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, int, bool, bool]] = []  # name, framed, article, silent
    in_link = False
    framed, article, silent = 0, False, False
    at = 0

    def close_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            words = len(text.split(" "))
            blocks.append(Block(text, words, min(words, len("".join(linked).split())), framed > 0, article))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text and not silent:
            parts.append(text)
            if in_link:
                linked.append(text + " ")

    while match := _TAG.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:  # an end tag
            if name == "a":
                in_link = False
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if name not in INLINE or depth is not None:
                close_block()
            if depth is not None:
                del stack[depth:]
                _, framed, article, silent = stack[-1] if stack else ("", 0, False, False)
            continue
        if name in _RAW:
            end = re.compile(rf"</{name}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            add(" ")
            continue
        if name == "a":
            in_link = True
        frame = _frame(name, match[3])
        if name == "header" and article and not framed:
            frame = _frame("div", match[3])  # it holds the article's headline
        own_frame = 0 if name in ("html", "body", *ARTICLES) else frame
        if name in VOID and name != "hr" or name in INLINE and not own_frame:
            continue
        close_block()
        if name == "hr":
            continue
        if name not in INLINE:
            while stack and (stack[-1][0] == "p" or stack[-1][0] in INLINE):
                stack.pop()
        if name in _SIBLINGS:
            same, holders = _SIBLINGS[name]
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in same:
                    del stack[i:]
                    break
                if stack[i][0] in holders:
                    break
        _, framed, article, silent = stack[-1] if stack else ("", 0, False, False)
        # A wrapper's name says nothing about the article in it; articles inside another one are its comments.
        if name in ARTICLES and framed == _NAMED and not frame and all(outer[0] != "article" for outer in stack):
            framed = 0
        framed, article, silent = max(framed, own_frame), article or name in ARTICLES, silent or name in SILENT
        stack.append((name, framed, article, silent))
    add(page[at:] if not page[at:].startswith("<") else "")
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block of a page; past the ends of the page all is 0."""
    words = np.array([0, *(b.words for b in blocks), 0], float)
    links = np.array([0, *(b.linked for b in blocks), 0], float) / np.maximum(words, 1)
    articles = np.array([b.article for b in blocks], float)
    return np.column_stack([
        words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:],
        [float(b.framed) for b in blocks], articles, np.full(len(blocks), articles.max(initial=0))])


class DecisionTree:
    """Binary classification tree: each split takes the threshold with the purest halves (Gini)."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 6, least: int = 2):
        self.answer = bool(labels.mean() > 0.5)
        self.feature = None
        best = _impurity(labels) * len(labels) - 1e-9
        for feature in range(rows.shape[1]) if depth and len(labels) >= 2 * least else ():
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] < threshold
                if min(low.sum(), (~low).sum()) >= least:
                    cost = _impurity(labels[low]) * low.sum() + _impurity(labels[~low]) * (~low).sum()
                    if cost < best:
                        best, self.feature, self.threshold = cost, feature, threshold
        if self.feature is not None:
            low = rows[:, self.feature] < self.threshold
            self.low = DecisionTree(rows[low], labels[low], depth - 1, least)
            self.high = DecisionTree(rows[~low], labels[~low], depth - 1, least)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(rows), self.answer)
        out = np.empty(len(rows), bool)
        low = rows[:, self.feature] < self.threshold
        out[low], out[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return out


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean()
    return 2 * share * (1 - share)


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The labelled table: features of blocks, and whether each belongs to an article."""
    with (Path(__file__).parent / "labelled_blocks.csv").open(encoding="utf-8") as file:
        rows = [[float(row[name]) for name in (*FEATURES, "main")] for row in csv.DictReader(file)]
    table = np.array(rows)
    return table[:, :-1], table[:, -1]


@lru_cache(maxsize=1)
def block_classifier() -> DecisionTree:
    return DecisionTree(*labelled_blocks())


def main_text(page: str | None, tree: DecisionTree | None = None) -> str:
    """The article text of one page."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    chosen = (tree or block_classifier()).predict(block_features(blocks))
    return " ".join(b.text for b, main in zip(blocks, chosen) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page."""
    tree = block_classifier()

    def run(batches):
        for batch in slices(batches, "html"):
            texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
