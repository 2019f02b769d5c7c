"""Main text of web pages.

The page is cut into flat blocks of text at its block-level tags. A small decision tree
looks at each block's words, at how much of it is link text, at the same of the blocks
before and after, and at what is around the block: the kind of element, whether it is a
paragraph, and whether a class name tells of a side part. A name alone proves nothing
(``with-sidebar`` may wrap the whole article), so the tree also sees how much of the page the
named element holds. The tree is grown from the labelled blocks of :data:`BLOCKS`.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What surrounds a block: an element that never holds the article, nothing telling, the article.
ASIDE, OPEN, ARTICLE = -1, 0, 1
#: How the nearest class name that tells of a side part does so: not at all, within a longer name, by itself.
UNNAMED, PARTLY, NAMED = 0, 1, 2

FEATURES = [
    "place", "named", "held", "prose", "links", "words", "words_before", "links_before", "words_after", "links_after",
]
#: Labelled blocks: the features in the order above, then whether the block is main text. ``held`` is
#: the share of the article's words (the page's, if it marks no article) in the named element, ``prose`` is 1 in paragraphs and titles,
#: and ``links`` is the share of the block's words that are link text.
BLOCKS = [
    # Menus, footers, asides and forms, by their elements.
    (ASIDE, 0, 0.0, 0, 1.0, 1, 0, 0.0, 1, 1.0, False), (ASIDE, 0, 0.0, 1, 0.0, 9, 2, 1.0, 8, 0.0, False),
    (ASIDE, 0, 0.0, 1, 0.0, 80, 35, 0.0, 70, 0.0, False), (ASIDE, 0, 0.0, 0, 0.1, 12, 45, 0.0, 30, 0.0, False),
    (ASIDE, 2, 0.1, 1, 0.0, 40, 60, 0.0, 0, 0.0, False), (ASIDE, 1, 0.9, 0, 0.3, 25, 90, 0.0, 4, 1.0, False),
    (ASIDE, 0, 0.0, 1, 0.0, 150, 12, 0.0, 20, 0.0, False), (ASIDE, 0, 0.0, 0, 0.0, 3, 0, 0.0, 50, 0.0, False),
    # Adverts, notices, comments and the like, by their names.
    (ARTICLE, 2, 0.1, 1, 0.0, 9, 60, 0.0, 80, 0.0, False), (ARTICLE, 1, 0.1, 0, 0.5, 4, 70, 0.0, 0, 0.0, False),
    (OPEN, 2, 0.3, 1, 0.0, 60, 40, 0.0, 30, 0.0, False), (OPEN, 2, 0.6, 1, 0.0, 90, 70, 0.0, 45, 0.0, False),
    (OPEN, 1, 0.2, 1, 0.0, 35, 3, 1.0, 50, 0.0, False), (OPEN, 2, 0.05, 0, 0.0, 7, 0, 0.0, 90, 0.0, False),
    (ARTICLE, 2, 0.5, 1, 0.0, 120, 90, 0.0, 60, 0.0, False), (OPEN, 1, 0.4, 1, 0.1, 70, 50, 0.0, 80, 0.0, False),
    (ARTICLE, 1, 0.3, 1, 0.0, 20, 40, 0.0, 30, 0.0, False), (OPEN, 2, 0.8, 1, 0.0, 30, 45, 0.0, 50, 0.0, False),
    # Elements with such a name that hold most of the page are no side part.
    (OPEN, 1, 0.7, 1, 0.0, 60, 8, 0.0, 75, 0.0, True), (ARTICLE, 1, 0.8, 1, 0.0, 12, 40, 0.0, 55, 0.0, True),
    (OPEN, 2, 1.0, 1, 0.0, 45, 50, 0.0, 60, 0.0, True), (OPEN, 1, 0.95, 1, 0.0, 5, 0, 0.0, 60, 0.0, True),
    (ARTICLE, 2, 0.98, 1, 0.0, 70, 6, 0.0, 30, 0.0, True), (ARTICLE, 1, 0.9, 0, 0.0, 30, 20, 0.0, 40, 0.0, True),
    # Everything else in an article: titles, paragraphs, short lines next to links, lists of links.
    (ARTICLE, 0, 0.0, 1, 0.0, 8, 9, 0.0, 60, 0.0, True), (ARTICLE, 0, 0.0, 1, 0.1, 90, 30, 0.0, 6, 0.3, True),
    (ARTICLE, 0, 0.0, 0, 0.0, 1, 1, 0.0, 0, 0.0, True), (ARTICLE, 0, 0.0, 1, 0.4, 35, 50, 0.1, 45, 0.0, True),
    (ARTICLE, 0, 0.0, 1, 0.0, 3, 2, 1.0, 60, 0.0, True), (ARTICLE, 0, 0.0, 1, 0.0, 4, 50, 0.0, 3, 1.0, True),
    (ARTICLE, 0, 0.0, 0, 1.0, 3, 4, 1.0, 3, 1.0, True), (ARTICLE, 0, 0.0, 0, 1.0, 6, 60, 0.0, 7, 1.0, True),
    (ARTICLE, 0, 0.0, 1, 1.0, 4, 60, 0.0, 70, 0.0, True), (ARTICLE, 0, 0.0, 0, 0.0, 200, 0, 0.0, 0, 0.0, True),
    # Pages that name no regions: paragraphs and titles that are not links.
    (OPEN, 0, 0.0, 1, 0.0, 45, 50, 0.0, 60, 0.0, True), (OPEN, 0, 0.0, 1, 0.0, 3, 0, 0.0, 0, 0.0, True),
    (OPEN, 0, 0.0, 1, 0.0, 2, 2, 1.0, 6, 0.0, True), (OPEN, 0, 0.0, 1, 0.2, 120, 3, 1.0, 4, 1.0, True),
    (OPEN, 0, 0.0, 1, 0.3, 9, 3, 0.0, 0, 0.0, True), (OPEN, 0, 0.0, 1, 0.0, 5, 40, 0.0, 3, 1.0, True),
    (OPEN, 0, 0.0, 1, 1.0, 3, 40, 0.0, 2, 1.0, False), (OPEN, 0, 0.0, 1, 0.8, 14, 3, 1.0, 12, 0.9, False),
    # There, other blocks are text if they are long, or stand between blocks of text.
    (OPEN, 0, 0.0, 0, 0.0, 30, 2, 1.0, 3, 1.0, True), (OPEN, 0, 0.0, 0, 0.1, 70, 6, 0.0, 30, 0.0, True),
    (OPEN, 0, 0.0, 0, 0.0, 18, 60, 0.0, 5, 1.0, True), (OPEN, 0, 0.0, 0, 0.0, 6, 40, 0.0, 35, 0.0, True),
    (OPEN, 0, 0.0, 0, 0.0, 4, 5, 0.0, 6, 0.0, True), (OPEN, 0, 0.0, 0, 0.0, 5, 0, 0.0, 0, 0.0, True),
    (OPEN, 0, 0.0, 0, 1.0, 1, 1, 1.0, 2, 1.0, False), (OPEN, 0, 0.0, 0, 1.0, 3, 0, 0.0, 2, 1.0, False),
    (OPEN, 0, 0.0, 0, 0.7, 30, 40, 0.0, 25, 0.8, False), (OPEN, 0, 0.0, 0, 1.0, 2, 50, 0.0, 3, 1.0, False),
    (OPEN, 0, 0.0, 0, 0.9, 20, 6, 0.0, 8, 0.0, False), (OPEN, 0, 0.0, 0, 0.6, 8, 5, 1.0, 60, 0.0, False),
]

#: Elements whose content is no text of the page.
_HIDDEN = set("script style noscript template title textarea select svg iframe object canvas audio video".split())
#: Elements that stay within a line of text.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr math mi mn mo ms mtext mrow mfrac msup msub msqrt mroot msubsup semantics".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of running text: paragraphs and titles.
_PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre dd figcaption".split())
#: Elements that end where the next block of their kind begins, and what such a search stays within.
_ITEMS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",)}
_ASIDE = set("nav footer aside form header menu dialog button fieldset label".split())
_CLASSES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names of side parts.
_SIDE = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert\w*|popup|modal|newsletter|
    subscri\w*|sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|masthead|comments?|
    disqus|respond|repl(?:y|ies)|related|recommend\w*|share|sharing|social|widgets?|toolbar|login|search)(?![a-z])""",
    re.I | re.X,
)
_HIDES = re.compile(r"""(?:^|\s)hidden(?=[\s/=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*(?:>|\Z)
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*')*+[^>]*)(?:>|\Z)""",
    re.S | re.X,
)


@dataclass
class Node:
    """A question of the tree (is a feature at most a value?), or an answer."""

    answer: bool
    feature: int = 0
    most: float = 0.0
    yes: Node | None = None
    no: Node | None = None


def grow(rows: np.ndarray, answers: np.ndarray) -> Node:
    """A tree that splits where the answers on both sides are purest, until they agree."""
    node = Node(bool(answers.mean() >= 0.5))
    if answers.all() or not answers.any():
        return node
    best = None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for most in (values[:-1] + values[1:]) / 2:
            left = rows[:, f] <= most
            mixed = sum(s.sum() * answers[s].mean() * (1 - answers[s].mean()) for s in (left, ~left))
            if best is None or mixed < best[0] - 1e-9:
                best = mixed, f, most, left
    if best is None:
        return node
    _, node.feature, node.most, left = best
    node.yes, node.no = grow(rows[left], answers[left]), grow(rows[~left], answers[~left])
    return node


def decide(node: Node, rows: np.ndarray) -> np.ndarray:
    if node.yes is None:
        return np.full(len(rows), node.answer)
    left = rows[:, node.feature] <= node.most
    out = np.empty(len(rows), bool)
    out[left], out[~left] = decide(node.yes, rows[left]), decide(node.no, rows[~left])
    return out


def trained() -> Node:
    table = np.array(BLOCKS, float)
    return grow(table[:, :-1], table[:, -1] == 1)


def _naming(rest: str) -> int:
    """How the class, id and role in a tag's attributes tell of a side part."""
    found = UNNAMED
    for values in _CLASSES.findall(rest):
        for name in "".join(values).split():
            if told := _SIDE.search(name):
                found = max(found, NAMED if told.start() == 0 else PARTLY)
    return found


class _Around:
    """The open block elements of a page, and the named ones among all it has."""

    def __init__(self):
        #: Name, place and nearest named element of each open element.
        self.open: list[tuple[str, int, int]] = []
        self.count: Counter[str] = Counter()
        #: For each named element: the one around it, how it is named, and its words.
        self.named: list[list[int]] = []

    def top(self) -> tuple[str, int, int]:
        return self.open[-1] if self.open else ("", OPEN, -1)

    def enter(self, name: str, rest: str) -> None:
        if self.top()[0] == "p":  # a paragraph ends where another block begins
            self.leave("p")
        if name in _ITEMS and self.count[name]:
            for other, *_ in reversed(self.open):
                if other == name:
                    self.leave(name)
                if other == name or other in _ITEMS[name]:
                    break
        _, place, mark = self.top()
        if place == ASIDE or _HIDES.search(rest) or (name in _ASIDE and not (name == "header" and place == ARTICLE)):
            place = ASIDE
        elif name in ("article", "main"):
            place = ARTICLE
        how = _naming(rest) if rest and name not in ("html", "body") else UNNAMED
        if how:
            self.named.append([mark, how, 0])
            mark = len(self.named) - 1
        self.open.append((name, place, mark))
        self.count[name] += 1

    def leave(self, name: str) -> None:
        while self.count[name]:
            gone = self.open.pop()[0]
            self.count[gone] -= 1
            if gone == name:
                break


def blocks(page: str | None) -> list[tuple[str, tuple[float, ...]]]:
    """Text of each block of a page, in page order, and its features without those of its neighbours."""
    page = page or ""
    found: list[tuple[str, int, int, int, int, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    around = _Around()
    at, links = 0, 0
    unclosed = set()

    def close() -> None:
        words = "".join(parts).split()
        if words:
            name, place, mark = around.top()
            found.append((" ".join(words), place, mark, name in _PROSE, len(words), min(len(words), len("".join(linked).split()))))
        parts.clear()
        linked.clear()

    def text(piece: str) -> None:
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            parts.append(piece)
            if links:
                linked.append(piece)

    while tag := _MARKUP.search(page, at):
        text(page[at : tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name, ends, rest = tag["name"].lower(), bool(tag["end"]), tag["rest"]
        hidden = name in _HIDDEN or (name in _INLINE and name not in _EMPTY and bool(_HIDES.search(rest)))
        if hidden and not ends:
            if not rest.endswith("/") and name not in unclosed:
                over = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
                if over:
                    at = over.end()
                elif name in _HIDDEN:
                    at = len(page)
                else:
                    unclosed.add(name)
        elif name == "br":
            text(" ")
        elif name == "a":
            links = 0 if ends else 1
            linked.append(" ")
        elif name not in _INLINE:
            close()
            if ends:
                around.leave(name)
            elif name not in _EMPTY:
                around.enter(name, rest)
    text(page[at:])
    close()
    # What named elements hold is measured in the article if the page marks one, else in all but its asides.
    told = [ARTICLE] if any(place == ARTICLE for _, place, *_ in found) else [OPEN]
    for _, place, mark, _, words, _ in found:
        if mark >= 0 and place in told:
            around.named[mark][2] += words
    for mark, _, words in reversed(around.named):
        if mark >= 0:
            around.named[mark][2] += words
    every = max(1, sum(words for _, place, _, _, words, _ in found if place in told))
    rows = []
    for text_, place, mark, prose, words, in_links in found:
        _, how, held = around.named[mark] if mark >= 0 else (-1, UNNAMED, 0)
        rows.append((text_, (place, how, held / every, prose, in_links / words, words)))
    return rows


def main_texts(pages: list[str | None], tree: Node) -> list[str]:
    """Main text of each page: its article's blocks with an empty line between them."""
    cut = [blocks(p) for p in pages]
    rows = []
    for page in cut:
        edged = [(0, 0.0), *[(own[-1], own[-2]) for _, own in page], (0, 0.0)]
        rows += [(*own, *edged[i], *edged[i + 2]) for i, (_, own) in enumerate(page)]
    keep = iter(decide(tree, np.array(rows, float).reshape(-1, len(FEATURES))))
    return ["\n\n".join([text for text, _ in page if next(keep)]) for page in cut]


def main_text(page: Column | str) -> Column:
    """Main text of a column of whole pages; empty where there is none or the page is null."""
    tree = trained()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series(main_texts(list(pages), tree), dtype=object)

    return extracted(page)
