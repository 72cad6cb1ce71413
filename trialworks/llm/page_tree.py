"""Web pages as trees of block elements, with the features that tell content from the rest."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

#: Elements that end a block of text; all others are part of the text around them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html iframe legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("""script style head title noscript template svg canvas object audio video button select option textarea input iframe
annotation annotation-xml""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What can stand in a page's head; anything else ends it, as does text.
HEAD = frozenset("base link meta noscript script style template title".split())
#: An element on the left ends the innermost open block while that is one of those on the right.
_CELLS = {"td", "th"}
_ROWS = {*_CELLS, "tr"}
_SECTIONS = {*_ROWS, "tbody", "thead", "tfoot"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": _CELLS, "th": _CELLS, "tr": _ROWS,
          "tbody": _SECTIONS, "thead": _SECTIONS, "tfoot": _SECTIONS}
CONTENT_WORDS = "article body content entry main page post story text".split()
OTHER_WORDS = """ad ads advert advertisement author banner breadcrumb byline comment comments consent cookie disqus footer form gdpr header legal
login menu meta modal nav navbar navigation newsletter notice pagination pager popup promo recommended related reply replies search share sharing
sidebar signup social sponsor sponsored subscribe tags toolbar widget""".split()
#: Tags and words that speak for or against a node by themselves.
_CONTENT, _OTHER = frozenset(CONTENT_WORDS), frozenset([*OTHER_WORDS, "aside"])
TAGS = "article main section div p h1 h2 h3 ul ol li nav aside header footer form table td blockquote pre figure details dialog".split()
BASE = 16
FEATURES = BASE + len(TAGS) + len(CONTENT_WORDS) + len(OTHER_WORDS)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_COLUMN = {t: BASE + i for i, t in enumerate(TAGS)}
_WORD_COLUMN = {w: BASE + len(TAGS) + i for i, w in enumerate(CONTENT_WORDS + OTHER_WORDS)}


@dataclass
class Node:
    """A block element: its place in the tree, its attribute words and, between its children, its own text."""
    tag: str
    parent: int
    depth: int
    words: tuple[str, ...] = ()
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    marks: int = 0
    size: int = 1


class PageTree(HTMLParser):
    """``nodes`` in page order, parents first; ``blocks`` as (node, text) in page order.

    Tags may be omitted, left open or badly nested, and are read as browsers do: what cannot stand in the head ends it, a
    new block element ends an open paragraph, the end tag of a block ends everything opened inside it, and that of an
    inline element ends no block. Work grows with the length of the page, however its tags are nested."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.blocks = [Node("html", -1, 0)], []
        # Open blocks and hidden elements: tag, node, place of the innermost open block. Other elements leave no trace.
        self._open: list[tuple[str, int, int]] = [("html", 0, 0)]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._hidden = 0
        self._link: int | None = None
        self.feed(html)
        self.close()
        self._end_block()
        for i in range(len(self.nodes) - 1, 0, -1):
            node, above = self.nodes[i], self.nodes[self.nodes[i].parent]
            above.chars += node.chars
            above.linked += node.linked
            above.marks += node.marks
            above.size += node.size

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                at = self._open[-1][1]
                self.blocks.append((at, text))
                self.nodes[at].chars += len(text)
                self.nodes[at].marks += sum(map(text.count, ",.;!?"))
            self._text = []

    def _close_to(self, place: int) -> None:
        """End the open elements from ``place`` on."""
        if self._open[-1][2] >= place:
            self._end_block()
        for tag, _, _ in self._open[place:]:
            self._places[tag].pop()
            self._hidden -= tag in HIDDEN
        del self._open[place:]
        if self._link is not None and self._link >= place:
            self._link = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if self._open[-1][0] == "head" and tag not in HEAD:
            self._close_to(len(self._open) - 1)
        if tag == "br":
            self._text.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag == "a":
            self._link = len(self._open) - 1
        if tag not in BLOCKS and tag not in HIDDEN:
            return
        if tag in BLOCKS:
            ends = CLOSES.get(tag, set()) | {"p"}
            while self._open[self._open[-1][2]][0] in ends:
                self._close_to(self._open[-1][2])
            self._end_block()
            if tag == "hr":
                return
            at = self._open[-1][1]
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop", "aria-label"))
            self.nodes[at].children.append(len(self.nodes))
            self.nodes.append(Node(tag, at, self.nodes[at].depth + 1, tuple({w.lower() for w in _WORD.findall(named)})))
            entry = tag, len(self.nodes) - 1, len(self._open)
        else:
            entry = tag, *self._open[-1][1:]
        self._hidden += tag in HIDDEN
        self._places[tag].append(len(self._open))
        self._open.append(entry)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = None
        elif self._places[tag]:
            self._close_to(self._places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._close_to(len(self._open) - 1)
        if not self._hidden:
            self._text.append(data)
            if self._link is not None:
                self.nodes[self._open[-1][1]].linked += len(data.strip())


def node_features(page: PageTree) -> np.ndarray:
    """A row for each node but the root: text and link density of its subtree, depth, siblings, tag and attribute words."""
    nodes = page.nodes
    out = np.zeros((len(nodes) - 1, FEATURES), np.float32)
    whole = max(1, nodes[0].chars)
    alike = Counter((node.parent, node.tag) for node in nodes)
    for i, node in enumerate(nodes[1:], 1):
        above, row = nodes[node.parent], out[i - 1]
        siblings = len(above.children)
        row[:BASE] = (
            math.log1p(node.chars), node.chars / whole, min(1, node.linked / max(1, node.chars)), math.log1p(node.chars / node.size), math.log1p(node.size),
            node.marks / max(1, node.chars), node.depth, i / len(nodes), siblings, node.chars / max(1, above.chars),
            math.log1p(above.chars / siblings), min(1, above.linked / max(1, above.chars)), alike[node.parent, node.tag] / siblings, len(node.children),
            (node.tag in _CONTENT) + len(_CONTENT.intersection(node.words)), (node.tag in _OTHER) + len(_OTHER.intersection(node.words)))
        if column := _TAG_COLUMN.get(node.tag):
            row[column] = 1
        for word in node.words:
            if column := _WORD_COLUMN.get(word):
                row[column] = 1
    return out
