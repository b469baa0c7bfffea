"""Web pages as trees of text blocks, with features of every node."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr output "
             "picture q rp rt ruby s samp slot small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.  They don't end the block around them.
SILENT = set("head script style template noscript svg math iframe object canvas audio video select textarea button".split())
#: Elements that end when another one of the same group begins beside them.
ENDED_BY_NEXT = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]

TAG_GROUPS = [{"nav"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"}, {"article", "main"},
              set("h1 h2 h3 h4 h5 h6".split()), {"p", "blockquote", "pre", "#text"}, {"ul", "ol", "li"},
              set("table thead tbody tfoot tr td th caption figure figcaption dl dt dd".split())]
#: Words in class, id and role attributes that say what an element is for.
TOKEN_GROUPS = [
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar tabs",
    "header masthead topbar head banner logo",
    "footer bottom copyright legal colophon",
    "sidebar side aside rail widget widgets related recommended trending tags archive",
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "cookie cookies consent notice alert gdpr popup modal overlay message privacy",
    "comment comments reply replies discussion disqus respond reader feedback",
    "form login signup subscribe subscription newsletter search register contact share social sharing",
    "article content main post entry story body text prose page",
]
_TOKENS = [set(group.split()) for group in TOKEN_GROUPS]
_SPACE = re.compile(r"\s+")


class PageTree(HTMLParser):
    """The block elements of a page that hold text, in page order, each with its parent.

    Text that stands beside blocks in an element is a block of its own, with
    the tag ``#text``.  Errors in the markup never fail: unknown ends are passed
    over and open elements end with the page.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.tokens, self.parents = ["#page"], [set()], [-1]
        self.text, self.linked, self.marked = [[]], [0], [False]
        self.open = [("#page", 0)]
        self.silent = self.links = 0
        self.block: int | None = None
        self.feed(html)
        self.close()

    def _node(self, tag: str, parent: int, attributes: list[tuple[str, str | None]]) -> int:
        words = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v)
        self.tags.append(tag)
        self.tokens.append(set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower())))
        self.parents.append(parent)
        self.text.append([])
        self.linked.append(0)
        self.marked.append(any(k == "data-main" for k, _ in attributes))
        return len(self.tags) - 1

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        if tag == "body":
            self.silent, self.open = 0, self.open[:1]
        if self.silent or tag in SILENT:
            self.open.append((tag, self.open[-1][1]))
            self.silent += tag in SILENT
            return
        self.block = None
        self._end_implied(tag)
        self.open.append((tag, self._node(tag, self.open[-1][1], attributes)))

    def _end_implied(self, tag: str) -> None:
        group = next((g for g in ENDED_BY_NEXT if tag in g), {"p"})
        for k in range(len(self.open) - 1, 0, -1):
            name = self.open[k][0]
            if name in group:
                self._cut(k)
                return
            if name in ("ul", "ol", "dl", "table") or group == {"p"}:
                return

    def _cut(self, k: int) -> None:
        self.silent -= sum(tag in SILENT for tag, _ in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                silent = self.silent
                self._cut(k)
                if not silent:
                    self.block, self.links = None, 0
                return

    def handle_data(self, data: str) -> None:
        if self.silent or (self.block is None and not data.strip()):
            return
        if self.block is None:
            self.block = self._node("#text", self.open[-1][1], [])
        self.text[self.block].append(data)
        if self.links:
            self.linked[self.block] += len(data.strip())

    def block_text(self, node: int) -> str:
        return _SPACE.sub(" ", "".join(self.text[node])).strip()


def _sums(values: np.ndarray, parents: list[int]) -> np.ndarray:
    """Over each node and all below it; children stand after their parents."""
    total = values.astype(float)
    for node in range(len(parents) - 1, 0, -1):
        total[parents[node]] += total[node]
    return total


def node_features(page: PageTree) -> np.ndarray:
    """A row per node: its subtree's density, its place, its siblings, and what tag and attributes say."""
    n = len(page.tags)
    texts = ["".join(t) for t in page.text]
    parents = np.array(page.parents)
    chars = _sums(np.array([len(t.strip()) for t in texts]), page.parents)
    marks = _sums(np.array([sum(map(t.count, ".,!?;")) for t in texts]), page.parents)
    linked = _sums(np.array(page.linked), page.parents)
    nodes = _sums(np.ones(n), page.parents)
    above = np.maximum(parents, 0)
    depth = np.zeros(n)
    for node in range(1, n):
        depth[node] = depth[parents[node]] + 1
    siblings = np.bincount(above, minlength=n)[above]
    order = np.argsort(above, kind="stable")
    place = np.empty(n)
    place[order] = np.arange(n) - np.searchsorted(above[order], above[order])
    columns = [np.log1p(chars), chars / nodes, linked / np.maximum(chars, 1), marks / np.maximum(chars, 1),
               np.log1p(nodes), depth, siblings, place / np.maximum(siblings, 1),
               chars / np.maximum(chars[above], 1), chars / max(chars[0], 1)]
    columns += [np.array([tag in group for tag in page.tags], float) for group in TAG_GROUPS]
    columns += [np.array([bool(tokens & group) for tokens in page.tokens], float) for group in _TOKENS]
    return np.column_stack(columns)
