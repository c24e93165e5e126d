"""Web pages as trees of block elements with the features that tell content from page furniture."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from html.parser import HTMLParser

#: Elements whose text is never shown as text, and those that never have any.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "iframe", "svg", "select", "textarea", "button", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: An element of the first kind ends an open one of the second, unless one of the third lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
#: Words in class, id and role that name content, and those that name anything around it.
CONTENT_WORDS = {"article", "blog", "body", "content", "entry", "main", "page", "post", "prose", "story", "text"}
OTHER_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "aside", "author", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "copyright", "discussion", "disqus", "footer", "form", "gdpr", "header", "legal", "links", "login", "masthead", "menu",
    "meta", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promoted", "recommended", "related",
    "replies", "reply", "respond", "responses", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "tags", "toolbar", "topbar", "widget",
}
TAG_KINDS = (
    {"article", "main"}, {"section", "div"}, {"p", "blockquote", "pre", "figure", "figcaption"}, {"h1", "h2", "h3", "h4", "h5", "h6"},
    {"nav", "menu"}, {"aside"}, {"footer"}, {"header"}, {"form", "fieldset"}, {"ul", "ol", "dl"}, {"li", "dd", "dt"}, {"table", "tr", "td", "th", "tbody"},
)
_FURNITURE = {"nav", "menu", "aside", "footer", "form", "header"}
FEATURES = (
    "depth", "text", "page_share", "parent_share", "density", "link_share", "stops", "elements", "place", "siblings", "same_siblings",
    "content_words", "other_words", "content_above", "other_above", "furniture_above", *(f"tag_{i}" for i in range(len(TAG_KINDS))),
)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """A block element; ``text`` holds its own pieces of text by their place on the page."""

    __slots__ = ("tag", "parent", "depth", "children", "content", "other", "chars", "links", "stops", "elements")

    def __init__(self, tag: str, parent: Node | None, names: str):
        self.tag, self.parent, self.children = tag, parent, []
        self.depth = parent.depth + 1 if parent else 0
        tokens = {t.lower() for t in _TOKEN.findall(names)}
        self.content, self.other = len(tokens & CONTENT_WORDS), len(tokens & OTHER_WORDS)
        self.chars = self.links = self.stops = self.elements = 0


class Page(HTMLParser):
    """The block elements of a page (``nodes``, parents first) and its texts (``runs``: node and text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", None, "")]
        self.runs: list[tuple[int, str]] = []
        self.stack: list[tuple[str, int, int]] = [("html", 0, 0)]  # open elements with their block and the place of the last one that isn't inline
        self.open: dict[str, list[int]] = {}  # by tag: places of its open elements in the stack
        self.hidden = self.link = 0
        self.feed(html)
        self.close()
        self._sum()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.hidden:  # a head that was never closed
            self._pop(1)
        if tag in VOID:
            if not self.hidden:
                self.runs.append((self.stack[-1][1], " " if tag in ("br", "wbr", "img") else "\0"))
            return
        if tag in ("html", "body"):
            return
        ends, until = ENDS.get(tag, ({"p"}, {"table", "button"}) if tag not in INLINE and tag not in HIDDEN else ((), ()))
        ended = self._last(ends)
        if ended > self._last(until):
            self._pop(ended)
        block = self.stack[-1][1]
        if tag in HIDDEN:
            self.hidden += 1
        elif tag not in INLINE:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            node = Node(tag, self.nodes[block], names)
            self.nodes[block].children.append(len(self.nodes))
            block = len(self.nodes)
            self.nodes.append(node)
        self.link += tag == "a"
        place = len(self.stack)
        self.stack.append((tag, block, self.stack[-1][2] if tag in INLINE else place))
        self.open.setdefault(tag, []).append(place)

    def _last(self, tags: Iterable[str]) -> int:
        """The place of the last open element with one of these tags; 0 if there is none."""
        return max((places[-1] for tag in tags if (places := self.open.get(tag))), default=0)

    def _pop(self, depth: int) -> None:
        for tag, _, _ in self.stack[depth:]:
            self.open[tag].pop()
            self.hidden -= tag in HIDDEN
            self.link -= tag == "a"
        del self.stack[depth:]

    def handle_endtag(self, tag: str) -> None:
        place = self._last([tag])
        # An inline element isn't closed from within a later block.
        if place and (tag not in INLINE or self.stack[-1][2] < place):
            self._pop(place)

    def handle_data(self, data: str) -> None:
        if not self.hidden and data:
            block = self.stack[-1][1]
            self.runs.append((block, data))
            size = len(data.strip())
            node = self.nodes[block]
            node.chars += size
            node.links += size if self.link else 0
            node.stops += data.count(".") + data.count(",")

    def _sum(self) -> None:
        for node in reversed(self.nodes[1:]):
            above = node.parent
            above.chars += node.chars
            above.links += node.links
            above.stops += node.stops
            above.elements += node.elements + 1

    def features(self) -> list[list[float]]:
        """FEATURES of every node, in order."""
        whole, out = max(1, self.nodes[0].chars), []
        above = {id(None): (0, 0, 0)}
        place = {c: (i, len(n.children), n) for n in self.nodes for i, c in enumerate(n.children)}
        same: dict[tuple[int, str], int] = {}
        for node in self.nodes:
            key = (id(node.parent), node.tag)
            same[key] = same.get(key, 0) + 1
        for number, node in enumerate(self.nodes):
            content, other, furniture = above[id(node.parent)]
            at, siblings, parent = place.get(number, (0, 1, node))
            out.append([
                node.depth, math.log1p(node.chars), node.chars / whole, node.chars / max(1, parent.chars), node.chars / (node.elements + 1),
                node.links / max(1, node.chars), 100 * node.stops / max(1, node.chars), node.elements, at / siblings, siblings, same[id(node.parent), node.tag],
                node.content, node.other, content, other, furniture, *(float(node.tag in kind) for kind in TAG_KINDS),
            ])
            above[id(node)] = (content + node.content, other + node.other, furniture + (node.tag in _FURNITURE))
        return out

    def text(self, kept: list[bool]) -> str:
        """Texts of kept nodes in page order: white space is one space, blocks are joined by one."""
        parts, before = [], None
        for block, run in self.runs:
            if kept[block]:
                parts.append((" " if block != before else "") + run.replace("\0", " "))
            before = block
        return " ".join("".join(parts).split())
