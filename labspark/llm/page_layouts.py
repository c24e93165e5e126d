"""Made-up page layouts with known main text, from which the page model learns.

A page has an article and some of the things that surround one on the web. Which elements and
names each part gets is drawn at random from the common ones, so that a model has to weigh them.
"""

from __future__ import annotations

import random
from collections.abc import Callable

_MAIN = ("article", "main", "div class=post", "div id=content", "div class='entry-content'", "section class=story", "div class=article-body", "div", "td")
#: Parts around an article: the elements they come in, and what they hold.
_AROUND = {
    "menu": ("nav", "ul class=menu", "div class=navbar", "div id=navigation", "div role=navigation", "ul", "div class=breadcrumbs"),
    "header": ("header", "div class=header", "div id=masthead", "div class=topbar"),
    "footer": ("footer", "div class=footer", "div id=footer", "div class=copyright", "div role=contentinfo"),
    "sidebar": ("aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class='related-posts'"),
    "notice": ("div class=cookie-notice", "div class=alert", "div id=consent", "div class=banner", "p class=notice", "div class=popup"),
    "advert": ("div class=ad", "div class=advertisement", "div id=ads", "section class=sponsored", "div class=promo", "p class=ad"),
    "form": ("form", "form class=newsletter", "div class=search", "div class=subscribe", "form id=login"),
    "comments": ("section class=comments", "div id=comments", "div class=responses", "ol class='comment-list'", "div class=discussion"),
    "share": ("div class=share", "div class=social", "ul class='social-links'", "div class=tags", "p class=meta"),
}
_BEFORE, _AFTER = ("menu", "header", "notice", "advert", "sidebar", "form"), ("sidebar", "share", "comments", "advert", "form", "notice", "menu", "footer")


class Layouts:
    """Draws pages; ``MARK`` begins every word of the main text."""

    MARK = "\u2060"

    def __init__(self, seed: int = 7):
        self.random = random.Random(seed)

    def words(self, n: int, mark: str = "") -> str:
        letters = "etaoinshrdlu"
        text = " ".join(mark + "".join(self.random.choices(letters, k=self.random.randint(2, 9))) for _ in range(n))
        return text.replace(" ", ", ", 1) + "." if n > 6 else text

    def prose(self, mark: str = "") -> str:
        return " ".join(self.words(self.random.randint(1, 18), mark) for _ in range(self.random.choice((1, 1, 2, 4, 7))))

    def element(self, opening: str, inside: str) -> str:
        return f"<{opening}>{inside}</{opening.split(' ')[0]}>"

    def links(self) -> str:
        item = self.random.choice(("<li><a href=/x>{}</a></li>", "<a href=/x>{}</a> ", "<p><a href=/x>{}</a></p>"))
        return "".join(item.format(self.words(self.random.randint(1, 4))) for _ in range(self.random.randint(2, 9)))

    def around(self, kind: str) -> str:
        draw: dict[str, Callable[[], str]] = {
            "menu": self.links, "share": self.links,
            "header": lambda: self.element("h1", self.words(3)) + self.random.choice(("", self.links())),
            "footer": lambda: "© " + self.prose() + self.random.choice(("", self.links())),
            "sidebar": lambda: self.element("h3", self.words(2)) + self.random.choice((self.links(), self.element("p", self.prose()))),
            "notice": self.prose, "advert": lambda: self.random.choice((self.prose(), self.element("p", self.prose()))),
            "form": lambda: self.element("label", self.words(3)) + "<input>" + self.element("p", self.words(8)),
            "comments": lambda: "".join(self.element("div", self.element("p", self.prose())) for _ in range(self.random.randint(1, 6))),
        }
        return self.element(self.random.choice(_AROUND[kind]), draw[kind]())

    def block(self) -> str:
        text = self.prose(self.MARK)
        return self.random.choices(
            (f"<p>{text}</p>", f"<p><b>{text}<br>", f"<h2>{self.words(4, self.MARK)}</h2>", f"<ul><li>{text}<li>{self.words(5, self.MARK)}</ul>",
             f"<blockquote>{text}</blockquote>", f"<p>{text} <a href=/x>{self.words(2, self.MARK)}</a></p>", f"<div>{text}</div>", f"<pre>{text}</pre>"),
            (12, 3, 2, 1, 1, 2, 1, 1),
        )[0]

    def page(self) -> str:
        blocks = [self.block() for _ in range(self.random.choice((0, 1, 2, 4, 8, 15, 30)))]
        if self.random.random() < 0.3:
            kind = self.random.choice(("advert", "share", "form", "sidebar", "comments"))
            blocks.insert(len(blocks) if kind == "comments" else self.random.randint(0, len(blocks)), self.around(kind))
        title = self.element("h1", self.words(5, self.MARK))
        title = self.element("header", title) if self.random.random() < 0.1 else title
        main = self.element(self.random.choice(_MAIN), title + "".join(blocks))
        for _ in range(self.random.randint(0, 2)):
            main = self.element(self.random.choice(("div", "div class=wrapper", "div id=page", "main", "section")), main)
        before = "".join(self.around(k) for k in _BEFORE if self.random.random() < 0.4)
        after = "".join(self.around(k) for k in _AFTER if self.random.random() < 0.4)
        return f"<html><body>{before}{main}{after}</body></html>"
