"""Main text of made-up pages: by the model, and the rules that hold whatever the model says."""

from __future__ import annotations

import time

import numpy as np
import pytest

from labspark.llm import page_text
from labspark.llm.dom import Page
from labspark.llm.page_layouts import Layouts


@pytest.fixture(scope="module")
def trees(spark):
    return page_text.train_page_model(spark)


def test_held_out_layouts(trees):
    layouts, right = Layouts(seed=1234), 0
    for _ in range(200):
        page = Page(layouts.page())
        words = page.text([True] * len(page.nodes)).split()
        got = page.text(page_text.decode(page, trees.chances(np.array(page.features())))).split()
        right += got == [w for w in words if layouts.MARK in w]
    assert right >= 185


def test_odd_pages(spark, trees):
    article = "<article><h1>A&amp;B</h1><p>One <b>t</b>wo&nbsp;three.<br><p>Next &lt;line&gt;,\n with more words in it.</article>"
    pages = {
        "<nav><a href=x>Home</a></nav>" + article + "<footer>&copy; us</footer>": "A&B One two three. Next <line>, with more words in it.",
        None: "", "": "", "<script>var a='<p>x</p>'</script><style>p{}</style>": "",
    }
    rows = spark.createDataFrame([(i, "u", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(rows, trees).collect()}
    assert got == {i: (text, len(text)) for i, text in enumerate(pages.values())}
    assert page_text.extract_text(rows.limit(0), trees).count() == 0


def test_nothing_is_kept_below_a_dropped_element():
    page = Page("<div><p>a</p><div><p>b</p></div></div><p>c</p>")
    kept = page_text.decode(page, np.random.default_rng(0).uniform(0.01, 0.99, len(page.nodes)))
    for number, node in enumerate(page.nodes[1:], start=1):
        parent = page.nodes.index(node.parent)
        assert not kept[number] or parent == 0 or kept[parent]


def test_many_open_tags_take_no_longer_each():
    begun = time.process_time()
    page = Page("<p>a" + "<b>" * 50_000 + "</i>" * 50_000 + "<div>x</div><table>" + "<b>" * 50_000 + "<div>y" * 2000)
    assert len(page.nodes) > 2000 and time.process_time() - begun < 10
