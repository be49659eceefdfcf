"""Main text of web pages.  All pages here are made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np

from tapestry.llm import html_text
from tapestry.llm.html_examples import MARK, pages
from tapestry.llm.html_tree import Page

LONG = "The harbour was quiet that morning, and the boats lay still. Nobody had come back from the islands yet."


def test_unseen_pages():
    seen = pages(300, seed=71)
    wanted = ["\n\n".join(text for _, text in Page(h).texts if MARK in text) for h in seen]
    assert sum(map(str.__eq__, html_text.extract(seen, html_text.model()), wanted)) > 0.97 * len(seen)


def test_a_page_with_all_kinds_of_surroundings(spark):
    html = f"""<html><head><title>Boats</title><style>p {{}}</style></head><body><nav><a href=/>Home</a> <a href=/b>Boats</a></nav>
      <div class=cookie-notice>We use cookies.</div><article><h1>Quiet &amp; calm</h1><p>{LONG}<br>At&nbsp;noon
      it rained.<p>{LONG}</article><script>var x = "<p>no</p>";</script><section class=comments><h3>Comments</h3>
      <div class=comment><p>{LONG}</p></div></section><form><label>Name</label><input></form><footer>(c) 2020</footer></body></html>"""
    rows = [(1, "u", html, "x"), (1, None, None, "y"), (None, "u", "", None), (3, "u", "<<a & b</p>", None), (4, "u", "<div>" * 3000 + "deep", None)]
    schema = "page_id long, url string, html string, text string"
    found = html_text.main_text(spark.createDataFrame(rows, schema)).collect()
    assert found[0].text == f"Quiet & calm\n\n{LONG} At noon it rained.\n\n{LONG}"
    assert [r.n_chars for r in found] == [len(r.text) for r in found]
    assert [(r.page_id, r.url, r.text) for r in found[1:3]] == [(1, None, ""), (None, "u", "")]
    assert html_text.main_text(spark.createDataFrame([], schema)).collect() == []


def test_choices_are_the_likeliest_consistent_ones():
    draw = np.random.RandomState(2)
    for _ in range(60):
        parents = [-1, *(int(draw.randint(k)) for k in range(1, 8))]
        p = draw.uniform(0.05, 0.95, 8)
        allowed = [c for c in product([False, True], repeat=8) if c[0] and all(c[parents[k]] or not c[k] for k in range(1, 8))]
        best = max(allowed, key=lambda c: sum(np.log(np.where(c, p, 1 - p))))
        assert html_text.chosen(parents, p) == list(best)


def test_silent_elements_end_without_their_end_tags():
    texts = lambda html: [text for _, text in Page(html).texts]
    assert texts("<html><head><title>T</title><meta charset=utf-8><body><p>one</p>") == ["one"]
    assert texts("<head><title>T</title><template><p>no</p></template><p>one<p>two") == ["one", "two"]
    assert texts("<head><title>T</title>one") == ["one"]
    assert texts("<head><style>p {}</style></head><p>one</p>") == ["one"]
    for tag in ("svg", "object", "noscript", "canvas"):
        assert texts(f"<div><section>one<{tag}>no</section>two</div>three") == ["one", "two", "three"]
        assert texts(f"<div>one<{tag}>no</{tag}>two</div>") == ["onetwo"]
    assert texts("<div>one<object><div>no</div>no</object></div>two") == ["one", "two"]
    assert texts("<div><svg><path><p>one</p></div>two") == ["one", "two"]
    assert texts("<div><svg><foreignObject><p>no</p></foreignObject></svg>one</div>") == ["one"]
