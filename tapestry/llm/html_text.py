"""The main text of web pages, by boosted trees over their elements.

Every block element gets a probability of holding article text, from its subtree's
density of text and links, its attribute words, its depth and its siblings.  Choices
are then made for the whole tree at once: an element that is dropped takes all its
descendants along, and among such consistent choices the likeliest one is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapestry.llm import boosting
from tapestry.llm.html_examples import AROUND, CONTENT, MARK, pages
from tapestry.llm.html_tree import Page

_PART = re.compile(r"[a-z]+")
_WORDS = [{w for x in words.split() for w in _PART.findall(x)} - {"body", "text", "more", "us", "site", "message"} for words in (CONTENT, *(v[1] for v in AROUND.values()))]
TAGS = [
    {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "button", "label", "select", "option", "textarea", "fieldset", "legend"},
    {"div", "section", "center"}, {"p"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dd", "dt"}, {"table", "tbody", "tr", "td", "th"}, {"blockquote", "pre", "figure", "figcaption"},
]
_TAG_ROWS = np.eye(len(TAGS))
_TAG_ROW = {tag: _TAG_ROWS[k] for k, tags in enumerate(TAGS) for tag in tags}
_OTHER = np.zeros(len(TAGS))


@cache
def _hints(attributes: str) -> np.ndarray:
    """Which groups of attribute words occur, and whether the element is hidden."""
    low = attributes.lower()
    words = set(_PART.findall(low))
    hidden = "hidden=" in low.replace("aria-hidden=false", "") or "display:none" in low.replace(" ", "")
    return np.array([*(not words.isdisjoint(w) for w in _WORDS), hidden], float)


def features(page: Page) -> np.ndarray:
    """One row per element of the page."""
    n = len(page.tags)
    parents, depths = np.array(page.parents), np.array(page.depths, float)
    own = np.zeros((n, 4))
    own[:, 3] = page.links
    for at, text in page.texts:
        own[at, :3] += len(text), 1, text.count(".") + text.count(",")
    tags = np.array([_TAG_ROW.get(t, _OTHER) for t in page.tags])
    hints = np.array([_hints(a) if a else _hints("") for a in page.attributes])
    total, size = own.copy(), np.ones(n)
    for k in range(n - 1, 0, -1):
        total[parents[k]] += total[k]
        size[parents[k]] += size[k]
    up = np.maximum(parents, 0)
    above = np.concatenate([tags[:, :6], hints], axis=1)
    for k in range(1, n):
        if parents[k] > 0:
            above[k] = np.maximum(above[k], above[parents[k]])
    siblings = np.bincount(up, minlength=n)[up]
    text, whole = total[:, 0], max(total[0, 0], 1)
    shape = [
        np.log1p(text), text / whole, text / np.maximum(text[up], 1), np.log1p(text / size), np.log1p(text / np.maximum(total[:, 1], 1)),
        total[:, 3] / np.maximum(text, 1), total[up, 3] / np.maximum(text[up], 1), total[:, 2] / np.maximum(text, 1) * 100,
        depths, np.log1p(siblings), np.log1p(text[up] / size[up]), np.log1p(size),
    ]
    return np.concatenate([np.stack(shape, axis=1), tags, tags[up], hints, above], axis=1)


@cache
def model(count: int = 900) -> boosting.Forest:
    """Trees learnt from invented pages; elements without text are left out."""
    rows, labels = [], []
    for html in pages(count):
        page = Page(html)
        text, marked = np.zeros(len(page.tags), bool), np.zeros(len(page.tags), bool)
        for at, value in page.texts:
            while at >= 0:
                text[at], marked[at] = True, marked[at] or MARK in value
                at = page.parents[at]
        rows.append(features(page)[text])
        labels.append(marked[text])
    return boosting.fit(np.concatenate(rows), np.concatenate(labels).astype(float), trees=50, depth=5)


def chosen(parents: list[int], p: np.ndarray) -> list[bool]:
    """The likeliest choice in which no element is kept below a dropped one."""
    p = np.clip(p, 1e-6, 1 - 1e-6)
    keep, drop = np.log(p).tolist(), np.log(1 - p).tolist()
    for k in range(len(parents) - 1, 0, -1):
        keep[parents[k]] += max(keep[k], drop[k])
        drop[parents[k]] += drop[k]
    kept = [True] * len(parents)
    for k in range(1, len(parents)):
        kept[k] = kept[parents[k]] and keep[k] >= drop[k]
    return kept


def extract(htmls: list[str], trees: boosting.Forest) -> list[str]:
    """The article text of each page: its blocks in page order, joined by empty lines."""
    parsed = [Page(h) for h in htmls]
    p = trees.probability(np.concatenate([features(x) for x in parsed]))
    found, at = [], 0
    for page in parsed:
        kept = chosen(page.parents, p[at : at + len(page.tags)])
        at += len(page.tags)
        found.append("\n\n".join(text for k, text in page.texts if kept[k]))
    return found


def main_text(rows: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Null, empty and text-free pages have an empty text.  Repeated pages give equal
    texts.  An empty table gives no rows.
    """
    trees = model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = extract([h or "" for h in part["html"].to_pylist()], trees)
                yield pa.record_batch([part["page_id"], part["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    found = rows.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
