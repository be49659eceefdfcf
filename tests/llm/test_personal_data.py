"""Personal data spans.  All addresses, numbers and secrets here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tapestry.llm import personal_data as pd
from tapestry.llm.queries import personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        total = sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_equal_a_plain_search():
    draw, hits = random.Random(8), 0
    parts = ["4", "79", "4111 1111 1111 1111", "255", "256", ".", ".", "@", "@", "a", "b_c", "-", " ", "+", "(", ")", "é", "\n", "+1 (555) 010-0199", "a.b@c.d", "1.2.3.4"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 16)))
        expected = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if passes(k, m[0])]
        assert pd.base_spans(text) == expected
        hits += len(expected)
    assert hits > 1000


@pytest.mark.parametrize("text, kinds", [
    ("log in with password=9f8e7d6c5b4a39281 today", ["secret"]),
    ("call (555) 010-0143 now", ["number"]),
    ("write to jane at example dot org", ["address"]),
    ("released on 2024-10-12 as version 3.1.4", []),
    ("a plain sentence without anything", []),
])
def test_judged_candidates(text, kinds):
    assert [k for k, *_ in pd.spans(text, *pd.model())] == kinds


def test_secrets_have_no_greatest_length():
    # A made-up key on one line.
    key = "".join(random.Random(5).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=1600))
    text = f"private_key={key}== end"
    assert ("secret", 12, 12 + len(key) + 2) in pd.candidates(text)
    assert [k for k, *_ in pd.spans(text, *pd.model())] == ["secret"]


def test_rows_and_redaction(spark):
    rows = [(1, "é a@b.org, +1 555 010 0199", "x"), (1, None, None), (None, "", "y"), (4, "x" * 300_000 + "@", "z")]
    found = pd.find(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    shown = found.select("doc_id", pd.listed(F.col("spans")).alias("listed"), pd.redacted(F.col("text"), F.col("spans")).alias("text")).collect()
    assert shown[0].listed == "email:2:9,phone:11:26" and shown[0].text == "é [email], [phone]"
    assert [r.listed for r in shown[1:]] == ["", "", ""]
    assert [r.text for r in shown[1:]] == [None, "", rows[3][1]]
    assert pd.find(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_counts_and_checksum(spark, tmp_path):
    rows = [(1, "a@b.org 10.0.0.1 c@d.org"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in personal_data_spans(spark, str(tmp_path)).collect()}
    base = "email:0:7,email:17:24,ip:8:16"
    assert tuple(found[1]) == (1, 2, 1, 0, 0, hashlib.sha256(base.encode()).hexdigest(), base)
    assert tuple(found[2]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
