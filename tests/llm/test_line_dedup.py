"""Line removal against a direct comparison of all lines."""

from __future__ import annotations

import random

from tapestry.llm.line_dedup import without_repeated_lines

SCHEMA = "doc_id long, text string, digest string, lines int"


def apart(a: list[str], b: list[str]) -> int:
    """Edit distance between word lists."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_a_comparison_of_all_lines(spark):
    draw = random.Random(3)
    lines = [[draw.choice("abcdefgh") for _ in range(draw.choice([3, 6, 7, 8, 12]))] for _ in range(25)]
    texts = []
    for _ in range(30):
        text = []
        for _ in range(4):
            line = list(draw.choice(lines))
            for _ in range(draw.choice([0, 0, 1, 2])):
                at = draw.randrange(len(line))
                line[at : at + draw.choice([0, 1])] = draw.choice([[], ["x"], ["y"]])
            text.append(line)
        texts.append(text)
    seen, expected = [], {}
    for k, text in enumerate(texts):
        left = []
        for line in text:
            bound = 1 if len(line) >= 6 else 0
            if len(line) < 3 or all(apart(line, old) > (bound if len(old) >= 6 else 0) for old in seen):
                left.append(" ".join(line))
            seen.append(line)
        expected[k] = "\n".join(left)
    docs = spark.createDataFrame([(k, "\n".join(" ".join(x) for x in text), "d", 1) for k, text in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.text for r in without_repeated_lines(docs, 6).collect()} == expected


def test_odd_tables(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    line = "one two three four five six seven eight nine ten"
    rows = [(1, line, "x", 1), (1, line, "y", 2), (None, f"a\n{line}  \n", None, None), (2, None, None, 3), (3, "", None, 4), (4, "a\na", None, 5)]
    found = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "digest", "lines"]
    rows[2] = (None, "a\n", None, None)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_short_lines_that_repeat_word_for_word_are_removed(spark):
    texts = ["Sign up for our newsletter\n}\nfirst", "}\nSign up  for our newsletter\nSign up for their newsletter"]
    docs = spark.createDataFrame([(k, text, None, None) for k, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "}\nSign up for their newsletter"}
