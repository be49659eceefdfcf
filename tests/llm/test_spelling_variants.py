"""Near words against a comparison of all pairs; every word here is made up for the tests."""

import random
from collections import Counter

from tapestry.llm.spelling_variants import letter_runs, variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    p = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[p + (len(a) == len(b)) :] == b[p + 1 :]


def all_pairs(words: list[str], least: int, ratio: int) -> dict:
    n = {w: k for w, k in Counter(words).items() if k > 1 and len(w) >= least}
    near = {w: sorted((x for x in n if one_edit(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= ratio * n[w] else None for w in n}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def found(spark, words, **options):
    rows = variants(spark.createDataFrame([(w,) for w in words], "word string"), **options).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


def test_matches_all_pairs_on_words_of_few_letters(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abé", [5, 2, 1], k=draw.randint(1, 8))) for _ in range(9_000)]
    for least, ratio in ((3, 3), (1, 2)):
        expected = all_pairs(words, least, ratio)
        assert any(root != form for form, root, *_ in expected.values() if form)
        assert found(spark, words, least_length=least, ratio=ratio) == expected


def test_long_runs_ties_and_rare_words(spark):
    long = "xy" * 9_000
    words = [long] * 20 + [long[:9_000] + "q" + long[9_000:]] * 2 + [long[:-1] + "z"] * 2 + ["once", None]
    words += ["gralner"] * 20 + ["gralter"] * 20 + ["gralder"] * 2
    expected = all_pairs([w for w in words if w], 7, 10)
    assert expected["gralder"][0] == "gralner" and expected[long][3] == 2
    assert found(spark, words) == expected
    assert found(spark, []) == {}


def test_runs_of_letters(spark):
    rows = [(1, "Überraschung übermorgen, SHORT\nmid-sentence don't"), (2, None), (3, ""), (4, "naïveté" * 2_000)]
    runs = letter_runs(spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "TEXT"))
    assert [(r.doc_id, r.word) for r in runs.collect()] == [(1, "Überraschung"), (1, "übermorgen"), (1, "sentence"), (4, "naïveté" * 2_000)]
