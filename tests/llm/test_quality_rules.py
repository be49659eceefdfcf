import re
from collections import Counter

import numpy as np

from tapestry.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n, repeats = len(words), len(inside)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats, n < 10 or 100 * repeats > 20 * n)


def test_counts_equal_a_plain_count(spark):
    rng = np.random.RandomState(2)
    texts = [None, "", " \n\t", "a", "one two three four five", "🙂 é x | < >\r\n\x0bb"]
    for n in list(range(3, 14)) + [60] * 60:
        texts.append("".join(rng.choice(["aa", "b", "c#"]) + rng.choice([" ", "  ", "\n", "\t"], p=[0.7, 0.1, 0.15, 0.05]) for _ in range(n)))
    texts.append("x y z v w " * 4000)
    docs = spark.createDataFrame([(i, t, "en", "s", "other") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words string")
    for r in quality_rules.verdicts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counted(texts[r.doc_id])
        assert not (r.kept and r.base_failed)


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = np.random.RandomState(4)
    vocabulary = ["".join(rng.choice(list("abcdefgh"), rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(600):
        words = rng.choice(vocabulary, int(rng.lognormal(5, 1)) + 12)
        if i % 20 == 0:
            words = [w + "***" for w in words] + ["###"] * 30
        rows.append((i, " ".join(words), [None, "en"][i % 2], "s", i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int")
    kept = quality_rules.passing(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(600) if i % 20}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules.verdicts(docs).collect() == [] and quality_rules.passing(docs).collect() == []
