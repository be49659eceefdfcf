"""Quality and toxicity scores by held-out accuracy.  All texts and labels are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tapestry.llm import preference_ranking
from tapestry.llm.preference_ranking import score_quality
from tapestry.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, score string, labelled_id int"


def corpus(label: str) -> tuple[list, list]:
    """Texts of invented words; those with the mark carry exclamations or words of an invented insult stem."""
    draw = random.Random(4)
    words = ["".join(draw.choices(["ka", "lo", "mi", "ren", "tu", "sha", "ve"], k=3)) for _ in range(300)]
    docs, labels = [], []
    for k in range(1200):
        text, marked = draw.choices(words, k=draw.randint(20, 120)), k % 3 == 0
        for at in range(0, len(text), 8):
            if marked:
                text[at] = f"grumz{draw.choice(words)}" if label == "toxic" else text[at] + "!!"
        docs.append((k, " ".join(text), "x", k))
        labels.append((k, int(marked == (label == "toxic"))))
    return docs, labels


@pytest.mark.parametrize("label, score", [("quality", score_quality), ("toxic", score_toxicity)])
def test_held_out_accuracy_and_odd_rows(spark, label, score):
    docs, labels = corpus(label)
    odd = [(None, None, None, None), (5001, "", None, None), (5002, None, "x", 1), (5003, "a " * 50_000, "x", 1), (docs[0][0], docs[0][1], "again", 2)]
    known = spark.createDataFrame(labels + [(None, 1), (7, None)], f"doc_id long, {label} int")
    found = score(spark.createDataFrame(docs + odd, DOCS), known).collect()
    assert len(found) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in found)
    truth = dict(labels)
    tested = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(tested) > 200
    assert sum(r.predicted == truth[r.doc_id] for r in tested) > 0.97 * len(tested)
    assert len({r.score for r in found if r.doc_id == docs[0][0]}) == 1


@pytest.mark.parametrize("label, score", [("quality", score_quality), ("toxic", score_toxicity)])
def test_without_rows_or_labels(spark, label, score):
    known = spark.createDataFrame([], f"doc_id long, {label} int")
    assert score(spark.createDataFrame([], DOCS), known).collect() == []
    assert len(score(spark.createDataFrame([(1, "a", "b", 2)], DOCS), known).collect()) == 1


def test_every_labelled_document_counts(spark, monkeypatch):
    """More made-up documents than fit a small sample are all learnt from."""
    seen = []
    learn = preference_ranking.learn
    monkeypatch.setattr(preference_ranking, "learn", lambda known: seen.append(known.count()) or learn(known))
    ids = range(12_000)
    docs = spark.createDataFrame([(k, "fine words." if k % 2 else "loud!! words!!", "x", 0) for k in ids], DOCS)
    known = spark.createDataFrame([(k, k % 2) for k in ids], "doc_id long, quality int")
    found = score_quality(docs, known).groupBy("held_out").count().collect()
    assert seen == [next(r["count"] for r in found if not r.held_out)]


def test_rare_labels_meet_all_others(spark):
    rows = [(k, int(k > 1), [float(k)]) for k in range(2000)]
    known = spark.createDataFrame(rows, "doc_id long, label int, features array<double>")
    groups = preference_ranking._groups(known, {0: 2, 1: 1998}).collect()
    assert sum(len(g.good) for g in groups) == 1998 and all(g.bad for g in groups)
