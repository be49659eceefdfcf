from collections import defaultdict

import numpy as np
import pytest

from tapestry.llm import mixing


def water_level(sizes: dict, weights: dict, most: float) -> dict:
    """Targets by sharing again and again what exceeds a ceiling."""
    target, full, total = dict.fromkeys(sizes, 0.0), set(), float(sum(sizes.values()))
    while True:
        open_ = [s for s in sizes if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / sum(weights[x] for x in open_) for s in sizes}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("preference", [None, "liking"])
def test_mix_meets_targets(spark, preference):
    rng = np.random.RandomState(5)
    counts = {"b": 900, "a": 300, "é": 40, "C": 200, None: 60, "tiny": 3, "empty": 2}
    rows = []
    for source, n in counts.items():
        for _ in range(n):
            size = 0 if source == "empty" else int(rng.lognormal(3, 1)) + 1
            rows.append((len(rows), " ".join(["word"] * size) if size else None, source, float(rng.randint(1, 4))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liking double").repartition(7)
    found = mixing.mix_sizes(docs, preference=preference).collect()
    again = mixing.mix_sizes(docs.repartition(3), preference=preference).collect()
    assert sorted(found) == sorted(again) and len(found) == len(rows)
    sizes, own, taken, largest = defaultdict(int), {}, defaultdict(int), defaultdict(int)
    for r in found:
        source, size = rows[r.doc_id][2], len((rows[r.doc_id][1] or "").split())
        assert r.size == size and r.taken <= 3 * size and (size == 0 or r.taken % size == 0)
        sizes[source] += size
        taken[source] += r.taken
        own[source] = (r.source_size, r.target)
    order = sorted(counts, key=lambda s: (s is None, s))
    expected = water_level(sizes, {s: 1 + i % 3 for i, s in enumerate(order)}, 3.0)
    for s in counts:
        assert own[s][0] == sizes[s] and own[s][1] == pytest.approx(expected[s])
        if s != "tiny":
            assert abs(taken[s] - expected[s]) <= max(0.01 * expected[s], 2), s
    mixed = mixing.mix(docs, preference=preference)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.taken // r.size for r in found if r.taken}


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_sizes(spark.createDataFrame([], schema)).collect() == []
    same = mixing.mix_sizes(spark.createDataFrame([(1, "a b", "s")] * 4 + [(None, None, None)], schema)).collect()
    assert len(same) == 5 and len({r.taken for r in same if r.size == 2}) == 1


def test_inclusion_follows_the_odds(spark):
    # Half of the texts repeat one word, and half have three times their variety.
    texts = ["w w w w w w", "a b c w w w"]
    docs = spark.range(40_000).selectExpr("id doc_id", f"if(id % 2 = 0, '{texts[0]}', '{texts[1]} ') text", "if(id < 10000, 'a', 'b') source", "'old' liked", "0 size")
    found = mixing.mix_sizes(docs)
    shares = {(r.source_size, r.kind): r.share for r in found.selectExpr("source_size", "doc_id % 2 kind", "taken / size copies").groupBy("source_size", "kind").agg({"copies": "avg"}).toDF("source_size", "kind", "share").collect()}
    for size in {s for s, _ in shares}:
        plain, varied = (shares[size, k] % 1 for k in (0, 1))
        # "w" is 1 distinct word of 6, the other text has 4.
        assert varied / (1 - varied) / (plain / (1 - plain)) == pytest.approx(4, rel=0.15)


def test_very_long_texts_are_measured_whole(spark):
    docs = spark.createDataFrame([(1, "word " * 400_000, "s"), (2, "x", "s")], "doc_id long, text string, source string")
    assert {r.doc_id: r.size for r in mixing.mix_sizes(docs).collect()} == {1: 400_000, 2: 1}
