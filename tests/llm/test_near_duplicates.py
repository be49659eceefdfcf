import numpy as np
import pytest

from tapestry.llm import near_duplicates as nd
from tapestry.llm.components import components


def expected_components(texts: dict, width: int) -> dict:
    sets = {}
    for i, t in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in texts}
    for a in sorted(sets):
        for b in sets:
            if b > a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("width,block", [(2, nd.BLOCK), (5, 700)])
def test_components_equal_all_pairs(spark, width, block):
    rng = np.random.RandomState(width)
    vocabulary = ["w" + str(i) for i in range(400)]
    texts = {1: None, 2: "", 3: "One", 4: "one", 5: "one two", 6: " One\tTWO "}
    for base in range(12):
        words = list(rng.choice(vocabulary, 80))
        for _ in range(rng.randint(1, 25)):
            for k in rng.choice(80, rng.randint(0, 3), replace=False):
                words[k] = rng.choice(vocabulary)
            texts[len(texts) + 1] = " ".join(words)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, node int").repartition(5)
    labels, sizes = expected_components(texts, width)
    found = {r.doc_id: r for r in nd.near_duplicates(docs, width, 80, block).collect()}
    assert {i: r.component_id for i, r in found.items()} == labels
    assert {i: r.n_shingles for i, r in found.items()} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_only_similar_sets_share_keys():
    rng = np.random.RandomState(3)
    shared = {}
    for common in (100, 360):  # of 400 runs each: similarities of 0.14 and 0.82
        pairs = [np.unique(rng.randint(0, 1 << 48, 800 - common).astype("u8")) for _ in range(300)]
        keys = [(nd.keys(runs[:400]), nd.keys(runs[400 - common :])) for runs in pairs]
        shared[common] = sum(bool(set(a) & set(b)) for a, b in keys)
    assert shared[100] <= 1 and shared[360] == 300


def test_odd_tables(spark):
    schema = "doc_id long, text string, gone_id int"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(7, "a b c", 1), (7, "a b c", 2), (7, "x", 3), (None, "a b c", 4), (None, "", 5)], schema)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in nd.near_duplicates(docs).collect()) == [(0, 0), (0, 7), (7, 7), (7, 7), (7, 7)]


def test_long_chains_join(spark):
    n = 300
    order = np.random.RandomState(1).permutation(n).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.label for r in components(links).collect()} == {0}


def test_one_document_of_each_group_stays(spark):
    schema = "doc_id long, text string, digest int"
    rows = [(3, "a b c d e f", 1), (2, "a b c d e f", 2), (2, "a b c d e f", 2), (None, "a b c d e f", 3), (None, "x y", 4), (2, "other", 5), (9, None, 6), (8, "", 7)]
    found = nd.without_near_duplicates(spark.createDataFrame(rows, schema))
    assert found.columns == ["doc_id", "text", "digest"]
    assert sorted(r.digest for r in found.collect()) == [2, 4, 5, 6, 7]
