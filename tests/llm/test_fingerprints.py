import hashlib

import numpy as np

from tapestry.llm import fingerprints as fp


def test_boundaries_follow_a_plain_scan():
    data = np.random.RandomState(1).randint(97, 110, 5000).astype("u1").tobytes()
    hashes = [sum(int(fp.GEAR[data[i - j]]) << j for j in range(min(16, i + 1))) % 2**32 for i in range(len(data))]
    ends, start = [], 0
    while len(data) - start > fp.LEAST:
        end = start + fp.LEAST
        while end < len(data) and end - start < fp.MOST and not hashes[end - 1] < (fp.RARE if end - start < fp.USUAL else fp.FREQUENT):
            end += 1
        ends.append(end)
        start = end
    if start < len(data):
        ends.append(len(data))
    assert fp.boundaries(data) == ends
    for short in (b"", b"a", b"a" * 16, b"a" * 17, b"a" * 5000):
        assert (fp.boundaries(short) or [0])[-1] == len(short)


def test_an_insertion_changes_few_chunks():
    text = " ".join(str(x) for x in np.random.RandomState(2).randint(0, 10**6, 2000))
    a, b = fp.containment(fp.fingerprint(text), fp.fingerprint(text[:3000] + "inserted" + text[3000:]))
    assert min(a, b) > 0.95
    assert max(fp.containment(fp.fingerprint(text), fp.fingerprint(text[::-1]))) < 0.05


def test_edited_texts_use_the_next_document(spark):
    rng = np.random.RandomState(3)
    texts = {int(i): "".join(rng.choice(list("abcdé 🙂"), rng.randint(0, 400))) for i in rng.choice(10_000, 150, replace=False)}
    texts[20_000] = None
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, block int").repartition(4)
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in fp.edit_likeness(docs).collect()}
    assert len(found) == len(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, more, r = texts[i] or "", texts[after] or "", found[i]
        k = len(text) // 3
        edited = text[: len(text) - k] + more[:k]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == fp.as_hex(fp.fingerprint(text)) and r.edited_fingerprint == fp.as_hex(fp.fingerprint(edited))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert {r.doc_id: r.fingerprint for r in fp.fingerprints(docs).collect()} == {i: r.fingerprint for i, r in found.items()}


def test_repeated_null_and_missing_rows(spark):
    schema = "doc_id long, text string"
    assert fp.edit_likeness(spark.createDataFrame([], schema)).collect() == []
    rows = fp.edit_likeness(spark.createDataFrame([(5, "a" * 90)] * 3 + [(None, "b"), (None, None)], schema)).collect()
    assert len(rows) == 5 and len({r.fingerprint for r in rows if r.doc_id == 5}) == 1
    assert len(fp.edit_likeness(spark.createDataFrame([(5, "alone")], schema)).collect()) == 1
