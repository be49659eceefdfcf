"""The stages of the corpus pipeline in sequence, on documents made up for the tests."""

import numpy as np

import corpus_pipeline as cp

WORDS = [a + b + c for a in ("ta", "mo", "ri", "su") for b in ("len", "dor", "vik", "pas", "nul") for c in ("", "a", "ers", "ing")]
FIELDS = "doc_id long, text string, lang string, source string"


def test_every_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    rng = np.random.RandomState(5)
    line = lambda n: " ".join(rng.choice(WORDS, n))
    texts = {k: "\n".join(line(15) for _ in range(5)) for k in range(1, 61)}
    shared = line(30)
    texts[10] += "\n" + shared
    texts[20] = shared + "\n" + texts[20]
    copied = texts[1].split(" ")
    copied[37] = "changed"
    texts |= {70: texts[2], 71: " ".join(copied), 80: "too short", 81: "", 82: None, 83: "same words " * 40, 84: line(20_000)}
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 11 == 0 else f"s{k % 2}") for k, t in texts.items()]
    # A repeated row, and a row of nulls.
    rows += [rows[4], (None, None, None, None)]
    spark.createDataFrame(rows, FIELDS).write.parquet(str(tmp_path / "documents.parquet"))

    docs, kept = cp.documents(spark, str(tmp_path)), {}
    for name, stage in cp.STAGES:
        docs = cp.saved(stage(spark, docs, str(tmp_path)), name)
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source"]
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    assert not ids["quality_rules"] & {None, 80, 81, 82, 83}
    assert ids["quality_rules"] >= set(range(1, 61)) - {84}
    lines = {r.doc_id: r.text for r in kept["line_dedup"]}
    assert shared in lines[10] and shared not in lines[20] and len(lines[20]) > 100
    assert ids["near_dedup"] <= ids["line_dedup"]
    clean = set(range(3, 61)) - {5}
    assert ids["near_dedup"] >= clean
    # Of each pair of copies at least one text is left, and no text twice.
    left = [r.text for r in kept["near_dedup"] if r.text]
    assert len(left) == len(set(left)) and texts[1] in left and texts[2] in left
    assert ids["source_mix"] <= ids["near_dedup"] and ids["packing"] <= ids["source_mix"]
    room = {}
    for r in kept["packing"]:
        room[r.sequence_id] = room.get(r.sequence_id, 0) + r.length
    assert max(room.values()) <= 1024


def test_an_empty_table_passes_through(spark, tmp_path):
    spark.createDataFrame([], FIELDS).write.parquet(str(tmp_path / "documents.parquet"))
    assert cp.run(spark, str(tmp_path)).collect() == []
