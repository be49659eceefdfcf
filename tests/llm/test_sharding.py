"""Shards are even, hold every row once and keep most rows when their number changes."""

import random
import zlib
from bisect import bisect_left
from collections import Counter

from tapestry.llm import sharding


def by_single_rows(counts: dict[int, int], shards: int) -> Counter:
    """Rows of each (point, shard), placed one at a time."""
    points, owners = sharding.ring(shards)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    placed, waiting = Counter(), []
    for point in sorted(counts):
        for _ in range(counts[point]):
            node = bisect_left(points, point) % len(points)
            if room[owners[node]]:
                room[owners[node]] -= 1
                placed[point, owners[node]] += 1
            else:
                waiting.append((point, node))
    for point, node in waiting:
        while not room[owners[node % len(points)]]:
            node += 1
        room[owners[node % len(points)]] -= 1
        placed[point, owners[node % len(points)]] += 1
    return placed


def test_runs_equal_placing_rows_one_by_one():
    draw = random.Random(3)
    for shards, rows in ((1, 50), (7, 5), (7, 3_000), (40, 20_000)):
        counts = Counter(int(draw.random() ** 2 * sharding.POINTS) for _ in range(rows))
        placed, slots = Counter(), []
        for point, runs in sharding.deal(counts, shards):
            ends = [first for first, *_ in runs[1:]] + [counts[point]]
            for (first, shard, slot), end in zip(runs, ends):
                placed[point, shard] += end - first
                slots += [(shard, slot + k) for k in range(end - first)]
        assert placed == by_single_rows(counts, shards)
        sizes = Counter(shard for shard, _ in slots)
        assert sorted(slots) == [(s, k) for s in sorted(sizes) for k in range(sizes[s])]


def test_most_rows_stay_when_a_shard_is_added(spark):
    rows = spark.range(60_000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.place(rows, n).collect()} for n in (40, 41))
    assert sum(before[k] != after[k] for k in before) < 0.15 * len(before)


def test_every_document_has_a_place(spark):
    texts = [None, "", "é\n" * 50_000] + ["same"] * 900 + [f"text {k}" for k in range(400)]
    rows = [(None if k % 3 == 0 else k % 500, x, "old") for k, x in enumerate(texts)] + [(7, "twice", "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.shard_places(docs, 9).collect()
    expected = Counter((i, len((x or "").encode()) + 16, zlib.crc32((x or "").encode())) for i, x, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    counts = Counter(r.shard for r in found)
    assert len(counts) == 9 and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, k) for s in counts for k in range(counts[s])}
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}
    assert sharding.shard_places(docs.limit(0), 9).count() == 0
    assert sharding.shard_places(docs.limit(3), 9).count() == 3


def test_shards_are_written_as_folders(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"text {k}", "en") for k in range(50)], "doc_id long, text string, lang string")
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r["count"] for r in stored.groupBy("shard").count().collect()) == [12, 12, 13, 13]
    assert sorted(map(tuple, stored.drop("shard").collect())) == sorted(map(tuple, docs.collect()))
