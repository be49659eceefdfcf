"""Document fingerprints from content-defined chunks.

A rolling gear hash over the bytes of a text sets the chunk boundaries, so an
insertion moves only the boundaries near it.  Normalised chunking keeps lengths
even: boundaries are rarer before the usual length and more frequent after it.
The fingerprint is the set of chunk digests, each weighted by its chunk's length.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST, USUAL, MOST = 16, 64, 256
#: A boundary needs a hash below the first limit before the usual length, below the second after it.
RARE, FREQUENT = np.uint32(1 << 25), np.uint32(1 << 27)
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], "u4")
LENGTH_BITS = 16
LOWEST = -(1 << 63)


def boundaries(data: bytes) -> list[int]:
    """End positions of the chunks; none for empty data."""
    n = len(data)
    if n <= LEAST:
        return [n] if n else []
    rolled = GEAR[np.frombuffer(data, "u1")]
    for step in (1, 2, 4, 8):  # doubles the window each time, up to 16 bytes
        longer = rolled.copy()
        longer[step:] += rolled[:-step] << np.uint32(step)
        rolled = longer
    at = np.flatnonzero(rolled < FREQUENT)
    frequent, rare = (at + 1).tolist(), (at[rolled[at] < RARE] + 1).tolist()
    ends, start = [], 0
    while n - start > LEAST:
        k = bisect_left(rare, start + LEAST)
        if k < len(rare) and rare[k] < start + USUAL:
            start = rare[k]
        else:
            k = bisect_left(frequent, start + USUAL)
            start = min(frequent[k] if k < len(frequent) else n, start + MOST, n)
        ends.append(start)
    if start < n:
        ends.append(n)
    return ends


def fingerprint(text: str) -> np.ndarray:
    """Sorted distinct chunk marks: a 48-bit digest over a 16-bit length each."""
    data, marks, start = text.encode("utf-8", "surrogatepass"), [], 0
    for end in boundaries(data):
        marks.append(xxhash.xxh3_64_intdigest(data[start:end]) >> LENGTH_BITS << LENGTH_BITS | end - start)
        start = end
    return np.unique(np.array(marks, "u8"))


def containment(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Shares of a's and of b's chunk lengths that the other holds too; 1 for two empty sets."""
    if not len(a) or not len(b):
        return (1.0, 1.0) if len(a) == len(b) else (0.0, 0.0)
    lengths = np.uint64((1 << LENGTH_BITS) - 1)
    common = int((np.intersect1d(a, b, assume_unique=True) & lengths).sum())
    return common / int((a & lengths).sum()), common / int((b & lengths).sum())


def as_hex(marks: np.ndarray) -> str:
    return marks.astype(">u8").tobytes().hex()


def in_order(docs: DataFrame) -> DataFrame:
    """Rows (block, guest, key, doc_id, text), each block sorted by descending doc_id.

    Blocks are ranges of doc_id, cut at quantiles.  The first documents of the next
    block follow as guests, and those of the first block follow the last one, so
    that each document finds the next one in its own block.  Null ids come last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks)
    cuts = F.array(*(F.lit(int(c)) for c in sorted(set(cuts), reverse=True))).cast("array<long>")
    rows = rows.withColumn("block", F.size(F.filter(cuts, lambda cut: cut > F.col("key"))))
    heads = sorted((r["block"], r["head"]) for r in rows.groupBy("block").agg(F.max("key").alias("head")).collect())
    hosts = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    hosts = F.broadcast(spark.createDataFrame(hosts, "key long, host int"))  # one row for each block
    rows = rows.join(hosts, "key", "left")
    own = F.struct(F.col("block"), F.lit(0).alias("guest"))
    places = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("host").alias("block"), F.lit(1).alias("guest"))))
    rows = rows.withColumn("place", F.explode(places)).select("place.*", "key", "doc_id", "text")
    return rows.repartitionByRange(blocks, "block").sortWithinPartitions("block", "guest", F.desc("key"), F.xxhash64("text"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None  # (block, doc_id, text, marks) that still waits for its next document

    def row(doc_id: int | None, text: str, marks: np.ndarray, after: str, after_marks: np.ndarray) -> tuple:
        k = len(text) // 3
        edited = text[: len(text) - k] + after[:k]
        edited_marks = fingerprint(edited) if k else marks
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        near = min(containment(marks, edited_marks)), min(containment(marks, after_marks))
        return doc_id, len(text), digest, as_hex(marks), as_hex(edited_marks), *near

    for batch in batches:
        rows = []
        for block, guest, doc_id, text in zip(batch["block"].to_pylist(), batch["guest"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            if guest and last is None:
                continue
            marks = fingerprint(text)
            if last is not None:
                rows.append(row(*last, text, marks))
            last = None if guest else (doc_id, text, marks)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, KINDS)], names=NAMES)


NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, beside those of an edited text and of the next document.

    The edited text ends in the beginning of the next document by descending doc_id,
    for a third of its code points; the last document is followed by the first.
    Likeness is the smaller of both containments.  Null texts count as empty, rows
    with equal doc_id follow each other, and an empty table gives no rows.
    """
    return in_order(docs).select("block", "guest", "doc_id", "text").mapInArrow(_compared, SCHEMA)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint of every document, without any shuffle."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [as_hex(fingerprint(t.as_py() or "")) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(marks, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(marked, "doc_id long, fingerprint string")
