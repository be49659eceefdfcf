"""Bounded samples of labelled texts to learn from, and scores for whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scorer = Callable[[list[str]], list[float]]


def held_out(doc_id: Column) -> Column:
    """Whether the document is kept for tests: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def known(labels: DataFrame, label: str) -> DataFrame:
    """One row per labelled document that is not held out; of several labels the greatest counts."""
    rows = labels.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return rows.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(label).alias("label"))


def share(labels: DataFrame, label: str) -> float | None:
    """The share of documents labelled 1 among those that are not held out."""
    return known(labels, label).agg(F.avg("label")).first()[0]


def sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], list[str]]:
    """Texts labelled 0 and texts labelled 1, at most `most` of each, none held out.

    Documents are drawn by a hash of their id, so reruns agree.
    """
    rows = known(labels, label)
    first = lambda value: rows.filter(F.col("label") == value).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most)
    drawn = F.broadcast(first(0).union(first(1)))
    texts = docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("labelled_id"))
    rows = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    return tuple([r["text"] or "" for r in rows if r["label"] == value] for value in (0, 1))


def scored(docs: DataFrame, scorer: Callable[[], Scorer], threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted for every row; null texts count as empty.

    `scorer` is called once in each task and gives the function that scores a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 256):
                found += score([t or "" for t in batch["text"].slice(at, 256).to_pylist()])
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(found, pa.float64())], names=["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    rows = rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
