"""Document quality by Bradley-Terry ranking.

A pair of documents, one labelled good and one labelled bad, is a preference.  The
model gives each document a strength, linear in its text statistics, so that the
probability of a preference is the logistic function of the difference in strength.
Only feature differences enter the loss.  Every labelled document takes part: they are
dealt over small groups, and all pairs of a group are preferences.  A quantile of the
learnt strengths becomes the threshold between good and bad.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapestry.llm import labelled, logistic
from tapestry.llm.staging import saved

THRESHOLD = 0.7
#: Documents of the commoner label in a group, and of the rarer one at least, on average.
COMMON, RARE = 200, 20
#: Weight of the squared coefficients in the mean loss of a preference.
RIDGE = 1 / 40_000
ROUNDS = 25
MARKS = ["!", "?", "|", "#*%&$<>=+~^_\\{}[]@", "0123456789", ".", ",;:", "()\"'-/", "\n", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_GROUPS = np.zeros((256, len(MARKS)))
for _k, _mark in enumerate(MARKS):
    _GROUPS[list(_mark.encode()), _k] = 1
BLOCK = 50
_LOUD = re.compile(r"\b[A-Z]{3,}\b")


def features(text: str) -> list[float]:
    """Shares of marks, repeated words and capitals, and word lengths; drawn to 0 in short texts."""
    size = len(text) + 50
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), "u1"), minlength=256) @ _GROUPS
    words = text.split()
    n = len(words) + 5
    distinct = sum(len(set(words[i : i + BLOCK])) for i in range(0, len(words), BLOCK))
    follows = sum(map(str.__eq__, words, words[1:]))
    loud = len(_LOUD.findall(text))
    length = (len(text) + 30) / n
    return [*np.sqrt(counts / size), np.sqrt((len(words) - distinct) / n), np.sqrt(follows / n), np.sqrt(loud / n), np.log(length), np.log(n)]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, held_out and features of every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py() or "") for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(found, pa.list_(pa.float64()))], names=["doc_id", "held_out", "features"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), labelled.held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, features array<double>")


def _groups(known: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Groups of good and bad documents; those of the rarer label may be in several groups."""
    rare = min(counts, key=counts.get)
    groups = -(-max(counts.values()) // COMMON)
    copies = min(groups, -(-RARE * groups // counts[rare]))
    more = F.when(F.col("label") == rare, copies - 1).otherwise(0)
    dealt = known.withColumn("copy", F.explode(F.sequence(F.lit(0), more)))
    own = lambda label: F.array_sort(F.collect_list(F.when(F.col("label") == label, F.col("features"))))
    return dealt.groupBy(F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(groups)).alias("group")).agg(own(0).alias("bad"), own(1).alias("good"))


def _weights(groups: DataFrame, spread: np.ndarray) -> np.ndarray:
    """Newton's method on the mean loss of all preferences; each round sums over the groups."""
    width = len(spread)
    weights = np.zeros(width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 2, width))
        for batch in batches:
            for bad, good in zip(batch["bad"].to_pylist(), batch["good"].to_pylist()):
                if bad and good:
                    ahead = ((np.array(good)[:, None] - np.array(bad)) / spread).reshape(-1, width)
                    p = logistic.sigmoid(ahead @ weights)
                    total[0] += (p - 1) @ ahead
                    total[1] += len(ahead)
                    total[2:] += (ahead * (p * (1 - p))[:, None]).T @ ahead
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

    for _ in range(ROUNDS):
        slope, pairs, *curve = np.sum([r.sums for r in groups.mapInArrow(sums, "sums array<double>").collect()], axis=0).reshape(-1, width)
        step = np.linalg.solve(np.array(curve) / pairs + RIDGE * np.eye(width), slope / pairs + RIDGE * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights / spread


def _strength(weights: np.ndarray) -> Column:
    return sum((F.get("features", F.lit(k)) * float(w) for k, w in enumerate(weights)), F.lit(0.0))


def _threshold(known: DataFrame, counts: dict[int, int], weights: np.ndarray) -> float:
    """The quantile of the strengths that tells the labels apart best."""
    known = known.select("label", _strength(weights).alias("strength"))
    places = np.unique(known.agg(F.percentile_approx("strength", np.linspace(0, 1, 1001).tolist())).first()[0])
    reached = F.pandas_udf(lambda x: pd.Series(np.searchsorted(places, x, "right")), "long")
    found = np.zeros((2, len(places) + 1))
    for label, at, n in known.groupBy("label", reached("strength")).count().collect():
        found[label, at] = n / counts[label]
    below = found.cumsum(axis=1)[:, :-1]
    right = below[0] - below[1]
    best = places[np.flatnonzero(np.isclose(right, max(right)))]
    return float((best[0] + best[-1]) / 2)


def learn(known: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and threshold strength from the features and label of all labelled documents.

    Without both labels all are 0.
    """
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    width = len(features(""))
    if len(counts) < 2:
        return np.zeros(width), 0.0
    spread = np.array(known.agg(*(F.stddev_pop(F.get("features", F.lit(k))) for k in range(width))).first()) + 1e-6
    weights = _weights(saved(_groups(known, counts), "preferences"), spread)
    return weights, _threshold(known, counts, weights)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    Learns from all documents with a quality label that are not held out.  Each text is
    measured once.  Null texts count as empty and get a score too; repeated rows are
    scored alike.  An empty table gives no rows.
    """
    rows = saved(measured(docs), "features")
    # Of several texts with one id, one counts.
    known = rows.join(labelled.known(labels, "quality").filter("label in (0, 1)"), F.col("doc_id") == F.col("labelled_id"))
    known = saved(known.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"), F.min("features").alias("features")), "labelled")
    weights, threshold = learn(known)
    # The score is THRESHOLD at the threshold strength.
    above = _strength(weights) - threshold + float(np.log(THRESHOLD / (1 - THRESHOLD)))
    scored = rows.select("doc_id", "held_out", (1 / (1 + F.exp(-above))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
