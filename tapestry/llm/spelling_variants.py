"""Grouping the spelling variants of a vocabulary.

Two words are near if they differ by one inserted, deleted or replaced character.  The
near pairs are what the composition of the vocabulary's acceptor, a one-edit transducer
and the acceptor again accepts.  Until the edit both acceptors are in the same state, so
the composition falls apart by the states in which it can begin: the words that agree
up to some place, and again from some later place on.

Each word is cut into thirds.  One edit lies in one third and leaves the others alone,
so words that agree outside a third form a partition, with minimal acceptors for that
third alone.  Its size is bounded by the ways to write a third of a word, not by the
number of words with a common beginning.  Partitions send back the number of near words
and the most frequent one of each word, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapestry.llm.staging import saved

THIRDS = 3
#: A run of letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: States, and pairs of states, that a task keeps from one partition to the next.
MOST_KEPT = 500_000


class Acceptors:
    """Minimal acceptors over shared states: equal languages are the same state.

    State k has the transitions edges[k] and accepts the empty word if final[k].
    """

    def __init__(self) -> None:
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._words: dict[str, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}

    def state(self, final: bool, edges: dict[str, int]) -> int:
        key = (final, *edges.items())
        found = self._known.get(key)
        if found is None:
            found = self._known[key] = len(self.edges)
            self.edges.append(edges)
            self.final.append(final)
        return found

    def chain(self, start: str, after: int) -> int:
        """The state that accepts `start` followed by what `after` accepts."""
        for c in reversed(start):
            after = self.state(False, {c: after})
        return after

    def accepting(self, words: list[str]) -> int:
        """The state that accepts exactly these words; they are sorted and distinct."""
        if len(words) == 1:
            found = self._words.get(words[0])
            if found is None:
                found = self._words[words[0]] = self.chain(words[0], self.state(True, {}))
            return found
        start = commonprefix([words[0], words[-1]])
        words = [w[len(start) :] for w in words]
        final = not words[0]
        edges = {c: self.accepting([w[1:] for w in own]) for c, own in groupby(words[final:], key=lambda w: w[0])}
        return self.chain(start, self.state(final, edges))

    def common(self, a: int, b: int) -> list[str]:
        """All words that both states accept."""
        key = (a, b) if a < b else (b, a)
        found = self._common.get(key)
        if found is not None:
            return found
        start = ""
        while True:
            one, other = self.edges[a], self.edges[b]
            shared, final = one.keys() & other.keys(), self.final[a] and self.final[b]
            if final or len(shared) != 1:
                break
            (c,) = shared
            start, a, b = start + c, one[c], other[c]
        found = [start] if final else []
        for c in shared:
            found += [start + c + rest for rest in self.common(one[c], other[c])]
        self._common[key] = found
        return found

    def replaced(self, a: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in one character."""
        ahead = [(a, "")]
        while ahead:
            a, start = ahead.pop()
            edges = list(self.edges[a].items())
            for k, (c, after) in enumerate(edges):
                for d, other in edges[:k]:
                    for rest in self.common(after, other):
                        yield start + c + rest, start + d + rest
                ahead.append((after, start + c))

    def inserted(self, a: int, b: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word of state a and one of state b that has one character more.

        The character counts as inserted where the words first differ, so no pair comes twice.
        """
        ahead = [(a, b, "")]
        while ahead:
            a, b, start = ahead.pop()
            edges = self.edges[a]
            for c, after in self.edges[b].items():
                for rest in self.common(a, after):
                    if rest[:1] != c:
                        yield start + rest, start + c + rest
                if c in edges:
                    ahead.append((edges[c], after, start + c))

    def size(self) -> int:
        """States and pairs of states kept."""
        return len(self.edges) + len(self._common)


def near_in_partition(acceptors: Acceptors, length: int, third: int, words: list[str], counts: list[int]) -> list[tuple[str, int, int, str]]:
    """word, number of near words, the count of the most frequent of them, and that one.

    All words have `length` characters or one more, and agree outside the third.
    """
    begin, end = length * third // THIRDS, length - length * (third + 1) // THIRDS
    short, long = {}, {}
    for i, word in enumerate(words):
        (short if len(word) == length else long)[word[begin : len(word) - end]] = i
    if not short:
        return []
    first = acceptors.accepting(sorted(short))
    pairs = [(short[x], short[y]) for x, y in acceptors.replaced(first)] if len(short) > 1 else []
    if long:
        # After a whole third in common, the words first differ in a later one.
        last = third == THIRDS - 1
        found = acceptors.inserted(first, acceptors.accepting(sorted(long)))
        pairs += [(short[x], long[y]) for x, y in found if last or not y.startswith(x)]
    near: dict[int, list] = {}
    for pair in pairs:
        for i, j in (pair, pair[::-1]):
            best = (-counts[j], words[j])
            own = near.get(i)
            if own is None:
                near[i] = [1, best]
            else:
                own[0] += 1
                own[1] = min(own[1], best)
    return [(words[i], many, -best[0], best[1]) for i, (many, best) in near.items()]


def _partitions(words: DataFrame) -> DataFrame:
    """Each word in the partitions of its thirds, among words as long and among words one shorter."""
    n = F.length("word")
    lengths = F.array(n, n - 1)
    at = F.explode(F.flatten(F.transform(lengths, lambda b: F.transform(F.array(*map(F.lit, range(THIRDS))), lambda t: F.struct(b.alias("length"), t.alias("third"))))))
    rows = words.select("word", "n", at.alias("at")).select("word", "n", "at.*").filter("length > 0")
    begin = F.floor(F.col("length") * F.col("third") / THIRDS).cast("int")
    end = F.col("length") - F.floor(F.col("length") * (F.col("third") + 1) / THIRDS).cast("int")
    key = F.xxhash64("length", "third", F.substring("word", F.lit(1), begin), F.right("word", end))
    return rows.select(key.alias("key"), F.col("length").cast("int"), F.col("third").cast("int"), "word", "n")


NEAR = "word string, n_near bigint, near_n bigint, near string"


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words of every partition; the rows come sorted by key."""
    acceptors, rest = Acceptors(), None

    def found(table: pa.Table, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        nonlocal acceptors
        rows = []
        many = ends - starts > 1  # most partitions have one word
        spans = list(zip(starts[many].tolist(), ends[many].tolist()))
        lengths, thirds, words, counts = (table[c].to_pylist() for c in ("length", "third", "word", "n")) if spans else ([],) * 4
        for a, b in spans:
            parts: dict[tuple, list[int]] = {}
            for i in range(a, b):  # keys are hashes, so their words are looked at
                word, length, third = words[i], lengths[i], thirds[i]
                end = length - length * (third + 1) // THIRDS
                parts.setdefault((length, third, word[: length * third // THIRDS], word[len(word) - end :]), []).append(i)
            for (length, third, *_), own in parts.items():
                if len(own) > 1:
                    rows += near_in_partition(acceptors, length, third, [words[i] for i in own], [counts[i] for i in own])
            if acceptors.size() > MOST_KEPT:
                acceptors = Acceptors()
        columns = list(zip(*rows)) or [()] * 4
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["word", "n_near", "near_n", "near"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table["key"].to_numpy()
        edges = np.flatnonzero(np.diff(keys)) + 1
        if not len(edges):
            rest = table
            continue
        starts = np.concatenate([[0], edges])
        yield found(table, starts[:-1], edges)
        rest = table.slice(edges[-1])
    if rest is not None and len(rest):
        yield found(rest, np.array([0]), np.array([len(rest)]))


def _roots(links: DataFrame) -> DataFrame:
    """word and root for every word that has a form; each round doubles the steps taken."""
    roots = saved(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = saved(moved, "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def lower_case(word: Column) -> Column:
    """A to Z in lower case; accented letters as they are."""
    return F.translate(word, UPPER, LOWER)


def letter_runs(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """doc_id and word for each run of at least `least_length` letters; null texts have none."""
    found = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).select("doc_id", lower_case(F.col("word")).alias("word"))


def variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of at least that length and count.

    `words` has one row per occurrence; null words are left out.  n counts occurrences,
    n_near the near words.  form is the near word with the most occurrences, ties going
    to the smallest, if it has at least `ratio` times as many as the word; root is where
    the forms end, or the word itself.  An empty table gives no rows.
    """
    counted = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = saved(counted.filter(F.col("n") >= least_count), "vocabulary")
    parts = _partitions(counted).repartition("key").sortWithinPartitions("key")
    near = parts.mapInArrow(_near, NEAR).withColumn("n", F.lit(None).cast("bigint"))
    rows = near.unionByName(counted, allowMissingColumns=True)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near"))).alias("best")
    rows = rows.groupBy("word").agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best)
    strong = -F.col("best.order") >= ratio * F.col("n")
    rows = saved(rows.select("word", "n", "n_near", F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.order")).alias("form_n")), "forms")
    roots = _roots(rows.filter("form is not null"))
    rows = rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return rows.select("word", "form", "root", "n", "n_near", "form_n")
