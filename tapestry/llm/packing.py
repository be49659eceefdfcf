"""Packing tokenized documents into sequences of fixed length with little slack.

Documents are tokenized where they lie; only piece lengths take part in the
packing.  Lengths are at most the sequence length, so the whole corpus reduces to
one count per length.  From those counts the driver fills one sequence after
another by minimum bin slack: the longest piece left, plus the combination of
other lengths that fills the rest best, found by subset sums on a bitset.  A
combination is applied as often as the counts allow, so the number of different
combinations does not grow with the corpus.  Pieces then look up their place by
their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapestry.llm.staging import saved

END_ID = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int"
# A run of letters and digits before a space, a line break or a mark, a run of marks, or any
# other text up to the next white space.
_PART = re.compile(
    r"[ \n]?[A-Za-z0-9À-ÖØ-öø-ɏ]++(?![^ \n.,;:!?#$%&*|<>])|[^\w\s]++(?![^ \n])|[\s\S]+?(?<=\S)(?=[ \n])|[\s\S]+"
)
_SPACED_WORD = re.compile(r" \S+")
_RANKS = 1 << 44


def _words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All texts cut before white space that follows another character, and each text's first word.

    Where a character of several bytes may itself be white space, the text isn't cut.
    """
    ends = np.frombuffer(texts.buffers()[1], "<i8")[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[: ends[-1]]
    starts = np.zeros(len(data) + 1, bool)
    space, before = (data[3:] == 32) | (data[3:] == 10), data[2:-1] > 32
    starts[3:-1] = space & before & (data[1:-2] != 0xC2) & ((data[:-3] < 0xE1) | (data[:-3] > 0xE3))
    starts[ends] = True
    at = np.flatnonzero(starts)
    words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype("<i8")), texts.buffers()[2])
    return words, np.searchsorted(at, ends)


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers.

    Byte-level BPE never merges across the start of white space, nor between a word and the
    mark behind it.  So each different word of the texts is encoded once, from parts that
    are kept in a dictionary, which is emptied when it holds `keep` parts.
    """

    def __init__(self, path: str, keep: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        # The byte-level alphabet writes a space as Ġ.
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _learn(self, parts: set[str]) -> None:
        new = parts.difference(self.known)
        if len(self.known) + len(new) > self.keep:
            self.known.clear()
            new = parts
        # Words after one space are encoded many at a time: each begins at the only token with a space.
        words = [x for x in new if _SPACED_WORD.fullmatch(x)]
        for own in batched(words, 1000):
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(own)], add_special_tokens=False)[0].ids, "<u4")
            starts, found = (4 * np.flatnonzero(self.spaced[ids])).tolist(), ids.tobytes()
            for word, start, end in zip(own, starts, [*starts[1:], len(found)], strict=True):
                self.known[word] = found[start:end]
        others = list(new.difference(words))
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        words, first = _words(pa.array(texts, pa.large_string()))
        words = words.dictionary_encode()
        parts = [_PART.findall(word) for word in words.dictionary.to_pylist()]
        self._learn(set().union(*parts))
        ids_of = self.known.__getitem__
        ids = pa.array([b"".join(map(ids_of, x)) for x in parts], pa.large_binary()).take(words.indices)
        ends, data = np.frombuffer(ids.buffers()[1], "<i8")[first].tolist(), memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in pairwise(ends)]


@cache
def _encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, which meet the same words."""
    return TextEncoder(path)


def _groups(batch: pa.RecordBatch, most: int = 1 << 24) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of the rows in groups of about `most` characters."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
        ids.append(doc_id)
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= most:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of n tokens: whole ones, after a shorter first one."""
    first = n % size or size
    return [(0, first)] + [(at, size) for at in range(first, n, size)]


def _tokenized(batches: Iterator[pa.RecordBatch], path: str, size: int) -> Iterator[pa.RecordBatch]:
    encoder, part, end = _encoder(path), TaskContext.get().partitionId(), END_ID.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for doc_ids, texts in _groups(batch):
            for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                ids += end
                for k, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), part))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
        columns = zip(*rows) if rows else [()] * len(kinds)
        names = [x.split()[0] for x in PIECES.split(", ")]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def tokenize(docs: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """One row per piece of each document; texts longer than `size` tokens are cut.

    A null or empty text is the end token alone.  Columns other than doc_id and text
    are ignored; repeated rows are packed as often as they occur.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda batches: _tokenized(batches, tokenizer, size), PIECES)


def fullest(counts: dict[int, int], size: int) -> dict[int, int]:
    """The longest length left, and with it the lengths that leave the least slack."""
    longest = max(counts)
    room, reached, steps = size - longest, 1, []
    for length in sorted(counts, reverse=True):
        most = min(counts[length] - (length == longest), room // length)
        if most > 0:
            steps.append((length, reached))
            step = 1
            while most > 0:
                reached |= reached << (min(step, most) * length)
                most -= step
                step *= 2
            reached &= (2 << room) - 1
            if reached >> room:
                break
    total, found = reached.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            found[length] = found.get(length, 0) + 1
            total -= length
    return found


def fill(counts: dict[int, int], size: int) -> tuple[pd.DataFrame, int]:
    """Places for all pieces by length and rank, and the number of sequences.

    Row (length, rank, sequence, times, offset) places `times` pieces of that length
    from that rank on, one in each of as many sequences from `sequence` on.
    """
    counts, places, sequences = dict(counts), [], 0
    given = dict.fromkeys(counts, 0)
    while counts:
        taken = fullest(counts, size)
        times = min(counts[length] // n for length, n in taken.items())
        offset = 0
        for length, n in taken.items():
            for _ in range(n):
                places.append((length, given[length], sequences, times, offset))
                given[length] += times
                offset += length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequences += times
    return pd.DataFrame(places, columns=["length", "rank", "sequence", "times", "offset"], dtype="int64"), sequences


def pack(docs: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """Every piece with its sequence and its offset there; an empty table gives no rows."""
    pieces = saved(tokenize(docs, tokenizer, size), "pieces")
    short = pieces.filter(F.col("length") < size)
    per_part = short.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, sequences = fill(counts, size)
    places = places.sort_values(["length", "rank"], ignore_index=True)
    keys = (places["length"] * _RANKS + places["rank"]).to_numpy()

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = places.iloc[np.searchsorted(keys, frame["length"] * _RANKS + frame["rank"], "right") - 1].reset_index(drop=True)
            frame["sequence_id"] = at["sequence"] + (frame["rank"] - at["rank"])
            frame["offset"] = at["offset"]
            yield frame.drop(columns="rank")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("part", "length").orderBy("doc_id", "piece", "ids_crc32")
    ranked = short.withColumn("own", F.row_number().over(own)).join(before, ["part", "length"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = ranked.select(*columns, (F.col("before") + F.col("own") - 1).alias("rank"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    full = pieces.filter(F.col("length") == size).select(
        *columns, (F.lit(sequences) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return ranked.mapInPandas(placed, schema).unionByName(full)
