"""Repairing conversations: faults of every turn, the cheapest edits, and the edited turns.

The turns of all conversations are sorted without their texts and cut into pieces of at
most 4,096 turns, so a conversation of any length is searched by many tasks.  A piece
tells the cheapest edits from each state it may begin in to each state it may end in;
the pieces of a conversation are then joined in order.  Texts are shuffled once, to the
edits of their conversation, and stream through.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapestry.llm.edit_audits import ASSISTANT, LEGAL, START, edited, joined, ways
from tapestry.llm.staging import beside, grouped, saved

#: Turns that are searched at a time.
PIECE = 4096
CLOSED = r"[.!?][\x20\x09-\x0D]*\z"
NOT_BLANK = r"[^\x20\x09-\x0D]"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
ORDER = ["turn", "role", "digest"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)], schema=schema)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 10_000) -> Iterator[pa.RecordBatch]:
    ready = []
    for row in rows:
        ready.append(row)
        if len(ready) == most:
            yield _table(ready, schema)
            ready = []
    yield _table(ready, schema)


def _turns(conversations: DataFrame) -> DataFrame:
    """The rows with null roles and texts as one space, and a digest of both."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    return rows.withColumn("digest", F.xxhash64("text", "role"))


def _faults(turns: DataFrame) -> DataFrame:
    """line (in order over all conversations), turn, role's first letter and fault of every turn."""
    blank = ~F.col("text").rlike(NOT_BLANK)
    fault = F.when(blank, "blank").when(~F.col("text").rlike(CLOSED), "truncated")
    same = F.struct("conv_id", "digest", F.xxhash64(F.lit(1), "role", "text").alias("digest_2"))
    rows = turns.select("conv_id", *ORDER, F.substring("role", 1, 1).alias("letter"), fault.alias("fault"), same.alias("same"))
    rows = rows.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER).withColumn("line", F.monotonically_increasing_id())
    rows = saved(rows.drop("role", "digest"), "turns")
    repeated = rows.groupBy("same").agg(F.count("*").alias("many"), F.min("line").alias("first")).filter("many > 1")
    later = grouped(rows.select("same", "line"), saved(repeated, "repeated-turns"), "same").filter("line > first").select("line", F.lit(True).alias("repeats"))
    rows = rows.drop("same").join(later, "line", "left")
    repeats = F.col("repeats") & ~F.col("fault").eqNullSafe("blank")
    return rows.select("conv_id", "line", "turn", "letter", F.when(repeats, "duplicate").otherwise(F.col("fault")).alias("fault"))


WAYS = "array<struct<begin: int, end: int, cost: long, audit: string>>"
PIECES = f"line long, low long, high long, turns long, blank long, duplicate long, truncated long, illegal long, first string, last string, ways {WAYS}"
_WAY = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_PIECE = [(n, pa.int64()) for n in ("line", "low", "high", "turns", "blank", "duplicate", "truncated", "illegal")] + [("first", pa.string()), ("last", pa.string()), ("ways", _WAY)]


def _illegal(letters: list[str]) -> int:
    return sum(a + b not in LEGAL for a, b in zip(letters, letters[1:]))


def _piece(turns: list[tuple], length: int) -> tuple:
    """Counts and ways of some successive turns of one conversation."""
    _, lines, numbers, letters, faults, _ = zip(*turns)
    numbers = sorted({n for n in numbers if n is not None})
    # Only pieces that begin where lines are cut can continue a conversation.
    begins = range(START, ASSISTANT + 1) if lines[0] % length == 0 else [START]
    steps = [(x, f in ("blank", "duplicate"), f == "truncated") for x, f in zip(letters, faults)]
    found = [{"begin": b, "end": e, "cost": c, "audit": a} for b in begins for e, c, a in ways(steps, b)]
    ends = (numbers[0], numbers[-1]) if numbers else (None, None)
    return lines[0], *ends, len(numbers), *map(faults.count, ("blank", "duplicate", "truncated")), _illegal(letters), letters[0], letters[-1], found


def _whole(pieces: list[dict]) -> tuple:
    """gaps, faults, illegal neighbours, cost and audit of a conversation from its pieces in order."""
    numbered = [p for p in pieces if p["turns"]]
    gaps = 0
    if numbered:
        shared = sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
        gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - sum(p["turns"] for p in numbered) + shared
    illegal = sum(p["illegal"] for p in pieces) + sum(a["last"] + b["first"] not in LEGAL for a, b in zip(pieces, pieces[1:]))
    cost, audit = joined([(w["begin"], w["end"], w["cost"], w["audit"]) for w in p["ways"]] for p in pieces)
    return gaps, *(sum(p[k] for p in pieces) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit


def audits(conversations: DataFrame, piece: int = PIECE) -> DataFrame:
    """conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit of every conversation.

    Turns count in the order of turn, null first, then role and text.  A turn has one
    fault at most: it is blank, repeats the role and text of an earlier one, or ends without
    a full stop, exclamation or question mark.  gaps counts missing turn numbers, illegal
    the neighbours whose roles may not follow each other.  Null roles and texts are read
    as one space, and null is a conv_id like others.  An empty table gives no rows.
    `piece` is a power of two, the most turns that are searched at a time.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = _faults(_turns(conversations)).withColumn("piece", F.col("line") - F.col("line") % piece)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv_id"), *_PIECE])
            rows = (row for part in ([first], batches) for row in _rows(part))
            yield from _in_batches(((own[0][0], *_piece(own, piece)) for own in (list(x) for _, x in groupby(rows, key=itemgetter(0, 5)))), schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv_id"), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
            names = [n for n, _ in _PIECE]
            rows = (row for part in ([first], batches) for row in _rows(part))
            yield from _in_batches(((conv, *_whole([dict(zip(names, x[1:])) for x in own])) for conv, own in groupby(rows, key=itemgetter(0))), schema)

    pieces = rows.repartition("piece").sortWithinPartitions("line").mapInArrow(search, f"conv_id {kind}, {PIECES}")
    pieces = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "line")
    return pieces.mapInArrow(join, f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


def _with_texts(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's audit, followed by its turns in order."""
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    rows = found.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("audit"), *ORDER)
    return rows.select("conv_id", "audit", "role", "text")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    for conv, rows in groupby(_rows(batches), key=itemgetter(0)):
        audit = next(rows)[1]
        yield conv, edited(((role, text) for _, _, role, text in rows), audit)


def repaired(conversations: DataFrame) -> DataFrame:
    """conv_id, turn (from 0), role and text of all conversations after their cheapest edits."""
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv_id"), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
            whole = (batch for part in ([first], batches) for batch in part)
            yield from _in_batches(((conv, k, *turn) for conv, turns in _edited(whole) for k, turn in enumerate(turns)), schema, 1_000)

    return _with_texts(conversations, saved(audits(conversations), "audits")).mapInArrow(write, f"conv_id {kind}, turn long, role string, text string")


def audited(conversations: DataFrame, ids: DataFrame, piece: int = PIECE) -> DataFrame:
    """The audit of each conversation of `ids`, and the SHA-256 of its lines `role:text` after the edits.

    A conversation without turns has zeros, an empty audit and the hash of no text.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed(conv: object, turns: Iterator[tuple[str, str]]) -> tuple:
            value, between = sha256(), ""
            for role, text in turns:
                value.update(f"{between}{role}:{text}".encode())
                between = "\n"
            return conv, value.hexdigest()

        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv_id"), ("repaired_sha256", pa.string())])
            whole = (batch for part in ([first], batches) for batch in part)
            yield from _in_batches((hashed(*x) for x in _edited(whole)), schema)

    found = saved(audits(conversations, piece), "audits")
    hashes = _with_texts(conversations, found).mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")
    rows = beside(beside(ids.select("conv_id").distinct(), found, ("conv_id",)), hashes, ("conv_id",))
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    columns = [c for c in COUNTS] + list(empty)
    return rows.select("conv_id", *(F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in columns))
