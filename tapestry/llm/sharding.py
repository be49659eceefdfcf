"""Even shards by a consistent-hash ring with bounded loads.

Rows hash to points of a ring.  Every shard has many nodes on it, and a row belongs to
the next node clockwise.  A shard takes its own rows until it is full; rows beyond that
go on clockwise to the next shard with room.  The rooms add up to the number of rows, so
row counts differ by one at most, while only the few rows that overflow depend on how
full other shards are.  When shards are added, most rows stay where they are.

Only the number of rows at each point reaches the driver, 65,536 numbers for any input.
It answers with one or a few runs of rows per point, which every task looks up.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapestry.llm.staging import saved

POINTS = 1 << 16
#: Nodes of each shard; more of them make the shards' own parts more alike.
NODES = 256

Runs = list[tuple[int, list[tuple[int, int, int]]]]


def ring(shards: int) -> tuple[list[int], list[int]]:
    """The nodes' points in ascending order, and the shard of each."""
    nodes = {}
    for shard in range(shards):
        for k in range(NODES):
            nodes.setdefault(xxhash.xxh3_64_intdigest(f"{shard}:{k}") % POINTS, shard)
    points = sorted(nodes)
    return points, [nodes[p] for p in points]


def deal(counts: dict[int, int], shards: int) -> Runs:
    """For each point, runs (first row, shard, slot of that row) that place all its rows."""
    points, owners = ring(shards)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    runs: dict[int, list[tuple[int, int, int]]] = {p: [] for p in sorted(counts)}

    def put(point: int, first: int, many: int, shard: int) -> int:
        taken = min(many, room[shard] - filled[shard])
        if taken:
            runs[point].append((first, shard, filled[shard]))
            filled[shard] += taken
        return taken

    over = []
    for point in runs:
        node = bisect_left(points, point) % len(points)
        taken = put(point, 0, counts[point], owners[node])
        if taken < counts[point]:
            over.append((point, node, taken))
    for point, node, first in over:
        while first < counts[point]:
            node = (node + 1) % len(points)
            first += put(point, first, counts[point] - first, owners[node])
    return list(runs.items())


def place(rows: DataFrame, shards: int, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """All rows with their shard, from 0, and their slot in it, from 0 without gaps.

    `keys` decide where a row lies on the ring and its order there, null included; rows
    with equal keys lie together, so add a column that tells them apart where many are
    equal.  Earlier columns named shard or slot are replaced.  With fewer rows than shards
    some shards stay empty; an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = rows.drop("shard", "slot")
    whole = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    rows = rows.select(F.pmod(F.xxhash64(*keys), F.lit(POINTS)).cast("int").alias("point"), whole)
    counts = {r.point: r.n for r in rows.groupBy("point").agg(F.count("*").alias("n")).collect()}
    dealt = rows.sparkSession.createDataFrame(deal(counts, shards), "point int, runs array<struct<first: long, shard: int, slot: long>>")
    order = Window.partitionBy("point").orderBy(F.xxhash64(*(f"row.{k}" for k in keys)), *(f"row.{k}" for k in keys))
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    # One row per point at most.
    ranked = ranked.join(F.broadcast(dealt), "point")
    run = F.element_at(F.filter("runs", lambda x: x["first"] <= F.col("rank")), -1)
    ranked = ranked.withColumn("run", run)
    return ranked.select("row.*", F.col("run.shard").alias("shard"), (F.col("run.slot") + F.col("rank") - F.col("run.first")).alias("slot"))


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, the text's bytes and 16 more for its frame, and its checksum; null is empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the documents as Parquet, one folder shard=... for each shard."""
    digest = "_digest"
    rows = place(docs.withColumn(digest, F.xxhash64("text")), shards, ("doc_id", digest)).drop(digest, "slot")
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_places(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Where each document goes when all are dealt over `shards` shards with equal row counts."""
    placed = place(saved(sizes(docs), "sizes"), shards, ("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
