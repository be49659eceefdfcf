"""Near-duplicate documents by word shingles.

Documents with equal shingle sets form one class at once.  Each class has a MinHash
signature of 32 bands of 6 values, and each band is a key.  Sets with a similarity of
0.8 share no key less than once in 10,000 times.  Sets with a similarity of 0.1, as
unrelated texts of one language have, share one less than once in 30,000 times, so
that groups do not grow together in large tables.

Classes that share keys form candidate groups.  The sets of a group meet in one
task, which links those that are similar enough by exact intersection.  A group too
large for one task is dealt over blocks: a few of its sets are compared with all
blocks first, and then only the sets that this left outside the group's main
component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapestry.llm.components import components
from tapestry.llm.staging import beside, saved

BANDS, BAND = 32, 6
_RANDOM = np.random.RandomState(11)
FACTORS = _RANDOM.randint(0, 1 << 63, BANDS * BAND, dtype="u8") | np.uint64(1)
SHIFTS = _RANDOM.randint(0, 1 << 63, BANDS * BAND, dtype="u8")
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles that one task holds of a group, 8 bytes each.
BLOCK = 2_000_000
#: Bits, 8 MB of them, that tell which documents are candidates before their texts are read
#: again.  With many more candidates than bits, other documents are read too.
BITS = 1 << 26
LEADERS = 64


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 48-bit hashes of all runs of `width` words, A-Z lower-cased.

    With fewer words the whole text is one run; without words there is none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, "u8")
    for k in range(width):
        runs = (runs ^ hashes[k : k + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs >> np.uint64(16))


def packed(runs: np.ndarray) -> bytes:
    """Sorted hashes as differences, first all lowest bytes, then all next ones.

    The highest bytes are nearly all zero, so what is written takes five bytes a hash.
    """
    return np.diff(runs, prepend=np.uint64(0)).view("u1").reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, "u1").reshape(8, -1).T).view("u8").ravel(), dtype="u8")


def _bits(ids: DataFrame) -> np.ndarray:
    """A bitmap with the bit of every doc_id set; equal bits of other ids do no harm."""
    at = F.pmod(F.xxhash64("doc_id"), F.lit(BITS)) + 1  # Spark counts bits from 1
    parts = ids.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    found = np.zeros((BITS // 32768 + 2, 4096), "u1")
    for part, bits in parts.collect():
        found[part] |= np.frombuffer(bits, "u1")
    return found


def _is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each place, from 0, is set; buckets of 32,768 bits are numbered from 1."""
    within = at % 32768
    return (bits[at // 32768 + 1, within // 8] >> (within % 8) & 1).astype(bool)


def keys(runs: np.ndarray) -> np.ndarray:
    """The signature's keys: a hash of each band's number and values."""
    least = np.min([(runs[i : i + 512, None] * FACTORS + SHIFTS).min(axis=0) for i in range(0, len(runs), 512)], axis=0)
    found = np.arange(BANDS, dtype="u8")
    for values in least.reshape(BANDS, BAND).T:
        found = (found ^ values) * MIX
        found ^= found >> np.uint64(29)
    return found.view("i8")


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text digest, set size, set digest (null without words) and keys of every document."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                runs = shingles(text.as_py(), width)
                rows.append((len(runs), xxhash.xxh3_128_digest(runs.tobytes()), keys(runs)) if len(runs) else (0, None, None))
            columns = zip(*rows) if rows else [()] * 3
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.record_batch([batch["doc_id"], batch["digest"], *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", "digest", "n_shingles", "node", "keys"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text")
    return rows.mapInArrow(sketched, "doc_id long, digest long, n_shingles long, node binary, keys array<long>")


def similar_sets(queries: list[int], sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by similar pairs of a query and any set.

    A pair is similar when 100 times its intersection reaches `similarity` times its
    union.  Pairs already joined through others yield no link.
    """
    sizes = np.array([len(s) for s in sets])
    runs, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(runs, kind="stable")
    runs, owners = runs[order], owners[order]
    label, links = np.arange(len(sets)), []
    for q in queries:
        if (label == label[q]).all():
            continue
        start = np.searchsorted(runs, sets[q], "left")
        many = np.searchsorted(runs, sets[q], "right") - start
        at = np.repeat(start - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(owners[at], minlength=len(sets))
        near = 100 * common >= similarity * (sizes[q] + sizes - common)
        for other in np.unique(label[near & (label != label[q])]):
            links.append((q, int(other)))
            label[label == other] = label[q]
    return links


def _linked(members: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) found in each unit of (node, runs, query, group, part, block)."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node", ignore_index=True)
        sets = [unpacked(x) for x in frame["runs"]]
        found = similar_sets(np.flatnonzero(frame["query"]).tolist(), sets, similarity)
        # Labels name the set they began with, so a link's second end is that set.
        return pd.DataFrame([(frame["node"][a], frame["node"][b]) for a, b in found], columns=["a", "b"])

    return members.groupBy("group", "part", "block").applyInPandas(compare, "a binary, b binary")


def _links(docs: DataFrame, classes: DataFrame, width: int, similarity: int, block: int) -> DataFrame:
    """Links between similar classes, enough to connect each component."""
    # A short hash stands for each class here; classes with equal ones would only be compared too.
    short = F.xxhash64("node").alias("short")
    keyed = classes.select(short, F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("short").alias("lead"), F.count("*").alias("n")).filter("n > 1").drop("n")
    candidates = keyed.join(shared, "key").filter("short != lead").select(F.col("short").alias("a"), F.col("lead").alias("b"))
    groups = components(candidates.distinct()).withColumnsRenamed({"node": "short", "label": "group"})
    members = classes.select("node", "doc_id", "n_shingles", short).join(groups, "short").drop("short")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    members = saved(members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "candidates")

    bits = _bits(members)

    def with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].filter(pa.array(_is_set(bits, batch["at"].to_numpy())))
            runs = [r for r in (shingles(t.as_py(), width) for t in texts) if len(r)]
            nodes = [xxhash.xxh3_128_digest(r.tobytes()) for r in runs]
            yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(map(packed, runs), pa.binary())], names=["node", "runs"])

    # Only the sets of candidates are shuffled, never texts.
    texts = docs.select(F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BITS)).alias("at"), "text")
    sets = texts.mapInArrow(with_runs, "node binary, runs binary").join(members.drop("n_shingles", "doc_id"), "node")
    sets = saved(sets.dropDuplicates(["node"]).select("node", "group", "blocks", "block", "runs"), "sets")

    whole = sets.filter("blocks = 1").select("node", "runs", F.lit(True).alias("query"), "group", F.lit(0).alias("part"), "block")
    large = sets.filter("blocks > 1")
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    first = F.row_number().over(Window.partitionBy("group").orderBy("node")) <= LEADERS
    leaders = large.select("node", "group").withColumn("first", first).filter("first").select("node")
    asked = large.join(leaders, "node", "left_semi").select("node", "runs", F.lit(True).alias("query"), "group", F.lit(0).alias("part"), everywhere)
    met = large.join(leaders, "node", "left_anti").select("node", "runs", F.lit(False).alias("query"), "group", F.lit(0).alias("part"), "block")
    links = saved(_linked(whole.union(asked).union(met), similarity), "similar")
    if large.isEmpty():
        return links

    labels = beside(large.select("node", "group", "blocks"), components(links), ("node",)).withColumn("label", F.coalesce("label", "node"))
    main = labels.groupBy("group", "label").count().groupBy("group").agg(F.max(F.struct("count", "label"))["label"].alias("main"))
    outside = labels.join(main, "group").filter("label != main").select("node")
    parts = F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int")
    asked = large.join(outside, "node", "left_semi").select("node", "runs", F.lit(True).alias("query"), "group", parts.alias("part"), everywhere)
    used = asked.select("group", "part").distinct()
    met = large.join(used, "group").select("node", "runs", F.lit(False).alias("query"), "group", "part", "block")
    return links.union(saved(_linked(asked.union(met), similarity), "similar"))


def grouped(docs: DataFrame, width: int = 5, similarity: int = 80, block: int = BLOCK) -> DataFrame:
    """doc_id, text digest, n_shingles, and each row's group with its least doc_id; null without words."""
    found = saved(sketches(docs, width), "sketches")
    worded = found.filter(F.col("node").isNotNull())
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "n_shingles", "keys")).alias("first")
    classes = saved(worded.groupBy("node").agg(first).select("node", "first.doc_id", "first.n_shingles", "first.keys"), "classes")
    labels = saved(components(_links(docs, classes, width, similarity, block)), "components")
    nodes = classes.select("node", "doc_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = nodes.groupBy("label").agg(F.min("doc_id").alias("least_id"))
    nodes = saved(nodes.join(least, "label").select("node", "label", "least_id"), "members")
    return found.drop("keys").join(nodes, "node", "left").drop("node")


def near_duplicates(docs: DataFrame, width: int = 5, similarity: int = 80, block: int = BLOCK) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    component_id is the least doc_id that links reach, and the document with that id
    is kept.  Documents without words are linked with nothing.  Rows with equal
    texts are linked even where ids repeat or are null.  An empty table gives no rows.
    """
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("least_id"))
    rows = grouped(docs, width, similarity, block).withColumn("component_id", component)
    return rows.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """One document of each group, with all its columns: that with the least doc_id, null last.

    Documents without words stay.  Rows that agree in doc_id and text count as one.
    """
    rows = saved(grouped(docs, width, similarity), "groups")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")).alias("first")
    winners = rows.filter("label is not null").groupBy("label").agg(first).select("first.doc_id", "first.digest")
    staying = saved(winners.union(rows.filter("label is null").select("doc_id", "digest")), "staying")
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    return beside(whole, staying, ("doc_id", "digest"), "left_semi").dropDuplicates(["doc_id", "digest"]).select("document.*")
