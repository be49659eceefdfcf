"""Mixing sources to target weights by Pareto order sampling.

A source's target is its share of all words.  Each document is expected to enter
the mix as often as its source's target exceeds its source's words.  The whole
part of that number is certain: the document gets so many copies.  The rest is an
inclusion probability.  Its odds are in proportion to the variety of the document's
words, distinct ones over all, or to a preference column.  The documents of a source are ranked by random odds over inclusion odds, and those
that come first are taken until the source's remaining words are used up.

The cut in each ranking is found by sums over cells of the rank value, in two
levels, so no source is ever sorted or gathered in one task.  The result is a
small table of rules, one per source; whether a document is taken follows from
its own row and its source's rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapestry.llm.staging import beside, saved
from tapestry.llm.text import once, share, words

CELLS = 4096
PAST_ALL = 2.0


def measured(docs: DataFrame, seed: int = 1, preference: str | None = None, whole: bool = False) -> DataFrame:
    """doc_id, source, size in words, preference and the document's uniform draw.

    The preference is that column, null counting as 1, or else the text's distinct words
    over all its words.  With `whole`, the column `document` holds all columns of the row.

    The draw depends on doc_id, text and seed only, so reruns agree; rows that are
    equal in both share one draw and are taken alike.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    word = once(words(F.col("text")))
    variety = share(F.size(F.array_distinct("word")), F.size("word"))
    liked = F.greatest(F.coalesce(F.col("liked").cast("double"), F.lit(1.0)), F.lit(0.0)) if preference else variety
    document = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")] if whole else []
    asked = [F.col(f"`{preference}`").alias("liked")] if preference else []
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), word.alias("word"), once(draw).alias("draw"), *asked, *document)
    return rows.select("doc_id", "source", F.size("word").cast("long").alias("size"), once(liked).alias("liked"), "draw", *(["document"] if whole else []))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """One row per source: its size and the words it should give.

    Sources in code point order, null last, take the weights in turn and share the
    sum of all sizes.  No target exceeds `most` times its source's size; the excess
    is shared among the others by weight until none exceeds.  Sources are a
    dimension: one row each is ordered here, never the documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = rows.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    # Sources reach their ceiling in the order of size over weight.
    rows = rows.withColumn("ceiling", most * F.col("source_size"))
    by_need = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = by_need.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("ceiling").over(ahead), F.lit(0.0))
    sharing = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))
    rows = rows.withColumn("level", left / sharing).withColumn("free", F.col("ceiling") >= F.col("level") * F.col("weight"))
    level = F.min_by(F.when(F.col("free"), F.col("level")), F.when(F.col("free"), F.col("ceiling") / F.col("weight"))).over(everyone)
    return rows.select("source", "source_size", F.least("ceiling", level * F.col("weight")).alias("target"), F.lit(float(most)).alias("most"))


def _ranked(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds certain copies and, where one more may follow, the rank value between 0 and 1.

    Inclusion odds are those of the source's fraction times the preference.  The
    source's part is the same for all that are ranked together and is left out.
    """
    both = beside(rows, rules, ("source",))
    ratio = F.least("most", F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)))
    odds = F.col("draw") / ((1 - F.col("draw")) * F.greatest("liked", F.lit(1e-9)))
    both = both.withColumn("certain", F.floor(ratio))
    return both.withColumn("rank", F.when((ratio > F.col("certain")) & (F.col("size") > 0), odds / (1 + odds)))


def _crossing(rows: DataFrame, left: DataFrame, cell: str) -> DataFrame:
    """Per source, the first cell whose running size exceeds what is left, and what is left there."""
    order = Window.partitionBy("source").orderBy(cell)
    sums = rows.groupBy("source", cell).agg(F.sum("size").alias("held"))
    sums = sums.withColumn("running", F.sum("held").over(order))
    joined = beside(sums, left, ("source",)).filter(F.col("running") > F.col("left"))
    first = F.min(F.struct(F.col(cell), (F.col("left") - F.col("running") + F.col("held")).alias("left")))
    return joined.groupBy("source").agg(first.alias("at")).select("source", f"at.{cell}", "at.left")


def fit(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """One rule per source: ranks below `cut` are taken, and the one that equals `closing`.

    The closing document is the one whose size comes nearest to the words still
    missing after the cut.
    """
    ranked = saved(_ranked(sizes, targets).withColumn("cell", F.floor(F.col("rank") * CELLS)).withColumn(
        "inner", F.floor((F.col("rank") * CELLS - F.floor(F.col("rank") * CELLS)) * CELLS)), "ranked")
    sure = ranked.groupBy("source", "target").agg(F.sum(F.col("certain") * F.col("size")).alias("sure"))
    left = saved(sure.select("source", (F.col("target") - F.col("sure")).alias("left")), "left")
    open_rows = ranked.filter(F.col("rank").isNotNull()).select("source", "size", "rank", "cell", "inner")
    outer = saved(_crossing(open_rows, left, "cell"), "cell")
    within = beside(open_rows, outer.drop("left"), ("source", "cell"), "left_semi")
    inner = beside(_crossing(within, outer.drop("cell"), "inner"), outer.drop("left"), ("source",))
    inner = saved(inner, "inner-cell")
    last = beside(open_rows, inner.drop("left"), ("source", "cell", "inner"), "left_semi")
    cuts = _crossing(last, inner.select("source", "left"), "rank").select("source", F.col("rank").alias("cut"))
    cuts = saved(beside(left, cuts, ("source",)).withColumn("cut", F.coalesce("cut", F.lit(PAST_ALL))), "cut")

    rest = beside(open_rows, cuts, ("source",))
    below = F.col("rank") < F.col("cut")
    taken = rest.groupBy("source").agg(F.sum(F.when(below, F.col("size")).otherwise(0)).alias("taken"))
    gaps = saved(beside(cuts, taken, ("source",)).select("source", (F.col("left") - F.coalesce("taken", F.lit(0))).alias("gap")), "gap")
    rest = beside(rest.filter(~below), gaps, ("source",))
    rest = rest.withColumn("miss", F.abs(F.col("gap") - F.col("size"))).filter(F.col("miss") < F.col("gap"))
    closing = rest.groupBy("source").agg(F.min(F.struct("miss", "rank"))["rank"].alias("closing"))
    rules = beside(beside(targets, cuts.drop("left"), ("source",)), closing, ("source",))
    return saved(rules, "rules")


def copies(sizes: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds `copies`, how often the mix takes the document, and its source's figures."""
    ranked = _ranked(sizes, rules)
    extra = F.coalesce((F.col("rank") < F.col("cut")) | (F.col("rank") == F.col("closing")), F.lit(False))
    return ranked.withColumn("copies", (F.col("certain") + extra.cast("int")).cast("int"))


def rules_for(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    return fit(sizes, saved(source_targets(sizes, weights, most), "targets"))


def mix_sizes(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 1, preference: str | None = None) -> DataFrame:
    """doc_id, size, source_size, target and taken words of every document.

    Null and blank texts have size 0 and are never taken; a null source is a source
    of its own.  An empty table gives no rows.
    """
    sizes = saved(measured(docs, seed, preference), "sizes")
    return copies(sizes, rules_for(sizes, weights, most)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 1, preference: str | None = None) -> DataFrame:
    """The documents in the mix, with all their columns, each as often as it is taken.

    Null and blank texts are never taken, a null source is a source of its own, and rows
    equal in doc_id and text are taken alike.  An empty table gives no rows.
    """
    rules = rules_for(saved(measured(docs, seed, preference), "sizes"), weights, most)
    taken = copies(measured(docs, seed, preference, whole=True), rules).filter(F.col("copies") > 0)
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
