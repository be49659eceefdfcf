"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Four statistics of each text are transformed so that ordinary documents lie close
together whatever their length.  For each language and source, the centre and the
covariance come from a minimum-covariance-determinant estimate: starting from
medians, the half of the documents nearest to the centre gives the next centre
and covariance, a few times over.  Documents far out by Mahalanobis distance are
rejected.  Everything is DataFrame expressions: statistics in one pass over the
text, estimates by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapestry.llm.staging import beside, saved
from tapestry.llm.text import BLANKS, once, share, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: Least spread that a statistic is taken to have, so that a group of near-equal texts
#: rejects nothing over small differences.
FLOORS = {"word_length": 0.05, "symbols": 0.03, "repeats": 0.12, "line_repeats": 0.12}
STATISTICS = tuple(FLOORS)
#: Median of the chi-square distribution with four degrees of freedom.
TYPICAL = 3.357
#: Squared distance beyond which a document is an outlier.  Text statistics have
#: heavier tails than a normal distribution, so the limit lies far out.
LIMIT = 60.0
ROUNDS = 3
GROUP = ("lang", "source")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once for each row instead of at every mention."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(order: Column) -> Column:
    """Words under windows (hash h, start i) in hash order that have an equal neighbour."""
    alike = lambda a, b: F.coalesce(F.get(order, a)["h"] == F.get(order, b)["h"], F.lit(False))
    twice = F.filter(order, lambda x, k: alike(k, k + 1) | alike(k, k - 1))
    step = lambda state, i: F.struct((state["n"] + F.least(F.lit(WINDOW), i + WINDOW - state["end"])).alias("n"), (i + WINDOW).alias("end"))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(F.transform(twice, lambda x: x["i"])), start, step)["n"]


def _repeated_words(word: Column) -> Column:
    """Words inside windows of five words that the text holds twice or more.

    Windows are compared by 64-bit hash.  Only texts with a repeated window sort
    theirs: equal windows then lie side by side, and each repeated window covers its
    own words up to the start of the next repeated one.
    """
    starts = F.sequence(F.lit(0), F.size(word) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(WINDOW))))
    ordered = lambda h: F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    repeated = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_with(ordered(h), _covered))
    return F.when(F.size(word) > WINDOW, _with(hashes, repeated)).otherwise(F.lit(0))


def measured(docs: DataFrame, whole: bool = False) -> DataFrame:
    """doc_id, lang, source, the counts of each text, and the base verdict.

    With `whole`, the column `document` holds all columns of the row.
    """
    document = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")] if whole else []
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    by_word = lambda word: F.struct(F.size(word).alias("n_words"), _repeated_words(word).alias("n_repeat_words"))
    by_line = lambda line: F.struct(F.size(line).alias("n_lines"), (F.size(line) - F.size(F.array_distinct(line))).alias("n_dup_lines"))
    rows = docs.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        *document,
        once(_with(words(text), by_word)).alias("of_words"),
        once(_with(lines, by_line)).alias("of_lines"),
        once(F.length(F.translate(text, BLANKS, ""))).alias("word_chars"),
        once(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
    )
    counts = ["of_words.n_words", "word_chars", "n_symbols", "of_lines.n_dup_lines", "of_words.n_repeat_words", "of_lines.n_lines"]
    rows = rows.select("doc_id", *GROUP, *(["document"] if whole else []), *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in counts))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def _statistics() -> list[Column]:
    """The transformed statistics.  Means of short texts are drawn towards the usual value."""
    n = F.col("n_words")
    return [
        F.log((F.col("word_chars") + 500.0) / (n + 100.0)),
        F.sqrt(share(F.col("n_symbols"), F.col("word_chars") + 50)),
        F.sqrt(share(F.col("n_repeat_words"), n + 50)),
        F.sqrt(share(F.col("n_dup_lines"), F.col("n_lines") + 5)),
    ]


def _distance(x: list[Column], group: Column) -> Column:
    """Squared Mahalanobis distance by forward substitution with the group's root matrix."""
    solved: list[Column] = []
    for i, value in enumerate(x):
        rest = reduce(lambda a, k: a - group[f"r{i}{k}"] * solved[k], range(i), value - group[f"m{i}"])
        solved.append(rest / group[f"r{i}{i}"])
    return reduce(lambda a, b: a + b, (z * z for z in solved))


def _root(rows: DataFrame) -> DataFrame:
    """Replaces the covariances c by the entries r of their lower triangular root."""
    n = len(STATISTICS)
    for i in range(n):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"r{i}{k}") * F.col(f"r{j}{k}"), range(j), F.col(f"c{i}{j}"))
            floor = list(FLOORS.values())[i]
            rows = rows.withColumn(f"r{i}{j}", F.sqrt(F.greatest(rest, F.lit(floor * floor))) if i == j else rest / F.col(f"r{j}{j}"))
    means = [f"m{i}" for i in range(n)]
    return rows.select(*GROUP, F.struct(*means, *(f"r{i}{j}" for i in range(n) for j in range(i + 1))).alias("group"))


def fit(counts: DataFrame) -> DataFrame:
    """Centre and root covariance of each language and source, from documents that pass the base rule."""
    n = len(STATISTICS)
    names = [f"x{i}" for i in range(n)]
    rows = counts.filter(~F.col("base_failed")).select(*GROUP, *(c.alias(x) for c, x in zip(_statistics(), names)))
    centre = rows.groupBy(*GROUP).agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(names)))
    flat = {f"c{i}{j}": F.lit(float(list(FLOORS.values())[i] ** 2 * (i == j))) for i in range(n) for j in range(i + 1)}
    groups = saved(_root(centre.withColumns(flat)), "outlier-start")
    for k in range(ROUNDS):
        near = beside(rows, groups, GROUP).withColumn("d", _distance([F.col(x) for x in names], F.col("group"))).drop("group")
        middle = saved(near.groupBy(*GROUP).agg(F.percentile_approx("d", 0.5, 1000).alias("middle")), "outlier-middle")
        half = beside(near, middle, GROUP).filter(F.col("d") <= F.col("middle"))
        sums = half.groupBy(*GROUP).agg(
            F.max("middle").alias("middle"),
            *(F.avg(x).alias(f"m{i}") for i, x in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)),
        )
        groups = saved(_root(sums), f"outlier-round-{k}")
    # The nearest half understates the spread: scale so that the median distance is the usual one.
    near = beside(rows, groups, GROUP).withColumn("d", _distance([F.col(x) for x in names], F.col("group")))
    scale = near.groupBy(*GROUP).agg(F.greatest(F.percentile_approx("d", 0.5, 1000) / TYPICAL, F.lit(1.0)).alias("scale"))
    return saved(beside(groups, scale, GROUP), "outlier-groups")


def judged(counts: DataFrame, groups: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Adds the squared distance and `kept`: no base failure, and not an outlier in its group."""
    rows = beside(counts, groups, GROUP)
    distance = _distance(_statistics(), F.col("group")) / F.col("scale")
    rows = rows.withColumn("distance", distance).drop("group", "scale")
    return rows.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit))


def verdicts(docs: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Counts, distance and verdict of every document.

    Null and empty texts have no words and fail the base rule.  Documents without a
    language or source form groups of their own.  An empty table gives no rows.
    """
    counts = saved(measured(docs), "text-counts")
    return judged(counts, fit(counts), limit)


def passing(docs: DataFrame, limit: float = LIMIT) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    Null and empty texts go, repeated rows are judged alike, and an empty table gives no
    rows.  Each text is measured once and stored beside its counts.
    """
    counts = saved(measured(docs, whole=True), "text-counts")
    return judged(counts, fit(counts), limit).filter("kept").select("document.*")
