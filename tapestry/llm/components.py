"""Connected components of a graph held as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapestry.llm.staging import saved


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b); label is its component's least node.

    In each round a node takes the least label of its neighbours, then the label of
    that label, so long chains halve.  Rounds end when no label changes.
    """
    both = saved(links.union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        far = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        moved = labels.join(near, "node").join(far, "label", "left")
        least = F.least("label", "near", "far")
        after = saved(moved.select("node", least.alias("label"), (least < F.col("label")).alias("changed")), "labels")
        labels = after.select("node", "label")
        if after.filter("changed").isEmpty():
            return labels
