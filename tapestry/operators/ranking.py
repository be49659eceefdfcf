"""Global row numbers and running sums without funnelling rows into one task.

A window with no PARTITION BY moves every row to a single task.  Instead the
rows are range-partitioned and sorted by the ordering (so partitions are of
similar size even when one value repeats a great deal), each row is tagged with
its partition and position, and the tagged rows are checkpointed so that the
partition layout is fixed.  Per-partition counts and sums (one row per
partition) give each partition its offset; a row's global number is its
partition offset plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapestry.session import checkpoint_dir

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition index here


def number_rows(
    df: DataFrame,
    order: list[Column],
    number_col: str = "rank",
    running: str | None = None,
    running_col: str = "running",
) -> DataFrame:
    """Add a 1-based global row number in `order` and, optionally, a running sum.

    `order` must be a total order for the numbering to be deterministic.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
        .checkpoint(eager=True)
    )
    stats_cols = [F.count(F.lit(1)).alias("_n")]
    if running:
        stats_cols.append(F.sum(running).alias("_s"))
    stats = tagged.groupBy("_part").agg(*stats_cols)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_off")] if running else []),
    )
    # One offset row per partition of the checkpointed frame: a known, small size.
    out = tagged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(number_col, (F.col("_n_off") + F.col("_local") + 1).cast("bigint"))
    if running:
        inside = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(running_col, F.col("_s_off") + F.sum(running).over(inside))
    return out.drop("_part", "_local", "_n_off", "_s_off")
