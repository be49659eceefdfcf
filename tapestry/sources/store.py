"""The Parquet store: where loaded report tables live, and how loads change them.

Layout below one store folder::

    raw_reports/business_date=...             market lines as strings, upserted
    market/business_date=...                  M, upserted by (business_date, symbol)
    settlements/report_date=...               S, a reloaded file's rows replaced
    trades/report_date=.../source_file=...    T, a reloaded file's rows replaced
    parse_warnings/source_file=...            flagged lines, replaced per file
    verified_names/                           rebuilt from S on every load
    ingest_log/                               one row per loaded file, written last

Plain Parquet has no transactions.  A change that reads the table it replaces
(an upsert, the log) is computed into a staging folder first (below the
session's checkpoint folder); every change lands with a dynamic partition
overwrite, which replaces exactly the touched partitions.  A partition that a
reload leaves without rows is overwritten with one row that has no source_row,
as an overwrite without rows would keep the old ones; :func:`read_stored` skips
such rows.  A single writer per store is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tapestry.operators.ingest import latest_by_key
from tapestry.session import scratch_dir

TABLES = (
    "raw_reports",
    "market",
    "settlements",
    "trades",
    "parse_warnings",
    "verified_names",
    "ingest_log",
)


def table_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}"


# Tables with few bytes for each of many source files, and the most lines of a file that one
# task writes there.
SMALL_FILES = ("parse_warnings", "market_lines", "ingest_log_by_file", "daily_volume_by_file")
LINES_PER_TASK = 100_000


def read_stored(spark: SparkSession, store_dir: str, name: str) -> DataFrame | None:
    """A stored table, or None when nothing has been written to it yet."""
    try:
        table = spark.read.parquet(table_path(store_dir, name))
    except AnalysisException:
        return None
    return table.filter(F.col("source_row").isNotNull()) if "source_row" in table.columns else table


def by_partition(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without this every write task opens a file in every partition it holds
    rows for, so a table gets (tasks x partitions) small files.  The rebalance
    hint shuffles rows by the partition columns and lets adaptive execution
    merge small shuffle partitions and split a skewed one (a date or a file
    that holds a large share of the rows) over several tasks, so each output
    partition gets few, well-sized files and no single task writes a hot one.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def by_file(df: DataFrame) -> DataFrame:
    """Deal rows over all cores by source file before a write into one of SMALL_FILES.

    Making the files is the work there, not writing their bytes: grouped by size, nearly all
    of them would be made one after another by a single task.
    """
    chunk = [F.floor(F.col("source_row") / LINES_PER_TASK)] if "source_row" in df.columns else []
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "source_file", *chunk)


def _stage(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Write `df` to a fresh staging folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = scratch_dir(spark, "stage")
    writer = by_partition(df, partition_cols).write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partitions(
    df: DataFrame, store_dir: str, name: str, partition_cols: list[str], stage: bool = False
) -> None:
    """Replace exactly the partitions of `name` that `df` has rows for.

    Set `stage` when `df` reads the table it replaces: it is then written to a
    staging folder first, so the overwrite never reads what it deletes.
    """
    if stage:
        grouped = _stage(df, partition_cols)
    else:
        grouped = by_file(df) if name in SMALL_FILES else by_partition(df, partition_cols)
    _overwrite(grouped, store_dir, name, partition_cols)


def _overwrite(grouped: DataFrame, store_dir: str, name: str, partition_cols: list[str]) -> None:
    """Replace the partitions of `grouped`, whose tasks hold few of them each, as staged rows do."""
    (
        grouped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(table_path(store_dir, name))
    )


def replace_files(rows: DataFrame, files: DataFrame, store_dir: str, name: str, partition_cols: list[str]) -> None:
    """Put `rows` in place of all that table `name` holds of the loaded `files`.

    The table is partitioned by source_file.  `files` (source_file) lists every file
    of the load, so a file that comes back without rows loses those it had.
    """
    stored = read_stored(rows.sparkSession, store_dir, name)
    if stored is not None:
        held = stored.select(*partition_cols).join(files, "source_file", "left_semi").distinct()
        emptied = held.join(rows.select(*partition_cols).distinct(), partition_cols, "left_anti")
        rows = rows.unionByName(_stage(emptied.select(*partition_cols), []), allowMissingColumns=True)
    overwrite_partitions(rows, store_dir, name, partition_cols)


def upsert(
    new_rows: DataFrame,
    store_dir: str,
    name: str,
    keys: list[str],
    partition_col: str,
    replaced: DataFrame | None = None,
) -> None:
    """Merge `new_rows` into table `name`: per key, the most recently loaded row wins.

    Stored rows count as loaded before the new ones, whatever their file names; among
    new rows the later file name and line win.  When `replaced` (source_file and the
    partition column) is given, stored rows of those files are dropped first, as a
    reload of a file replaces what it loaded before.  Only the touched partitions are
    read and rewritten; they are days, so their list is short.  Days that the table does
    not hold yet are written as they come, only the others are merged and staged.
    """
    spark = new_rows.sparkSession
    stored = read_stored(spark, store_dir, name)
    merged = new_rows.withColumn("_load", F.lit(1))
    if stored is None:
        latest = latest_by_key(merged, keys, ["_load", "source_file", "source_row"])
        return overwrite_partitions(latest.select(*new_rows.columns), store_dir, name, [partition_col])
    touched = new_rows.select(partition_col)
    if replaced is not None:
        touched = touched.union(replaced.select(partition_col))
    days = {r[0] for r in touched.distinct().collect()}
    stored = stored.filter(F.col(partition_col).isin([d for d in days if d is not None]))
    held = [r[0] for r in stored.select(partition_col).distinct().collect()]
    is_held = F.coalesce(F.col(partition_col).isin(held), F.lit(False))
    if days - set(held):
        latest = latest_by_key(new_rows.filter(~is_held), keys)
        overwrite_partitions(latest.select(*new_rows.columns), store_dir, name, [partition_col])
    if not held:
        return
    old = stored
    if replaced is not None:
        old = old.join(replaced.select("source_file"), "source_file", "left_anti")
    merged = old.select(*new_rows.columns).withColumn("_load", F.lit(0)).unionByName(merged.filter(is_held))
    latest = latest_by_key(merged, keys, ["_load", "source_file", "source_row"])
    staged = _stage(latest.select(*new_rows.columns), [partition_col])
    if replaced is not None:
        kept = staged.select(partition_col).distinct()
        emptied = _stage(stored.select(partition_col).distinct().join(kept, partition_col, "left_anti"), [])
        staged = staged.unionByName(emptied, allowMissingColumns=True)
    _overwrite(staged, store_dir, name, [partition_col])


def replace_table(df: DataFrame, store_dir: str, name: str, stage: bool = False) -> None:
    """Rewrite a whole table; `stage` it first when `df` reads the table it replaces."""
    (_stage(df, []) if stage else df).write.mode("overwrite").parquet(table_path(store_dir, name))
