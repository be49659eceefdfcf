"""Structured Streaming ingest of landed report files.

Landed rows arrive as Parquet files, one folder per source file
(``.../source_file=<name>/part-*.parquet``), in the order the files landed.
A file stream reads them oldest first; each micro-batch is processed with
``foreachBatch`` by the same batch operators the ingest jobs use, and written
to the store with partition overwrites keyed by date and source file.  A file
can land in several parts, so its stored rows carry the batch that brought them:
a batch replayed after a failure replaces its own rows only, and a file whose
lines land again in a later batch replaces all it stored.  Progress lives in the
query's checkpoint folder, so a stopped query resumes after the last
committed batch without losing or repeating a file.  There is no watermark:
a late or backfilled file is ingested whenever it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tapestry.functions import clean
from tapestry.functions.clean import MONEY_TYPE
from tapestry.operators import ingest
from tapestry.operators import quality as q
from tapestry.operators.labels import CodeBook
from tapestry.sources import store
from tapestry.sources.landing import SCHEMAS


def landed_schema(table: str) -> StructType:
    """Schema of landed rows of `table` as the stream sees them (source_file is the folder)."""
    fields = [f for f in SCHEMAS[table].fields if f.name != "source_file"]
    return StructType(fields + [StructField("source_file", StringType())])


def file_stream(spark: SparkSession, landing_path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of landed rows, oldest file first."""
    reader = spark.readStream.schema(landed_schema(table)).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_path)


def _run(stream: DataFrame, batch_fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_files(rows: DataFrame) -> list[str]:
    """Names of the batch's files, as many as one trigger takes.

    `rows` are the landed ones: their folders name the files, so no cell is read.
    """
    return [r.source_file for r in rows.select("source_file").distinct().collect()]


def _add_to_files(
    rows: DataFrame, landed: DataFrame, files: list[str], batch_id: int, store_dir: str, name: str, partition_cols: list[str]
) -> DataFrame:
    """Store a batch's rows beside those that earlier batches stored for the same files.

    `landed` has the source_file and source_row of every line of the batch, `files` names
    its files.  Only their partitions are read and written; returns what they hold now.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    own = lambda: spark.read.schema(rows.schema).parquet(store.table_path(store_dir, name)).filter(F.col("source_file").isin(files))
    out, known = rows, False
    if store.read_stored(spark, store_dir, name) is not None:
        stored = own().filter(~F.col("batch_id").eqNullSafe(batch_id))
        # Most files land once and whole: without earlier rows nothing is merged or staged.
        known = bool(stored.take(1))
    if known:
        again = stored.join(landed.select("source_file", "source_row"), ["source_file", "source_row"], "left_semi")
        kept = stored.join(again.select("source_file").distinct(), "source_file", "left_anti")
        out = rows.unionByName(kept)
    store.overwrite_partitions(out, store_dir, name, partition_cols, stage=known)
    return own()


def start_tape_ingest(
    spark: SparkSession,
    landing_path: str,
    store_dir: str,
    checkpoint: str,
    book: CodeBook,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each landed tape file to T (and its flagged lines to parse_warnings)."""

    def batch(rows: DataFrame, batch_id: int) -> None:
        landed_files = _batch_files(rows)
        lines = ingest.trade_lines(rows).persist()
        decoded = ingest.decode_and_label(lines.filter(F.col("report_date").isNotNull()), book)
        trades = decoded.select(*ingest.TRADE_COLUMNS)
        _add_to_files(trades, lines, landed_files, batch_id, store_dir, "trades", ["report_date", "source_file"])
        warnings = q.warning_rows(lines, "report_date", book)
        _add_to_files(warnings, lines, landed_files, batch_id, store_dir, "parse_warnings", ["source_file"])
        lines.unpersist()

    return _run(file_stream(spark, landing_path, "tape_rows", max_files), batch, checkpoint, available_now)


def start_daily_volume(
    spark: SparkSession,
    landing_path: str,
    store_dir: str,
    checkpoint: str,
    book: CodeBook,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep per-file (report_date, league) tape totals; a reloaded file replaces its own.

    The lines behind the totals are kept too, so that a file's totals cover all its parts.
    """

    def batch(rows: DataFrame, batch_id: int) -> None:
        landed_files = _batch_files(rows)
        # Nothing is kept in memory: the few columns below cost less to read again.
        lines = ingest.trade_lines(rows).filter(F.col("report_date").isNotNull())
        decoded = ingest.decode(lines).select(
            "report_date", "league_raw", "quantity", "notional_at_price", "source_file", "source_row"
        )
        stored = _add_to_files(decoded, lines, landed_files, batch_id, store_dir, "daily_volume_lines", ["source_file"])
        per_file = stored.groupBy("source_file", "report_date", "league_raw").agg(
            F.count(F.lit(1)).alias("trades"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("contracts"),
            F.coalesce(F.sum("notional_at_price"), F.lit(0)).cast(MONEY_TYPE).alias("notional"),
        )
        store.overwrite_partitions(per_file, store_dir, "daily_volume_by_file", ["source_file"])

    return _run(file_stream(spark, landing_path, "tape_rows", max_files), batch, checkpoint, available_now)


def daily_volume(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current per-day, per-league tape totals maintained by :func:`start_daily_volume`."""
    per_file = store.read_stored(spark, store_dir, "daily_volume_by_file")
    if per_file is None:
        return spark.createDataFrame(
            [], "report_date date, league_raw string, trades bigint, contracts bigint, notional decimal(38,4)"
        )
    return per_file.groupBy("report_date", "league_raw").agg(
        F.sum("trades").cast("bigint").alias("trades"),
        F.sum("contracts").cast("bigint").alias("contracts"),
        F.sum("notional").cast(MONEY_TYPE).alias("notional"),
    )


def start_market_upsert(
    spark: SparkSession,
    landing_path: str,
    store_dir: str,
    checkpoint: str,
    book: CodeBook,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of market files into M and log every committed file.

    Files must land in file-name order (as the exchange publishes them); rows
    of one batch are ordered by (file name, line), and stored rows count as
    loaded earlier, so the last row per (business_date, symbol) wins.
    """

    def batch(rows: DataFrame, batch_id: int) -> None:
        landed_files = _batch_files(rows)
        # Decoded once and kept for the three writes.
        lines = ingest.decode_and_label(ingest.market_lines(rows), book, outcomes=True).withColumns(
            {
                "notional_at_price": ingest.notional("trade_volume", "settlement_price"),
                "max_notional": F.col("trade_volume").cast(clean.MONEY_TYPE),
            }
        ).persist()
        dated = lines.filter(F.col("business_date").isNotNull()).select(*ingest.MARKET_COLUMNS)
        store.upsert(dated, store_dir, "market", ["business_date", "symbol"], "business_date")
        _add_to_files(q.warning_rows(lines, "business_date", None), lines, landed_files, batch_id, store_dir, "parse_warnings", ["source_file"])
        # The log counts a file's lines over all the parts in which it landed.
        checked = lines.select("business_date", "source_file", "source_row", "parse_ok", "warning")
        counted = _add_to_files(checked, lines, landed_files, batch_id, store_dir, "market_lines", ["source_file"])
        files = lines.select(F.col("source_file").alias("file_name"), F.lit(1).cast("bigint").alias("byte_size")).distinct()
        log = q.log_from_counts(files, q.file_counts(counted, clean.MARKET, "business_date")).withColumn("ingested_at", F.current_timestamp())
        # One log row per committed file, replaced if the file is replayed.
        store.overwrite_partitions(log, store_dir, "ingest_log_by_file", ["source_file"])
        lines.unpersist()

    return _run(file_stream(spark, landing_path, "market_rows", max_files), batch, checkpoint, available_now)
