"""Readers for the landed report tables.

A landing folder holds one Parquet table per name below: the listing of landed
files, the publisher's manifest, the log of earlier loads, the three report
families as raw string cells (one row per CSV data line, already bound to its
column by header name), and the two label dictionaries.  Schemas are explicit,
so nothing is inferred and a drifting file cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.utils import AnalysisException

from tapestry.session import tune


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


SCHEMAS = {
    "report_files": StructType(
        [
            StructField("file_name", StringType()),
            StructField("byte_size", LongType()),
            StructField("modified_at", TimestampType()),
            StructField("header", StringType()),
        ]
    ),
    "manifest_entries": StructType(
        _strings("file_name", "family", "report_date", "href") + [StructField("listed_at", TimestampType())]
    ),
    "ingest_history": StructType(
        _strings("file_name", "report_type") + [StructField("ingested_at", TimestampType())]
    ),
    "market_rows": StructType(
        [StructField("source_file", StringType()), StructField("source_row", LongType())]
        + _strings(
            "business_date",
            "symbol",
            "status",
            "open_interest",
            "trade_volume",
            "high_price",
            "low_price",
            "settlement_price",
            "maturity",
        )
    ),
    "settlement_rows": StructType(
        [StructField("source_file", StringType()), StructField("source_row", LongType())]
        + _strings("market_name", "ticker", "status", "settled_at", "price")
    ),
    "tape_rows": StructType(
        [StructField("source_file", StringType()), StructField("source_row", LongType())]
        + _strings("business_date", "symbol", "transaction_time", "last_price", "last_quantity")
    ),
    "code_labels": StructType(_strings("dimension", "code", "label", "sport_group")),
    "team_labels": StructType(_strings("league_code", "outcome_code", "team_name")),
}

# Raw cells of each report family, in header order.
MARKET_CELLS = [
    "business_date",
    "symbol",
    "status",
    "open_interest",
    "trade_volume",
    "high_price",
    "low_price",
    "settlement_price",
    "maturity",
]
SETTLEMENT_CELLS = ["market_name", "ticker", "status", "settled_at", "price"]
TAPE_CELLS = ["business_date", "symbol", "transaction_time", "last_price", "last_quantity"]


ROW_TABLES = ("market_rows", "settlement_rows", "tape_rows")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table `name` from `folder` with its declared schema.

    Report rows are parsed, decoded and labelled row by row, which is the
    costly part of every job.  When a row table arrives as fewer scan splits
    than the cluster has cores (a few large files, one row group each), the
    rows are dealt by their place over all cores first so that work runs in
    parallel.  Dealing them in turn would sort each split, which takes memory
    in proportion to its rows.  A landing folder of many files already splits
    finely and is read as it is, with no extra shuffle.

    The always-true filter on the partition id after the spread is not
    deterministic, so Catalyst keeps later filters (which read parsed and
    decoded columns) above it instead of pushing them back into the single
    scan task; column pruning still reaches the scan.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in ROW_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, F.monotonically_increasing_id()).filter(F.spark_partition_id() >= 0)
    return df


class Landing:
    """Lazy handles on every table of one landing folder.

    Opening a landing folder applies :func:`tapestry.session.tune` to the
    session, since every job over it parses and decodes report lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        tune(spark)

    def has(self, name: str) -> bool:
        """Whether the folder holds table `name`."""
        try:
            self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        except AnalysisException:
            return False
        return True

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def report_files(self) -> DataFrame:
        return self.table("report_files")

    @property
    def manifest_entries(self) -> DataFrame:
        return self.table("manifest_entries")

    @property
    def ingest_history(self) -> DataFrame:
        return self.table("ingest_history")

    @property
    def market_rows(self) -> DataFrame:
        return self.table("market_rows")

    @property
    def settlement_rows(self) -> DataFrame:
        return self.table("settlement_rows")

    @property
    def tape_rows(self) -> DataFrame:
        return self.table("tape_rows")

    @property
    def code_labels(self) -> DataFrame:
        return self.table("code_labels")

    @property
    def team_labels(self) -> DataFrame:
        return self.table("team_labels")
