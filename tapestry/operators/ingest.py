"""Build the typed, decoded report tables from landed raw rows.

Three fact tables come out of the three report families:

* **M** (market): one contract on one day, keyed by (business_date, symbol).
  Files apply in file-name order and rows in line order; the last row for a
  key replaces the earlier one whole, and keys absent from a later file
  survive.
* **S** (settlements): one settled contract, keyed by (report_date, symbol),
  dated by its file name; the last row in (file name, line) order wins.
* **T** (trade tape): one execution per non-blank line.  It has no key and is
  never de-duplicated, because identical consecutive fills are real trades.

Each builder is a lazy DataFrame function; the "lines" functions give the
typed rows before any upsert, which is what warnings and the ingest log count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapestry.functions import clean
from tapestry.functions.symbols import with_decoded_symbol
from tapestry.operators.labels import CodeBook, label_codes, label_outcomes
from tapestry.sources.landing import MARKET_CELLS, SETTLEMENT_CELLS, TAPE_CELLS

SHARED_COLUMNS = [
    "league_raw",
    "league",
    "league_group",
    "market_raw",
    "market",
    "source_raw",
    "source",
    "event_id",
    "outcome_code",
]

MARKET_COLUMNS = [
    "business_date",
    "symbol",
    "status",
    "open_interest",
    "trade_volume",
    "high_price",
    "low_price",
    "settlement_price",
    "maturity_raw",
    "maturity_ts",
    "league_raw",
    "league",
    "league_group",
    "market_raw",
    "market",
    "source_raw",
    "source",
    "event_id",
    "outcome_code",
    "outcome_name",
    "outcome_kind",
    "threshold_op",
    "line",
    "n_segments",
    "unparsed_tokens",
    "parse_ok",
    "notional_at_price",
    "max_notional",
    "source_file",
    "source_row",
]

SETTLEMENT_COLUMNS = [
    "report_date",
    "market_name",
    "symbol",
    "status",
    "settlement_raw",
    "settlement_ts",
    "settlement_price",
    *SHARED_COLUMNS,
    "outcome_kind",
    "line",
    "source_file",
    "source_row",
]

TRADE_COLUMNS = [
    "report_date",
    "business_date_raw",
    "symbol",
    "transaction_raw",
    "transaction_ts",
    "price",
    "quantity",
    "notional_at_price",
    *SHARED_COLUMNS,
    "outcome_kind",
    "line",
    "source_file",
    "source_row",
]

RAW_MARKET_COLUMNS = [
    "business_date",
    "symbol",
    "status",
    "open_interest",
    "trade_volume",
    "high_price",
    "low_price",
    "settlement_price",
    "maturity",
    "source_file",
]

LOAD_ORDER = ["source_file", "source_row"]


def family_rows(rows: DataFrame, family: str, cells: list[str]) -> DataFrame:
    """Rows of files routed to `family`, with empty CSV lines skipped."""
    return rows.filter(clean.report_family("source_file") == family).filter(~clean.all_blank(*cells))


def latest_by_key(df: DataFrame, keys: list[str], order: list[str] = LOAD_ORDER) -> DataFrame:
    """Keep, per key, the row that comes last in `order` (the last one loaded wins).

    A row_number-equals-one filter lets Spark insert a per-partition group
    limit before the shuffle, so each key ships at most one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_version", F.row_number().over(w)).filter(F.col("_version") == 1).drop("_version")


def computed_once(df: DataFrame) -> DataFrame:
    """Keep filters written after this point from re-computing `df`'s derived columns.

    Catalyst pushes a filter below the projections it reads by substituting
    their expressions, so a filter on a decoded field would decode every symbol
    a second time.  A filter is never pushed through a projection that holds a
    non-deterministic expression, so the partition id is projected beside the
    derived columns and an always-true filter on it keeps that projection (and
    every later filter, which Catalyst merges into this one) above them.
    """
    marked = df.withColumn("_partition", F.spark_partition_id())
    return marked.filter(F.col("_partition") >= 0).drop("_partition")


def decode(df: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Add every decoded symbol field as a top-level column."""
    return with_decoded_symbol(df, symbol_col)


def decode_and_label(df: DataFrame, book: CodeBook, outcomes: bool = False) -> DataFrame:
    out = label_codes(decode(df), book)
    return label_outcomes(out, book) if outcomes else out


def notional(qty: str, price: str) -> F.Column:
    """qty x price as exact DECIMAL(38,4); 0 when the price is missing."""
    product = F.col(qty).cast("decimal(20,0)") * F.col(price)
    return F.coalesce(product.cast(clean.MONEY_TYPE), F.lit(0).cast(clean.MONEY_TYPE))


# ---------------------------------------------------------------- market (M)


def market_lines(market_rows: DataFrame) -> DataFrame:
    """Typed market report lines, before the upsert; business_date may be null."""
    rows = clean.with_wallclock(family_rows(market_rows, clean.MARKET, MARKET_CELLS), "maturity", "maturity_ts")
    return rows.select(
        clean.parse_date("business_date").alias("business_date"),
        clean.clean_symbol("symbol").alias("symbol"),
        "status",
        clean.parse_count("open_interest").alias("open_interest"),
        clean.parse_count("trade_volume").alias("trade_volume"),
        clean.parse_price("high_price").alias("high_price"),
        clean.parse_price("low_price").alias("low_price"),
        clean.parse_price("settlement_price").alias("settlement_price"),
        F.col("maturity").alias("maturity_raw"),
        "maturity_ts",
        "source_file",
        "source_row",
    )


def raw_market_lines(market_rows: DataFrame) -> DataFrame:
    """Dated market lines as uncoerced strings (date cleaned, symbol trimmed), before the upsert."""
    rows = family_rows(market_rows, clean.MARKET, MARKET_CELLS).select(
        clean.parse_date("business_date").alias("business_date"),
        clean.clean_symbol("symbol").alias("symbol"),
        *[c for c in MARKET_CELLS if c not in ("business_date", "symbol")],
        "source_file",
        "source_row",
    )
    return rows.filter(F.col("business_date").isNotNull())


def raw_market_table(market_rows: DataFrame) -> DataFrame:
    """Market rows kept as uncoerced strings, with the date cleaned and symbol trimmed.

    Upserted by (business_date, symbol) like M; rows without a readable date
    are left out.
    """
    return latest_by_key(raw_market_lines(market_rows), ["business_date", "symbol"]).select(*RAW_MARKET_COLUMNS)


def market_table(market_rows: DataFrame, book: CodeBook) -> DataFrame:
    """M: the typed, decoded daily contract table, one row per (business_date, symbol)."""
    lines = market_lines(market_rows).filter(F.col("business_date").isNotNull())
    latest = latest_by_key(lines, ["business_date", "symbol"])
    decoded = decode_and_label(latest, book, outcomes=True)
    return decoded.withColumns(
        {
            "notional_at_price": notional("trade_volume", "settlement_price"),
            "max_notional": F.col("trade_volume").cast(clean.MONEY_TYPE),
        }
    ).select(*MARKET_COLUMNS)


# ----------------------------------------------------------- settlements (S)


def settlement_lines(settlement_rows: DataFrame) -> DataFrame:
    """Typed settlement lines dated by file name, before the upsert."""
    rows = clean.with_wallclock(
        family_rows(settlement_rows, clean.SETTLEMENT, SETTLEMENT_CELLS), "settled_at", "settlement_ts"
    )
    return rows.select(
        clean.file_date("source_file").alias("report_date"),
        "market_name",
        clean.clean_symbol("ticker").alias("symbol"),
        "status",
        F.col("settled_at").alias("settlement_raw"),
        "settlement_ts",
        clean.parse_price("price").alias("settlement_price"),
        "source_file",
        "source_row",
    )


def settlement_table(settlement_rows: DataFrame, book: CodeBook) -> DataFrame:
    """S: one settled contract per (report_date, symbol); the last loaded row wins."""
    lines = settlement_lines(settlement_rows).filter(F.col("report_date").isNotNull())
    latest = latest_by_key(lines, ["report_date", "symbol"])
    return decode_and_label(latest, book).select(*SETTLEMENT_COLUMNS)


# ------------------------------------------------------------ trade tape (T)


def trade_lines(tape_rows: DataFrame) -> DataFrame:
    """Typed tape lines dated by file name."""
    rows = clean.with_wallclock(family_rows(tape_rows, clean.TAPE, TAPE_CELLS), "transaction_time", "transaction_ts")
    return rows.select(
        clean.file_date("source_file").alias("report_date"),
        F.col("business_date").alias("business_date_raw"),
        clean.clean_symbol("symbol").alias("symbol"),
        F.col("transaction_time").alias("transaction_raw"),
        "transaction_ts",
        clean.parse_price("last_price").alias("price"),
        clean.parse_count("last_quantity").alias("quantity"),
        "source_file",
        "source_row",
    ).withColumn("notional_at_price", notional("quantity", "price"))


def trade_table(tape_rows: DataFrame, book: CodeBook) -> DataFrame:
    """T: every non-blank tape line with a dated file, identical fills kept."""
    lines = trade_lines(tape_rows).filter(F.col("report_date").isNotNull())
    return decode_and_label(lines, book).select(*TRADE_COLUMNS)
