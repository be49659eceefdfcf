"""Routing, header checks, reconciliation, coverage and ingest-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapestry.functions import clean
from tapestry.operators.labels import CodeBook
from tapestry.operators import ingest

# Known header names of each report family, in their published order.
KNOWN_HEADERS = {
    clean.MARKET: [
        "business date",
        "symbol",
        "status",
        "open interest",
        "trade volume",
        "high price (usd)",
        "low price (usd)",
        "settlement/last trade price (usd)",
        "maturity date and time (et)",
    ],
    clean.SETTLEMENT: ["market name", "ticker", "status", "date and time of settlement (et)", "price (usd)"],
    clean.TAPE: ["business date", "symbol", "transaction date and time", "last price (usd)", "last quantity"],
}

BOM = "\ufeff"  # the byte-order mark some files start with


def route_report_files(report_files: DataFrame) -> DataFrame:
    """Family, file-name date and emptiness of every landed .csv file."""
    return report_files.filter(clean.is_csv("file_name")).select(
        "file_name",
        clean.report_family("file_name").alias("family"),
        clean.file_date("file_name").alias("file_date"),
        (F.col("byte_size") == 0).alias("is_empty"),
    )


def _family_lists(family: F.Column) -> F.Column:
    out = None
    for fam, names in KNOWN_HEADERS.items():
        arr = F.array(*[F.lit(x) for x in names])
        out = F.when(family == fam, arr) if out is None else out.when(family == fam, arr)
    return out


def header_names(header: F.Column) -> F.Column:
    """The column names of a header line, trimmed and in lower case, without a leading BOM."""
    body = F.when(header.startswith(BOM), F.substring(header, 2, 1 << 30)).otherwise(header)
    return F.transform(F.split(body, ",", -1), lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")))


def check_report_headers(report_files: DataFrame) -> DataFrame:
    """BOM, missing, extra, duplicated and reordered header names per .csv file."""
    files = report_files.filter(clean.is_csv("file_name") & F.col("header").isNotNull())
    family = clean.report_family("file_name")
    has_bom = F.col("header").startswith(BOM)
    step = files.select(
        "file_name",
        family.alias("family"),
        has_bom.alias("has_bom"),
        header_names(F.col("header")).alias("names"),
        _family_lists(family).alias("known"),
    )
    present_known = F.filter("names", lambda x: F.array_contains(F.col("known"), x))
    first_seen = F.array_distinct(present_known)
    expected_order = F.filter("known", lambda x: F.array_contains(F.col("names"), x))
    return step.select(
        "file_name",
        "family",
        "has_bom",
        F.array_sort(F.array_except("known", "names")).alias("missing"),
        F.array_sort(F.array_except("names", "known")).alias("extra"),
        F.array_sort(
            F.array_distinct(
                F.filter("names", lambda x: F.size(F.filter("names", lambda y: y == x)) > 1)
            )
        ).alias("duplicated"),
        (first_seen != expected_order).alias("reordered"),
    )


def manifest_backlog(manifest: DataFrame, report_files: DataFrame, start, end) -> DataFrame:
    """Published reports dated in [start, end], each marked landed or missing.

    Repeated listings of one name collapse to the latest listing; a report has
    landed when a non-empty file of exactly that name is in the listing.  Entries
    without a readable date fall in no range.
    """
    listed = manifest.withColumn("report_date", F.col("report_date").try_cast("date")).filter(F.col("report_date").isNotNull())
    if start is not None:
        listed = listed.filter(F.col("report_date") >= F.lit(start).cast("date"))
    if end is not None:
        listed = listed.filter(F.col("report_date") <= F.lit(end).cast("date"))
    latest = ingest.latest_by_key(listed, ["file_name"], ["listed_at", "href", "family"])
    landed = report_files.filter(F.col("byte_size") > 0).select(F.col("file_name").alias("_landed")).distinct()
    return latest.join(landed, F.col("file_name") == F.col("_landed"), "left").select(
        "file_name", "family", "report_date", F.col("_landed").isNotNull().alias("landed"), "listed_at"
    )


def coverage_gaps(market: DataFrame, settlements: DataFrame, trades: DataFrame, start=None, end=None) -> DataFrame:
    """Calendar days without rows: within M's own first..last span, and per family in [start, end].

    An end that is not given is M's own.
    """
    m_days = market.select(F.col("business_date").alias("day")).distinct()
    span = m_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = lambda lo, hi: span.select(lo.alias("lo"), hi.alias("hi")).filter("lo <= hi").select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = calendar(F.col("lo"), F.col("hi")).join(m_days, "day", "left_anti").select(F.lit("M").alias("family"), "day")
    wanted = calendar(F.coalesce(F.lit(start).cast("date"), "lo"), F.coalesce(F.lit(end).cast("date"), "hi"))
    for family, rows in (("S", settlements), ("T", trades)):
        days = rows.select(F.col("report_date").alias("day")).distinct()
        out = out.unionByName(wanted.join(days, "day", "left_anti").select(F.lit(family).alias("family"), "day"))
    return out


def reconcile_tape_to_market(trades: DataFrame, market: DataFrame) -> DataFrame:
    """Per (date, symbol): tape quantity vs market volume, only where they differ."""
    tape = trades.groupBy(F.col("report_date").alias("date"), "symbol").agg(
        F.sum("quantity").alias("tape_quantity")
    )
    mkt = market.groupBy(F.col("business_date").alias("date"), "symbol").agg(
        F.sum("trade_volume").alias("market_volume")
    )
    both = tape.join(mkt, ["date", "symbol"], "full_outer").select(
        "date",
        "symbol",
        F.coalesce("tape_quantity", F.lit(0)).cast("bigint").alias("tape_quantity"),
        F.coalesce("market_volume", F.lit(0)).cast("bigint").alias("market_volume"),
    )
    return both.filter(F.col("tape_quantity") != F.col("market_volume")).withColumn(
        "diff", F.col("tape_quantity") - F.col("market_volume")
    )


def reconcile_settlements_to_market(settlements: DataFrame, market: DataFrame) -> DataFrame:
    """Per date: settlement rows vs market rows whose status is exactly 'Settled'."""
    s = settlements.groupBy(F.col("report_date").alias("date")).agg(F.count(F.lit(1)).alias("settlements"))
    m = market.groupBy(F.col("business_date").alias("date")).agg(
        F.count_if(F.col("status") == "Settled").alias("market_settled")
    )
    both = s.join(m, "date", "full_outer").select(
        "date",
        F.coalesce("settlements", F.lit(0)).cast("bigint").alias("settlements"),
        F.coalesce("market_settled", F.lit(0)).cast("bigint").alias("market_settled"),
    )
    return both.withColumn("diff", F.col("settlements") - F.col("market_settled"))


def reconcile_prices(market: DataFrame, trades: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per (date, symbol): market prices that differ from the tape's or the settlement report's.

    Measures `high` and `low` compare the day's price range with the tape's, `settlement`
    the closing price with the settlement report's.  A price missing on one side is no
    difference.  The three tables are stacked and grouped once, so trades are summed up
    before they are shuffled and a heavily traded contract is no hot key.
    """
    sides = [
        (market, "business_date", {"high": "high_price", "low": "low_price", "closing": "settlement_price"}),
        (trades, "report_date", {"dearest": "price", "cheapest": "price"}),
        (settlements, "report_date", {"settled": "settlement_price"}),
    ]
    names = [name for _, _, prices in sides for name in prices]
    stacked = None
    for table, date, prices in sides:
        cells = [(F.col(prices[n]) if n in prices else F.lit(None)).cast(clean.PRICE_TYPE).alias(n) for n in names]
        rows = table.select(F.col(date).alias("date"), "symbol", *cells)
        stacked = rows if stacked is None else stacked.unionByName(rows)
    # M and S have one row per key, so any aggregate but a sum of them is that row's price.
    merged = stacked.groupBy("date", "symbol").agg(*[(F.min if n == "cheapest" else F.max)(n).alias(n) for n in names])
    pair = lambda measure, ours, other: F.struct(F.lit(measure).alias("measure"), F.col(ours).alias("market_price"), F.col(other).alias("other_price"))
    pairs = F.array(pair("high", "high", "dearest"), pair("low", "low", "cheapest"), pair("settlement", "closing", "settled"))
    found = merged.select("date", "symbol", F.inline(F.filter(pairs, lambda p: p["market_price"] != p["other_price"])))
    return found.withColumn("diff", (F.col("other_price") - F.col("market_price")).cast(clean.PRICE_TYPE))


def tape_date_roll_check(trades: DataFrame) -> DataFrame:
    """How a tape row's own business date relates to its file date (claimed: +1 day)."""
    own = clean.parse_date("business_date_raw")
    return (
        trades.groupBy("report_date", own.alias("row_business_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("transaction_ts").alias("first_ts"),
            F.max("transaction_ts").alias("last_ts"),
        )
        .select(
            "report_date",
            "row_business_date",
            "rows",
            F.coalesce(F.col("row_business_date") == F.date_add("report_date", 1), F.lit(False)).alias("plus_one"),
            "first_ts",
            "last_ts",
        )
    )


def warning_rows(lines: DataFrame, date_col: str, book: CodeBook | None) -> DataFrame:
    """Lines whose symbol failed to decode, carries a warning, or whose date is unreadable.

    `lines` may already carry the decoded fields (pass ``book=None``); otherwise
    the symbol is decoded and labelled here.
    """
    decoded = lines if book is None else ingest.decode_and_label(
        lines.select(date_col, "symbol", "source_file", "source_row"), book
    )
    decoded = ingest.computed_once(decoded)
    no_date = F.col(date_col).isNull()
    warning = F.concat_ws("; ", F.col("warning"), F.when(no_date, F.lit("unparseable date")))
    return decoded.filter(~F.col("parse_ok") | F.col("warning").isNotNull() | no_date).select(
        F.col(date_col).alias("business_date"),
        "symbol",
        "n_segments",
        warning.alias("warning"),
        F.coalesce("unparsed_tokens", F.lit("")).alias("unparsed_tokens"),
        "source_file",
        "source_row",
    )


def file_counts(decoded: DataFrame, family: str, date_col: str) -> DataFrame:
    """Per source file of one family: rows, rows whose symbol decodes, warned rows, first readable date."""
    return decoded.groupBy("source_file").agg(
        F.lit(family).alias("_family"),
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if("parse_ok").alias("rows_parsed_ok"),
        F.count_if(~F.col("parse_ok") | F.col("warning").isNotNull()).alias("rows_warned"),
        F.min_by(F.col(date_col), F.when(F.col(date_col).isNotNull(), F.col("source_row"))).alias("_first_date"),
    )


def parse_warnings(market_lines: DataFrame, settlement_lines: DataFrame, trade_lines: DataFrame, book: CodeBook) -> DataFrame:
    """Every flagged input line of all three families, before any de-duplication."""
    return (
        warning_rows(market_lines, "business_date", book)
        .unionByName(warning_rows(settlement_lines, "report_date", book))
        .unionByName(warning_rows(trade_lines, "report_date", book))
    )


def ingest_log_rows(
    report_files: DataFrame,
    market_lines: DataFrame | None,
    settlement_lines: DataFrame | None,
    trade_lines: DataFrame | None,
    book: CodeBook,
) -> DataFrame:
    """Per landed non-empty .csv file: family, business date and row counts.

    A market file's date is the date of its first line (by line number) whose
    date reads; other families use the file-name date.  Rows are counted from
    the family table of the file's own family; files without rows log zeros.
    """
    per_file = None
    for lines, family, date_col in (
        (market_lines, clean.MARKET, "business_date"),
        (settlement_lines, clean.SETTLEMENT, "report_date"),
        (trade_lines, clean.TAPE, "report_date"),
    ):
        if lines is not None:
            d = ingest.decode_and_label(lines.select(date_col, "symbol", "source_file", "source_row"), book)
            c = file_counts(d, family, date_col)
            per_file = c if per_file is None else per_file.unionByName(c)
    return log_from_counts(report_files, per_file)


def log_from_counts(report_files: DataFrame, per_file: DataFrame) -> DataFrame:
    """Ingest log rows: every non-empty .csv file with its counts (zeros when it had no rows)."""
    files = report_files.filter(clean.is_csv("file_name") & (F.col("byte_size") > 0)).select(
        F.col("file_name").alias("source_file"),
        clean.report_family("file_name").alias("report_type"),
    )
    per_file = per_file.withColumnRenamed("source_file", "_file")
    joined = files.join(
        per_file,
        (F.col("source_file") == F.col("_file")) & (F.col("report_type") == F.col("_family")),
        "left",
    )
    business_date = F.when(F.col("report_type") == clean.MARKET, F.col("_first_date")).otherwise(
        clean.file_date("source_file")
    )
    return joined.select(
        "source_file",
        "report_type",
        business_date.alias("business_date"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_total", "rows_parsed_ok", "rows_warned")],
    )


def ingest_quality(log: DataFrame) -> DataFrame:
    """Files, rows and warned rows by report family, plus an overall row (report_type null)."""
    return log.rollup("report_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows_total"), F.lit(0)).cast("bigint").alias("rows_total"),
        F.coalesce(F.sum("rows_warned"), F.lit(0)).cast("bigint").alias("rows_warned"),
    ).withColumn("fully_parsed", F.col("rows_total") - F.col("rows_warned"))


def dimension_profile(market: DataFrame, settlements: DataFrame, trades: DataFrame) -> DataFrame:
    """Long-form profile: filter-dimension values, loaded dates and bounds, table sizes."""
    dims = market.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("league_raw", "market_raw", "source_raw", "status")],
                F.struct(F.lit("date").alias("kind"), F.date_format("business_date", "yyyy-MM-dd").alias("value")),
            )
        ).alias("d")
    ).select("d.kind", "d.value")
    values = dims.filter(F.col("value").isNotNull()).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))
    bounds = market.agg(
        F.date_format(F.min("business_date"), "yyyy-MM-dd").alias("lo"),
        F.date_format(F.max("business_date"), "yyyy-MM-dd").alias("hi"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("min_date").alias("kind"), F.col("lo").alias("value")),
                F.struct(F.lit("max_date").alias("kind"), F.col("hi").alias("value")),
            )
        ).alias("b")
    ).select("b.kind", "b.value", F.lit(None).cast("bigint").alias("n"))
    sizes = None
    for name, df in (("M", market), ("S", settlements), ("T", trades)):
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows").alias("kind"), F.lit(name).alias("value"), "n")
        sizes = one if sizes is None else sizes.unionByName(one)
    return values.unionByName(bounds).unionByName(sizes)
