"""Data-quality jobs: routing, headers, warnings, the ingest log, gaps and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapestry.operators import ingest
from tapestry.operators import quality as q
from tapestry.operators.market import filter_rows
from tapestry.plans import report_sql as rs
from tapestry.plans.report_sql import REPORT_TABLES_SQL
from tapestry.plans.tables import ReportTables
from tapestry.session import scratch_dir
from tapestry.sources import store
from tapestry.sources.landing import Landing


def route_report_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Family, file-name date and emptiness of every landed .csv file."""
    return q.route_report_files(Landing(spark, landing_dir).report_files)


ROUTE_REPORT_FILES_SQL = f"""
SELECT file_name, {rs.family('file_name')} AS family, {rs.file_date('file_name')} AS file_date,
       byte_size = 0 AS is_empty
FROM report_files WHERE lower(file_name) LIKE '%.csv'
"""


def check_report_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Header problems of every landed .csv file: BOM, missing, extra, duplicated, reordered."""
    return q.check_report_headers(Landing(spark, landing_dir).report_files)


CHECK_REPORT_HEADERS_SQL = f"""
WITH files AS (
  SELECT file_name, {rs.family('file_name')} AS family, starts_with(header, chr(65279)) AS has_bom,
         list_transform(string_split(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END, ','),
                        lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS names
  FROM report_files WHERE lower(file_name) LIKE '%.csv' AND header IS NOT NULL
),
known AS (
  SELECT *, CASE family
    WHEN 'daily-market' THEN ['business date', 'symbol', 'status', 'open interest', 'trade volume',
      'high price (usd)', 'low price (usd)', 'settlement/last trade price (usd)', 'maturity date and time (et)']
    WHEN 'daily-settlement' THEN ['market name', 'ticker', 'status', 'date and time of settlement (et)', 'price (usd)']
    ELSE ['business date', 'symbol', 'transaction date and time', 'last price (usd)', 'last quantity'] END AS known
  FROM files
),
checks AS (
  SELECT *,
    list_transform(list_filter(known, lambda k: list_contains(names, k)), lambda k: list_position(names, k)) AS firsts
  FROM known
)
SELECT file_name, family, has_bom,
       list_sort(list_filter(known, lambda k: NOT list_contains(names, k))) AS missing,
       list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(known, x)))) AS extra,
       list_sort(list_distinct(list_filter(names, lambda x: len(list_filter(names, lambda y: y = x)) > 1))) AS duplicated,
       firsts <> list_sort(firsts) AS reordered
FROM checks
"""


def manifest_backlog(spark: SparkSession, landing_dir: str, start=None, end=None) -> DataFrame:
    """Published reports in [start, end] (default: all) marked landed or missing."""
    land = Landing(spark, landing_dir)
    return q.manifest_backlog(land.manifest_entries, land.report_files, start, end)


MANIFEST_BACKLOG_SQL = """
WITH latest AS (
  SELECT file_name, family, TRY_CAST(report_date AS DATE) AS report_date, listed_at
  FROM manifest_entries
  WHERE TRY_CAST(report_date AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY listed_at DESC, href DESC, family DESC) = 1
)
SELECT l.file_name, l.family, l.report_date,
       EXISTS (SELECT 1 FROM report_files r WHERE r.file_name = l.file_name AND r.byte_size > 0) AS landed,
       l.listed_at
FROM latest l
"""


def market_upsert_latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per (business_date, symbol): the winning market line and how many lines competed."""
    lines = ReportTables(spark, landing_dir).market_lines.filter(F.col("business_date").isNotNull())
    win = F.max(F.struct("source_file", "source_row"))
    return lines.groupBy("business_date", "symbol").agg(
        win["source_file"].alias("winner_file"),
        win["source_row"].alias("winner_row"),
        F.count(F.lit(1)).alias("versions"),
    )


MARKET_UPSERT_LATEST_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT business_date, symbol, arg_max(source_file, (source_file, source_row)) AS winner_file,
       arg_max(source_row, (source_file, source_row)) AS winner_row, count(*) AS versions
FROM m_lines WHERE business_date IS NOT NULL GROUP BY 1, 2
"""
)


def decode_symbols(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every distinct trimmed symbol of all three families, decoded; none dropped."""
    rt = ReportTables(spark, landing_dir)
    syms = (
        rt.market_lines.select("symbol")
        .unionByName(rt.settlement_lines.select("symbol"))
        .unionByName(rt.trade_lines.select("symbol"))
        .distinct()
    )
    out = ingest.decode_and_label(syms, rt.book)
    return out.select(
        "symbol",
        "league_raw",
        "market_raw",
        "source_raw",
        "event_id",
        "outcome_code",
        "outcome_kind",
        "threshold_op",
        "line",
        "n_segments",
        "unparsed_tokens",
        "parse_ok",
        "warning",
    )


DECODE_SYMBOLS_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT symbol, league_raw, market_raw, source_raw, event_id, outcome_code, outcome_kind, threshold_op, line,
       n_segments, unparsed_tokens, parse_ok, warning
FROM dec
"""
)


def clean_report_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed price, count, date and time of every tape line (the shared cleaning rules)."""
    from tapestry.functions import clean

    rows = Landing(spark, landing_dir).tape_rows
    return rows.select(
        "source_file",
        "source_row",
        clean.parse_date("business_date").alias("business_date"),
        clean.parse_wallclock("transaction_time").alias("transaction_ts"),
        clean.parse_price("last_price").alias("price"),
        clean.parse_count("last_quantity").alias("quantity"),
    )


CLEAN_REPORT_VALUES_SQL = f"""
SELECT source_file, source_row, {rs.date('business_date')} AS business_date,
       {rs.wallclock('transaction_time')} AS transaction_ts, {rs.price('last_price')} AS price,
       {rs.count('last_quantity')} AS quantity
FROM tape_rows
"""


def label_codes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Labels and sport group of every distinct decoded code triple of the market report."""
    rt = ReportTables(spark, landing_dir)
    from tapestry.operators.labels import label_codes as attach

    triples = ingest.decode(rt.market_lines.select("symbol")).select("league_raw", "market_raw", "source_raw").distinct()
    return attach(triples, rt.book).select("league_raw", "market_raw", "source_raw", "league", "market", "source", "league_group")


LABEL_CODES_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT DISTINCT d.league_raw, d.market_raw, d.source_raw, d.league, d.market, d.source, d.league_group
FROM dec d WHERE d.symbol IN (SELECT symbol FROM m_lines)
"""
)


def label_outcomes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Heuristic team name of every decoded (league, outcome code) of the market report."""
    rt = ReportTables(spark, landing_dir)
    from tapestry.operators.labels import label_outcomes as attach

    pairs = (
        ingest.decode(rt.market_lines.select("symbol"))
        .filter(F.col("outcome_code").isNotNull())
        .select("league_raw", "outcome_code", "outcome_kind")
        .distinct()
    )
    return attach(pairs, rt.book).select("league_raw", "outcome_code", "outcome_name").distinct()


LABEL_OUTCOMES_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT DISTINCT d.league_raw, d.outcome_code, d.outcome_name
FROM dec d WHERE d.symbol IN (SELECT symbol FROM m_lines) AND d.outcome_code IS NOT NULL
"""
)


def parse_warnings(spark: SparkSession, landing_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every input line whose symbol failed to decode, carries a warning, or has no date.

    They are written to the store by source file and read back from there.
    """
    rt, store_dir = ReportTables(spark, landing_dir), store_dir or scratch_dir(spark, "store")
    found = q.parse_warnings(rt.market_lines, rt.settlement_lines, rt.trade_lines, rt.book)
    store.overwrite_partitions(found, store_dir, "parse_warnings", ["source_file"])
    return spark.read.schema(found.schema).parquet(store.table_path(store_dir, "parse_warnings")).select(*found.columns)


PARSE_WARNINGS_SQL = (
    REPORT_TABLES_SQL
    + """,
all_lines AS (
  SELECT business_date AS d, symbol, source_file, source_row FROM m_lines UNION ALL
  SELECT report_date, symbol, source_file, source_row FROM s_lines UNION ALL
  SELECT report_date, symbol, source_file, source_row FROM t_lines
)
SELECT a.d AS business_date, a.symbol, x.n_segments,
       concat_ws('; ', x.warning, CASE WHEN a.d IS NULL THEN 'unparseable date' END) AS warning,
       coalesce(x.unparsed_tokens, '') AS unparsed_tokens, a.source_file, a.source_row
FROM all_lines a JOIN dec x USING (symbol)
WHERE NOT x.parse_ok OR x.warning IS NOT NULL OR a.d IS NULL
"""
)


def ingest_log_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed non-empty .csv file: family, business date and row counts."""
    rt = ReportTables(spark, landing_dir)
    return q.ingest_log_rows(rt.landing.report_files, rt.market_lines, rt.settlement_lines, rt.trade_lines, rt.book)


# The ingest log rows as CTE ``file_log``, continuing REPORT_TABLES_SQL.
INGEST_LOG_CTES = f""",
lines AS (
  SELECT 'daily-market' AS fam, source_file, source_row, business_date AS d, symbol FROM m_lines UNION ALL
  SELECT 'daily-settlement', source_file, source_row, report_date, symbol FROM s_lines UNION ALL
  SELECT 'time-and-sales', source_file, source_row, report_date, symbol FROM t_lines
),
per_file AS (
  SELECT l.fam, l.source_file, count(*) AS rows_total,
         count(*) FILTER (WHERE x.parse_ok) AS rows_parsed_ok,
         count(*) FILTER (WHERE NOT x.parse_ok OR x.warning IS NOT NULL) AS rows_warned,
         arg_min(l.d, l.source_row) FILTER (WHERE l.d IS NOT NULL) AS first_date
  FROM lines l JOIN dec x USING (symbol) GROUP BY 1, 2
),
files AS (
  SELECT file_name AS source_file, {rs.family('file_name')} AS report_type
  FROM report_files WHERE lower(file_name) LIKE '%.csv' AND byte_size > 0
),
file_log AS (
SELECT f.source_file, f.report_type,
       CASE WHEN f.report_type = 'daily-market' THEN p.first_date ELSE {rs.file_date('f.source_file')} END AS business_date,
       coalesce(p.rows_total, 0) AS rows_total, coalesce(p.rows_parsed_ok, 0) AS rows_parsed_ok,
       coalesce(p.rows_warned, 0) AS rows_warned
FROM files f LEFT JOIN per_file p ON p.source_file = f.source_file AND p.fam = f.report_type
)
"""

INGEST_LOG_SUMMARY_SQL = REPORT_TABLES_SQL + INGEST_LOG_CTES + "SELECT * FROM file_log"


def ingest_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files, rows and warned rows by report family and overall."""
    return q.ingest_quality(ingest_log_summary(spark, landing_dir))


INGEST_QUALITY_SQL = (
    REPORT_TABLES_SQL
    + INGEST_LOG_CTES
    + """
SELECT report_type, count(*) AS files, CAST(sum(rows_total) AS BIGINT) AS rows_total,
       CAST(sum(rows_warned) AS BIGINT) AS rows_warned, CAST(sum(rows_total) - sum(rows_warned) AS BIGINT) AS fully_parsed
FROM file_log GROUP BY ROLLUP (report_type)
"""
)


def reconcile_tape_to_market(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every (date, symbol) where tape quantity and market volume differ."""
    rt = ReportTables(spark, landing_dir)
    return q.reconcile_tape_to_market(rt.trades, rt.market)


RECONCILE_TAPE_TO_MARKET_SQL = (
    REPORT_TABLES_SQL
    + """,
tq AS (SELECT report_date AS date, symbol, sum(quantity) AS q FROM t GROUP BY 1, 2),
mv AS (SELECT business_date AS date, symbol, sum(trade_volume) AS v FROM m GROUP BY 1, 2)
SELECT coalesce(tq.date, mv.date) AS date, coalesce(tq.symbol, mv.symbol) AS symbol,
       CAST(coalesce(q, 0) AS BIGINT) AS tape_quantity, CAST(coalesce(v, 0) AS BIGINT) AS market_volume,
       CAST(coalesce(q, 0) - coalesce(v, 0) AS BIGINT) AS diff
FROM tq FULL OUTER JOIN mv ON tq.date = mv.date AND tq.symbol = mv.symbol
WHERE coalesce(q, 0) <> coalesce(v, 0)
"""
)


def reconcile_settlements_to_market(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per date: settlement rows against market rows with status exactly 'Settled'."""
    rt = ReportTables(spark, landing_dir)
    return q.reconcile_settlements_to_market(rt.settlements, rt.market)


RECONCILE_SETTLEMENTS_TO_MARKET_SQL = (
    REPORT_TABLES_SQL
    + """,
sc AS (SELECT report_date AS date, count(*) AS n FROM s GROUP BY 1),
mc AS (SELECT business_date AS date, count(*) FILTER (WHERE status = 'Settled') AS n FROM m GROUP BY 1)
SELECT coalesce(sc.date, mc.date) AS date, CAST(coalesce(sc.n, 0) AS BIGINT) AS settlements,
       CAST(coalesce(mc.n, 0) AS BIGINT) AS market_settled,
       CAST(coalesce(sc.n, 0) - coalesce(mc.n, 0) AS BIGINT) AS diff
FROM sc FULL OUTER JOIN mc ON sc.date = mc.date
"""
)


def tape_date_roll_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How each tape row's own business date relates to its file date."""
    return q.tape_date_roll_check(ReportTables(spark, landing_dir).trades)


TAPE_DATE_ROLL_CHECK_SQL = (
    REPORT_TABLES_SQL
    + f"""
SELECT report_date, {rs.date('business_date_raw')} AS row_business_date, count(*) AS rows,
       coalesce({rs.date('business_date_raw')} = report_date + INTERVAL 1 DAY, false) AS plus_one,
       min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts
FROM t GROUP BY 1, 2
"""
)


def coverage_gaps(spark: SparkSession, landing_dir: str, start=None, end=None) -> DataFrame:
    """Days without data: in M's own span, and per family in [start, end] (default: M's span)."""
    rt = ReportTables(spark, landing_dir)
    return q.coverage_gaps(rt.market, rt.settlements, rt.trades, start, end)


COVERAGE_GAPS_SQL = (
    REPORT_TABLES_SQL
    + """,
cal AS (
  SELECT CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE) AS day FROM m
)
SELECT 'M' AS family, day FROM cal WHERE day NOT IN (SELECT business_date FROM m)
UNION ALL SELECT 'S', day FROM cal WHERE day NOT IN (SELECT report_date FROM s)
UNION ALL SELECT 'T', day FROM cal WHERE day NOT IN (SELECT report_date FROM t)
"""
)


def dimension_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Filter-dimension values, loaded dates, date bounds and table sizes, long form."""
    rt = ReportTables(spark, landing_dir)
    return q.dimension_profile(rt.market, rt.settlements, rt.trades)


DIMENSION_PROFILE_SQL = (
    REPORT_TABLES_SQL
    + """,
vals AS (
  SELECT 'league_raw' AS kind, league_raw AS value FROM m UNION ALL
  SELECT 'market_raw', market_raw FROM m UNION ALL SELECT 'source_raw', source_raw FROM m UNION ALL
  SELECT 'status', status FROM m UNION ALL SELECT 'date', strftime(business_date, '%Y-%m-%d') FROM m
)
SELECT kind, value, count(*) AS n FROM vals WHERE value IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'min_date', strftime(min(business_date), '%Y-%m-%d'), NULL FROM m
UNION ALL SELECT 'max_date', strftime(max(business_date), '%Y-%m-%d'), NULL FROM m
UNION ALL SELECT 'rows', 'M', count(*) FROM m
UNION ALL SELECT 'rows', 'S', count(*) FROM s
UNION ALL SELECT 'rows', 'T', count(*) FROM t
"""
)


__all__ = ["filter_rows"]
