"""Jobs over T (trade tape) and S (settlements)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapestry.operators import market as mk
from tapestry.operators import settlements as st
from tapestry.operators import trades as tr
from tapestry.operators.joins import checked_broadcast
from tapestry.plans.report_sql import REPORT_TABLES_SQL, VERIFIED_NAMES_CTES
from tapestry.plans.tables import ReportTables
from tapestry.session import scratch_dir
from tapestry.sources import store


def _t(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ReportTables(spark, landing_dir).trades


def _s(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ReportTables(spark, landing_dir).settlements


# ------------------------------------------------------------------ trades


def filter_trades(spark: SparkSession, landing_dir: str, start=None, end=None, leagues=None, markets=None, sources=None) -> DataFrame:
    """T rows by inclusive report_date range and league, market and period lists."""
    return mk.filter_rows(_t(spark, landing_dir), "report_date", start, end, leagues, markets, sources)


FILTER_TRADES_SQL = REPORT_TABLES_SQL + "SELECT * FROM t"


def trade_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Headline tape figures."""
    return tr.trade_kpis(_t(spark, landing_dir))


TRADE_KPIS_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT count(*) AS trades, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS contracts,
       CASE WHEN sum(quantity) <> 0 THEN CAST(coalesce(sum(price * quantity) FILTER (WHERE price IS NOT NULL), 0) AS DOUBLE)
            / CAST(sum(quantity) AS DOUBLE) END AS vwap,
       CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(quantity), 0) AS DOUBLE) / count(*) END AS avg_size,
       count(DISTINCT symbol) AS distinct_symbols,
       CAST(coalesce(sum(notional_at_price), 0) AS DECIMAL(38,4)) AS notional
FROM t
"""
)


def trade_time_series(spark: SparkSession, landing_dir: str, freq: str = "day") -> DataFrame:
    """Trades, contracts and notional per period of report_date, zero-filled."""
    return tr.trade_time_series(_t(spark, landing_dir), freq).orderBy("period")


TRADE_TIME_SERIES_SQL = (
    REPORT_TABLES_SQL
    + """,
agg AS (
  SELECT report_date AS period, count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS contracts,
         CAST(sum(notional_at_price) AS DECIMAL(38,4)) AS notional
  FROM t GROUP BY 1
),
cal AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 DAY)) AS DATE) AS period FROM agg)
SELECT cal.period, coalesce(trades, 0) AS trades, coalesce(contracts, 0) AS contracts,
       coalesce(notional, 0) AS notional
FROM cal LEFT JOIN agg USING (period)
"""
)


def trades_by_hour(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trades and contracts by wall-clock hour."""
    return tr.trades_by_hour(_t(spark, landing_dir))


TRADES_BY_HOUR_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT CAST(hour(transaction_ts) AS INTEGER) AS hour, count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS contracts
FROM t WHERE transaction_ts IS NOT NULL GROUP BY 1
"""
)


def contract_vwap(spark: SparkSession, landing_dir: str, n: int = 25) -> DataFrame:
    """Per-symbol trading summary, top n by contracts."""
    return tr.contract_vwap(_t(spark, landing_dir), n)


CONTRACT_VWAP_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT symbol, any_value(league_raw) AS league_raw, any_value(market) AS market, count(*) AS trades,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS contracts,
       CASE WHEN sum(quantity) <> 0 THEN CAST(coalesce(sum(price * quantity) FILTER (WHERE price IS NOT NULL), 0) AS DOUBLE)
            / CAST(sum(quantity) AS DOUBLE) END AS vwap,
       min(price) AS min_price, max(price) AS max_price,
       first(price ORDER BY transaction_ts IS NULL, transaction_ts, source_file, source_row) AS first_price,
       last(price ORDER BY transaction_ts IS NULL, transaction_ts, source_file, source_row) AS last_price
FROM t GROUP BY symbol ORDER BY contracts DESC, symbol LIMIT 25
"""
)


def trade_size_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Number of trades per exact size."""
    return tr.trade_size_distribution(_t(spark, landing_dir))


TRADE_SIZE_DISTRIBUTION_SQL = REPORT_TABLES_SQL + "SELECT quantity, count(*) AS trades FROM t GROUP BY 1"


def top_symbols(spark: SparkSession, landing_dir: str, n: int = 30) -> DataFrame:
    """Top n symbols by traded quantity."""
    return tr.top_symbols(_t(spark, landing_dir), n)


TOP_SYMBOLS_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT symbol, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS contracts, count(*) AS trades
FROM t GROUP BY symbol ORDER BY contracts DESC, symbol LIMIT 30
"""
)


def price_path(spark: SparkSession, landing_dir: str, symbol: str | None = None) -> DataFrame:
    """One symbol's trades in time order; by default the symbol with the most trades."""
    t = _t(spark, landing_dir)
    if symbol is None:
        top = (
            t.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "symbol")
            .limit(1)
            .collect()
        )
        symbol = top[0].symbol if top else ""
    return tr.price_path(t, symbol)


PRICE_PATH_SQL = (
    REPORT_TABLES_SQL
    + """,
pick AS (SELECT symbol FROM t GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
SELECT row_number() OVER (ORDER BY transaction_ts, source_file, source_row) AS seq,
       transaction_ts, price, quantity, report_date
FROM t WHERE symbol = (SELECT symbol FROM pick) AND transaction_ts IS NOT NULL
"""
)


def symbol_lifecycle(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per symbol: first and last listing, first and last trade, first settlement, and counts."""
    rt = ReportTables(spark, landing_dir)
    return tr.symbol_lifecycle(rt.market, rt.trades, rt.settlements)


SYMBOL_LIFECYCLE_SQL = (
    REPORT_TABLES_SQL
    + """,
ml AS (
  SELECT symbol, any_value(league_raw) AS league_raw, any_value(event_id) AS event_id,
         min(business_date) AS first_listed, max(business_date) AS last_listed, count(*) AS days_listed,
         count(*) FILTER (WHERE trade_volume > 0) AS days_traded
  FROM m GROUP BY symbol
),
tl AS (
  SELECT symbol, any_value(league_raw) AS league_raw, any_value(event_id) AS event_id,
         min(report_date) AS first_traded, max(report_date) AS last_traded, count(*) AS trades,
         sum(quantity) AS contracts
  FROM t GROUP BY symbol
),
sl AS (
  SELECT symbol, any_value(league_raw) AS league_raw, any_value(event_id) AS event_id,
         min(report_date) AS first_settled, count(*) AS settlements
  FROM s GROUP BY symbol
)
SELECT symbol, coalesce(ml.league_raw, tl.league_raw, sl.league_raw) AS league_raw,
       coalesce(ml.event_id, tl.event_id, sl.event_id) AS event_id,
       first_listed, last_listed, coalesce(days_listed, 0) AS days_listed, coalesce(days_traded, 0) AS days_traded,
       first_traded, last_traded, coalesce(trades, 0) AS trades, CAST(coalesce(contracts, 0) AS BIGINT) AS contracts,
       first_settled, coalesce(settlements, 0) AS settlements,
       date_diff('day', first_listed, first_settled) AS days_to_settle
FROM ml FULL JOIN tl USING (symbol) FULL JOIN sl USING (symbol)
"""
)


def daily_league_volume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trades, contracts and notional per (report_date, league code) of the tape, null league kept."""
    return tr.daily_league_volume(_t(spark, landing_dir))


DAILY_LEAGUE_VOLUME_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT report_date, league_raw, count(*) AS trades, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS contracts,
       CAST(coalesce(sum(notional_at_price), 0) AS DECIMAL(38,4)) AS notional
FROM t GROUP BY 1, 2
"""
)


def approx_trade_size_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate quantiles of contracts per trade over the whole tape."""
    return tr.approx_trade_size_quantiles(_t(spark, landing_dir))


def approx_distinct_symbols_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct symbols traded per report date."""
    return tr.approx_distinct_symbols_daily(_t(spark, landing_dir))


def describe_contracts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A readable description for every symbol that traded on the tape."""
    rt = ReportTables(spark, landing_dir)
    return st.describe_contracts(rt.trades, st.verified_names(rt.settlements))


# ------------------------------------------------------------- settlements


def filter_settlements(spark: SparkSession, landing_dir: str, start=None, end=None, leagues=None, markets=None, sources=None) -> DataFrame:
    """S rows by inclusive report_date range and league, market and period lists."""
    return mk.filter_rows(_s(spark, landing_dir), "report_date", start, end, leagues, markets, sources)


FILTER_SETTLEMENTS_SQL = REPORT_TABLES_SQL + "SELECT * FROM s"


def settlement_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Settlement rows in total and by YES, NO and push."""
    return st.settlement_kpis(_s(spark, landing_dir))


SETTLEMENT_KPIS_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT count(*) AS settled, count(*) FILTER (WHERE settlement_price >= 0.99) AS yes,
       count(*) FILTER (WHERE settlement_price <= 0.01) AS no,
       count(*) FILTER (WHERE settlement_price > 0.01 AND settlement_price < 0.99) AS push
FROM s
"""
)


def settlement_split(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Settlement row count per resolution bucket."""
    return st.settlement_split(_s(spark, landing_dir))


SETTLEMENT_SPLIT_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT CASE WHEN settlement_price IS NULL THEN 'unknown' WHEN settlement_price >= 0.99 THEN '$1.00 (YES resolved)'
            WHEN settlement_price <= 0.01 THEN '$0.00 (NO resolved)' ELSE '$0.50 (push / void)' END AS bucket,
       count(*) AS n
FROM s GROUP BY 1
"""
)


def settlement_by_dim(spark: SparkSession, landing_dir: str, dim: str = "league") -> DataFrame:
    """Settlement rows per dimension value and resolution bucket."""
    return st.settlement_by_dim(_s(spark, landing_dir), dim)


SETTLEMENT_BY_DIM_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT league AS dim_value,
       CASE WHEN settlement_price IS NULL THEN 'unknown' WHEN settlement_price >= 0.99 THEN 'YES ($1)'
            WHEN settlement_price <= 0.01 THEN 'NO ($0)' ELSE 'push ($0.5)' END AS bucket,
       count(*) AS n
FROM s WHERE league IS NOT NULL GROUP BY 1, 2
"""
)


def recent_settlements(spark: SparkSession, landing_dir: str, n: int = 200) -> DataFrame:
    """The n latest settlement rows by settlement time."""
    return st.recent_settlements(_s(spark, landing_dir), n)


RECENT_SETTLEMENTS_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT settlement_ts, report_date, symbol, market_name, league, market, status, settlement_price
FROM s ORDER BY settlement_ts DESC NULLS LAST, report_date, symbol LIMIT 200
"""
)


def build_verified_names(spark: SparkSession, landing_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the table of verified names, one per (league, outcome code), and return it."""
    names, store_dir = st.verified_names(_s(spark, landing_dir)), store_dir or scratch_dir(spark, "store")
    store.replace_table(names, store_dir, "verified_names", stage=store_dir == landing_dir)
    return spark.read.schema(names.schema).parquet(store.table_path(store_dir, "verified_names"))


BUILD_VERIFIED_NAMES_SQL = REPORT_TABLES_SQL + VERIFIED_NAMES_CTES + "SELECT * FROM vn"


def attach_verified_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each M row's outcome label (verified name, heuristic name or code) and verified flag."""
    rt = ReportTables(spark, landing_dir)
    # Most rows of M may share one league or have no outcome, so few names are broadcast.
    labelled = st.attach_verified_names(rt.market, checked_broadcast(st.verified_names(rt.settlements)))
    return labelled.select("business_date", "symbol", "outcome_label", "name_verified")


ATTACH_VERIFIED_NAMES_SQL = (
    REPORT_TABLES_SQL
    + VERIFIED_NAMES_CTES
    + """
SELECT m.business_date, m.symbol,
       CASE WHEN m.outcome_code IS NOT NULL THEN coalesce(vn.name, m.outcome_name, m.outcome_code) END AS outcome_label,
       vn.name IS NOT NULL AS name_verified
FROM m LEFT JOIN vn ON vn.league_raw = m.league_raw AND vn.outcome_code = m.outcome_code
"""
)

DESCRIBE_CONTRACTS_SQL = (
    REPORT_TABLES_SQL
    + VERIFIED_NAMES_CTES
    + """,
traded AS (
  SELECT symbol, any_value(market) AS market, any_value(league_raw) AS league_raw,
         any_value(outcome_code) AS outcome_code, any_value(line) AS line
  FROM t GROUP BY symbol
)
SELECT traded.symbol,
       concat_ws(' ', traded.market,
                 CASE WHEN traded.outcome_code IS NOT NULL AND traded.outcome_code <> ''
                      THEN coalesce(vn.name, traded.outcome_code) END,
                 CASE WHEN traded.line IS NOT NULL THEN printf('%.1f', traded.line) END) AS description
FROM traded LEFT JOIN vn ON vn.league_raw = traded.league_raw AND vn.outcome_code = traded.outcome_code
"""
)

# The columns the streaming tape ingest returns.
TAPE_STREAM_SQL = (
    REPORT_TABLES_SQL
    + "SELECT report_date, symbol, transaction_ts, price, quantity, notional_at_price, source_file, source_row FROM t"
)
