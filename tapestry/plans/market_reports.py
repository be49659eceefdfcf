"""Jobs over M, the daily contract table: KPIs, series, mixes, rankings and novelty.

Each job builds M from the landing folder (cleaning, decoding, labelling and
the last-row-wins upsert happen inside the same lazy plan) and returns the
report DataFrame.  Reference SQL beside a job restates its answer for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapestry.operators import market as mk
from tapestry.operators import settlements as st
from tapestry.plans.report_sql import REPORT_TABLES_SQL, VERIFIED_NAMES_CTES
from tapestry.plans.tables import ReportTables


def _m(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ReportTables(spark, landing_dir).market


def load_market_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """M with a traded flag (trade_volume > 0)."""
    return _m(spark, landing_dir).withColumn("traded", F.col("trade_volume") > 0)


LOAD_MARKET_TABLE_SQL = REPORT_TABLES_SQL + "SELECT *, trade_volume > 0 AS traded FROM m"

# M itself, as the market ingest job stores it.
MARKET_TABLE_SQL = REPORT_TABLES_SQL + "SELECT * FROM m"


def add_notionals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dollar notionals of every M row: volume x price (0 without a price) and volume x $1."""
    return _m(spark, landing_dir).select("business_date", "symbol", "notional_at_price", "max_notional")


ADD_NOTIONALS_SQL = REPORT_TABLES_SQL + "SELECT business_date, symbol, notional_at_price, max_notional FROM m"


def filter_market(
    spark: SparkSession,
    landing_dir: str,
    start=None,
    end=None,
    leagues=None,
    markets=None,
    sources=None,
    statuses=None,
) -> DataFrame:
    """M rows in an inclusive date range and in the given code and status lists."""
    return mk.filter_rows(_m(spark, landing_dir), "business_date", start, end, leagues, markets, sources, statuses)


FILTER_MARKET_SQL = REPORT_TABLES_SQL + "SELECT * FROM m"


def market_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Headline totals over M."""
    return mk.market_kpis(_m(spark, landing_dir))


MARKET_KPIS_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT CAST(coalesce(sum(trade_volume), 0) AS BIGINT) AS contracts,
       CAST(coalesce(sum(notional_at_price), 0) AS DECIMAL(38,4)) AS notional,
       CAST(coalesce(sum(max_notional), 0) AS DECIMAL(38,4)) AS max_notional,
       CAST(coalesce(sum(open_interest), 0) AS BIGINT) AS open_interest,
       count(*) AS listed, count(*) FILTER (WHERE trade_volume > 0) AS distinct_traded,
       count(DISTINCT event_id) FILTER (WHERE trade_volume > 0) AS distinct_events,
       count(DISTINCT league_raw) FILTER (WHERE trade_volume > 0) AS leagues_active
FROM m
"""
)


def market_time_series(spark: SparkSession, landing_dir: str, freq: str = "day") -> DataFrame:
    """Per-period market totals from the first to the last period, zero-filled."""
    return mk.market_time_series(_m(spark, landing_dir), freq).orderBy("period")


MARKET_TIME_SERIES_SQL = (
    REPORT_TABLES_SQL
    + """,
agg AS (
  SELECT business_date AS period, CAST(sum(trade_volume) AS BIGINT) AS contracts,
         CAST(sum(notional_at_price) AS DECIMAL(38,4)) AS notional,
         CAST(sum(max_notional) AS DECIMAL(38,4)) AS max_notional,
         CAST(sum(open_interest) AS BIGINT) AS open_interest, count(*) AS listed,
         count(*) FILTER (WHERE trade_volume > 0) AS traded
  FROM m GROUP BY 1
),
cal AS (
  SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 DAY)) AS DATE) AS period FROM agg
)
SELECT cal.period, coalesce(contracts, 0) AS contracts, coalesce(notional, 0) AS notional,
       coalesce(max_notional, 0) AS max_notional, coalesce(open_interest, 0) AS open_interest,
       coalesce(listed, 0) AS listed, coalesce(traded, 0) AS traded
FROM cal LEFT JOIN agg USING (period)
"""
)


def mix_over_time(
    spark: SparkSession, landing_dir: str, dim: str = "league", freq: str = "day", value: str = "trade_volume"
) -> DataFrame:
    """One measure by period and labelled dimension, long form."""
    return mk.mix_over_time(_m(spark, landing_dir), dim, freq, value)


MIX_OVER_TIME_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT business_date AS period, league AS dim_value, CAST(sum(trade_volume) AS DECIMAL(38,4)) AS value
FROM m WHERE league IS NOT NULL GROUP BY 1, 2
"""
)


def mix_share(
    spark: SparkSession, landing_dir: str, dim: str = "league", freq: str = "day", value: str = "trade_volume"
) -> DataFrame:
    """mix_over_time with each value's share of its period total."""
    return mk.mix_share(mk.mix_over_time(_m(spark, landing_dir), dim, freq, value))


MIX_SHARE_SQL = (
    REPORT_TABLES_SQL
    + """,
mix AS (
  SELECT business_date AS period, league AS dim_value, CAST(sum(trade_volume) AS DECIMAL(38,4)) AS value
  FROM m WHERE league IS NOT NULL GROUP BY 1, 2
)
SELECT period, dim_value, value,
       CASE WHEN sum(value) OVER (PARTITION BY period) <> 0
            THEN CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY period) AS DOUBLE) END AS share
FROM mix
"""
)


def mix_totals(spark: SparkSession, landing_dir: str, dim: str = "league", value: str = "trade_volume") -> DataFrame:
    """A measure summed over the whole range by one dimension, largest first."""
    return mk.mix_totals(_m(spark, landing_dir), dim, value)


MIX_TOTALS_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT league AS dim_value, CAST(sum(trade_volume) AS DECIMAL(38,4)) AS value
FROM m WHERE league IS NOT NULL GROUP BY 1 ORDER BY value DESC, dim_value
"""
)


def volume_by_outcome(spark: SparkSession, landing_dir: str, kind: str = "team") -> DataFrame:
    """Traded volume by league and outcome label (verified name first), largest first."""
    rt = ReportTables(spark, landing_dir)
    players_or_teams = (F.col("trade_volume") > 0) & (F.col("outcome_kind") == kind) & F.col("league").isNotNull()
    # Summed up per code first, so only the codes meet their names.
    codes = rt.market.filter(players_or_teams).groupBy("league", "league_raw", "outcome_code", "outcome_name").agg(F.sum("trade_volume").alias("volume"))
    labelled = st.attach_verified_names(codes, st.verified_names(rt.settlements)).filter(F.col("outcome_label").isNotNull())
    volumes = labelled.groupBy("league", "outcome_label").agg(F.sum("volume").cast("bigint").alias("volume"))
    return volumes.orderBy(F.col("volume").desc(), "league", "outcome_label")


def line_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Volume by market code and threshold line."""
    return mk.line_distribution(_m(spark, landing_dir))


LINE_DISTRIBUTION_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT market_raw, line, CAST(coalesce(sum(trade_volume), 0) AS BIGINT) AS volume
FROM m WHERE line IS NOT NULL AND market_raw IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""
)


def fill_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of listed contract-days that traded."""
    return mk.fill_rate(_m(spark, landing_dir))


FILL_RATE_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT count(*) AS listed, count(*) FILTER (WHERE trade_volume > 0) AS traded,
       coalesce(CAST(count(*) FILTER (WHERE trade_volume > 0) AS DOUBLE) / nullif(count(*), 0), 0.0) AS fill_rate
FROM m
"""
)


def volume_hhi(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Herfindahl-Hirschman concentration of traded volume across contract-days."""
    return mk.volume_hhi(_m(spark, landing_dir))


VOLUME_HHI_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT count(*) AS n_traded,
       CASE WHEN sum(trade_volume) > 0 THEN
         CAST(sum(CAST(trade_volume AS HUGEINT) * trade_volume) AS DOUBLE)
         / (CAST(sum(trade_volume) AS DOUBLE) * CAST(sum(trade_volume) AS DOUBLE)) END AS hhi
FROM m WHERE trade_volume > 0
"""
)


def volume_per_event(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean volume per traded contract-day and per event id."""
    return mk.volume_per_event(_m(spark, landing_dir))


VOLUME_PER_EVENT_SQL = (
    REPORT_TABLES_SQL
    + """,
tr AS (SELECT * FROM m WHERE trade_volume > 0),
ev AS (SELECT event_id, sum(trade_volume) AS v FROM tr WHERE event_id IS NOT NULL GROUP BY 1)
SELECT (SELECT avg(CAST(trade_volume AS DOUBLE)) FROM tr) AS avg_per_row,
       (SELECT count(*) FROM ev) AS events,
       (SELECT avg(CAST(v AS DOUBLE)) FROM ev) AS avg_per_event
"""
)


def settled_volume_split(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Traded volume of settled contracts by YES, NO and other buckets."""
    return mk.settled_volume_split(_m(spark, landing_dir))


SETTLED_VOLUME_SPLIT_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT CASE WHEN settlement_price >= 0.99 THEN '$1.00 (YES resolved)'
            WHEN settlement_price <= 0.01 THEN '$0.00 (NO resolved)' ELSE 'other' END AS bucket,
       CAST(coalesce(sum(trade_volume), 0) AS BIGINT) AS volume
FROM m WHERE status = 'Settled' AND settlement_price IS NOT NULL GROUP BY 1
"""
)


def annualized_run_rate(
    spark: SparkSession,
    landing_dir: str,
    start=None,
    end=None,
    basis: str = "notional",
    benchmark_a: float = 1_000_000_000.0,
    benchmark_b: float = 2_300_000_000.0,
) -> DataFrame:
    """Daily average and yearly run rate over a range (default: M's whole span)."""
    return mk.annualized_run_rate(_m(spark, landing_dir), start, end, basis, benchmark_a, benchmark_b)


ANNUALIZED_RUN_RATE_SQL = (
    REPORT_TABLES_SQL
    + """,
span AS (SELECT greatest(datediff('day', min(business_date), max(business_date)) + 1, 1) AS days FROM m),
tot AS (
  SELECT CAST(coalesce(sum(trade_volume), 0) AS DOUBLE) AS contracts,
         CAST(coalesce(sum(notional_at_price), 0) AS DOUBLE) AS notional,
         CAST(coalesce(sum(max_notional), 0) AS DOUBLE) AS max_notional FROM m
),
long AS (
  SELECT 'contracts' AS measure, contracts AS total FROM tot UNION ALL
  SELECT 'notional', notional FROM tot UNION ALL SELECT 'max_notional', max_notional FROM tot
)
SELECT measure, CAST(days AS BIGINT) AS days, total, total / days AS daily, total / days * 365 AS annual,
       CASE WHEN measure = 'notional' THEN total / days * 365 / 1000000000.0 * 100 END AS pct_a,
       CASE WHEN measure = 'notional' THEN total / days * 365 / 2300000000.0 * 100 END AS pct_b
FROM long, span
"""
)


def new_leagues(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First date of every league, flagging unlabelled leagues and latest-day debuts."""
    rt = ReportTables(spark, landing_dir)
    return mk.new_leagues(rt.market, rt.landing.code_labels)


NEW_LEAGUES_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT league_raw, min(business_date) AS first_date,
       league_raw IN (SELECT code FROM code_dim WHERE dimension = 'league') AS known_label,
       min(business_date) = (SELECT max(business_date) FROM m) AS debut_latest,
       (min(business_date) = (SELECT max(business_date) FROM m))
         OR NOT (league_raw IN (SELECT code FROM code_dim WHERE dimension = 'league')) AS alert
FROM m WHERE league_raw IS NOT NULL GROUP BY league_raw
"""
)


def code_first_seen(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First date and known flag of each league, market and period code."""
    rt = ReportTables(spark, landing_dir)
    return mk.code_first_seen(rt.market, rt.landing.code_labels)


CODE_FIRST_SEEN_SQL = (
    REPORT_TABLES_SQL
    + """,
long AS (
  SELECT 'league' AS dimension, league_raw AS code, business_date FROM m UNION ALL
  SELECT 'market', market_raw, business_date FROM m UNION ALL
  SELECT 'period', source_raw, business_date FROM m
),
firsts AS (
  SELECT l.dimension, l.code, min(business_date) AS first_date,
         EXISTS (SELECT 1 FROM code_dim c WHERE c.dimension = l.dimension AND c.code = l.code) AS known
  FROM long l WHERE l.code IS NOT NULL AND l.code <> '' GROUP BY l.dimension, l.code
)
SELECT dimension, code, first_date, known,
       count(*) FILTER (WHERE NOT known) OVER (PARTITION BY dimension) AS unknown_in_dimension
FROM firsts
"""
)


def top_events(spark: SparkSession, landing_dir: str, n: int = 20) -> DataFrame:
    """Top n (league, event) pairs by traded contracts."""
    return mk.top_events(_m(spark, landing_dir), n)


TOP_EVENTS_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT league, event_id, CAST(sum(trade_volume) AS BIGINT) AS contracts,
       CAST(sum(notional_at_price) AS DECIMAL(38,4)) AS notional,
       array_to_string(list_sort(list_distinct(list(market) FILTER (WHERE market IS NOT NULL))), ', ') AS markets,
       count(*) AS contracts_listed
FROM m WHERE trade_volume > 0 AND league IS NOT NULL AND event_id IS NOT NULL
GROUP BY league, event_id ORDER BY contracts DESC, league, event_id LIMIT 20
"""
)


def top_contracts(spark: SparkSession, landing_dir: str, n: int = 25) -> DataFrame:
    """Top n traded contract-days by volume."""
    return mk.top_contracts(_m(spark, landing_dir), n)


TOP_CONTRACTS_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT business_date, symbol, league, market, source, event_id, outcome_name, line, trade_volume,
       settlement_price, notional_at_price
FROM m WHERE trade_volume > 0 ORDER BY trade_volume DESC, business_date, symbol LIMIT 25
"""
)


def top_k_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of traded volume in the 1, 5, 10 and 25 largest contract-days."""
    return mk.top_k_share(_m(spark, landing_dir))


TOP_K_SHARE_SQL = (
    REPORT_TABLES_SQL
    + """,
ranked AS (SELECT trade_volume, row_number() OVER (ORDER BY trade_volume DESC) AS r FROM m WHERE trade_volume > 0),
ks AS (SELECT unnest([1, 5, 10, 25]) AS k)
SELECT CAST(k AS INTEGER) AS k,
       CASE WHEN (SELECT sum(trade_volume) FROM ranked) > 0 THEN
         CAST((SELECT coalesce(sum(trade_volume), 0) FROM ranked WHERE r <= k) AS DOUBLE)
         / CAST((SELECT sum(trade_volume) FROM ranked) AS DOUBLE) END AS share
FROM ks
"""
)


def concentration_curve(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Traded contract-days ranked by volume with the cumulative share of all volume."""
    return mk.concentration_curve(_m(spark, landing_dir))


CONCENTRATION_CURVE_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT row_number() OVER w AS rank, trade_volume,
       CAST(sum(trade_volume) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
       / CAST(sum(trade_volume) OVER () AS DOUBLE) AS cum_share
FROM m WHERE trade_volume > 0
WINDOW w AS (ORDER BY trade_volume DESC, business_date, symbol)
"""
)

VOLUME_BY_OUTCOME_SQL = (
    REPORT_TABLES_SQL
    + VERIFIED_NAMES_CTES
    + """,
labelled AS (
  SELECT m.*, CASE WHEN m.outcome_code IS NOT NULL THEN coalesce(vn.name, m.outcome_name, m.outcome_code) END
           AS outcome_label
  FROM m LEFT JOIN vn ON vn.league_raw = m.league_raw AND vn.outcome_code = m.outcome_code
)
SELECT league, outcome_label, CAST(sum(trade_volume) AS BIGINT) AS volume
FROM labelled
WHERE trade_volume > 0 AND outcome_kind = 'team' AND league IS NOT NULL AND outcome_label IS NOT NULL
GROUP BY 1, 2 ORDER BY volume DESC, league, outcome_label
"""
)

# The columns the streaming market upsert returns.
MARKET_STREAM_SQL = (
    REPORT_TABLES_SQL
    + "SELECT business_date, symbol, trade_volume, settlement_price, status, source_file, source_row FROM m"
)
