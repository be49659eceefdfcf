"""Published breakdown jobs: daily, weekly and pivoted league totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapestry.operators import breakdown as bd
from tapestry.plans.report_sql import REPORT_TABLES_SQL
from tapestry.plans.tables import ReportTables


def daily_league_breakdown(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Contracts and both dollar notionals traded per day per league (the flagship report)."""
    daily = bd.daily_league_breakdown(ReportTables(spark, landing_dir).market)
    return daily.orderBy("date", "league")


DAILY_LEAGUE_BREAKDOWN_SQL = (
    REPORT_TABLES_SQL
    + """
SELECT business_date AS date, league_raw AS league,
       CAST(coalesce(sum(trade_volume), 0) AS BIGINT) AS contracts,
       CAST(round(coalesce(sum(notional_at_price), 0), 2) AS DOUBLE) AS notional,
       CAST(round(coalesce(sum(max_notional), 0), 2) AS DOUBLE) AS max_notional
FROM m GROUP BY 1, 2
"""
)


def weekly_league_breakdown(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The daily league breakdown re-summed into Monday-labelled weeks."""
    daily = bd.daily_league_breakdown(ReportTables(spark, landing_dir).market)
    return bd.weekly_league_breakdown(daily).orderBy("week", "league")


WEEKLY_LEAGUE_BREAKDOWN_SQL = (
    REPORT_TABLES_SQL
    + """,
daily AS (
  SELECT business_date AS date, league_raw AS league,
         CAST(coalesce(sum(trade_volume), 0) AS BIGINT) AS contracts,
         CAST(round(coalesce(sum(notional_at_price), 0), 2) AS DOUBLE) AS notional,
         CAST(round(coalesce(sum(max_notional), 0), 2) AS DOUBLE) AS max_notional
  FROM m GROUP BY 1, 2
)
SELECT CAST(date_trunc('week', date) AS DATE) AS week, league,
       CAST(sum(contracts) AS BIGINT) AS contracts, round(sum(notional), 2) AS notional,
       round(sum(max_notional), 2) AS max_notional
FROM daily GROUP BY 1, 2
"""
)


def league_pivot(
    spark: SparkSession, landing_dir: str, grain: str = "day", measure: str = "contracts"
) -> DataFrame:
    """Day-or-week by league matrix of one measure in long form, with a Total column."""
    daily = bd.daily_league_breakdown(ReportTables(spark, landing_dir).market)
    if grain == "week":
        source, period = bd.weekly_league_breakdown(daily), "week"
    else:
        source, period = daily, "date"
    return bd.league_pivot(source, period, measure)


LEAGUE_PIVOT_SQL = (
    REPORT_TABLES_SQL
    + """,
daily AS (
  SELECT business_date AS period, coalesce(league_raw, '') AS league,
         CAST(coalesce(sum(trade_volume), 0) AS DOUBLE) AS value
  FROM m GROUP BY business_date, league_raw
),
cells AS (SELECT period, league, sum(value) AS value FROM daily GROUP BY 1, 2),
periods AS (SELECT DISTINCT period FROM cells),
leagues AS (SELECT DISTINCT league FROM cells)
SELECT p.period, l.league, coalesce(c.value, 0.0) AS value
FROM periods p CROSS JOIN leagues l LEFT JOIN cells c ON c.period = p.period AND c.league = l.league
UNION ALL
SELECT period, 'Total' AS league, round(sum(value), 2) AS value FROM cells GROUP BY period
"""
)
