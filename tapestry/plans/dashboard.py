"""Recompute every dashboard panel for one filter selection.

The selection (date range and code lists) is applied to M, S and T alike, as
the dashboard's sidebar does; novelty panels ignore it.  Each panel is a lazy
DataFrame.  :func:`dashboard_refresh` flattens all panels into one long frame
(panel, item, metric, value) that a front end can cache and slice.  Panels read M, S
and T from the store.  From landed rows they are built once and checkpointed to the
session's checkpoint folder (reliable storage, so a lost executor does not force a
rebuild).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tapestry.operators import market as mk
from tapestry.operators import settlements as st
from tapestry.operators import trades as tr
from tapestry.plans.tables import ReportTables
from tapestry.session import checkpoint_dir


def _outcome_volume(labelled: DataFrame, kind: str) -> DataFrame:
    """Traded volume per league and outcome label of teams or players."""
    rows = labelled.filter((F.col("trade_volume") > 0) & (F.col("outcome_kind") == kind) & F.col("outcome_label").isNotNull())
    return rows.groupBy("league", "outcome_label").agg(F.sum("trade_volume").alias("volume"))


def dashboard_panels(
    market: DataFrame,
    settlements: DataFrame,
    trades: DataFrame,
    code_labels: DataFrame,
    start=None,
    end=None,
    leagues=None,
    markets=None,
    sources=None,
    statuses=None,
    freq: str = "day",
) -> dict[str, DataFrame]:
    m = mk.filter_rows(market, "business_date", start, end, leagues, markets, sources, statuses)
    s = mk.filter_rows(settlements, "report_date", start, end, leagues, markets, sources)
    t = mk.filter_rows(trades, "report_date", start, end, leagues, markets, sources)
    names = st.verified_names(settlements)
    labelled = st.attach_verified_names(m, names)
    span = market.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi")).first()
    text = lambda df, column: df.withColumn(column, F.col(column).cast("string"))
    novelty = mk.new_leagues(market, code_labels)
    return {
        "market_kpis": mk.market_kpis(m),
        "fill_rate": mk.fill_rate(m),
        "volume_hhi": mk.volume_hhi(m),
        "volume_per_event": mk.volume_per_event(m),
        "market_time_series": mk.market_time_series(m, freq),
        "mix_league": mk.mix_over_time(m, "league", freq),
        "mix_market": mk.mix_over_time(m, "market", freq),
        "mix_totals_league": mk.mix_totals(m, "league"),
        "line_distribution": mk.line_distribution(m),
        "settled_volume_split": mk.settled_volume_split(m),
        "top_events": mk.top_events(m),
        "top_contracts": mk.top_contracts(m),
        "team_volume": _outcome_volume(labelled, "team"),
        "player_volume": _outcome_volume(labelled, "player"),
        "concentration": text(mk.concentration_curve(m), "rank"),
        "top_k_share": text(mk.top_k_share(m), "k"),
        "run_rate": mk.annualized_run_rate(m, start or span.lo, end or span.hi),
        "new_leagues": novelty.select("league_raw", "first_date", *(F.col(c).cast("int").alias(c) for c in ("known_label", "debut_latest", "alert"))),
        "trade_kpis": tr.trade_kpis(t),
        "trade_time_series": tr.trade_time_series(t, freq),
        "trades_by_hour": tr.trades_by_hour(t),
        "contract_vwap": tr.contract_vwap(t),
        "top_symbols": tr.top_symbols(t),
        "trade_sizes": tr.trade_size_distribution(t),
        "settlement_kpis": st.settlement_kpis(s),
        "settlement_split": st.settlement_split(s),
        "settlement_by_league": st.settlement_by_dim(s, "league"),
        "recent_settlements": st.recent_settlements(s),
    }


def flatten(panel: str, df: DataFrame) -> DataFrame:
    """Long form of one panel: numeric columns become (metric, value) per row."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    keys = [c for c in df.columns if c not in numeric]
    item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in keys]) if keys else F.lit("")
    cells = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numeric])
    return df.select(F.lit(panel).alias("panel"), item.alias("item"), F.explode(cells).alias("c")).select(
        "panel", "item", "c.metric", "c.value"
    )


def dashboard_refresh(spark: SparkSession, landing_dir: str, **selection) -> DataFrame:
    """All panels for one selection (default: everything), flattened to one frame."""
    rt = ReportTables(spark, landing_dir)
    tables = [rt.market, rt.settlements, rt.trades]
    if not rt.store:
        checkpoint_dir(spark)
        tables = [t.checkpoint() for t in tables]
    panels = dashboard_panels(*tables, rt.landing.code_labels, **selection)
    out = None
    for name, df in panels.items():
        flat = flatten(name, df)
        out = flat if out is None else out.unionByName(flat)
    return out
