"""Analytics over S, plus the verified display names harvested from it.

A settlement price resolves a contract: at or above 0.99 it paid YES, at or
below 0.01 it paid NO, anything between is a push (void).  The three report
views share these thresholds but label the buckets differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bucket labels of the split view and of the by-dimension view.
SPLIT_LABELS = ("$1.00 (YES resolved)", "$0.00 (NO resolved)", "$0.50 (push / void)", "unknown")
DIM_LABELS = ("YES ($1)", "NO ($0)", "push ($0.5)", "unknown")
DIMS = ("league", "market", "source", "league_group")

# The spread that ends a winning-margin market name: a space, perhaps a sign, and a number.
TRAILING_SPREAD = r" +[+-]?\d*\.?\d+ *$"
WINNER_MARKETS = ["WIN", "WTRN"]
MARGIN_MARKET = "MOVY"


def resolution(price: F.Column, labels: tuple[str, str, str, str]) -> F.Column:
    yes, no, push, unknown = labels
    return (
        F.when(price.isNull(), F.lit(unknown))
        .when(price >= 0.99, F.lit(yes))
        .when(price <= 0.01, F.lit(no))
        .otherwise(F.lit(push))
    )


def settlement_kpis(s: DataFrame) -> DataFrame:
    """Rows in total and by YES, NO and push; a null price counts only in the total."""
    p = F.col("settlement_price")
    return s.agg(
        F.count(F.lit(1)).alias("settled"),
        F.count_if(p >= 0.99).alias("yes"),
        F.count_if(p <= 0.01).alias("no"),
        F.count_if((p > 0.01) & (p < 0.99)).alias("push"),
    )


def settlement_split(s: DataFrame) -> DataFrame:
    """Row count per resolution bucket present."""
    return s.groupBy(resolution(F.col("settlement_price"), SPLIT_LABELS).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )


def settlement_by_dim(s: DataFrame, dim: str = "league") -> DataFrame:
    """Row count per observed (dimension value, resolution bucket)."""
    if dim not in DIMS:
        raise ValueError(f"dim must be one of {DIMS}")
    return (
        s.filter(F.col(dim).isNotNull())
        .groupBy(F.col(dim).alias("dim_value"), resolution(F.col("settlement_price"), DIM_LABELS).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def recent_settlements(s: DataFrame, n: int = 200) -> DataFrame:
    """The n latest rows by settlement time (nulls last), ties by date and symbol."""
    return (
        s.orderBy(F.col("settlement_ts").desc_nulls_last(), "report_date", "symbol")
        .limit(n)
        .select("settlement_ts", "report_date", "symbol", "market_name", "league", "market", "status", "settlement_price")
    )


def verified_names(s: DataFrame) -> DataFrame:
    """One display name per (league_raw, outcome_code), harvested from market names.

    Rows need an outcome code and a non-blank trimmed name.  Winner markets
    (WIN, WTRN) give the name of their last row in (report_date, source_file,
    source_row) order; the margin market (MOVY) gives its first row's name with
    the trailing spread removed.  A winner name always beats a margin name.
    """
    name = F.regexp_replace(F.col("market_name"), r"^\s+|\s+$", "")
    order = F.struct("report_date", "source_file", "source_row")
    usable = s.filter(F.col("outcome_code").isNotNull() & (F.col("outcome_code") != "") & (F.coalesce(name, F.lit("")) != ""))
    winner = F.col("market_raw").isin(WINNER_MARKETS)
    margin = F.col("market_raw") == MARGIN_MARKET
    margin_name = F.regexp_replace(F.regexp_replace(name, TRAILING_SPREAD, ""), r"^\s+|\s+$", "")
    picked = usable.filter(winner | margin).groupBy("league_raw", "outcome_code").agg(
        F.max_by(F.struct(name.alias("name"), F.col("market_raw").alias("market")), F.when(winner, order)).alias("w"),
        F.min_by(F.struct(margin_name.alias("name"), F.col("market_raw").alias("market")), F.when(margin, order)).alias("m"),
    )
    best = F.coalesce(F.col("w"), F.col("m"))
    return picked.select("league_raw", "outcome_code", best["name"].alias("name"), best["market"].alias("from_market"))


def attach_verified_names(m: DataFrame, names: DataFrame) -> DataFrame:
    """Add outcome_label (verified name, else heuristic name, else code) and name_verified."""
    vn = names.select(
        F.col("league_raw").alias("_vn_league"), F.col("outcome_code").alias("_vn_code"), F.col("name").alias("_vn_name")
    )
    # The names come out of an aggregation, so adaptive execution sees their
    # exact size at run time and broadcasts them when small, shuffles otherwise.
    joined = m.join(
        vn,
        (F.col("league_raw") == F.col("_vn_league")) & (F.col("outcome_code") == F.col("_vn_code")),
        "left",
    )
    label = F.when(
        F.col("outcome_code").isNotNull(),
        F.coalesce(F.col("_vn_name"), F.col("outcome_name"), F.col("outcome_code")),
    )
    return joined.withColumns(
        {"outcome_label": label, "name_verified": F.col("_vn_name").isNotNull()}
    ).drop("_vn_league", "_vn_code", "_vn_name")


def describe_contracts(t: DataFrame, names: DataFrame) -> DataFrame:
    """A readable description per distinct tape symbol: market, name or code, line."""
    # Market label, league, outcome and line are all read from the symbol, so
    # the distinct rows of these columns are one row per symbol; a distinct has
    # no aggregate buffer, so Spark hashes it rather than sorting every row.
    symbols = t.select("symbol", "market", "league_raw", "outcome_code", "line").distinct()
    vn = names.select(
        F.col("league_raw").alias("_vn_league"), F.col("outcome_code").alias("_vn_code"), F.col("name").alias("_vn_name")
    )
    joined = symbols.join(
        vn,
        (F.col("league_raw") == F.col("_vn_league")) & (F.col("outcome_code") == F.col("_vn_code")),
        "left",
    )
    who = F.when(
        F.col("outcome_code").isNotNull() & (F.col("outcome_code") != ""),
        F.coalesce(F.col("_vn_name"), F.col("outcome_code")),
    )
    line = F.when(F.col("line").isNotNull(), F.format_string("%.1f", F.col("line")))
    description = F.concat_ws(" ", F.col("market"), who, line)
    return joined.select("symbol", description.alias("description"))
