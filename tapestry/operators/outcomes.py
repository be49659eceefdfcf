"""What contracts settled at: trades valued by it, how honest their prices were, and results of games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapestry.functions.clean import MONEY_TYPE
from tapestry.functions.symbols import with_decoded_symbol
from tapestry.operators.ingest import computed_once

# Settlement prices from which a contract counts as resolved YES, and up to which as NO.
YES, NO = 0.99, 0.01


def latest_settlements(settlements: DataFrame, *columns: str) -> DataFrame:
    """One row per symbol: settlement_date, settlement_price and `columns` of its latest report."""
    kept = ["settlement_price", *columns]
    latest = settlements.filter(F.col("symbol") != "").groupBy("symbol").agg(F.max_by(F.struct("report_date", *kept), "report_date").alias("s"))
    return latest.select("symbol", F.col("s.report_date").alias("settlement_date"), *[F.col(f"s.{c}").alias(c) for c in kept])


def _resolved() -> F.Column:
    """Whether the contract resolved YES; null where its settlement price decides neither."""
    return F.when(F.col("settlement_price") >= YES, True).when(F.col("settlement_price") <= NO, False)


def settle_trades(trades: DataFrame, settlements: DataFrame) -> DataFrame:
    """Every trade with its contract's latest settlement: cost, payout and the buyer's profit.

    Settlements are reduced to one row per symbol before the join.  A few of them are
    broadcast; against many, the trades are shuffled by symbol, and adaptive execution
    splits a symbol that holds a large share of the tape over several tasks.  A trade
    without a symbol has no settlement.
    """
    # Without this hint the join would keep the grouping's partitions, and such a join is not split.
    latest = latest_settlements(settlements).hint("rebalance")
    rows = trades.select("source_file", "source_row", "report_date", "symbol", "league_raw", "price", "quantity").join(latest, "symbol", "left")
    value = lambda price: (F.col("quantity").cast("decimal(20,0)") * F.col(price)).cast(MONEY_TYPE)
    state = F.when(F.col("settlement_date").isNull(), "open").when(F.col("settlement_price").isNull(), "unpriced").otherwise("settled")
    return rows.withColumns({"state": state, "cost": value("price"), "payout": value("settlement_price")}).withColumn(
        "profit", (F.col("payout") - F.col("cost")).cast(MONEY_TYPE)
    )


def price_calibration(settled: DataFrame) -> DataFrame:
    """Per league and tenth of price, how often the contracts bought there resolved YES.

    Takes the rows of :func:`settle_trades`.  Counts trades with a price from 0 to 1 and a
    positive quantity whose contract resolved YES or NO; means are weighted by quantity.
    """
    bought = settled.filter((F.col("state") == "settled") & F.col("price").between(0, 1) & (F.col("quantity") > 0))
    outcome = F.when(F.col("settlement_price") >= YES, 1).when(F.col("settlement_price") <= NO, 0)
    price = F.col("price").cast("decimal(5,4)")
    # A price of 1 belongs to the last band.
    band = (F.least(F.floor(price * 10), F.lit(9)) / 10).cast("decimal(2,1)")
    bought = bought.select("league_raw", band.alias("band"), price.alias("price"), F.col("quantity").cast("decimal(20,0)").alias("quantity"), outcome.alias("outcome"))
    error = (F.col("price") - F.col("outcome")).cast("decimal(5,4)")
    mean = lambda x: F.sum(x * F.col("quantity")).cast("double") / F.sum("quantity").cast("double")
    return bought.filter("outcome is not null").groupBy("league_raw", "band").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").cast("bigint").alias("contracts"),
        mean(F.col("price")).alias("avg_price"),
        mean(F.col("outcome")).alias("yes_share"),
        mean(error * error).alias("brier"),
    )


def line_results(settlements: DataFrame) -> DataFrame:
    """How far each game's total or margin got, from contracts on reaching a line.

    The result reached every line that settled YES (`at_least` is the highest) and stayed
    below every line that settled NO (`below` is the lowest).  Where these cross, the
    settlements contradict each other.
    """
    latest = latest_settlements(settlements.filter(F.col("line").isNotNull()))
    rows = with_decoded_symbol(latest.select("symbol", _resolved().alias("reached")).filter("reached is not null"))
    found = rows.filter(F.col("threshold_op") == "GTE").groupBy("league_raw", "market_raw", "source_raw", "event_id", "outcome_code").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.max(F.when(F.col("reached"), F.col("line"))).alias("at_least"),
        F.min(F.when(~F.col("reached"), F.col("line"))).alias("below"),
    )
    return found.withColumn("contradictory", F.coalesce(F.col("at_least") >= F.col("below"), F.lit(False)))


def market_call_times(trades: DataFrame, settlements: DataFrame) -> DataFrame:
    """When each contract's price came to the right side of one half for good.

    The last wrong trade of each contract is found first and joined back.  Both joins may split
    a heavily traded contract over several tasks, and all sums begin before their shuffles.
    """
    priced = computed_once(trades.select("symbol", "transaction_ts", "price")).dropna(subset=["price", "transaction_ts"])
    latest = latest_settlements(settlements, "settlement_ts").withColumn("resolved_yes", _resolved()).filter("resolved_yes is not null")
    wrong = F.when(F.col("resolved_yes"), F.col("price") <= 0.5).otherwise(F.col("price") >= 0.5)
    judged = priced.join(latest.hint("rebalance"), "symbol").select("symbol", "transaction_ts", "resolved_yes", "settlement_ts", wrong.alias("wrong"))
    turns = judged.groupBy("symbol").agg(F.max(F.when(F.col("wrong"), F.col("transaction_ts"))).alias("last_wrong"))
    later = F.col("last_wrong").isNull() | (F.col("transaction_ts") > F.col("last_wrong"))
    calls = judged.join(turns.hint("rebalance"), "symbol").groupBy("symbol", "resolved_yes", "last_wrong", "settlement_ts").agg(
        F.count(F.lit(1)).alias("trades"), F.min(F.when(later, F.col("transaction_ts"))).alias("called_at")
    )
    lead = F.col("settlement_ts") - F.col("called_at")
    part = lambda unit: F.extract(F.lit(unit), lead)
    seconds = part("DAY") * 86_400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")
    hours = (seconds * 1_000_000).cast("double") / 3.6e9
    return calls.select("symbol", "resolved_yes", "trades", "last_wrong", "called_at", "settlement_ts", hours.alias("lead_hours"))
