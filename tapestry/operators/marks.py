"""Contracts valued at their last known price, on days without a trade too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapestry.functions.clean import MONEY_TYPE, PRICE_TYPE

# Markets in which exactly one of an event's outcomes wins.
WINNER_MARKETS = ["WIN", "WTRN"]


def with_marks(market: DataFrame) -> DataFrame:
    """Add `mark`, the row's price or else the latest earlier one of its symbol.

    A symbol has one row a day, so the ordered rows of a symbol are few.  Rows without a
    symbol belong to unknown contracts and have only their own price.
    """
    so_far = Window.partitionBy("symbol").orderBy("business_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("settlement_price", ignorenulls=True).over(so_far)
    return market.withColumn("mark", F.when(F.col("symbol") == "", F.col("settlement_price")).otherwise(latest))


def open_interest_value(market: DataFrame) -> DataFrame:
    """Open contracts per day and league, and what they are worth at their marks.

    `carried_interest` counts contracts marked at an earlier day's price, and
    `unmarked_interest` those that never had a price, which add no value.
    """
    held = F.coalesce("open_interest", F.lit(0)).cast("bigint")
    rows = with_marks(market.select("business_date", "symbol", "league_raw", "settlement_price", held.alias("held")))
    of = lambda chosen: F.sum(F.when(chosen, F.col("held")).otherwise(0))
    worth = F.sum((F.col("held").cast("decimal(20,0)") * F.col("mark")).cast(MONEY_TYPE))
    return rows.groupBy("business_date", "league_raw").agg(
        F.sum("held").alias("open_interest"),
        of(F.col("settlement_price").isNull() & F.col("mark").isNotNull()).alias("carried_interest"),
        of(F.col("mark").isNull()).alias("unmarked_interest"),
        F.coalesce(worth, F.lit(0)).cast(MONEY_TYPE).alias("value"),
    )


def event_probabilities(market: DataFrame) -> DataFrame:
    """Each outcome's share of the summed marks of its event on that day.

    Prices of all outcomes rarely sum to a dollar; their shares do sum to one.  An
    event-day on which some outcome has no mark yet has no probabilities.
    """
    one_wins = F.col("market_raw").isin(WINNER_MARKETS) & (F.col("outcome_code") != "")
    rows = with_marks(market.filter(one_wins & F.col("line").isNull() & F.col("unparsed_tokens").isNull()))
    event = Window.partitionBy("business_date", "league_raw", "market_raw", "source_raw", "event_id")
    rows = rows.withColumns(
        {
            "outcomes": F.count(F.lit(1)).over(event),
            "priced": F.count("mark").over(event),
            "price_sum": F.sum("mark").over(event).cast(MONEY_TYPE),
        }
    )
    complete = (F.col("priced") == F.col("outcomes")) & (F.col("price_sum") != 0)
    share = F.when(complete, F.col("mark").cast("double") / F.col("price_sum").cast("double"))
    return rows.select(
        "business_date",
        "symbol",
        "league_raw",
        "event_id",
        "outcome_code",
        "outcomes",
        F.col("mark").cast(PRICE_TYPE).alias("price"),
        "price_sum",
        share.alias("probability"),
    )
