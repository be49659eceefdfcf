"""Analytics over T, the trade tape.

Every row is an execution, identical fills included.  VWAP is
sum(price x quantity) / sum(quantity); a trade without a price adds nothing to
the numerator but its quantity stays in the denominator.  First and last
prices are positional: rows are ordered by (transaction time, nulls last,
source file, source line) and the price is returned as it is, null included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapestry.functions.clean import MONEY_TYPE
from tapestry.functions.periods import period_of
from tapestry.functions.symbols import with_decoded_symbol
from tapestry.operators.ingest import computed_once
from tapestry.operators.market import zero_filled
from tapestry.operators.ranking import number_rows

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _vwap(price: str = "price", qty: str = "quantity") -> F.Column:
    priced = F.sum(F.when(F.col(price).isNotNull(), F.col(price) * F.col(qty).cast("decimal(20,0)")))
    total = F.sum(qty)
    return F.when(total != 0, F.coalesce(priced, F.lit(0)).cast("double") / total.cast("double"))


# Above any line number of a file.
_ROWS = 10**15


def _moment(ts: str = "transaction_ts") -> F.Column:
    """A wall-clock time in microseconds, exactly."""
    minutes = (F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.expr(f"extract(SECOND FROM {ts})") * 1_000_000).cast("bigint")


def _placed(moment: F.Column) -> F.Column:
    """Order of a file's lines by time and line, in one number.

    Numbers have a fixed width, so aggregates over them are hashed; with text in the key
    all trades would be sorted.
    """
    return (moment.cast("decimal(38,0)") * F.lit(_ROWS).cast("decimal(16,0)") + F.col("source_row")).cast("decimal(38,0)")


def _first_and_last(place: str) -> dict[str, F.Column]:
    """Within a file: the first and last price and their places."""
    return {
        "_first": F.min_by("price", place),
        "_first_at": F.min(place),
        "_last": F.max_by("price", place),
        "_last_at": F.max(place),
    }


def _over_files(end: str) -> F.Column:
    """The first or last price of several files: by time, then by file name."""
    at = F.struct(F.expr(f"_{end}_at DIV {_ROWS}"), "source_file")
    at = F.when(F.col(f"_{end}_at").isNotNull(), at)
    return F.min_by("_first", at) if end == "first" else F.max_by("_last", at)


def trade_kpis(t: DataFrame) -> DataFrame:
    """trades, contracts, vwap, avg_size, distinct_symbols and notional over the tape."""
    agg = t.agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("contracts"),
        _vwap().alias("vwap"),
        F.count_distinct("symbol").alias("distinct_symbols"),
        F.coalesce(F.sum("notional_at_price"), F.lit(0)).cast(MONEY_TYPE).alias("notional"),
    )
    return agg.select(
        "trades",
        "contracts",
        "vwap",
        F.when(F.col("trades") > 0, F.col("contracts") / F.col("trades")).alias("avg_size"),
        "distinct_symbols",
        "notional",
    )


def trade_time_series(t: DataFrame, freq: str = "day") -> DataFrame:
    """Trades, contracts and notional per period of report_date, zero-filled."""
    money = MONEY_TYPE.simpleString()
    series = t.groupBy(period_of("report_date", freq).alias("period")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("contracts"),
        F.coalesce(F.sum("notional_at_price"), F.lit(0)).cast(MONEY_TYPE).alias("notional"),
    )
    return zero_filled(series, "period", freq, {"trades": "bigint", "contracts": "bigint", "notional": money})


def trades_by_hour(t: DataFrame) -> DataFrame:
    """Trades and contracts by wall-clock hour of day; idle hours are absent."""
    return (
        computed_once(t)
        .filter(F.col("transaction_ts").isNotNull())
        .groupBy(F.hour("transaction_ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("quantity").cast("bigint").alias("contracts"))
        .orderBy("hour")
    )


def contract_vwap(t: DataFrame, n: int = 25) -> DataFrame:
    """Per-symbol trades, contracts, VWAP, price range, first and last price; top n.

    Trades are first reduced per symbol and file, in every task before the shuffle, so
    a symbol that holds a large share of the tape sends few rows.
    """
    # Trades without a time come last.
    moment = F.coalesce(_moment(), F.lit(9 * 10**18))
    per_file = t.withColumn("_place", _placed(moment)).groupBy("symbol", "league_raw", "market", "source_file").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").alias("contracts"),
        F.sum(F.col("price") * F.col("quantity").cast("decimal(20,0)")).alias("paid"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *(c.alias(name) for name, c in _first_and_last("_place").items()),
    )
    vwap = F.coalesce(F.sum("paid"), F.lit(0)).cast("double") / F.sum("contracts").cast("double")
    per_symbol = per_file.groupBy("symbol").agg(
        F.any_value("league_raw").alias("league_raw"),
        F.any_value("market").alias("market"),
        F.sum("trades").alias("trades"),
        F.coalesce(F.sum("contracts"), F.lit(0)).cast("bigint").alias("contracts"),
        F.when(F.sum("contracts") != 0, vwap).alias("vwap"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        _over_files("first").alias("first_price"),
        _over_files("last").alias("last_price"),
    )
    return per_symbol.orderBy(F.col("contracts").desc(), "symbol").limit(n).select(
        "symbol",
        "league_raw",
        "market",
        "trades",
        "contracts",
        "vwap",
        "min_price",
        "max_price",
        "first_price",
        "last_price",
    )


def price_bars(t: DataFrame, minutes: int = 60) -> DataFrame:
    """Open, high, low, close, VWAP, trades and contracts per symbol and bar of `minutes`.

    Bars start at wall-clock midnight; trades without a time are in none, and a bar
    without trades has no row.  A trade without a price counts only as trade and volume.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError("minutes must divide a day of 1440")
    of_day = F.hour("transaction_ts") * 60 + F.minute("transaction_ts")
    into = F.make_dt_interval(mins=(F.floor(of_day / minutes) * minutes).cast("int"))
    start = F.to_date("transaction_ts").cast("timestamp_ntz") + into
    amount = F.col("quantity").cast("decimal(20,0)")
    timed = computed_once(t).filter(F.col("transaction_ts").isNotNull()).withColumns(
        {"bar_start": start, "_place": F.when(F.col("price").isNotNull(), _placed(_moment()))}
    )
    per_file = timed.groupBy("symbol", "bar_start", "source_file").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").alias("contracts"),
        F.sum(F.col("price") * amount).alias("paid"),
        F.sum(F.when(F.col("price").isNotNull(), amount)).alias("priced"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        *(c.alias(name) for name, c in _first_and_last("_place").items()),
    )
    return per_file.groupBy("symbol", "bar_start").agg(
        _over_files("first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        _over_files("last").alias("close"),
        F.when(F.sum("priced") != 0, F.sum("paid").cast("double") / F.sum("priced").cast("double")).alias("vwap"),
        F.sum("trades").alias("trades"),
        F.sum("contracts").cast("bigint").alias("contracts"),
    )


def trade_size_distribution(t: DataFrame) -> DataFrame:
    """Number of trades per exact quantity (0 and negatives included)."""
    return t.groupBy("quantity").agg(F.count(F.lit(1)).alias("trades")).orderBy("quantity")


def top_symbols(t: DataFrame, n: int = 30) -> DataFrame:
    """Top n symbols by total traded quantity."""
    return (
        t.groupBy("symbol")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("contracts"), F.count(F.lit(1)).alias("trades"))
        .orderBy(F.col("contracts").desc(), "symbol")
        .limit(n)
    )


def price_path(t: DataFrame, symbol: str) -> DataFrame:
    """One symbol's timed trades in time order, numbered from 1.

    The numbering is distributed (see :mod:`tapestry.operators.ranking`), so a
    symbol with a great many trades is never gathered into one task.
    """
    rows = t.filter((F.col("symbol") == symbol) & F.col("transaction_ts").isNotNull()).select(
        "transaction_ts", "price", "quantity", "report_date", "source_file", "source_row"
    )
    numbered = number_rows(rows, [F.col("transaction_ts"), F.col("source_file"), F.col("source_row")], "seq")
    return numbered.select("seq", "transaction_ts", "price", "quantity", "report_date")


def approx_trade_size_quantiles(t: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of contracts per trade; rank error at most N / accuracy."""
    agg = t.agg(
        F.percentile_approx("quantity", list(QUANTILES), accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return agg.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("values").alias("value"))).alias("q"), "n").select(
        F.col("q.p").alias("p"), F.col("q.value").cast("bigint").alias("value"), "n"
    )


def approx_distinct_symbols_daily(t: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per report date (HyperLogLog++), with exact trade counts."""
    return t.groupBy("report_date").agg(
        F.approx_count_distinct("symbol", rsd).alias("symbols"), F.count(F.lit(1)).alias("trades")
    )


def daily_league_volume(t: DataFrame) -> DataFrame:
    """Trades, contracts and notional per (report_date, league_raw), null league kept."""
    return t.groupBy("report_date", "league_raw").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("contracts"),
        F.coalesce(F.sum("notional_at_price"), F.lit(0)).cast(MONEY_TYPE).alias("notional"),
    )


def symbol_lifecycle(market: DataFrame, trades: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per symbol: when it was listed, traded and settled, with day and trade counts.

    The three tables are projected onto one shape (each fills only its own
    columns) and unioned, then grouped by symbol once.  Spark reduces each task
    to one row per symbol before the single shuffle, so a symbol with a great
    many trades or listings sends one row per task, and no join is needed.  A
    symbol seen in any table appears once; counts it lacks are 0 and dates it
    lacks are null.  ``days_to_settle`` counts days from its first listing to
    its first settlement report.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    no_date, no_count = F.lit(None).cast("date"), F.lit(None).cast("bigint")

    def shaped(df: DataFrame, listed, traded_day, traded, quantity, settled) -> DataFrame:
        return df.select(
            "symbol",
            listed.alias("_listed"),
            F.when(listed.isNotNull(), one).otherwise(zero).alias("_listed_n"),
            traded_day.alias("_traded_day_n"),
            traded.alias("_traded"),
            F.when(traded.isNotNull(), one).otherwise(zero).alias("_trades_n"),
            quantity.alias("_quantity"),
            settled.alias("_settled"),
            F.when(settled.isNotNull(), one).otherwise(zero).alias("_settled_n"),
        )

    rows = (
        shaped(
            market,
            F.col("business_date"),
            F.when(F.col("trade_volume") > 0, one).otherwise(zero),
            no_date,
            no_count,
            no_date,
        )
        .unionByName(shaped(trades, no_date, zero, F.col("report_date"), F.col("quantity").cast("bigint"), no_date))
        .unionByName(shaped(settlements, no_date, zero, no_date, no_count, F.col("report_date")))
    )
    per_symbol = rows.groupBy("symbol").agg(
        F.min("_listed").alias("first_listed"),
        F.max("_listed").alias("last_listed"),
        F.sum("_listed_n").alias("days_listed"),
        F.sum("_traded_day_n").alias("days_traded"),
        F.min("_traded").alias("first_traded"),
        F.max("_traded").alias("last_traded"),
        F.sum("_trades_n").alias("trades"),
        F.coalesce(F.sum("_quantity"), zero).alias("contracts"),
        F.min("_settled").alias("first_settled"),
        F.sum("_settled_n").alias("settlements"),
    )
    # League and event are decoded from the symbol, so they are added to the one
    # row per symbol; the aggregate then keeps only fixed-width buffers (dates and
    # counts), which Spark hashes instead of sorting every row first.
    decoded = with_decoded_symbol(per_symbol, "symbol")
    return decoded.select(
        "symbol",
        "league_raw",
        "event_id",
        "first_listed",
        "last_listed",
        "days_listed",
        "days_traded",
        "first_traded",
        "last_traded",
        "trades",
        "contracts",
        "first_settled",
        "settlements",
        F.datediff("first_settled", "first_listed").alias("days_to_settle"),
    )
