"""Analytics over M, the daily contract table.

Volume counts contracts, not dollars; a row is one contract on one day, so
``listed`` and ``distinct_traded`` count contract-days, open interest adds up
across days, and an event is ``event_id`` alone except in :func:`top_events`,
where it is (league, event_id).  "Traded" means ``trade_volume > 0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapestry.functions.clean import MONEY_TYPE, strip
from tapestry.functions.periods import period_of, period_step



def traded() -> F.Column:
    """A contract-day traded when its volume is positive."""
    return F.col("trade_volume") > 0

DIM_COLUMNS = ("league", "market", "source", "league_group")
VALUE_COLUMNS = ("trade_volume", "notional_at_price", "max_notional")


def _zero(dtype: str = "bigint") -> F.Column:
    return F.lit(0).cast(dtype)


def _sum0(c: str, dtype: str = "bigint") -> F.Column:
    return F.coalesce(F.sum(c), _zero(dtype)).cast(dtype)


def filter_rows(
    df: DataFrame,
    date_col: str,
    start=None,
    end=None,
    leagues=None,
    markets=None,
    sources=None,
    statuses=None,
) -> DataFrame:
    """Inclusive date range AND membership lists; a null or empty list means no filter."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    for col, values in (
        ("league_raw", leagues),
        ("market_raw", markets),
        ("source_raw", sources),
        ("status", statuses),
    ):
        if values:
            cond = cond & F.col(col).isin(list(values))
    return df.filter(cond)


def market_kpis(m: DataFrame) -> DataFrame:
    """One row of headline totals; empty input gives zeros."""
    return m.agg(
        _sum0("trade_volume").alias("contracts"),
        _sum0("notional_at_price", MONEY_TYPE.simpleString()).alias("notional"),
        _sum0("max_notional", MONEY_TYPE.simpleString()).alias("max_notional"),
        _sum0("open_interest").alias("open_interest"),
        F.count(F.lit(1)).alias("listed"),
        F.count_if(traded()).alias("distinct_traded"),
        F.count_distinct(F.when(traded(), F.col("event_id"))).alias("distinct_events"),
        F.count_distinct(F.when(traded(), F.col("league_raw"))).alias("leagues_active"),
    )


def calendar(df: DataFrame, period_col: str, freq: str) -> DataFrame:
    """Every period label from the first to the last one present in `df`."""
    bounds = df.agg(F.min(period_col).alias("lo"), F.max(period_col).alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(period_step(freq)))).alias(period_col)
    )


def zero_filled(series: DataFrame, period_col: str, freq: str, fills: dict[str, str]) -> DataFrame:
    """`series` with a row for every period between its first and last, missing ones zero."""
    filled = calendar(series, period_col, freq).join(series, period_col, "left")
    return filled.select(
        period_col,
        *[F.coalesce(F.col(c), _zero(t)).alias(c) for c, t in fills.items()],
    )


def market_time_series(m: DataFrame, freq: str = "day") -> DataFrame:
    """Per period: contracts, notionals, open interest, listed and traded rows, zero-filled."""
    money = MONEY_TYPE.simpleString()
    series = m.groupBy(period_of("business_date", freq).alias("period")).agg(
        _sum0("trade_volume").alias("contracts"),
        _sum0("notional_at_price", money).alias("notional"),
        _sum0("max_notional", money).alias("max_notional"),
        _sum0("open_interest").alias("open_interest"),
        F.count(F.lit(1)).alias("listed"),
        F.count_if(traded()).alias("traded"),
    )
    fills = {
        "contracts": "bigint",
        "notional": money,
        "max_notional": money,
        "open_interest": "bigint",
        "listed": "bigint",
        "traded": "bigint",
    }
    return zero_filled(series, "period", freq, fills)


def _check(dim: str, value: str) -> None:
    if dim not in DIM_COLUMNS:
        raise ValueError(f"dim must be one of {DIM_COLUMNS}")
    if value not in VALUE_COLUMNS:
        raise ValueError(f"value must be one of {VALUE_COLUMNS}")


def mix_over_time(m: DataFrame, dim: str = "league", freq: str = "day", value: str = "trade_volume") -> DataFrame:
    """One measure by period and one labelled dimension; observed pairs only."""
    _check(dim, value)
    return (
        m.filter(F.col(dim).isNotNull())
        .groupBy(period_of("business_date", freq).alias("period"), F.col(dim).alias("dim_value"))
        .agg(F.sum(F.col(value).cast(MONEY_TYPE)).cast(MONEY_TYPE).alias("value"))
    )


def mix_share(mix: DataFrame) -> DataFrame:
    """Each mix value as a fraction of its period's total (null when that total is 0)."""
    totals = mix.groupBy("period").agg(F.sum("value").alias("_total"))
    return mix.join(totals, "period").select(
        "period",
        "dim_value",
        "value",
        F.when(F.col("_total") != 0, (F.col("value") / F.col("_total")).cast("double")).alias("share"),
    )


def mix_totals(m: DataFrame, dim: str = "league", value: str = "trade_volume") -> DataFrame:
    """A measure summed over the whole range by one dimension, largest first."""
    _check(dim, value)
    return (
        m.filter(F.col(dim).isNotNull())
        .groupBy(F.col(dim).alias("dim_value"))
        .agg(F.sum(F.col(value).cast(MONEY_TYPE)).cast(MONEY_TYPE).alias("value"))
        .orderBy(F.col("value").desc(), "dim_value")
    )


def line_distribution(m: DataFrame) -> DataFrame:
    """Volume by (market code, threshold line) for every row with a line, traded or not."""
    return (
        m.filter(F.col("line").isNotNull() & F.col("market_raw").isNotNull())
        .groupBy("market_raw", "line")
        .agg(_sum0("trade_volume").alias("volume"))
        .orderBy("market_raw", "line")
    )


def fill_rate(m: DataFrame) -> DataFrame:
    """Share of listed contract-days that traded; 0 when nothing is listed."""
    agg = m.agg(F.count(F.lit(1)).alias("listed"), F.count_if(traded()).alias("traded"))
    return agg.select(
        "listed",
        "traded",
        F.coalesce(F.try_divide(F.col("traded").cast("double"), F.col("listed")), F.lit(0.0)).alias("fill_rate"),
    )


def volume_hhi(m: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of traded volume over contract-days, 0 to 1.

    One pass: sum(v^2) / sum(v)^2, in exact decimals, which equals the sum of
    squared shares without a second scan for the total.
    """
    v = F.col("trade_volume").cast("decimal(38,0)")
    agg = m.filter(traded()).agg(
        F.count(F.lit(1)).alias("n_traded"),
        F.sum(v * v).alias("_sq"),
        F.sum(v).alias("_total"),
    )
    return agg.select(
        "n_traded",
        F.when(
            F.col("_total") > 0,
            F.col("_sq").cast("double") / (F.col("_total").cast("double") * F.col("_total").cast("double")),
        ).alias("hhi"),
    )


def volume_per_event(m: DataFrame) -> DataFrame:
    """Mean volume per traded contract-day and mean total volume per event id.

    Traded rows are first summed per event id (null ids form their own group),
    then one global aggregate derives both means from those per-event sums.
    """
    per_event = m.filter(traded()).groupBy("event_id").agg(
        F.sum("trade_volume").alias("v"), F.count(F.lit(1)).alias("rows")
    )
    has_event = F.col("event_id").isNotNull()
    return per_event.agg(
        (F.sum("v").cast("double") / F.sum("rows")).alias("avg_per_row"),
        F.count_if(has_event).alias("events"),
        F.avg(F.when(has_event, F.col("v").cast("double"))).alias("avg_per_event"),
    )


YES = "$1.00 (YES resolved)"
NO = "$0.00 (NO resolved)"


def settled_volume_split(m: DataFrame) -> DataFrame:
    """Volume of rows with status exactly 'Settled' and a price, by resolution bucket."""
    p = F.col("settlement_price")
    bucket = F.when(p >= 0.99, F.lit(YES)).when(p <= 0.01, F.lit(NO)).otherwise(F.lit("other"))
    return (
        m.filter((F.col("status") == "Settled") & p.isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(_sum0("trade_volume").alias("volume"))
    )


def annualized_run_rate(
    m: DataFrame,
    start=None,
    end=None,
    basis: str = "notional",
    benchmark_a: float = 1_000_000_000.0,
    benchmark_b: float = 2_300_000_000.0,
) -> DataFrame:
    """Daily average and x365 run rate of three measures over an inclusive range.

    The day count is the selected range (at least 1), not the days with data; an end that
    is not given is M's own first or last date.
    pct_a and pct_b compare the basis measure's annual figure with two yearly
    benchmarks, in percent.
    """
    if basis not in ("notional", "max_notional"):
        raise ValueError("basis must be 'notional' or 'max_notional'")
    rows = filter_rows(m, "business_date", start, end)
    totals = rows.agg(
        F.coalesce(F.sum("trade_volume"), F.lit(0)).cast("double").alias("contracts"),
        F.coalesce(F.sum("notional_at_price"), F.lit(0)).cast("double").alias("notional"),
        F.coalesce(F.sum("max_notional"), F.lit(0)).cast("double").alias("max_notional"),
        F.coalesce(F.lit(start).cast("date"), F.min("business_date")).alias("first"),
        F.coalesce(F.lit(end).cast("date"), F.max("business_date")).alias("last"),
    )
    days = F.greatest(F.datediff("last", "first") + 1, F.lit(1)).cast("bigint")
    long = totals.select(
        days.alias("days"),
        F.explode(
            F.array(
                *[F.struct(F.lit(k).alias("measure"), F.col(k).alias("total")) for k in ("contracts", "notional", "max_notional")]
            )
        ).alias("r")
    ).select("days", "r.measure", "r.total")
    daily = F.col("total") / F.col("days")
    annual = daily * 365

    def pct(bench: float) -> F.Column:
        return F.when((F.col("measure") == basis) & F.lit(bench != 0), annual / F.lit(float(bench)) * 100)

    return long.select(
        "measure",
        "days",
        "total",
        daily.alias("daily"),
        annual.alias("annual"),
        pct(benchmark_a).alias("pct_a"),
        pct(benchmark_b).alias("pct_b"),
    )


def top_events(m: DataFrame, n: int = 20) -> DataFrame:
    """Top n (league, event) pairs by traded contracts, with markets and contract-days."""
    return (
        m.filter(traded() & F.col("league").isNotNull() & F.col("event_id").isNotNull())
        .groupBy("league", "event_id")
        .agg(
            F.sum("trade_volume").alias("contracts"),
            F.sum("notional_at_price").cast(MONEY_TYPE).alias("notional"),
            F.array_join(F.sort_array(F.collect_set("market")), ", ").alias("markets"),
            F.count(F.lit(1)).alias("contracts_listed"),
        )
        .orderBy(F.col("contracts").desc(), "league", "event_id")
        .limit(n)
    )


def top_contracts(m: DataFrame, n: int = 25) -> DataFrame:
    """Top n traded contract-days by volume, without aggregating across days."""
    return (
        m.filter(traded())
        .orderBy(F.col("trade_volume").desc(), "business_date", "symbol")
        .limit(n)
        .select(
            "business_date",
            "symbol",
            "league",
            "market",
            "source",
            "event_id",
            "outcome_name",
            "line",
            "trade_volume",
            "settlement_price",
            "notional_at_price",
        )
    )


TOP_KS = (1, 5, 10, 25)


def top_k_share(m: DataFrame) -> DataFrame:
    """Share of traded volume in the 1, 5, 10 and 25 largest contract-days.

    Counts contract-days per volume first.  The largest volumes and the total both come
    from these counts, so M is read once; ties cannot change the answer.
    """
    volumes = m.filter(traded()).groupBy("trade_volume").agg(F.count(F.lit(1)).alias("days"))
    largest = volumes.orderBy(F.col("trade_volume").desc()).limit(max(TOP_KS))
    total = volumes.agg(F.sum(F.col("trade_volume").cast("decimal(20,0)") * F.col("days")).cast("double").alias("total"))
    stacked = largest.select("trade_volume", F.least("days", F.lit(max(TOP_KS))).cast("int").alias("days"), F.lit(None).cast("double").alias("total"))
    stacked = stacked.unionByName(total, allowMissingColumns=True)
    runs = F.sort_array(F.collect_list(F.when(F.col("days").isNotNull(), F.struct("trade_volume", "days"))), asc=False)
    one = stacked.agg(F.max("total").alias("total"), F.flatten(F.transform(runs, lambda r: F.array_repeat(r["trade_volume"], r["days"]))).alias("top"))
    first = lambda k: F.aggregate(F.slice("top", 1, k), F.lit(0).cast("bigint"), lambda a, x: a + x).cast("double")
    rows = F.array(*[F.struct(F.lit(k).alias("k"), first(k).alias("top")) for k in TOP_KS])
    return one.select("total", F.explode(rows).alias("r")).select(
        F.col("r.k").cast("int").alias("k"), F.when(F.col("total") > 0, F.col("r.top") / F.col("total")).alias("share")
    )


def new_leagues(m: DataFrame, code_labels: DataFrame) -> DataFrame:
    """First date of each league, flagged when unlabelled or debuting on the latest date."""
    # The latest date of all comes from the leagues' own, so M is read once.
    leagues = m.groupBy("league_raw").agg(F.min("business_date").alias("first_date"), F.max("business_date").alias("last_date"))
    latest = F.max("last_date").over(Window.partitionBy(F.lit(0)))
    first = leagues.withColumn("latest", latest).filter(F.col("league_raw").isNotNull())
    known = code_labels.filter(F.col("dimension") == "league").select(F.col("code").alias("_code")).distinct()
    out = first.join(known, F.col("league_raw") == F.col("_code"), "left")
    debut = F.coalesce(F.col("first_date") == F.col("latest"), F.lit(False))
    is_known = F.col("_code").isNotNull()
    return out.select(
        "league_raw",
        "first_date",
        is_known.alias("known_label"),
        debut.alias("debut_latest"),
        (debut | ~is_known).alias("alert"),
    )


def code_first_seen(m: DataFrame, code_labels: DataFrame) -> DataFrame:
    """First date of each league, market and period code, known flag, unknowns per dimension."""
    long = m.select(
        "business_date",
        F.explode(
            F.array(
                F.struct(F.lit("league").alias("dimension"), F.col("league_raw").alias("code")),
                F.struct(F.lit("market").alias("dimension"), F.col("market_raw").alias("code")),
                F.struct(F.lit("period").alias("dimension"), F.col("source_raw").alias("code")),
            )
        ).alias("c"),
    ).select("business_date", "c.dimension", "c.code")
    first = (
        long.filter(F.col("code").isNotNull() & (F.col("code") != ""))
        .groupBy("dimension", "code")
        .agg(F.min("business_date").alias("first_date"))
    )
    known = code_labels.select(F.col("dimension").alias("_dim"), F.col("code").alias("_code")).distinct()
    out = first.join(
        known, (F.col("dimension") == F.col("_dim")) & (F.col("code") == F.col("_code")), "left"
    ).select("dimension", "code", "first_date", F.col("_code").isNotNull().alias("known"))
    unknown = out.groupBy("dimension").agg(F.count_if(~F.col("known")).alias("unknown_in_dimension"))
    return out.join(unknown, "dimension").select("dimension", "code", "first_date", "known", "unknown_in_dimension")


# Ranks that one row is expanded to at a time.
_EXPANDED = 10_000


def concentration_curve(market: DataFrame) -> DataFrame:
    """Traded contract-days ranked by volume, with the cumulative share of all volume.

    Equal volumes form one run with a count, and only runs are put in order.  Distinct
    volumes add up to the total at least, so a total of V has fewer than sqrt(2 V) runs.
    Each run is then expanded to its ranks, in chunks that tasks share.
    """
    runs = market.filter(traded()).groupBy("trade_volume").agg(F.count(F.lit(1)).alias("n"))
    exact = F.col("trade_volume").cast("decimal(20,0)") * F.col("n")
    larger = Window.orderBy(F.col("trade_volume").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = runs.withColumns({"volume": exact, "ranks": F.coalesce(F.sum("n").over(larger), F.lit(0))})
    runs = runs.withColumns({"before": F.coalesce(F.sum("volume").over(larger), F.lit(0)), "total": F.sum("volume").over(every)})
    chunks = runs.withColumn("start", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"), F.lit(_EXPANDED).cast("bigint"))))
    chunks = chunks.repartition("trade_volume", "start")
    end = F.least(F.col("start") + _EXPANDED - 1, F.col("n"))
    ranked = chunks.withColumn("k", F.explode(F.sequence("start", end)))
    volume = F.col("before") + F.col("trade_volume").cast("decimal(20,0)") * F.col("k")
    return ranked.select((F.col("ranks") + F.col("k")).alias("rank"), "trade_volume", (volume.cast("double") / F.col("total").cast("double")).alias("cum_share"))


def open_interest_breaks(market: DataFrame) -> DataFrame:
    """Contract-days whose open interest moved by more than the day's volume can explain.

    Compares each row with the symbol's previous one, however long ago.  Settled rows
    are not reported, as settlement clears open interest, but serve as previous rows.  A
    symbol has one row a day, so its rows are few.
    """
    by_day = Window.partitionBy("symbol").orderBy("business_date")
    known = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    rows = market.filter(F.col("symbol") != "").select("business_date", "symbol", known("open_interest").alias("open_interest"), known("trade_volume").alias("trade_volume"), "status")
    rows = rows.withColumns({"previous_date": F.lag("business_date").over(by_day), "previous_open_interest": F.lag("open_interest").over(by_day)})
    rows = rows.withColumns({"days": F.datediff("business_date", "previous_date"), "change": F.col("open_interest") - F.col("previous_open_interest")})
    settled = F.coalesce(F.startswith(F.lower(strip("status")), F.lit("settled")), F.lit(False))
    rows = rows.filter(F.col("previous_date").isNotNull() & (F.abs("change") > F.col("trade_volume")) & ~settled)
    return rows.select("business_date", "symbol", "previous_date", "days", "previous_open_interest", "open_interest", "change", "trade_volume")
