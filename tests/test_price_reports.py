"""Prices over time, on trades and contracts made up for the tests."""

import datetime
from collections import Counter
from decimal import Decimal

import pytest

from tapestry.operators import market as mk
from tapestry.operators import marks
from tapestry.operators import outcomes as oc
from tapestry.operators import trades as tr
from tapestry.plans.breakdown_reports import daily_league_breakdown

from .conftest import landing

NIGHT = datetime.datetime(2026, 5, 19, 22, 0)
TRADE = "source_file string, source_row long, report_date date, symbol string, league_raw string, market string, transaction_ts timestamp_ntz, price decimal(18,4), quantity long"
SETTLEMENT = "report_date date, symbol string, settlement_price decimal(18,4)"


def trades(spark, *rows):
    """Trades (file, row, symbol, minutes after 22:00, price, quantity)."""
    at = lambda m: None if m is None else NIGHT + datetime.timedelta(minutes=m)
    price = lambda p: None if p is None else Decimal(p)
    return spark.createDataFrame([(f, r, NIGHT.date(), s, "HKY", "Winner", at(m), price(p), q) for f, r, s, m, p, q in rows], TRADE)


def test_bars_open_and_close_by_time_file_and_line(spark):
    t = trades(
        spark,
        ("b.csv", 1, "A", 5, "0.50", 10),
        ("a.csv", 9, "A", 5, "0.40", 10),
        ("a.csv", 10, "A", 5, "0.45", -10),
        ("a.csv", 2, "A", 59.5, None, 7),
        ("b.csv", 3, "A", 59, "0.30", 0),
        ("b.csv", 4, "A", 60, "0.60", 5),
        ("b.csv", 5, "A", 125, None, 2),
        ("b.csv", 6, "A", None, "0.99", 2),
    )
    bars = {r.bar_start: r for r in tr.price_bars(t).collect()}
    hour = lambda h: NIGHT + datetime.timedelta(hours=h)
    first = bars[hour(0)]
    assert [float(first[c]) for c in ("open", "high", "low", "close")] == [0.40, 0.50, 0.30, 0.30]
    assert (first.trades, first.contracts, round(first.vwap, 6)) == (5, 17, 0.45)
    assert tuple(bars[hour(2)])[2:] == (None, None, None, None, None, 1, 2)
    assert set(bars) == {hour(0), hour(1), hour(2)}
    for minutes in (1, 15, 1440):
        days = Counter()
        for r in tr.price_bars(t, minutes).collect():
            days[r.bar_start.date(), "trades"] += r.trades
            days[r.bar_start.date(), "contracts"] += r.contracts
            assert r.bar_start.minute % min(minutes, 60) == 0
        assert days == {(hour(0).date(), "trades"): 6, (hour(0).date(), "contracts"): 22, (hour(2).date(), "trades"): 1, (hour(2).date(), "contracts"): 2}
    with pytest.raises(ValueError):
        tr.price_bars(t, 7)


def test_contract_vwap_keeps_trades_without_time_last(spark):
    t = trades(spark, ("b.csv", 1, "A", None, "0.10", 1), ("a.csv", 3, "A", 9, "0.20", 1), ("c.csv", 1, "A", 2, None, 2), ("a.csv", 7, "A", None, "0.70", 1))
    row = tr.contract_vwap(t).first()
    assert (row.first_price, row.last_price, row.trades, row.contracts) == (None, Decimal("0.1000"), 4, 5)
    assert round(row.vwap, 6) == 0.2


def test_trades_are_valued_at_the_latest_settlement(spark):
    t = trades(spark, ("a.csv", 1, "A", 0, "0.40", 10), ("a.csv", 2, "A", 0, "0.40", 10), ("a.csv", 3, "B", 0, None, 3), ("a.csv", 4, "", 0, "0.5", 1), ("a.csv", 5, "C", 0, "0.5", -2))
    day = lambda d: datetime.date(2026, 5, d)
    s = spark.createDataFrame([(day(18), "A", Decimal(0)), (day(21), "A", Decimal(1)), (day(19), "B", None), (day(18), "B", Decimal(1)), (day(19), "", Decimal(1))], SETTLEMENT)
    found = {r.source_row: r for r in oc.settle_trades(t, s).collect()}
    assert [found[k].state for k in range(1, 6)] == ["settled", "settled", "unpriced", "open", "open"]
    assert (found[1].cost, found[1].payout, found[1].profit, found[1].settlement_date) == (Decimal(4), Decimal(10), Decimal(6), day(21))
    assert (found[5].cost, found[5].payout, found[3].cost) == (Decimal(-1), None, None)


def test_a_hot_symbol_is_split_over_tasks(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    t = spark.range(0, 100_000, 1, 8).selectExpr("'a.csv' source_file", "id source_row", "current_date() report_date", "if(id % 2 = 0, 'HOT', 'S' || id % 999) symbol", "'HKY' league_raw", "cast(0.5 as decimal(18,4)) price", "id quantity")
    s = spark.range(999).selectExpr("current_date() report_date", "if(id = 0, 'HOT', 'S' || id) symbol", "cast(1 as decimal(18,4)) settlement_price")
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        joined = oc.settle_trades(t, s)
        assert len(joined.collect()) == 100_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in options:
            spark.conf.unset(key)


def test_open_interest_is_compared_with_the_previous_row(spark):
    day = lambda d: datetime.date(2026, 5, d)
    rows = [
        ("A", 1, 10, 0, "Open"),
        ("A", 4, 25, 14, None),
        ("A", 5, 11, 14, "Open"),
        ("A", 6, 0, 1, " SETTLED Early"),
        ("A", 7, 5, 1, "Open"),
        ("B", 2, None, None, "Open"),
        ("B", 3, 1, None, "Open"),
        ("", 1, 0, 0, "Open"),
        ("", 2, 9, 0, "Open"),
    ]
    m = spark.createDataFrame([(s, day(d), o, v, x) for s, d, o, v, x in rows], "symbol string, business_date date, open_interest long, trade_volume long, status string")
    found = sorted((r.symbol, r.business_date.day, r.days, r.change) for r in mk.open_interest_breaks(m).collect())
    assert found == [("A", 4, 3, 15), ("A", 7, 1, 5), ("B", 3, 1, 1)]


def test_long_runs_of_equal_volume_are_expanded(spark):
    m = spark.range(25_003).selectExpr("if(id < 3, 7L, if(id < 25002, 2L, 0L)) trade_volume")
    found = sorted(mk.concentration_curve(m).collect())
    assert [r["rank"] for r in found] == list(range(1, 25_003))
    assert (found[2].cum_share, found[-1].cum_share) == (21 / 50_019, 1.0)


def test_open_interest_is_valued_at_the_last_known_price(spark):
    day = lambda d: datetime.date(2026, 5, d)
    price = lambda p: None if p is None else Decimal(p)
    rows = [
        ("A", 1, "HKY", 10, "0.40"),
        ("A", 9, "HKY", 20, None),
        ("B", 9, "HKY", 5, None),
        ("B", 12, "HKY", 5, "0.90"),
        ("", 1, None, 3, "0.50"),
        ("", 9, None, 3, None),
        ("C", 9, None, None, "0.10"),
    ]
    m = spark.createDataFrame([(s, day(d), g, o, price(p)) for s, d, g, o, p in rows], "symbol string, business_date date, league_raw string, open_interest long, settlement_price decimal(18,4)")
    value = lambda table: {(r.business_date.day, r.league_raw): tuple(map(float, r[2:])) for r in marks.open_interest_value(table).collect()}
    found = value(m)
    assert found == {(1, "HKY"): (10, 0, 0, 4), (9, "HKY"): (25, 20, 5, 8), (12, "HKY"): (5, 0, 0, 4.5), (1, None): (3, 0, 0, 1.5), (9, None): (3, 0, 3, 0)}
    assert value(m.filter("business_date < '2026-05-12'")) == {k: v for k, v in found.items() if k[0] < 12}


def test_probabilities_sum_to_one_whatever_the_price_level(spark):
    day = lambda d: datetime.date(2026, 5, d)
    rows = [("X", 1, "0.60"), ("Y", 1, "0.60"), ("Z", 2, "0.10"), ("X", 2, None), ("Y", 2, "0.30"), ("X", 3, "0.00"), ("W", 1, None)]
    fields = "symbol string, business_date date, league_raw string, market_raw string, source_raw string, event_id string, outcome_code string, line double, unparsed_tokens string, settlement_price decimal(18,4)"
    build = lambda factor: spark.createDataFrame(
        [(s, day(d), "HKY", "WIN", "FULL", "late" if s == "W" else "cup", s, None, None, p and Decimal(p) * factor) for s, d, p in rows]
        + [("V", day(1), "HKY", market, "FULL", "cup", code, line, extra, Decimal(1)) for market, code, line, extra in (("TOT", "V", None, None), ("WIN", "", None, None), ("WIN", "V", 2.5, None), ("WIN", "V", None, "junk"))],
        fields,
    )
    shares = lambda factor: {(r.symbol, r.business_date.day): r.probability and round(r.probability, 9) for r in marks.event_probabilities(build(factor)).collect()}
    found = shares(1)
    assert found == {("X", 1): 0.5, ("Y", 1): 0.5, ("X", 2): 0.6, ("Y", 2): 0.3, ("Z", 2): 0.1, ("X", 3): None, ("W", 1): None}
    assert shares(3) == found


def test_results_lie_between_settled_lines(spark):
    day = lambda d: datetime.date(2026, 5, d)
    game = "HKY-TOT-FULL-cup"
    rows = [
        (f"{game}-GTE-P045", 1, 2.0), (f"{game}-GTE-P055", 1, 1.0), (f"{game}-GTE-P065", 1, 0.0), (f"{game}-GTE-P075", 1, 0.5),
        (f"{game}-LTE-P095", 1, 1.0), (f"{game}-ABC-GTE-P015", 1, 0.0), (f"{game}-ABC-GTE-P015", 2, 1.0), (f"{game}-ABC-GTE-P010", 2, 0.0),
        (f"{game}-XYZ-GTE-P025", 1, 0.01), (f"{game}-XYZ", 1, 1.0),
    ]
    s = spark.createDataFrame([(day(d), x, Decimal(p), 1.0 if "-P" in x else None) for x, d, p in rows], SETTLEMENT + ", line double")
    found = {r.outcome_code: tuple(r[5:]) for r in oc.line_results(s).collect()}
    assert found == {None: (3, 5.5, 6.5, False), "ABC": (2, 1.5, 1.0, True), "XYZ": (1, None, 2.5, False)}


def test_the_market_calls_a_result_after_its_last_wrong_price(spark):
    t = trades(
        spark,
        ("a.csv", 1, "A", 0, "0.70", 1), ("a.csv", 2, "A", 5, "0.50", 1), ("a.csv", 3, "A", 5, "0.80", 1), ("a.csv", 4, "A", 9, "0.60", 1), ("a.csv", 5, "A", 12, "0.90", 1),
        ("a.csv", 6, "B", 3, "0.20", 1), ("a.csv", 7, "B", 3, "0.20", 1), ("a.csv", 8, "B", None, "0.90", 1), ("a.csv", 9, "B", 4, None, 1),
        ("a.csv", 10, "C", 1, "0.90", 1), ("a.csv", 11, "D", 1, "0.90", 1), ("a.csv", 12, "E", 1, "0.90", 1), ("a.csv", 13, "", 1, "0.90", 1),
    )
    later = lambda minutes: NIGHT + datetime.timedelta(minutes=minutes)
    s = [("A", "1.00", later(99)), ("B", "0.00", later(-27)), ("C", "0.00", later(9)), ("D", "0.50", later(9)), ("", "1.00", later(9))]
    s = spark.createDataFrame([(NIGHT.date(), x, Decimal(p), at) for x, p, at in s], SETTLEMENT + ", settlement_ts timestamp_ntz")
    found = {r.symbol: r for r in oc.market_call_times(t, s).collect()}
    assert set(found) == {"A", "B", "C"}
    assert tuple(found["A"])[1:5] == (True, 5, later(5), later(9)) and round(found["A"].lead_hours, 9) == 1.5
    assert tuple(found["B"])[1:5] == (False, 2, None, later(3)) and round(found["B"].lead_hours, 9) == -0.5
    assert (found["C"].called_at, found["C"].lead_hours) == (None, None)
