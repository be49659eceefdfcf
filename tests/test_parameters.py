"""Filters, ranges and dictionaries that callers choose, against plain answers."""

import datetime

import pytest

from tapestry.operators import ingest
from tapestry.operators import market as mk
from tapestry.operators import quality as ql
from tapestry.operators.labels import MAP_LIMIT, CodeBook
from tapestry.plans import market_reports as mr
from tapestry.plans import trade_reports as tr
from tapestry.sources.landing import Landing

from .conftest import landing, rows_of

DAY = datetime.date


@pytest.mark.parametrize("job, date", [(mr.filter_market, "business_date"), (tr.filter_settlements, "report_date"), (tr.filter_trades, "report_date")])
def test_every_filter_takes_effect(spark, job, date):
    source = landing("sf0.001")
    rows = job(spark, source).collect()
    days = sorted({r[date] for r in rows})
    start, end = days[1], days[-2]
    fields = {"leagues": "league_raw", "markets": "market_raw", "sources": "source_raw"} | ({"statuses": "status"} if job is mr.filter_market else {})
    chosen = {name: sorted({r[column] for r in rows if r[column]})[:2] for name, column in fields.items()}
    cases = [({"start": str(start)}, lambda r: r[date] >= start), ({"end": str(end)}, lambda r: r[date] <= end)]
    cases += [({name: chosen[name]}, lambda r, c=column, v=chosen[name]: r[c] in v) for name, column in fields.items()]
    for arguments, passes in cases:
        expected = sorted((r[date], r["symbol"], r["source_file"], r["source_row"]) for r in rows if passes(r))
        found = job(spark, source, **arguments).select(date, "symbol", "source_file", "source_row").collect()
        assert sorted(map(tuple, found)) == expected
        # A single status or period of play may cover the table; all other filters leave rows out.
        assert len(expected) < len(rows) or set(arguments) <= {"sources", "statuses"}


def test_large_dictionaries_label_like_small_ones(spark):
    land = Landing(spark, landing("sf0.001"))
    more = lambda *columns: spark.range(MAP_LIMIT + 1).selectExpr(*columns)
    codes = land.code_labels.unionByName(more("'league' dimension", "'unused' || id code", "'Unused' label", "'None' sport_group"))
    teams = land.team_labels.unionByName(more("'unused' || id league_code", "'X' outcome_code", "'Unused' team_name"))
    large = CodeBook(codes, teams)
    assert not large.as_maps
    assert rows_of(ingest.market_table(land.market_rows, large)) == rows_of(ingest.market_table(land.market_rows, CodeBook(land.code_labels, land.team_labels)))


def test_run_rate_counts_the_days_of_its_range(spark):
    m = spark.createDataFrame([(DAY(2026, 5, 3), 10), (DAY(2026, 5, 12), 30)], "business_date date, trade_volume long")
    m = m.selectExpr("*", "cast(trade_volume / 2 as decimal(38,4)) notional_at_price", "cast(trade_volume as decimal(38,4)) max_notional")
    rate = lambda *span: {r.measure: (r.days, r.total, r.daily) for r in mk.annualized_run_rate(m, *span).collect()}["contracts"]
    assert rate() == (10, 40, 4)
    assert rate("2026-05-04") == (9, 30, 30 / 9)
    assert rate("2026-05-01", "2026-05-05") == (5, 10, 2)
    assert rate("2026-05-09", "2026-05-01") == (1, 0, 0)


def test_gaps_lie_within_the_range(spark):
    days = lambda column, *found: spark.createDataFrame([(DAY(2026, 5, d),) for d in found], f"{column} date")
    tables = days("business_date", 3, 6), days("report_date", 3, 4), days("report_date")
    gaps = lambda *span: sorted((r.family, r.day.day) for r in ql.coverage_gaps(*tables, *span).collect())
    assert gaps() == [("M", 4), ("M", 5), ("S", 5), ("S", 6), ("T", 3), ("T", 4), ("T", 5), ("T", 6)]
    assert gaps("2026-05-05", "2026-05-07") == [("M", 4), ("M", 5), ("S", 5), ("S", 6), ("S", 7), ("T", 5), ("T", 6), ("T", 7)]
    assert gaps("2026-05-07") == [("M", 4), ("M", 5)]


def test_top_shares_count_equal_volumes_apart(spark):
    m = spark.createDataFrame([(v,) for v in [50, 20, 20, 10, 0, *[1] * 100]], "trade_volume long")
    assert {r.k: r.share for r in mk.top_k_share(m).collect()} == {1: 0.25, 5: 101 / 200, 10: 106 / 200, 25: 121 / 200}
    assert [r.share for r in mk.top_k_share(m.filter("trade_volume = 0")).collect()] == [None] * 4
