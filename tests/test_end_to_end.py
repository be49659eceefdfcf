"""An invented evening of hockey through the ingest jobs and the reports; totals are worked out by hand."""

import datetime
from decimal import Decimal

import pytest

from tapestry.operators import settlements as st
from tapestry.operators import trades as tr
from tapestry.plans import trade_reports
from tapestry.plans.tables import ReportTables

from .landing_builder import  hockey_night, write_landing

DAY = datetime.date(2026, 5, 19)


@pytest.fixture(scope="module")
def landing(spark):
    return write_landing(spark, hockey_night())


def test_rows_take_their_date_from_the_file(spark, landing):
    rt = ReportTables(spark, landing)
    assert [r.report_date for r in rt.settlements.collect()] == [DAY] * 5
    trades = rt.trades.collect()
    assert {(r.report_date, r.business_date_raw) for r in trades} == {(DAY, "20260520")}
    # 12 x 0.30 + 8 x 0.45 + 30 x 0.70 + 20 x 0.50
    assert sum(r.notional_at_price for r in trades) == Decimal("38.2000")


def test_names_lose_their_spread_with_or_without_a_sign(spark, landing):
    found = {r.outcome_code: (r.name, r.from_market) for r in trade_reports.build_verified_names(spark, landing).collect()}
    assert found == {
        "BERS000": ("Bergen Bears", "WTRN"),
        "OSLS000": ("Oslo Otters", "WIN"),
        "RIGS000": ("Riga Rams", "MOVY"),
        "TURS000": ("Turku Foxes", "MOVY"),
    }


def test_reports(spark, landing):
    rt = ReportTables(spark, landing)
    split = st.settlement_kpis(rt.settlements).first()
    assert (split.settled, split.yes, split.no, split.push) == (5, 1, 3, 1)
    assert {r.hour: r.trades for r in tr.trades_by_hour(rt.trades).collect()} == {20: 1, 21: 3}
    total = tr.trade_kpis(rt.trades).first()
    assert (total.trades, total.contracts, total.distinct_symbols) == (4, 70, 2)
    assert total.vwap == pytest.approx(38.2 / 70)
    oslo = next(r for r in tr.contract_vwap(rt.trades).collect() if r.symbol.endswith("OSLS000"))
    assert oslo.vwap == pytest.approx(0.43)
    assert (oslo.first_price, oslo.last_price) == (Decimal("0.3"), Decimal("0.5"))
