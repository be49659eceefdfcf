"""Last-row-wins upserts, corrections and reloads of the market and settlement reports."""

import datetime

from pyspark.sql import functions as F
from tapestry.plans.market_reports import load_market_table
from tapestry.plans.tables import ReportTables
from tapestry.sources import store

from .landing_builder import CODE_LABELS, TEAM_LABELS, UTC, write_landing

DAY1 = "Daily_Market_Report_-__2026_07_01_.csv"
DAY2 = "Daily_Market_Report_-__2026_07_02_.csv"
DAY2_FIX = "Daily_Market_Report_-__2026_07_02_r2.csv"


def market_row(f, n, date, symbol, volume, price="$0.50", status="Open"):
    return (f, n, date, symbol, status, "0", volume, None, None, price, "07/02/26 07:00 PM EDT")


def tables(market_rows):
    landed = datetime.datetime(2026, 7, 3, tzinfo=UTC)
    files = sorted({r[0] for r in market_rows})
    return {
        "report_files": [(f, 100, landed, "Business Date,Symbol") for f in files],
        "market_rows": market_rows,
        "code_labels": CODE_LABELS,
        "team_labels": TEAM_LABELS,
    }


# Made-up report lines: a repeated key, a correction that drops a key, a blank
# line, an unreadable date and a padded symbol.
ROWS = [
    market_row(DAY1, 1, "20260701", "HKY-WIN-FG-EV1-QUIS000", "5"),
    market_row(DAY1, 2, "20260701", "HKY-WIN-FG-EV1-QUIS000", "7"),
    market_row(DAY2, 1, "2026-07-02", "  HKY-WIN-FG-EV2-QUIS000 ", "1,000"),
    market_row(DAY2, 2, "7/2/2026", "HKY-WIN-FG-EV3-QUIS000", "3"),
    market_row(DAY2, 3, "TBD", "HKY-WIN-FG-EV4-QUIS000", "4"),
    (DAY2, 4, None, "", None, None, None, None, None, None, None),
    market_row(DAY2_FIX, 1, "20260702", "HKY-WIN-FG-EV2-QUIS000", "900"),
]


def test_last_row_wins_and_dropped_keys_survive(spark):
    landing = write_landing(spark, tables(ROWS))
    m = {(r.business_date.isoformat(), r.symbol): r for r in ReportTables(spark, landing).market.collect()}
    assert m[("2026-07-01", "HKY-WIN-FG-EV1-QUIS000")].trade_volume == 7
    assert m[("2026-07-02", "HKY-WIN-FG-EV2-QUIS000")].trade_volume == 900
    assert m[("2026-07-02", "HKY-WIN-FG-EV2-QUIS000")].source_file == DAY2_FIX
    assert m[("2026-07-02", "HKY-WIN-FG-EV3-QUIS000")].trade_volume == 3
    assert len(m) == 3


SETTLED = "Daily_Settlement_Report_-__2026_07_02_.csv"
TAPE = "Time_and_Sales_Report_-__2026_07_02_.csv"


def evening(settled: list[tuple], traded: list[tuple]) -> dict[str, list[tuple]]:
    """Settlements (symbol, price) and trades (symbol, quantity) of one invented evening."""
    landed = datetime.datetime(2026, 7, 3, tzinfo=UTC)
    return {
        "report_files": [(SETTLED, 100, landed, "Market Name,Ticker"), (TAPE, 100, landed, "Business Date,Symbol")],
        "settlement_rows": [(SETTLED, k, "Quito Quails", x, "Settled", "07/02/26 09:15 PM EDT", p) for k, (x, p) in enumerate(settled, 1)],
        "tape_rows": [(TAPE, k, "20260703", x, "07/02/26 08:40 PM EDT", "$0.40", q) for k, (x, q) in enumerate(traded, 1)],
        "code_labels": CODE_LABELS,
        "team_labels": TEAM_LABELS,
    }


WON, TOTAL, BROKEN = "HKY-WIN-FG-Q7-QUIS000", "HKY-GOALS-FG-Q7-GTE-P00055", "HKY"


def loaded(spark, store_dir, name, *columns):
    return sorted(tuple(r) for r in store.read_stored(spark, store_dir, name).select(*columns).collect())


def test_an_upsert_reads_only_the_touched_days(spark, tmp_path, monkeypatch):
    store_dir = str(tmp_path / "store")
    rows = spark.sql("SELECT explode(sequence(DATE'2026-07-01', DATE'2026-07-09')) AS business_date, 'A' AS symbol, 1L AS n, 'a.csv' AS source_file, 1L AS source_row")
    store.upsert(rows, store_dir, "market", ["business_date", "symbol"], "business_date")
    staged = []
    monkeypatch.setattr(store, "_stage", lambda df, by, stage=store._stage: staged.append(df) or stage(df, by))
    store.upsert(rows.filter("business_date = '2026-07-04'").withColumn("n", F.lit(2)), store_dir, "market", ["business_date", "symbol"], "business_date")
    plan = staged[0]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(business_date" in plan and "= 2026-07-04)" in plan
    assert loaded(spark, store_dir, "market", "n") == [(1,)] * 8 + [(2,)]


def test_an_empty_store_has_an_empty_market_table(spark, tmp_path):
    full = load_market_table(spark, write_landing(spark, tables(ROWS)))
    empty = load_market_table(spark, str(tmp_path))
    assert empty.dtypes == full.dtypes and empty.count() == 0


def test_only_days_that_the_store_holds_are_staged(spark, tmp_path, monkeypatch):
    day = lambda n: datetime.date(2026, 7, n)
    load = lambda *rows: store.upsert(
        spark.createDataFrame(rows, "day date, symbol string, source_file string, source_row long"), str(tmp_path), "m", ["day", "symbol"], "day"
    )
    stage, staged = store._stage, []
    monkeypatch.setattr(store, "_stage", lambda df, cols: staged.append(stage(df, cols)) or staged[-1])
    load((day(1), "A", "f1", 1))
    load((day(2), "B", "f2", 1))
    assert not staged
    load((day(2), "B", "f3", 1), (day(3), "C", "f3", 2))
    assert [r.symbol for r in staged[0].collect()] == ["B"]
    assert loaded(spark, str(tmp_path), "m", "symbol", "source_file") == [("A", "f1"), ("B", "f3"), ("C", "f3")]


def test_small_files_of_many_reports_are_made_by_several_tasks(spark, tmp_path):
    rows = spark.createDataFrame([(f"f{i}", i) for i in range(40)], "source_file string, source_row long")
    store.overwrite_partitions(rows, str(tmp_path), "parse_warnings", ["source_file"])
    tasks = store.read_stored(spark, str(tmp_path), "parse_warnings").select(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1))
    assert tasks.distinct().count() > 1
