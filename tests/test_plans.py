"""Plan shape: no Python on the executors, pruned scans, bounded joins, pruned partitions."""

import pytest

from tapestry.plans import breakdown_reports as br
from tapestry.plans import trade_reports as tr
from tapestry.plans.tables import ReportTables
from tapestry.sources.landing import Landing

from .conftest import landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_udfs(spark):
    rt = ReportTables(spark, landing("sf0.001"))
    for df in (rt.market, rt.settlements, rt.trades, br.daily_league_breakdown(spark, landing("sf0.001"))):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    # Headline tape figures need no line numbers: the scan must not read them.
    plan = plan_of(tr.trade_kpis(spark, landing("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "last_quantity" in line]
    assert scans and all("source_row" not in line for line in scans)


def test_label_lookups_need_no_join(spark):
    plan = plan_of(ReportTables(spark, landing("sf0.001")).trades)
    assert "Join" not in plan


def test_each_code_is_looked_up_once(spark):
    plan = _optimized(ReportTables(spark, landing("sf0.001")).trades)
    # A map is searched entry by entry, also to see whether it holds a code.
    assert plan.count("element_at(") == 3 and "map_contains_key" not in plan and "map_keys" not in plan


def test_upsert_limits_rows_before_the_shuffle(spark):
    plan = plan_of(ReportTables(spark, landing("sf0.001")).market)
    assert "WindowGroupLimit" in plan


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_landed_rows_are_dealt_without_sorting_them(spark):
    plan = _optimized(Landing(spark, landing("sf0.001")).tape_rows)
    # Without an expression, rows are dealt in turn, for which Spark sorts each split.
    assert "RepartitionByExpression" in plan
