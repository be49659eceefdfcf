"""Approximate aggregates stay inside their stated error bounds."""

from pyspark.sql import functions as F

from tapestry.operators import trades as tr
from tapestry.plans.tables import ReportTables

from .conftest import landing


def test_quantiles_within_rank_bound(spark):
    t = ReportTables(spark, landing("sf0.01")).trades
    qs = tr.approx_trade_size_quantiles(t).collect()
    values = sorted(r.quantity for r in t.select("quantity").collect())
    n = len(values)
    for r in qs:
        assert r.n == n
        below = sum(1 for v in values if v < r.value)
        at_or_below = sum(1 for v in values if v <= r.value)
        target = r.p * n
        assert below - 0.001 * n <= target <= at_or_below + 0.001 * n


def test_distinct_symbols_within_five_percent(spark):
    t = ReportTables(spark, landing("sf0.01")).trades
    approx = {r.report_date: r for r in tr.approx_distinct_symbols_daily(t).collect()}
    exact = {
        r.report_date: r
        for r in t.groupBy("report_date").agg(F.count_distinct("symbol").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for d, r in exact.items():
        assert abs(approx[d].symbols - r.s) <= 0.05 * r.s
        assert approx[d].trades == r.n
