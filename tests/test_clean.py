"""Cell cleaning rules: prices, counts, dates and wall-clock times."""

import datetime
from decimal import Decimal

import pytest
from tapestry.functions import clean


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("out")).first().out


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$1.00", Decimal("1.0000")),
        ("$0.00", Decimal("0.0000")),
        ("$8,020.25", Decimal("8020.2500")),
        (" $0.37 ", Decimal("0.3700")),
        ("", None),
        (None, None),
        ("inf", None),
        ("n/a", None),
        ("5d", None),
    ],
)
def test_price(spark, text, expected):
    assert one(spark, clean.parse_price, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("407", 407),
        ("31,415", 31415),
        ("", 0),
        (None, 0),
        ("12.9", 12),
        ("-1.9", -1),
        ("$5", 0),
        ("1.0e3", 1000),
        ("inf", 0),
        ("-2", -2),
        ("1e30", 0),
    ],
)
def test_count(spark, text, expected):
    assert one(spark, clean.parse_count, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("20260523", datetime.date(2026, 5, 23)),
        ("2026-05-23", datetime.date(2026, 5, 23)),
        ("2026-5-23", datetime.date(2026, 5, 23)),
        ("5/23/2026", datetime.date(2026, 5, 23)),
        ("05/23/26", datetime.date(2026, 5, 23)),
        ("6/9/26", datetime.date(2026, 6, 9)),
        ("2026-02-30", None),
        ("TBD", None),
        ("", None),
        (None, None),
    ],
)
def test_date(spark, text, expected):
    assert one(spark, clean.parse_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05/23/26 12:51:08.75 AM EDT", datetime.datetime(2026, 5, 23, 0, 51, 8, 750000)),
        ("05/23/26 12:33 AM EDT", datetime.datetime(2026, 5, 23, 0, 33)),
        ("06/09/26 04:19 PM EDT", datetime.datetime(2026, 6, 9, 16, 19)),
        ("06/09/26 04:19 PM", datetime.datetime(2026, 6, 9, 16, 19)),
        ("05/23/2026 12:47 PM EST", datetime.datetime(2026, 5, 23, 12, 47)),
        ("05/23/2026 03:14:15.5 PM EDT", datetime.datetime(2026, 5, 23, 15, 14, 15, 500000)),
        ("05/23/2026 03:14:15 PM EDT", datetime.datetime(2026, 5, 23, 15, 14, 15)),
        ("05/23/26 03:14:15 PM EDT", datetime.datetime(2026, 5, 23, 15, 14, 15)),
        ("05/23/26 16:19", datetime.datetime(2026, 5, 23, 16, 19)),
        ("05/23/26 13:45 PM", None),
        ("03/08/26 02:30 AM EST", datetime.datetime(2026, 3, 8, 2, 30)),
        ("2026-05-23T16:19:00", None),
        ("", None),
        (None, None),
    ],
)
def test_wallclock(spark, text, expected):
    assert one(spark, clean.parse_wallclock, text) == expected


@pytest.mark.parametrize(
    "name, family, day",
    [
        ("Daily_Market_Report_-__2026_05_23_.csv", "daily-market", datetime.date(2026, 5, 23)),
        ("Daily_Settlement_Report_-__2026_05_23_.csv", "daily-settlement", datetime.date(2026, 5, 23)),
        ("Daily_Settlement_Report_-__2026_05_23_r2.csv", "daily-settlement", datetime.date(2026, 5, 23)),
        ("Time_and_Sales_Report_-__2026_05_23_.csv", "time-and-sales", datetime.date(2026, 5, 23)),
        ("Time & Sales Report - (2026.05.23).csv", "time-and-sales", None),
        ("no_date_here.csv", "daily-market", None),
        ("x_2026_13_45_.csv", "daily-market", None),
    ],
)
def test_routing(spark, name, family, day):
    row = spark.createDataFrame([(name,)], "n string").select(
        clean.report_family("n").alias("f"), clean.file_date("n").alias("d")
    ).first()
    assert (row.f, row.d) == (family, day)


def test_blank_rows(spark):
    df = spark.createDataFrame([("", None, "  "), (" ", None, "x")], "a string, b string, c string")
    assert [r.b for r in df.select(clean.all_blank("a", "b", "c").alias("b")).collect()] == [True, False]


def test_cleaning_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("$1.00", "31,415", "20260523", "05/23/26 12:33 AM EDT")], "p string, c string, d string, t string")
    plan = df.select(
        clean.parse_price("p"), clean.parse_count("c"), clean.parse_date("d"), clean.parse_wallclock("t")
    )._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
