"""CSV files bound by their own headers, read in splits."""

import datetime

import pytest
from tapestry.sources import csv_reports, store

MARKET = "Daily_Market_Report_-__2026_05_19_.csv"
TAPE = "Time & Sales Report - (2026.05.19) 01+2.csv"
SETTLED = "Daily_Settlement_Report_-__2026_05_19_.CSV"


def read(spark, folder):
    rows = csv_reports.read_reports(spark, str(folder)).collect()
    return {(r.source_file, r.source_row): {k: v for k, v in r.asDict().items() if v is not None} for r in rows}


def test_columns_follow_each_files_header(spark, tmp_path):
    # All report lines here are made up for the test.
    (tmp_path / MARKET).write_bytes("﻿Symbol,Venue,BUSINESS DATE  ,Status,Status,Trade Volume\r\n A-B ,x,20260519,old,Open,\"1,000\"\r\n\r\nC\r\n , ,,\r\n,,,,,7\r\n".encode())
    (tmp_path / TAPE).write_text('Business Date,Symbol\n20260519,"say ""P"""\n')
    (tmp_path / SETTLED).write_text("Ticker,Price (USD)")
    (tmp_path / "note.txt").write_text("Symbol\nA\n")
    (tmp_path / "Daily_Market_Report_empty.csv").write_text("")
    found = read(spark, tmp_path)
    assert found == {
        (MARKET, 1): dict(source_file=MARKET, source_row=1, family="daily-market", symbol=" A-B ", business_date="20260519", status="Open", trade_volume="1,000"),
        (MARKET, 3): dict(source_file=MARKET, source_row=3, family="daily-market", symbol="C"),
        (MARKET, 5): dict(source_file=MARKET, source_row=5, family="daily-market", trade_volume="7"),
        (TAPE, 1): dict(source_file=TAPE, source_row=1, family="time-and-sales", business_date="20260519", symbol='say "P"'),
    }


@pytest.mark.parametrize("split", ["37b", "100b", "1m"])
def test_quoted_line_breaks_survive_any_split(spark, tmp_path, split):
    names = ["plain", "two\nlines", 'with "marks"\nand, commas\n\n', "", "é\r\nü", "last\n"]
    rows = [(names[k % len(names)], f"T{k}") for k in range(60)]
    quote = lambda x: '"' + x.replace('"', '""') + '"' if set(x) & set('",\n\r') else x
    text = "Market Name,Ticker\n" + "".join(f"{quote(a)},{b}\n" for a, b in rows)
    (tmp_path / SETTLED).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        found = read(spark, tmp_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [(found[SETTLED, k].get("market_name", ""), found[SETTLED, k]["ticker"]) for k in range(1, 61)] == rows
    assert len(found) == 60


def test_lines_outside_long_cells_are_written_once(spark, tmp_path, monkeypatch):
    (tmp_path / TAPE).write_text("Business Date,Symbol\n" + '20260519,"A,B"\n' * 50)
    written, stage = [], store._stage

    def staged(df, partition_cols):
        out = stage(df, partition_cols)
        written.append(out.count() if "text" in out.columns else 0)
        return out

    monkeypatch.setattr(store, "_stage", staged)
    assert len(read(spark, tmp_path)) == 50
    assert sum(written) == 51
