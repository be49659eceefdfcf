"""Streaming ingest equals the batch load, and a restart neither loses nor repeats a file."""

import os
import tempfile

from pyspark.sql import functions as F

from tapestry.operators.labels import CodeBook
from tapestry.plans.quality_reports import ingest_log_summary, parse_warnings
from tapestry.plans.tables import ReportTables
from tapestry.sources import store
from tapestry.streaming import file_ingest as fi

from .conftest import landing, rows_of


def _land(rows, files, target, stamp0):
    """Write the given files' rows as landed folders, dated in list order."""
    rows.filter(F.col("source_file").isin(files)).write.mode("append").partitionBy("source_file").parquet(target)
    for entry in os.listdir(target):
        folder = os.path.join(target, entry)
        if os.path.isdir(folder):
            for f in os.listdir(folder):
                if os.path.getmtime(os.path.join(folder, f)) > stamp0:
                    os.utime(os.path.join(folder, f), (stamp0, stamp0))


def test_tape_stream_with_restart_equals_batch(spark):
    src = landing("sf0.001")
    rt = ReportTables(spark, src)
    tape = rt.landing.tape_rows
    files = sorted(r.source_file for r in tape.select("source_file").distinct().collect())
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target, store_dir, checkpoint = f"{work}/landing", f"{work}/store", f"{work}/checkpoint"
    os.makedirs(target)
    book = CodeBook(rt.landing.code_labels, rt.landing.team_labels)
    half = len(files) // 2
    _land(tape, files[:half], target, 1_600_000_000)
    fi.start_tape_ingest(spark, target, store_dir, checkpoint, book).awaitTermination()
    first = store.read_stored(spark, store_dir, "trades").count()
    _land(tape, files[half:], target, 1_600_000_100)
    fi.start_tape_ingest(spark, target, store_dir, checkpoint, book).awaitTermination()
    fi.start_tape_ingest(spark, target, store_dir, checkpoint, book).awaitTermination()
    stored = store.read_stored(spark, store_dir, "trades")
    cols = ["report_date", "symbol", "transaction_ts", "price", "quantity", "notional_at_price", "source_file", "source_row"]
    assert 0 < first < stored.count()
    assert rows_of(stored.select(*cols)) == rows_of(rt.trades.select(*cols))


def test_daily_volume_stream_keeps_no_lines_in_memory(spark, monkeypatch):
    rt = ReportTables(spark, landing("sf0.001"))
    file = rt.landing.tape_rows.first().source_file
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/landing")
    _land(rt.landing.tape_rows, [file], f"{work}/landing", 1_600_000_000)
    book = CodeBook(rt.landing.code_labels, rt.landing.team_labels)
    kept, persist = [], type(rt.trades).persist
    monkeypatch.setattr(type(rt.trades), "persist", lambda df, *level: (kept.append(df.columns), persist(df, *level))[1])
    fi.start_daily_volume(spark, f"{work}/landing", f"{work}/store", f"{work}/cp", book).awaitTermination()
    assert fi.daily_volume(spark, f"{work}/store").count() > 0
    assert kept == []


def test_daily_volume_stream_equals_batch(spark):
    src = landing("sf0.001")
    rt = ReportTables(spark, src)
    tape = rt.landing.tape_rows
    files = sorted(r.source_file for r in tape.select("source_file").distinct().collect())
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = f"{work}/landing"
    os.makedirs(target)
    book = CodeBook(rt.landing.code_labels, rt.landing.team_labels)
    _land(tape, files, target, 1_600_000_000)
    fi.start_daily_volume(spark, target, f"{work}/store", f"{work}/cp", book).awaitTermination()
    got = fi.daily_volume(spark, f"{work}/store")
    from tapestry.operators.trades import daily_league_volume

    assert rows_of(got) == rows_of(daily_league_volume(rt.trades))


def test_files_in_several_parts_keep_all_rows(spark):
    rt = ReportTables(spark, landing("sf0.001"))
    tape = rt.landing.tape_rows
    file = tape.groupBy("source_file").count().orderBy("count", "source_file").filter("count > 3").first().source_file
    tape = tape.filter(F.col("source_file") == file)
    trades = rt.trades.filter(F.col("source_file") == file)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = f"{work}/landing"
    for part in range(3):
        rows = tape.filter(F.col("source_row") % 3 == part)
        rows.coalesce(1).write.mode("append").partitionBy("source_file").parquet(target)
    book = CodeBook(rt.landing.code_labels, rt.landing.team_labels)
    cols = ["symbol", "transaction_ts", "price", "quantity", "source_file", "source_row"]
    from tapestry.operators.trades import daily_league_volume

    def run_and_compare():
        fi.start_tape_ingest(spark, target, f"{work}/store", f"{work}/cp", book, max_files=1).awaitTermination()
        fi.start_daily_volume(spark, target, f"{work}/store", f"{work}/cp-volume", book, max_files=1).awaitTermination()
        assert rows_of(store.read_stored(spark, f"{work}/store", "trades").select(*cols)) == rows_of(trades.select(*cols))
        assert rows_of(fi.daily_volume(spark, f"{work}/store")) == rows_of(daily_league_volume(trades))

    run_and_compare()
    # The whole file lands once more and replaces what its parts stored.
    tape.coalesce(1).write.mode("append").partitionBy("source_file").parquet(target)
    run_and_compare()


def test_market_files_in_parts_are_logged_whole(spark):
    rt = ReportTables(spark, landing("sf0.001"))
    rows = rt.landing.market_rows
    files = [r.source_file for r in rows.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").limit(2).collect()]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in range(2):
        own = rows.filter(F.col("source_file").isin(files) & (F.col("source_row") % 2 == part))
        own.coalesce(1).write.mode("append").partitionBy("source_file").parquet(f"{work}/landing")
    book = CodeBook(rt.landing.code_labels, rt.landing.team_labels)
    fi.start_market_upsert(spark, f"{work}/landing", f"{work}/store", f"{work}/cp", book, max_files=1).awaitTermination()
    log = store.read_stored(spark, f"{work}/store", "ingest_log_by_file").select("source_file", "rows_total", "rows_warned", "business_date")
    assert rows_of(log) == rows_of(ingest_log_summary(spark, landing("sf0.001")).filter(F.col("source_file").isin(files)).select(*log.columns))
    flagged = store.read_stored(spark, f"{work}/store", "parse_warnings").select("source_file", "source_row", "warning")
    assert rows_of(flagged) == rows_of(parse_warnings(spark, landing("sf0.001")).filter(F.col("source_file").isin(files)).select(*flagged.columns))


def test_new_files_are_written_without_staging(spark, monkeypatch):
    rt = ReportTables(spark, landing("sf0.001"))
    files = sorted(r.source_file for r in rt.landing.tape_rows.select("source_file").distinct().collect())[:2]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/landing")
    book = CodeBook(rt.landing.code_labels, rt.landing.team_labels)
    staged, write = [], store.overwrite_partitions
    monkeypatch.setattr(store, "overwrite_partitions", lambda *a, stage=False: (staged.append(stage), write(*a, stage=stage))[1])
    for i, name in enumerate(files):
        _land(rt.landing.tape_rows, [name], f"{work}/landing", 1_600_000_000 + i)
        fi.start_tape_ingest(spark, f"{work}/landing", f"{work}/store", f"{work}/checkpoint", book).awaitTermination()
    assert staged == [False] * 4
