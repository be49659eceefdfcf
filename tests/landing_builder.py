"""Build small landing folders for tests from Python rows."""

from __future__ import annotations

import datetime
import tempfile

from tapestry.sources.landing import SCHEMAS

UTC = datetime.timezone.utc


def write_landing(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write every landed table (missing ones empty) as Parquet; returns the folder."""
    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


CODE_LABELS = [
    ("league", "HKY", "Northern Hockey League", "Hockey"),
    ("league", "MLB", "Baseball", "Baseball"),
    ("market", "WIN", "Winner", None),
    ("market", "MOVY", "Margin", None),
    ("market", "WTRN", "Champion", None),
    ("period", "FG", "All Periods", None),
]
TEAM_LABELS = [("HKY", "OSLS000", "Oslo Otters")]

SETTLE_FILE = "Daily_Settlement_Report_-__2026_05_19_.csv"
TAPE_FILE = "Time_and_Sales_Report_-__2026_05_19_.csv"


def hockey_night() -> dict[str, list[tuple]]:
    """One evening of an invented hockey league: five settlements and four trades, made up for the tests."""
    landed = datetime.datetime(2026, 5, 20, 9, 30, tzinfo=UTC)
    names = ["Oslo Otters", "Turku Foxes 2.5", "Riga Rams -1.5", "Over 4.5", "Bergen Bears"]
    ends = ["WIN-FG-G11-OSLS000", "MOVY-FG-G11-TURS000-GTE-P00025", "MOVY-FG-G12-RIGS000-GTE-P00015", "GOALS-FG-G11-GTE-P00045", "WTRN-FG-G90-BERS000"]
    prices = ["$0.00", "$1.00", "$0.00", "$0.00", "$0.50"]
    fills = [(0, "08:05", "$0.30", "12"), (0, "09:10", "$0.45", "8"), (3, "09:40", "$0.70", "30"), (0, "09:55", "$0.50", "20")]
    return {
        "report_files": [
            (SETTLE_FILE, 512, landed, "Market Name,Ticker,Status,Date and Time of Settlement (ET),Price (USD)"),
            (TAPE_FILE, 256, landed, "Business Date,Symbol,Transaction Date and Time,Last Price (USD),Last Quantity"),
            ("Daily_Market_Report_-__2026_05_19_.csv", 0, landed, None),
        ],
        "settlement_rows": [
            (SETTLE_FILE, k, name, f"HKY-{end}", "Settled", f"05/19/26 10:4{k}:07.250 PM EDT", price)
            for k, (name, end, price) in enumerate(zip(names, ends, prices), 1)
        ],
        "tape_rows": [
            (TAPE_FILE, k, "20260520", f"HKY-{ends[at]}", f"05/19/26 {time} PM EDT", price, quantity)
            for k, (at, time, price, quantity) in enumerate(fills, 1)
        ],
        "code_labels": CODE_LABELS,
        "team_labels": TEAM_LABELS,
    }
