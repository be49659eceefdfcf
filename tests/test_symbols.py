"""Symbol decoding, including malformed symbols that must never be dropped."""

import pytest

from tapestry.operators import ingest
from tapestry.operators.labels import CodeBook

FIELDS = ("outcome_code", "outcome_kind", "threshold_op", "line", "unparsed_tokens", "parse_ok")

# Invented hockey and golf contracts.
CASES = [
    ("HKY-GOALS-P2-G31-GTE-P00035", (None, "threshold", "GTE", 3.5, None, True)),
    ("HKY-GOALS-FG-G31-GTE-P01005", (None, "threshold", "GTE", 100.5, None, True)),
    ("HKY-GOALS-FG-G31-P042", (None, "threshold", None, 4.2, None, True)),
    ("HKY-GOALS-FG-G31-GTE-P42", ("GTE", "team", None, None, "P42", True)),
    ("HKY-WIN-FG-G31", (None, None, None, None, None, True)),
    ("HKY-WIN-P2-G31-TURS000", ("TURS000", "team", None, None, None, True)),
    ("HKY-WIN-FG-P345-Y", (None, "threshold", None, 34.5, "Y", True)),
    ("HKY-MOVY-FG-G8-RIGS000-GTE-P00025", ("RIGS000", "team", "GTE", 2.5, None, True)),
    ("HKY-MOVY-FG-G8-Q-R-GTE-P027-S", ("Q", "team", "GTE", 2.7, "R|S", True)),
    ("PGA-WIN-FG-M4-VANB017", ("VANB017", "player", None, None, None, True)),
    ("ZZZ-WIN-FG-G1-OSLS000", ("OSLS000", "team", None, None, None, True)),
    ("HKY-WIN-P2", (None, None, None, None, None, False)),
    ("AB-CD", (None, None, None, None, None, False)),
    ("ALONE", (None, None, None, None, None, False)),
    ("", (None, None, None, None, None, False)),
]


@pytest.fixture(scope="module")
def book(spark):
    labels = spark.createDataFrame(
        [
            ("league", "PGA", "Golf Tour", "Golf"),
            ("league", "HKY", "Northern Hockey League", "Hockey"),
            ("market", "GOALS", "Goals", None),
            ("market", "MOVY", "Margin", None),
            ("market", "WIN", "Winner", None),
            ("period", "FG", "All Periods", None),
            ("period", "P2", "Second Period", None),
            ("period", "P2", "Second Period", None),
        ],
        "dimension string, code string, label string, sport_group string",
    )
    teams = spark.createDataFrame([("HKY", "OSLS000", "Oslo Otters")], "league_code string, outcome_code string, team_name string")
    return CodeBook(labels, teams)


@pytest.fixture(scope="module")
def decoded(spark, book):
    df = spark.createDataFrame([(s,) for s, _ in CASES] + [("HKY-WIN-FG-G31-OSLS000",)], "symbol string")
    return {r.symbol: r for r in ingest.decode_and_label(df, book, outcomes=True).collect()}


@pytest.mark.parametrize("symbol, expected", CASES)
def test_decode(decoded, symbol, expected):
    assert tuple(decoded[symbol][f] for f in FIELDS) == expected


def test_segment_warnings(decoded):
    assert decoded[""].warning == "empty or non-string symbol"
    assert decoded[""].n_segments == 0
    assert decoded["AB-CD"].warning == "only 2 segments (expected >= 4)"
    assert decoded["AB-CD"].league_raw == "AB" and decoded["AB-CD"].market_raw == "CD"
    assert decoded["HKY-WIN-FG-G31"].warning is None


def test_unknown_codes_warn_but_parse(decoded):
    r = decoded["ZZZ-WIN-FG-G1-OSLS000"]
    assert r.parse_ok and r.warning == "unknown token(s): league=ZZZ"
    assert r.league == "ZZZ" and r.league_group == "Other"
    r = decoded["HKY-MOVY-FG-G8-Q-R-GTE-P027-S"]
    assert r.warning == "unrecognized extra tokens: R|S"


def test_labels(decoded):
    r = decoded["HKY-WIN-FG-G31-OSLS000"]
    assert (r.league, r.market, r.source, r.league_group, r.outcome_name) == (
        "Northern Hockey League",
        "Winner",
        "All Periods",
        "Hockey",
        "Oslo Otters",
    )
    assert decoded["PGA-WIN-FG-M4-VANB017"].league_group == "Golf"
    assert decoded["PGA-WIN-FG-M4-VANB017"].outcome_name == "VANB017"


def test_decoding_keeps_every_row(spark, book):
    df = spark.createDataFrame([(s,) for s, _ in CASES] * 2, "symbol string")
    assert ingest.decode_and_label(df, book, outcomes=True).count() == 2 * len(CASES)


# Odd token runs around the line token: short digit runs, letters glued to it,
# empty tokens, two line tokens, and a line token standing where the event is.
ODD_RESTS = [
    "EV-P12-P123",
    "EV-XP123-P1234",
    "EV-P123X-P456",
    "EV--P789",
    "EV-A--GTE-P00055-P00100",
    "P123-EV",
    "EV-P-P00-P000",
    "EV-GTE",
    "EV",
]


def _first_line_position(rest: str) -> int:
    """Brute force: 1-based index of the first token that is P plus three or more digits."""
    for i, tok in enumerate(rest.split("-"), start=1):
        if len(tok) >= 4 and tok[0] == "P" and tok[1:].isdigit() and tok[1:].isascii():
            return i
    return 0


def test_line_position_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from tapestry.functions.symbols import _line_position

    df = spark.createDataFrame([(r,) for r in ODD_RESTS], "rest string")
    got = {r.rest: r.pos for r in df.select("rest", _line_position(F.split("rest", "-", -1)).alias("pos")).collect()}
    assert got == {r: _first_line_position(r) for r in ODD_RESTS}
