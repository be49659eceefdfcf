"""Column expressions that turn raw report text into typed values.

Every ingest job shares these rules, so a cell is typed the same way whether it
comes from a market snapshot, a settlement report or the trade tape:

* prices lose every ``$`` and ``,``; a finite decimal becomes DECIMAL(18,4),
  anything else is null;
* counts lose ``,`` only, are read as a number and truncated toward zero;
  anything unreadable or infinite counts as 0;
* dates try ``yyyyMMdd``, ``yyyy-M-d``, ``M/d/yyyy`` and ``M/d/yy`` in turn;
* report times are Eastern wall-clock readings.  A trailing zone word
  (``EDT``) is dropped, AM/PM is kept, and the reading is stored as
  TIMESTAMP_NTZ so no zone or daylight-saving shift is ever applied.

All of these are built from Spark's own expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(18, 4)
MONEY_TYPE = DecimalType(38, 4)

# A plain finite decimal number, optionally signed and with an exponent.  The patterns below
# skip whitespace around the cell themselves: trimming it first costs more than the match.
FINITE_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# A trailing zone word such as " EDT"; AM/PM is not a zone.
ZONE_WORD = r"\s(?![AaPp][Mm]\s*\z)[A-Za-z]+"


# Whitespace removed from both ends of a cell: space, tab, newline, vertical tab,
# form feed and carriage return (the characters of the regex class \s).
WHITESPACE = " \t\n\u000b\f\r"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks).

    A plain character trim, not a regular expression: it runs on every cell
    of every report line.
    """
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for a null cell or one holding only whitespace."""
    return F.coalesce(F.ltrim(_col(c), F.lit(WHITESPACE)), F.lit("")) == ""


def all_blank(*cols: Column | str) -> Column:
    """True when every given cell is blank: the row is an empty CSV line."""
    return reduce(lambda a, b: a & b, [is_blank(c) for c in cols])


def clean_symbol(c: Column | str) -> Column:
    """A contract symbol, trimmed, with a missing one read as ''."""
    return F.coalesce(strip(c), F.lit(""))


def _finite_number(c: Column | str, ignored: str) -> Column:
    """The text of a finite number without the `ignored` characters; '' for any other text."""
    text = _col(c)
    for mark in ignored:
        text = F.replace(text, F.lit(mark), F.lit(""))
    return F.regexp_extract(text, FINITE_NUMBER, 1)


def parse_price(c: Column | str) -> Column:
    """'$1,234.50' -> 1234.5000 as DECIMAL(18,4); blank or unreadable -> null."""
    return _finite_number(c, "$,").try_cast(PRICE_TYPE)


def parse_count(c: Column | str) -> Column:
    """'2,000' -> 2000, '12.9' -> 12, '-1.9' -> -1; unreadable or infinite -> 0."""
    return F.coalesce(_finite_number(c, ",").try_cast("double").try_cast("bigint"), F.lit(0).cast("bigint"))


# The accepted date layouts; any other text leaves all groups empty.  Days that do not
# exist are then refused by the cast of the ISO date.
_DATE = (
    r"^(?:\s*(?:([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])"
    r"|([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}))\s*"
    r"|[\s\S]*)\z"
)
_ISO_DATE = "$1$4$9-$2$5$7-$3$6$8"
# Before a year of two digits.
_SHORT_YEAR = r"^(?=[0-9]{2}-)"


def _in_iso_order(text: Column, layouts: str, order: str) -> Column:
    """The fields of a date or time in ISO order, with a year of four digits.

    One match reads every layout, and the result names its input once: expressions that
    repeat their input read the text again each time.
    """
    return F.regexp_replace(F.regexp_replace(text, layouts, order), _SHORT_YEAR, "20")


def parse_date(c: Column | str) -> Column:
    """A date as yyyyMMdd, yyyy-M-d, M/d/yyyy or M/d/yy; null if it reads as none or isn't a real date."""
    return _in_iso_order(_col(c), _DATE, _ISO_DATE).try_cast("date")


# Report times: twelve-hour ones may have seconds, a fraction and a year of four digits.
_TWELVE_HOURS = (
    r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})\s+([0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2}(?:\.[0-9]{1,6})?)?)\s+([AaPp])[Mm]"
)
_WHOLE_DAY = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\s+([0-9]{1,2}:[0-9]{1,2})"
_REPORT_TIME = rf"^(?:\s*(?:{_TWELVE_HOURS}|{_WHOLE_DAY})(?:{ZONE_WORD})?\s*|[\s\S]*)\z"
# The time in ISO order, then the half of the day (A, P or nothing).
_ISO_TIME = "$3$8-$1$6-$2$7 $4$9|$5"


def parse_wallclock(c: Column | str) -> Column:
    """Eastern wall-clock report time as TIMESTAMP_NTZ, or null when unreadable.

    Twelve-hour times may carry seconds and a fraction and a year of two or four
    digits; a 24-hour time has hours, minutes and a two-digit year.

    On a DataFrame, prefer :func:`with_wallclock`, which reads the text once.
    """
    found = _in_iso_order(_col(c), _REPORT_TIME, _ISO_TIME)
    return _of_day(_reading(found), _half(found), F.hour(_reading(found)))


def with_wallclock(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add column `out`, the :func:`parse_wallclock` reading of column `src`.

    The matched text, the half of the day, the time as written and its hour are projected
    once as their own columns, so that the choice of the half does not repeat them.
    """
    found, half, reading, hour = (f"_{out}_{part}" for part in ("found", "half", "reading", "hour"))
    staged = df.withColumn(found, _in_iso_order(_col(src), _REPORT_TIME, _ISO_TIME))
    staged = staged.withColumns({half: _half(F.col(found)), reading: _reading(F.col(found))})
    staged = staged.withColumn(hour, F.hour(reading))
    return staged.withColumn(out, _of_day(F.col(reading), F.col(half), F.col(hour))).drop(found, half, reading, hour)


def _reading(found: Column) -> Column:
    """The time as written, whichever half of the day it is in."""
    return F.substring_index(found, "|", 1).try_cast("timestamp_ntz")


def _half(found: Column) -> Column:
    """A or P; | for a time without a half of the day."""
    return F.upper(F.substring(found, -1, 1))


def _of_day(reading: Column, half: Column, hour: Column) -> Column:
    noon = F.expr("INTERVAL '12' HOUR")
    return (
        F.when(half == "|", reading)
        .when((hour < 1) | (hour > 12), F.lit(None))
        .when((half == "P") & (hour < 12), reading + noon)
        .when((half == "A") & (hour == 12), reading - noon)
        .otherwise(reading)
    )


# The date in a landed file name, as in ..._2026_06_26_.csv; a missing or impossible one reads as null.
FILE_DATE_TEXT = r"_([0-9]{4}_[0-9]{2}_[0-9]{2})_"


def file_date(name: Column | str) -> Column:
    """Date of the first _YYYY_MM_DD_ in a file name; null if absent or invalid."""
    found = F.regexp_extract(_col(name), FILE_DATE_TEXT, 1)
    return F.replace(found, F.lit("_"), F.lit("-")).try_cast("date")


MARKET = "daily-market"
SETTLEMENT = "daily-settlement"
TAPE = "time-and-sales"


def report_family(name: Column | str) -> Column:
    """Report family from a file name: settlement, then time-and-sales, else market."""
    low = F.lower(_col(name))
    return (
        F.when(low.contains("settlement"), F.lit(SETTLEMENT))
        .when(low.contains("time") & low.contains("sales"), F.lit(TAPE))
        .otherwise(F.lit(MARKET))
    )


def is_csv(name: Column | str) -> Column:
    return F.lower(_col(name)).endswith(".csv")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
