"""Word expressions shared by the text operators.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def trimmed(text: Column) -> Column:
    """The text without white space at its ends; null becomes empty."""
    return F.coalesce(F.btrim(text, F.lit(BLANKS)), F.lit(""))


def words(text: Column) -> Column:
    """All words in order; null and blank texts have none."""
    clean = trimmed(text)
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, GAP))


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, 0 where the whole is 0."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def once(value: Column) -> Column:
    """The same value, computed once for each row.

    The planner copies a column's expression to every filter and projection that
    mentions it.  An expression that names the partition is left where it is.
    """
    return F.when(F.spark_partition_id() >= 0, value)
