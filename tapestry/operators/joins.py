"""Join helpers that broadcast a side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have and still be broadcast.
BROADCAST_ROW_LIMIT = 200_000
# Largest number of bytes that its cells may hold as text.
BROADCAST_BYTE_LIMIT = 64 << 20


class Lookup:
    """A small dimension DataFrame whose size is checked once before use.

    When the table holds at most ``limit`` rows and BROADCAST_BYTE_LIMIT bytes it is joined
    with a broadcast hint, so the large side is never shuffled.  A larger table is joined
    without the hint and Spark plans a shuffle join instead.
    """

    def __init__(self, df: DataFrame, limit: int = BROADCAST_ROW_LIMIT):
        self._df = df
        self._limit = limit
        self._small: bool | None = None

    @property
    def is_small(self) -> bool:
        if self._small is None:
            cells = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in self._df.columns]
            held = self._df.limit(self._limit + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(sum(cells, F.lit(0))).alias("bytes")).first()
            self._small = held["rows"] <= self._limit and (held["bytes"] or 0) <= BROADCAST_BYTE_LIMIT
        return self._small

    @property
    def df(self) -> DataFrame:
        return F.broadcast(self._df) if self.is_small else self._df


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` with a broadcast hint if it has at most `limit` rows, else unchanged."""
    return Lookup(df, limit).df
