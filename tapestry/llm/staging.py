"""Intermediate tables, written once and read back.

A written table survives lost executors, cuts the lineage, and has a known size,
so the planner broadcasts it only when it is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapestry.session import scratch_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df below the shared checkpoint folder and return the stored rows."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """A column name based on `name` that df does not use in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def beside(rows: DataFrame, other: DataFrame, keys: tuple[str, ...], how: str = "left") -> DataFrame:
    """Join on equal keys, null equal to null; other's remaining columns come along."""
    names = {k: f"other_{k}" for k in keys}
    match = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(v)) for k, v in names.items()))
    return rows.join(other.withColumnsRenamed(names), match, how).drop(*names.values())


def grouped(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Rows joined with the group that has their key; `many` is the group's number of rows.

    Groups that hold over a thousandth of all grouped rows number less than a thousand,
    so they are broadcast, and none of them is gathered in one task.
    """
    total = groups.agg(F.sum("many")).first()[0] or 0
    large = F.col("many") * 1000 > total
    hot = F.broadcast(groups.filter(large))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.filter(~large), key)
    return rows.join(hot, key).unionByName(rest)
