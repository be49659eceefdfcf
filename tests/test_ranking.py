"""Distributed row numbering against a plain Python ranking, with a heavily repeated value."""

import random

from pyspark.sql import functions as F

from tapestry.operators.ranking import number_rows


def test_number_rows_matches_brute_force(spark):
    rnd = random.Random(7)
    # A third of the rows share one volume, to exercise a skewed sort key.
    rows = [(i, 5 if i % 3 == 0 else rnd.randint(1, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    out = number_rows(df, [F.col("v").desc(), F.col("id")], "rank", running="v", running_col="cum")
    got = sorted((r.rank, r.id, r.cum) for r in out.collect())
    expected, cum = [], 0
    for rank, (i, v) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        cum += v
        expected.append((rank, i, cum))
    assert got == expected


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "id long, v long")
    assert number_rows(df, [F.col("id")], "rank").count() == 0
