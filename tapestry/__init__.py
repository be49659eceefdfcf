"""tapestry: Spark jobs for the daily reports of a sports prediction-market exchange.

The exchange publishes three report families every day: an end-of-day snapshot
of every listed contract (market report), the contracts that settled
(settlement report) and every execution (time-and-sales tape).  This package
types and decodes those rows, keeps them as partitioned Parquet tables, and
computes volume, liquidity, pricing, settlement, novelty and data-quality
reports from them, all as lazy Spark DataFrame plans.

Layout:

* ``functions`` - column expressions: text cleaning, symbol decoding, periods.
* ``sources``   - readers for the landed tables and the file listing.
* ``operators`` - DataFrame -> DataFrame building blocks (ingest, labels,
  market, trades, settlements, quality, ranking).
* ``plans``     - complete jobs that take a landing folder and return a result.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
