"""The report tables of one landing folder, built lazily and shared by every job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapestry.operators import ingest
from tapestry.operators.labels import CodeBook
from tapestry.sources import store
from tapestry.sources.landing import Landing


class ReportTables:
    """M, S and T (and their pre-upsert lines) of a landing folder or a loaded store.

    Given a landing folder, the tables are derived from the landed rows inside
    the query's own plan.  Given a store written by
    :func:`tapestry.plans.ingest_jobs.load_reports`, M, S and T are read from
    their partitioned Parquet tables (date filters prune partitions) and the
    label dictionaries from the copies the load keeps beside them; the
    pre-upsert lines exist only in a landing folder.  A folder that holds neither is a
    store into which nothing has been loaded: its tables have all columns and no rows.

    Nothing here runs until a result is asked for; every property is a lazy
    DataFrame plan that Spark optimises together with the query built on it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.landing = Landing(spark, folder)
        stored = store.read_stored(spark, folder, "market") is not None
        self.store = folder if stored or not self.landing.has("market_rows") else None

    @cached_property
    def book(self) -> CodeBook:
        return CodeBook(self.landing.code_labels, self.landing.team_labels)

    def _stored(self, name: str, columns: list[str]) -> DataFrame:
        df = store.read_stored(self.spark, self.store, name)
        if df is None:
            return self.spark.createDataFrame([], _EMPTY[name]).select(*columns)
        return df.select(*columns)

    @cached_property
    def market(self) -> DataFrame:
        if self.store:
            return self._stored("market", ingest.MARKET_COLUMNS)
        return ingest.market_table(self.landing.market_rows, self.book)

    @cached_property
    def settlements(self) -> DataFrame:
        if self.store:
            return self._stored("settlements", ingest.SETTLEMENT_COLUMNS)
        return ingest.settlement_table(self.landing.settlement_rows, self.book)

    @cached_property
    def trades(self) -> DataFrame:
        if self.store:
            return self._stored("trades", ingest.TRADE_COLUMNS)
        return ingest.trade_table(self.landing.tape_rows, self.book)

    @cached_property
    def market_lines(self) -> DataFrame:
        return ingest.market_lines(self.landing.market_rows)

    @cached_property
    def settlement_lines(self) -> DataFrame:
        return ingest.settlement_lines(self.landing.settlement_rows)

    @cached_property
    def trade_lines(self) -> DataFrame:
        return ingest.trade_lines(self.landing.tape_rows)


def _empty_schemas() -> dict[str, str]:
    from tapestry.functions.clean import MONEY_TYPE, PRICE_TYPE

    price, money = PRICE_TYPE.simpleString(), MONEY_TYPE.simpleString()
    shared = (
        "league_raw string, league string, league_group string, market_raw string, market string, "
        "source_raw string, source string, event_id string, outcome_code string"
    )
    return {
        "market": (
            f"business_date date, symbol string, status string, open_interest bigint, trade_volume bigint, "
            f"high_price {price}, low_price {price}, settlement_price {price}, maturity_raw string, "
            f"maturity_ts timestamp_ntz, {shared}, outcome_name string, outcome_kind string, threshold_op string, "
            f"line double, n_segments int, unparsed_tokens string, parse_ok boolean, notional_at_price {money}, "
            f"max_notional {money}, source_file string, source_row bigint"
        ),
        "settlements": (
            f"report_date date, market_name string, symbol string, status string, settlement_raw string, "
            f"settlement_ts timestamp_ntz, settlement_price {price}, {shared}, outcome_kind string, line double, "
            f"source_file string, source_row bigint"
        ),
        "trades": (
            f"report_date date, business_date_raw string, symbol string, transaction_raw string, "
            f"transaction_ts timestamp_ntz, price {price}, quantity bigint, notional_at_price {money}, {shared}, "
            f"outcome_kind string, line double, source_file string, source_row bigint"
        ),
    }


# Schemas of the stored tables, for a store that has none of a table yet.
_EMPTY = _empty_schemas()
