"""Small inputs built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from tickframe.sources.trades import TRADE_SCHEMA


def ticks_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (symbol, ts, deal_id, price) with ts a datetime."""
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, deal_id bigint, price double")


def trades_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def at(day: str, hh: int, mm: int, ss: int = 0, ms: int = 0) -> dt.datetime:
    y, m, d = int(day[:4]), int(day[4:6]), int(day[6:8])
    return dt.datetime(y, m, d, hh, mm, ss, ms * 1000)
