"""Smoke jobs on a generic event log read as ticks (event type as symbol, value as price)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.candles import ohlc
from tickframe.operators.ticks import events_as_ticks, filter_session
from tickframe.plans import sql
from tickframe.plans.pipelines import lagged_correlation


def event_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = spark.read.parquet(os.path.join(tables_dir, "events.parquet"))
    return events_as_ticks(events.select("event_id", "ts", "event_type", "value"))


def events_hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly session candles of the event log."""
    return ohlc(filter_session(event_ticks(spark, tables_dir), 1000, 1800), 3_600_000)


_EVENT_TICKS_SQL = (
    "SELECT event_type AS symbol, make_timestamp(epoch_us(ts) // 1000 * 1000) AS ts, event_id AS deal_id, "
    "value AS price FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND event_id IS NOT NULL "
    "AND value IS NOT NULL"
)
EVENTS_HOURLY_CANDLES_SQL = sql.ohlc_sql(
    f"(SELECT *, {sql.bar_start_sql('ts', '3600000')} AS bar_start FROM ({_EVENT_TICKS_SQL}) e "
    f"WHERE {sql.session_sql('ts', 36_000_000, 64_800_000)})",
    "symbol, bar_start",
    "symbol, bar_start",
)


def events_lagged_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead/lag report of the event log at widths of 15, 30 and 60 minutes, shifts 0-2."""
    return lagged_correlation(event_ticks(spark, tables_dir), widths_s=(900, 1800, 3600), shifts=(0, 1, 2))


EVENTS_LAGGED_CORRELATION_SQL = sql.report_sql(
    sql.signed_corr_sql(sql.close_bars_sql(f"({_EVENT_TICKS_SQL}) e", [900000, 1800000, 3600000]), list(range(-2, 3)))
)
