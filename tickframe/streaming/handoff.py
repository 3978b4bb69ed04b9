"""One candle series from a finished backfill and the live stream that carries it on.

The hand-off is a date. Bars up to it come from the per-date backfill, later
ones from the live job, which leaves out earlier trades. Readers cut both
tables at the same date, so a bar is never there twice, also if the backfill
is later run past the hand-off or either job is restarted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.ticks import filter_dates
from tickframe.plans.backfill import CANDLE_COLUMNS, backfill_candles, read_backfill
from tickframe.streaming.trades import live_candles, start_append


def backfill_until(spark: SparkSession, trades_path: str, last_date: dt.date, table: str, max_dates: int | None = None) -> list[dt.date]:
    """Finish the candles of all dates up to ``last_date`` under ``table``, date by date; returns those done now."""
    return backfill_candles(spark, trades_path, f"{table}/backfill", f"{table}/progress", max_dates=max_dates, last_date=last_date)


def start_live_after(
    stream: DataFrame, last_date: dt.date, table: str, width_ms: int = 300_000, lateness_ms: int = 600_000, available_now: bool = True
) -> StreamingQuery:
    """Carry the series under ``table`` on with live candles from the date after ``last_date``.

    Started again with the same ``table``, the job goes on where it stopped.
    """
    bars = live_candles(stream, width_ms, lateness_ms, date_from=last_date + dt.timedelta(days=1))
    return start_append(bars, f"{table}/live", f"{table}/live-checkpoint", available_now)


def read_series(spark: SparkSession, last_date: dt.date, table: str) -> DataFrame:
    """The whole series: ``symbol, bar_start, open, high, low, close``, one row per bar."""
    after = last_date + dt.timedelta(days=1)
    old = filter_dates(read_backfill(spark, f"{table}/backfill", f"{table}/progress"), None, after, time_col="bar_start")
    new = filter_dates(spark.read.parquet(f"{table}/live"), after, None, time_col="bar_start")
    return old.unionByName(new.select(*CANDLE_COLUMNS))
