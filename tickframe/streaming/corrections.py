"""Late trades put right in the live candles, without building any other candle anew.

Live candles are final once emitted, and trades that come later are kept as a
side output (:func:`tickframe.streaming.trades.late_trades`). A correction run
rebuilds only the bars that late trades touch, from all of their trades, and
stores those that come out different. Corrections never change the stored
live candles: readers put the latest correction of a bar in its place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import bar_start
from tickframe.operators.candles import CANDLE_COLUMNS, ohlc
from tickframe.operators.joins import broadcast_if_small
from tickframe.operators.ticks import clean_trades, filter_session
from tickframe.storage import read_batches, store, write_batch

BAR = ["symbol", "bar_start"]


def changed_candles(
    trades: DataFrame, candles: DataFrame, late: DataFrame, width_ms: int = 60_000, session: tuple[int, int] | None = (1000, 1800)
) -> DataFrame:
    """Candles that late trades change: ``symbol, bar_start, open, high, low, close, status``.

    ``late`` has the ``symbol`` and ``bar_start`` of every late trade, and
    ``trades`` is the whole feed, late trades included. Only the dates of these
    bars are read from it. ``status`` is ``missing`` where ``candles`` has no
    candle of the bar, else ``changed``; bars that come out the same give no row.
    """
    touched = store(late.select(*BAR).distinct(), "touched-bars")
    first, last = touched.agg(F.min("bar_start"), F.max("bar_start")).first()
    if first is None:
        first = last = dt.datetime(1970, 1, 1)
    ticks = clean_trades(trades, keep_recv_ts=False, date_from=first.date(), date_to=last.date() + dt.timedelta(days=1))
    if session is not None:
        ticks = filter_session(ticks, *session)
    touched = broadcast_if_small(touched)
    ticks = ticks.withColumn("bar_start", bar_start(F.col("ts"), width_ms)).join(touched, BAR, "left_semi")
    full = ohlc(ticks.drop("bar_start"), width_ms)
    known = candles.join(touched, BAR, "left_semi").select(*BAR, F.struct(*CANDLE_COLUMNS).alias("known"))
    both = full.join(known, BAR, "left").filter(~F.struct(*CANDLE_COLUMNS).eqNullSafe(F.col("known")))
    return both.select(*BAR, *CANDLE_COLUMNS, F.when(F.col("known").isNull(), "missing").otherwise("changed").alias("status"))


def correct_candles(
    spark: SparkSession, trades: DataFrame, live_path: str, late_path: str, corrections_path: str, run: int = 0, **settings
) -> DataFrame:
    """Store the candles that late trades change, as correction ``run``, and return them.

    Runs are numbered upwards. Each compares with the candles as corrected by
    earlier runs, so a run again after a failure stores the same rows, and one
    without new late trades stores none.
    """
    candles = corrected_candles(spark, live_path, corrections_path if run else None, before=run)
    changed = store(changed_candles(trades, candles, spark.read.parquet(late_path), **settings), "changed-candles")
    write_batch(changed, corrections_path, run)
    return changed


def corrected_candles(spark: SparkSession, live_path: str, corrections_path: str | None, before: int | None = None) -> DataFrame:
    """The live candles with each bar's latest correction in its place: ``symbol, bar_start, open, high, low, close``."""
    live = spark.read.parquet(live_path).select(*BAR, *CANDLE_COLUMNS)
    if corrections_path is None:
        return live
    rows = read_batches(spark, corrections_path)
    rows = rows if before is None else rows.filter(F.col("batch_id") < before)
    latest = rows.groupBy(*BAR).agg(F.max_by(F.struct(*CANDLE_COLUMNS), "batch_id").alias("c")).select(*BAR, "c.*")
    return live.join(latest, BAR, "left_anti").unionByName(latest)
