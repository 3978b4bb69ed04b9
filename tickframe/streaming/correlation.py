"""Lead/lag correlation kept current as trades arrive.

Each micro-batch folds its trades into per-bar partial closes (the bar's
latest ``(ts, deal_id, price)`` seen so far), stored per batch. The current
close of a bar is the greatest partial over all batches, so a late trade
simply adds a later partial. After each batch, the return moments of the days
that it touched are computed anew from their bars; all other days keep theirs.
The correlations follow from one row per pair and stretch of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions import bar_start, tick_order_key
from tickframe.operators.correlation import (
    PAIR_KEY,
    align_pairs,
    combine_days,
    correlation_of_moments,
    day_moments,
    shift_bars,
)
from tickframe.operators.ticks import clean_trades
from tickframe.storage import read_batches, store, write_batch


def partial_closes(batch: DataFrame, width_ms: int) -> DataFrame:
    """Latest trade key and price per symbol and bar within a batch."""
    ticks = clean_trades(batch, keep_recv_ts=False)
    key = tick_order_key(F.col("ts"), F.col("deal_id"), F.col("price"))
    return (
        ticks.withColumn("bar_start", bar_start(F.col("ts"), width_ms))
        .groupBy("symbol", "bar_start")
        .agg(F.max(key).alias("last"))
    )


def current_bars(spark: SparkSession, bars_path: str, width_ms: int) -> DataFrame:
    """Close bars from every stored partial: ``symbol, width_ms, bar_start, close``."""
    return (
        read_batches(spark, bars_path)
        .groupBy("symbol", "bar_start")
        .agg(F.max("last").alias("last"))
        .select("symbol", F.lit(width_ms).cast("bigint").alias("width_ms"), "bar_start", F.col("last.price").alias("close"))
    )


def bars_of_touched_days(spark: SparkSession, bars_path: str, batch_id: int, width_ms: int) -> DataFrame:
    """Current close bars of every day for which the batch brought trades."""
    touched = read_batches(spark, bars_path).filter(F.col("batch_id") == batch_id)
    days = touched.select(F.to_date("bar_start").alias("day")).distinct()
    first, last = days.agg(F.min("day"), F.max("day")).first()
    bars = current_bars(spark, bars_path, width_ms)
    # The range reaches the scan of the stored bars; the join picks the days inside it.
    if first is not None:
        bars = bars.filter((F.col("bar_start") >= F.lit(first)) & (F.col("bar_start") < F.date_add(F.lit(last), 1)))
    return bars.join(days, F.to_date("bar_start") == F.col("day"), "left_semi")


def start_live_correlation(
    stream: DataFrame,
    bars_path: str,
    days_path: str,
    checkpoint: str,
    width_ms: int = 10_000,
    shifts=(0, 1, 2, 3, 4, 5),
    session: tuple[int, int] = (1000, 1800),
    available_now: bool = True,
) -> StreamingQuery:
    """Fold arriving trades into bars and renew the return moments of the days they belong to.

    Writes ``bars_path/batch_id=<n>`` and ``days_path/batch_id=<n>``; a replayed
    batch adds an attempt with the same rows, and readers keep one.
    :func:`latest_correlation` gives the correlations.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial_closes(batch, width_ms), bars_path, batch_id)
        bars = store(bars_of_touched_days(batch.sparkSession, bars_path, batch_id, width_ms), "touched-bars")
        write_batch(day_moments(align_pairs(bars, shift_bars(bars, shifts, listed=False), session)), days_path, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_correlation(spark: SparkSession, days_path: str) -> DataFrame:
    """The correlations over all trades so far, from each day's newest moments: ``sec1, sec2, shift, corr``."""
    table = read_batches(spark, days_path)
    moments = F.struct(*[c for c in table.columns if c not in {*PAIR_KEY, "day", "stretch", "batch_id"}])
    # Later trades only add bars, so every stretch that was stored once is also in its day's newest rows.
    newest = table.groupBy(*PAIR_KEY, "stretch").agg(F.max_by(moments, "batch_id").alias("moments"))
    days = newest.select(*PAIR_KEY, "stretch", "moments.*")
    return correlation_of_moments(combine_days(days)).select("sec1", "sec2", "shift", "corr")
