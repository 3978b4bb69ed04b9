"""Live jobs over an arriving trade feed: clean ticks, candles, close bars, late trades.

The feed arrives as Parquet files in a landing folder, in arrival (``recv_ts``)
order. A trade counts in its bar only if it arrives before the bar's
*deadline*: the bar's end plus the allowed lateness. That rule depends only on
the row, so results do not depend on how arrivals are cut into micro-batches.

Bars are emitted once they can no longer change. The watermark is taken on
each bar's deadline with a delay of width + lateness, which makes it the
latest bar start seen so far; a bar is final once its deadline is at or below
that. A trade dated over a minute after its arrival would move the watermark past
bars that are still open. It joins the others behind the watermark, so it waits
in its bar until that one's time has come. The watermark moves only when data
arrives, so the last bars of a feed are emitted when a later arrival (for
example the next day's first trade) is seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions import bar_start, event_time, tick_order_key
from tickframe.operators.candles import ohlc_aggregates
from tickframe.operators.ticks import clean_trades, filter_session, tag_trades
from tickframe.sources.trades import TRADE_COLUMNS, TRADE_SCHEMA
from tickframe.storage import read_batches, write_batch
from tickframe.streaming.state import start_with_state


def read_trade_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming scan of trade files landing in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(TRADE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


#: How far a trade's time may run ahead of its arrival: second 60 belongs to the next minute.
AHEAD_MS = 60_000


def _dated_ahead() -> Column:
    return event_time(F.col("ts")) > F.timestamp_add("MILLISECOND", F.lit(AHEAD_MS), event_time(F.col("recv_ts")))


def _perhaps_ahead(stream: DataFrame) -> DataFrame:
    """The few rows that can be dated ahead, told by their text, so that no other row's time is parsed a second time."""
    return stream.filter(F.col("moment").substr(1, 14) > F.date_format("recv_ts", "yyyyMMddHHmmss"))


def _deadline_ticks(stream: DataFrame, width_ms: int, lateness_ms: int, session, date_from=None) -> DataFrame:
    ticks = clean_trades(stream, keep_recv_ts=True, date_from=date_from)
    if session is not None:
        ticks = filter_session(ticks, *session)
    ticks = ticks.withColumn("bar_start", bar_start(F.col("ts"), width_ms))
    deadline = F.timestamp_add("MILLISECOND", F.lit(width_ms + lateness_ms), F.col("bar_start"))
    return ticks.withColumn("deadline", event_time(deadline))


def _watched(ticks: DataFrame, time: str, delay_ms: int) -> DataFrame:
    """``ticks`` with a watermark on ``time`` that only trades not dated ahead move."""
    return ticks.filter(~_dated_ahead()).withWatermark(time, f"{delay_ms} milliseconds")


def _counted(stream: DataFrame, width_ms: int, lateness_ms: int, session, date_from=None) -> DataFrame:
    ticks = _deadline_ticks(stream, width_ms, lateness_ms, session, date_from)
    # This test mentions the watermarked column, so it stays above the
    # watermark and late rows still move the watermark forward.
    on_time = _watched(ticks, "deadline", width_ms + lateness_ms).filter(event_time(F.col("recv_ts")) < F.col("deadline"))
    ahead = _deadline_ticks(_perhaps_ahead(stream), width_ms, lateness_ms, session, date_from).filter(_dated_ahead())
    return on_time.unionByName(ahead)


def live_candles(
    stream: DataFrame,
    width_ms: int = 60_000,
    lateness_ms: int = 600_000,
    session: tuple[int, int] | None = (1000, 1800),
    date_from=None,
) -> DataFrame:
    """Candles of counted trades per symbol and bar, emitted once final (append mode).

    With ``date_from``, trades of earlier dates are left out. Returns ``symbol,
    bar_start, open, high, low, close``.
    """
    counted = _counted(stream, width_ms, lateness_ms, session, date_from)
    bars = counted.groupBy("symbol", "bar_start", "deadline").agg(*ohlc_aggregates())
    return bars.select("symbol", "bar_start", "open", "high", "low", "close")


def live_close_bars(
    stream: DataFrame,
    width_ms: int = 10_000,
    lateness_ms: int = 60_000,
    session: tuple[int, int] | None = None,
) -> DataFrame:
    """Close of counted trades per symbol and bar, emitted once final: ``symbol, bar_start, close``."""
    counted = _counted(stream, width_ms, lateness_ms, session)
    key = tick_order_key(F.col("ts"), F.col("deal_id"), F.col("price"))
    bars = counted.groupBy("symbol", "bar_start", "deadline").agg(F.max_by("price", key).alias("close"))
    return bars.select("symbol", "bar_start", "close")


def late_trades(
    stream: DataFrame,
    width_ms: int = 60_000,
    lateness_ms: int = 600_000,
    session: tuple[int, int] | None = (1000, 1800),
) -> DataFrame:
    """Valid trades that arrived too late for their bar, with the bar they missed.

    Stateless; returns ``symbol, ts, deal_id, price, recv_ts, bar_start``.
    """
    ticks = _deadline_ticks(stream, width_ms, lateness_ms, session)
    return ticks.filter(event_time(F.col("recv_ts")) >= F.col("deadline")).select(
        "symbol", "ts", "deal_id", "price", "recv_ts", "bar_start"
    )


def live_bursts(stream: DataFrame, gap_ms: int = 10_000, lateness_ms: int = 600_000) -> DataFrame:
    """Bursts of trading per symbol, each ended by ``gap_ms`` of silence, emitted once final.

    A trade counts if it arrives less than ``lateness_ms`` after its time. It
    belongs to the burst of the trade before it if it comes less than ``gap_ms``
    later, and a late trade may so join two bursts. Repeated deliveries are one
    trade; of several prices the lowest counts. Returns ``symbol, first_ts,
    last_ts, trades, open, close``.
    """
    ticks, ahead = (clean_trades(rows).withColumn("time", event_time(F.col("ts"))) for rows in (stream, _perhaps_ahead(stream)))
    in_time = event_time(F.col("recv_ts")) < F.timestamp_add("MILLISECOND", F.lit(lateness_ms), F.col("time"))
    counted = _watched(ticks, "time", lateness_ms).filter(in_time).unionByName(ahead.filter(_dated_ahead()))
    trades = counted.groupBy("symbol", "time", "ts", "deal_id").agg(F.min("price").alias("price"))
    # Session windows that touch are merged, and times are whole milliseconds.
    key = tick_order_key(F.col("ts"), F.col("deal_id"))
    bursts = trades.groupBy("symbol", F.session_window("time", f"{gap_ms - 1} milliseconds")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("trades"),
        F.min_by("price", key).alias("open"), F.max_by("price", key).alias("close"),
    )
    return bursts.select("symbol", "first_ts", "last_ts", "trades", "open", "close")


def start_append(
    bars: DataFrame, output: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Write a stream to a Parquet table, exactly once per row, tracked in ``checkpoint``."""
    writer = (
        bars.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state(bars.sparkSession, writer)


def _first_arrivals(valid: DataFrame) -> DataFrame:
    # Earliest delivery of each deal within the micro-batch; ties ordered by
    # the other columns so the pick is stable.
    row = F.struct("recv_ts", "symbol", "ts", "price")
    return valid.groupBy("deal_id").agg(F.min(row).alias("r")).select(
        F.col("r.symbol").alias("symbol"),
        F.col("r.ts").alias("ts"),
        "deal_id",
        F.col("r.price").alias("price"),
        F.col("r.recv_ts").alias("recv_ts"),
    )


def ingest_batch(batch: DataFrame, batch_id: int, ticks_path: str, quarantine_path: str) -> None:
    """Clean one micro-batch of the feed into the tick table and the quarantine.

    Each batch writes a new attempt under its own ``batch_id=<n>`` folder and
    readers keep one attempt per batch (:func:`tickframe.storage.read_batches`),
    so a restart neither loses nor repeats rows. A deal already stored by an
    earlier batch is a replay and is skipped; the feed arrives in ``recv_ts``
    order, so the first stored row is the earliest.
    """
    spark = batch.sparkSession
    tagged = tag_trades(batch).persist()
    try:
        valid = tagged.filter(F.col("reason").isNull()).select(
            "symbol", "ts", F.col("id_deal").alias("deal_id"), F.col("price_deal").alias("price"), "recv_ts"
        )
        fresh = _first_arrivals(valid)
        lo, hi = valid.agg(F.min("deal_id"), F.max("deal_id")).first()
        seen = stored_deals(spark, ticks_path, batch_id, lo, hi, id_gaps(valid, lo, hi)) if lo is not None else None
        if seen is not None:
            fresh = fresh.join(seen, "deal_id", "left_anti")
        # In order of their ids, so that later batches can skip most pages of the stored files.
        ticks = fresh.select("symbol", "ts", "deal_id", "price", "recv_ts").sortWithinPartitions("deal_id")
        write_batch(ticks, ticks_path, batch_id)
        write_batch(tagged.filter(F.col("reason").isNotNull()).select(*TRADE_COLUMNS, "reason"), quarantine_path, batch_id)
    finally:
        tagged.unpersist()


#: Pieces into which a batch's range of ids is cut to find its gaps, and the number of gaps that are used.
ID_PIECES, ID_GAPS = 1000, 20


def id_gaps(valid: DataFrame, lo: int, hi: int) -> list[tuple[int, int]]:
    """The widest gaps between the deal ids of a batch, each as the ids before and after it.

    Ids grow with time, but a few stale deals have very old ones. The range of
    a batch's ids alone would then hold nearly all deals stored so far.
    """
    piece = F.floor((F.col("deal_id").cast("double") - F.lit(float(lo))) / ((hi - lo) / ID_PIECES + 1))
    pieces = valid.groupBy(piece.alias("piece")).agg(F.min("deal_id").alias("lo"), F.max("deal_id").alias("hi"))
    runs = sorted((r.lo, r.hi) for r in pieces.collect())
    gaps = [(before, after) for (_, before), (after, _) in zip(runs, runs[1:])]
    return sorted(gaps, key=lambda gap: gap[0] - gap[1])[:ID_GAPS]


def stored_deals(
    spark: SparkSession, ticks_path: str, before: int, lo: int, hi: int, gaps: Sequence[tuple[int, int]] = ()
) -> DataFrame | None:
    """Deal ids stored by batches before ``before`` within ``[lo, hi]`` and outside ``gaps``, or ``None`` before the first.

    Only these can be replays of a batch whose ids span ``[lo, hi]`` with
    these gaps; both reach the Parquet scan, which skips what lies elsewhere.
    """
    earlier = _stored_batches(spark, ticks_path, before)
    if earlier is None:
        return None
    deal = F.col("deal_id")
    near = earlier.filter(deal.between(lo, hi))
    for last, following in gaps:
        near = near.filter((deal <= last) | (deal >= following))
    return near.select("deal_id")


def _stored_batches(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    try:
        table = read_batches(spark, path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return table.filter(F.col("batch_id") < before)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The tick (or quarantine) table written by :func:`start_ingest`."""
    return read_batches(spark, path).drop("batch_id")


def start_ingest(
    stream: DataFrame, ticks_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Continuously clean and de-duplicate the feed into ``ticks_path`` and ``quarantine_path``."""
    writer = stream.writeStream.foreachBatch(
        lambda df, i: ingest_batch(df, i, ticks_path, quarantine_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
