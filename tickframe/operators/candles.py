"""OHLC candles: open, high, low and close price per symbol and time bucket.

Open and close are the prices of the first and last trade of a bar, ordered by
time and then by deal number, so the result never depends on row order or on
how rows are split between tasks. Every aggregate here is decomposable, so
Spark combines partial candles on the map side and shuffles at most one row
per bar and task, however many trades a bar holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions import (
    bar_offset,
    bar_start,
    format_moment,
    hhmm_to_ms,
    ms_of_day,
    price_text,
    tick_order_key,
)

CANDLE_COLUMNS = ["open", "high", "low", "close"]


def ohlc_aggregates(price: str = "price", order: Column | None = None) -> list[Column]:
    """Aggregate expressions of a candle over ticks ordered by ``order``."""
    key = tick_order_key(F.col("ts"), F.col("deal_id"), F.col(price)) if order is None else order
    return [
        F.min_by(F.col(price), key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(F.col(price), key).alias("close"),
    ]


def ohlc(ticks: DataFrame, width_ms: int = 300_000, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Candles per symbol and bar of ``width_ms``, bars counted from each day's midnight.

    Only bars holding a tick get a row. Returns ``symbol, bar_start, open, high,
    low, close``.
    """
    return (
        ticks.withColumn("bar_start", bar_start(F.col("ts"), width_ms))
        .groupBy(*by, "bar_start")
        .agg(*ohlc_aggregates())
    )


def intraday_ohlc(ticks: DataFrame, width_ms: int = 300_000) -> DataFrame:
    """Candles keyed by time of day only, pooling every day: ``symbol, bar_offset_ms, ...``.

    The open comes from the earliest day's first trade and the close from the
    latest day's last trade; high and low span all days. This is the intraday
    profile of an instrument.
    """
    return (
        ticks.withColumn("bar_offset_ms", bar_offset(F.col("ts"), width_ms))
        .groupBy("symbol", "bar_offset_ms")
        .agg(*ohlc_aggregates())
    )


def daily_ohlc(ticks: DataFrame) -> DataFrame:
    """One candle per symbol and calendar day: ``symbol, day, open, high, low, close``."""
    return ticks.withColumn("day", F.to_date("ts")).groupBy("symbol", "day").agg(*ohlc_aggregates())


def _nested(widths: Sequence[int]) -> bool:
    return all(b % a == 0 for a, b in zip(widths, widths[1:]))


def _merge_candles() -> list[Column]:
    return [
        F.min_by("open", "fine_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "fine_start").alias("close"),
    ]


def candle_ladder(ticks: DataFrame, widths_ms: Sequence[int] = (60_000, 300_000, 3_600_000)) -> DataFrame:
    """Candles at several nested widths, each level merged from the one below.

    Only the finest level reads ticks. Each further step sends the bars of the
    newest level to their own bar and to their parent at the next width, so
    the next level is merged from the one below while finished levels pass
    through unchanged; trades are scanned once and every step shuffles bars
    only. Returns ``symbol, width_ms, bar_start, open, high, low, close``.
    """
    widths = sorted(set(int(w) for w in widths_ms))
    if not widths or not _nested(widths):
        raise ValueError(f"each width must divide the next: {widths}")
    bars = ohlc(ticks, widths[0]).select(
        "symbol", F.lit(widths[0]).cast("bigint").alias("width_ms"), "bar_start", *CANDLE_COLUMNS
    )
    for finer, coarser in zip(widths, widths[1:]):
        target = F.explode(
            F.when(F.col("width_ms") == finer, F.array(F.lit(finer), F.lit(coarser)))
            .otherwise(F.array(F.col("width_ms")))
            .cast("array<bigint>")
        )
        bars = (
            bars.withColumn("fine_start", F.col("bar_start"))
            .withColumn("width_ms", target)
            .withColumn("bar_start", bar_start(F.col("fine_start"), F.col("width_ms")))
            .groupBy("symbol", "width_ms", "bar_start")
            .agg(*_merge_candles())
        )
    return bars


def multi_width_ohlc(ticks: DataFrame, widths_ms: Sequence[int] = (60_000, 300_000, 3_600_000)) -> DataFrame:
    """Candles at every width in one job: ``symbol, width_ms, bar_start, open, high, low, close``.

    Nested widths are rolled up from the finest (one pass over the trades);
    otherwise every tick is fanned out to each width before a single partial
    aggregation.
    """
    widths = sorted(set(int(w) for w in widths_ms))
    if _nested(widths):
        return candle_ladder(ticks, widths)
    return (
        ticks.withColumn("width_ms", F.explode(F.array(*[F.lit(w).cast("bigint") for w in widths])))
        .withColumn("bar_start", bar_start(F.col("ts"), F.col("width_ms")))
        .groupBy("symbol", "width_ms", "bar_start")
        .agg(*ohlc_aggregates())
    )


def candle_gaps(
    ticks: DataFrame, width_ms: int = 300_000, start_hhmm: int = 1000, end_hhmm: int = 1800
) -> DataFrame:
    """Empty bars of the session for each symbol on each day it traded in the session.

    Bars start at the session start and step by ``width_ms`` while they start
    before the session end. Each symbol-day keeps the set of its filled bar
    numbers, which is bounded by the bars per session, so the aggregate never
    grows with the trade count. Returns ``symbol, bar_start``.
    """
    lo, hi = hhmm_to_ms(start_hhmm), hhmm_to_ms(end_hhmm)
    n_bars = -(-(hi - lo) // width_ms)
    ms = ms_of_day(F.col("ts"))
    filled = (
        ticks.filter((ms >= lo) & (ms < hi))
        .select("symbol", F.to_date("ts").alias("day"), F.floor((ms - lo) / width_ms).alias("slot"))
        .groupBy("symbol", "day")
        .agg(F.collect_set("slot").alias("filled"))
    )
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(n_bars - 1).cast("bigint"))
    return filled.select(
        "symbol", "day", F.explode(F.array_except(every, F.col("filled"))).alias("slot")
    ).select(
        "symbol",
        F.timestamp_add(
            "MILLISECOND", F.lit(lo) + F.col("slot") * width_ms, F.col("day").cast("timestamp_ntz")
        ).alias("bar_start"),
    )


def format_candles(candles: DataFrame, decimals: int = 1, time_col: str = "bar_start") -> DataFrame:
    """Render candles as ``SYMBOL,MOMENT,OPEN,HIGH,LOW,CLOSE`` text lines.

    ``MOMENT`` is the bar start as 17 digits; prices have exactly ``decimals``
    digits, rounded half away from zero from their shortest decimal form.
    Adds ``moment`` and ``line``.
    """
    moment = format_moment(F.col(time_col)) if time_col != "moment" else F.col("moment")
    out = candles.withColumn("moment", moment)
    return out.withColumn(
        "line",
        F.concat_ws(",", "symbol", "moment", *[price_text(F.col(c), decimals) for c in CANDLE_COLUMNS]),
    )
