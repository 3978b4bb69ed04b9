"""Close bars: the last traded price of each symbol in each bar, at one or more widths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import bar_start, tick_order_key


def clean_widths(widths_ms: Sequence[int]) -> list[int]:
    """Distinct widths in ascending order; a width below one millisecond is an error."""
    widths = sorted(set(int(w) for w in widths_ms))
    if not widths or widths[0] < 1:
        raise ValueError(f"bar widths must be positive: {list(widths_ms)}")
    return widths


def expand_widths(ticks: DataFrame, widths_ms: Sequence[int]) -> DataFrame:
    """One copy of every tick per width, in ``width_ms``, so one job yields every resolution."""
    lits = [F.lit(w).cast("bigint") for w in clean_widths(widths_ms)]
    return ticks.withColumn("width_ms", F.explode(F.array(*lits)))


def _closes_at(ticks: DataFrame, width_ms: int) -> DataFrame:
    return (
        ticks.withColumn("bar_start", bar_start(F.col("ts"), width_ms))
        .groupBy("symbol", "bar_start")
        .agg(F.max_by(F.col("price"), tick_order_key(F.col("ts"), F.col("deal_id"), F.col("price"))).alias("close"))
        .select("symbol", F.lit(width_ms).cast("bigint").alias("width_ms"), "bar_start", "close")
    )


def close_bars(ticks: DataFrame, widths_ms: Sequence[int]) -> DataFrame:
    """Close of every symbol and bar: ``symbol, width_ms, bar_start, close``.

    The close is the price of the bar's greatest ``(ts, deal_id)``. Trades are
    read once and reduced to bars of the finest width; these are then rolled up
    to all others in one shuffle. Only where the finest width doesn't divide the
    others, every tick is fanned out to each width instead.
    """
    widths = clean_widths(widths_ms)
    finest = widths[0]
    if len(widths) == 1:
        return _closes_at(ticks, finest)
    if any(w % finest for w in widths):
        rows, last = expand_widths(ticks, widths), tick_order_key(F.col("ts"), F.col("deal_id"), F.col("price"))
    else:
        fine = _closes_at(ticks, finest).select("symbol", F.col("bar_start").alias("ts"), F.col("close").alias("price"))
        rows, last = expand_widths(fine, widths), F.col("ts")
    return (
        rows.withColumn("bar_start", bar_start(F.col("ts"), F.col("width_ms")))
        .groupBy("symbol", "width_ms", "bar_start")
        .agg(F.max_by("price", last).alias("close"))
    )
