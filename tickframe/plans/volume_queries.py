"""Named queries over traded volume: volume-weighted prices and the profile of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import bar_start, day_start
from tickframe.operators.candles import ohlc_aggregates
from tickframe.operators.ticks import filter_session, tag_trades
from tickframe.plans.trade_queries import trades_table


def traded_volumes(trades: DataFrame) -> DataFrame:
    """Valid trades with ``volume``, copies and replays once: ``symbol, ts, deal_id, price, volume``."""
    valid = tag_trades(trades).filter(F.col("reason").isNull())
    named = valid.select("symbol", "ts", F.col("id_deal").alias("deal_id"), F.col("price_deal").alias("price"), "volume")
    return named.distinct()


def vwap_bars(trades: DataFrame, width_ms: int = 300_000) -> DataFrame:
    """Session candles with ``vwap``, the mean price by volume; null if no trade of the bar has a positive volume."""
    ticks = filter_session(traded_volumes(trades), 1000, 1800).withColumn("bar_start", bar_start(F.col("ts"), width_ms))
    weight = F.when(F.col("volume") > 0, F.col("volume"))
    vwap = F.try_divide(F.sum(F.col("price") * weight), F.sum(weight)).alias("vwap")
    bars = ticks.groupBy("symbol", "bar_start").agg(*ohlc_aggregates(), vwap)
    return bars.select("symbol", "bar_start", "open", "high", "low", "close", "vwap")


def volume_profile(trades: DataFrame, width_ms: int = 300_000) -> DataFrame:
    """Contracts traded per symbol and time of day over all days; missing and negative volumes count as none."""
    ts = F.col("ts")
    offset = F.timestamp_diff("MILLISECOND", day_start(ts), bar_start(ts, width_ms)).cast("bigint")
    traded = F.greatest(F.coalesce("volume", F.lit(0)), F.lit(0)).cast("bigint")
    ticks = traded_volumes(trades).select("symbol", offset.alias("bar_offset_ms"), traded.alias("volume"))
    return ticks.groupBy("symbol", "bar_offset_ms").agg(F.sum("volume").alias("volume"))


def vwap_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute session candles with the volume-weighted price, to compare the close with the bar's fair price."""
    return vwap_bars(trades_table(spark, tables_dir))


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded volume per symbol and five-minute time of day, pooled over all days."""
    return volume_profile(trades_table(spark, tables_dir))
