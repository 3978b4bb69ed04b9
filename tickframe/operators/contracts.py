"""Continuous futures series: one candle series per root that moves to each date's most traded contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import bar_start, hhmm_to_ms
from tickframe.operators.candles import ohlc_aggregates
from tickframe.operators.ticks import session_condition
from tickframe.storage import store

#: Two characters of the root, a month letter and the last digit of the year.
CONTRACT = r"^[A-Za-z0-9]{2}[FGHJKMNQUVXZ][0-9]\z"


def front_contract_candles(trades: DataFrame, width_ms: int = 300_000, session: tuple[int, int] = (1000, 1800)) -> DataFrame:
    """Session candles of each root's front contract: ``root, bar_start, symbol, open, high, low, close``.

    The front contract of a date has the greatest volume over all its hours;
    of equal ones it is the least symbol. ``trades`` has ``symbol, ts, deal_id,
    price, volume``; equal rows count once, and missing or negative volumes add
    nothing. Prices are not adjusted between contracts. The session must begin
    and end with a bar: trades are read once, into bars that serve for both the
    volumes and the candles.
    """
    if any(hhmm_to_ms(t) % width_ms for t in session):
        raise ValueError(f"the session {session} must begin and end with a bar of {width_ms} ms")
    once = trades.filter(F.col("symbol").rlike(CONTRACT)).select("symbol", "ts", "deal_id", "price", "volume").distinct()
    traded = F.sum(F.greatest(F.coalesce("volume", F.lit(0)), F.lit(0))).alias("volume")
    bars = once.groupBy("symbol", bar_start(F.col("ts"), width_ms).alias("bar_start")).agg(*ohlc_aggregates(), traded)
    bars = store(bars.withColumns({"root": F.substring("symbol", 1, 2), "day": F.to_date("bar_start")}), "contract-bars")
    volumes = bars.groupBy("root", "day", "symbol").agg(F.sum("volume").alias("volume"))
    front = volumes.groupBy("root", "day").agg(F.min_by("symbol", F.struct(-F.col("volume"), "symbol")).alias("symbol"))
    chosen = bars.filter(session_condition(*session, time_col="bar_start")).join(front, ["root", "day", "symbol"])
    return chosen.select("root", "bar_start", "symbol", "open", "high", "low", "close")
