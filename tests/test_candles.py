import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import at, ticks_frame
from tickframe.operators.candles import candle_gaps, candle_ladder, daily_ohlc, format_candles, ohlc

CANDLE_LINES = [
    "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION",
    "AAA,F,20110111095959999,1,99.0,1,0,B",
    "AAA,F,20110111100000000,3,10.5,1,0,B",
    "AAA,F,20110111100000000,2,10.0,1,0,S",
    "AAA,F,20110111100200000,4,12.25,1,0,B",
    "AAA,F,20110111100300000,5,9.0,1,0,S",
    "AAA,F,20110111100459999,7,11.0,1,0,B",
    "AAA,F,20110111100459999,6,11.5,1,0,B",
    "AAA,F,20110111100500000,8,13.0,1,0,B",
    "AAA,F,20110111180000000,9,99.0,1,0,B",
    "AAA,F,20110112100100000,10,20.0,1,0,B",
    "AAA,F,20110113100000000,11,99.0,1,0,B",
    "AAAX,F,20110111100000000,12,5.0,1,0,B",
    "BBB,F,2011011110000000,13,99.0,1,0,B",
    "BBB,F,20110111101500000,14,0.15,1,0,B",
]


def _lines(df):
    return [r.line for r in format_candles(df).orderBy("symbol", "bar_start").collect()]


def test_invariants_and_ladder_equal_direct(spark, sf001):
    from tickframe.plans.trade_queries import trade_ticks

    ticks = trade_ticks(spark, sf001)
    ladder = candle_ladder(ticks, (60_000, 300_000, 3_600_000))
    broken = ladder.filter((F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close")))
    assert broken.count() == 0
    for w in (300_000, 3_600_000):
        direct = ohlc(ticks, w).select("symbol", "bar_start", "open", "high", "low", "close")
        level = ladder.filter(F.col("width_ms") == w).drop("width_ms")
        assert direct.exceptAll(level).count() == 0 and level.exceptAll(direct).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from tickframe.plans.trade_queries import trade_ticks

    ticks = trade_ticks(spark, sf001)
    a = daily_ohlc(ticks)
    b = daily_ohlc(ticks.repartition(13).sortWithinPartitions(F.rand(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gaps(spark):
    rows = [("X", at("20110111", 10, 0), 1, 1.0), ("X", at("20110111", 17, 55), 2, 1.0)]
    gaps = candle_gaps(ticks_frame(spark, rows)).collect()
    assert len(gaps) == 94
    assert all(g.bar_start.date() == dt.date(2011, 1, 11) for g in gaps)
