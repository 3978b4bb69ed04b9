"""Per-date candle backfill: a run cut short and resumed equals one pass, with no bar twice."""

import datetime as dt
import os
import uuid

from builders import trades_frame
from tickframe.operators.candles import ohlc
from tickframe.operators.ticks import clean_trades, filter_session
from tickframe.plans.backfill import backfill_candles, last_finished_date, read_backfill, trade_dates


def _trades():
    rows, deal = [], 0
    for day in (4, 5, 7):
        for h, m, s, price in ((9, 59, 59, 1.0), (10, 0, 1, 10.0), (10, 3, 0, 11.0), (17, 59, 59, 12.0), (18, 0, 0, 13.0)):
            deal += 1
            moment = f"202403{day:02d}{h:02d}{m:02d}{s:02d}000"
            rows.append((f"S{day % 2}", "F", moment, deal, price + day, 1, 0, "B", dt.datetime(2024, 3, day, 19)))
    # Made-up odd rows: second 60 rolling into 10:00 and a broken moment.
    rows.append(("S0", "F", "20240304095960000", 99, 7.0, 1, 0, "B", dt.datetime(2024, 3, 4, 19)))
    rows.append(("S0", "F", "2024030410", 100, 7.0, 1, 0, "B", dt.datetime(2024, 3, 4, 19)))
    return rows


def test_resumed_backfill_equals_one_pass(spark, scratch):
    run = os.path.join(scratch, f"backfill-{uuid.uuid4().hex[:8]}")
    trades_path = os.path.join(run, "trades")
    trades_frame(spark, _trades()).write.parquet(trades_path)
    out, progress = os.path.join(run, "candles"), os.path.join(run, "progress")

    assert trade_dates(spark.read.parquet(trades_path)) == [dt.date(2024, 3, d) for d in (4, 5, 7)]
    assert backfill_candles(spark, trades_path, out, progress, max_dates=1) == [dt.date(2024, 3, 4)]
    assert last_finished_date(spark, progress) == dt.date(2024, 3, 4)
    # The resumed run starts after the last finished date.
    assert backfill_candles(spark, trades_path, out, progress) == [dt.date(2024, 3, 5), dt.date(2024, 3, 7)]
    assert backfill_candles(spark, trades_path, out, progress) == []

    got = sorted(tuple(r) for r in read_backfill(spark, out, progress).collect())
    one_pass = ohlc(filter_session(clean_trades(spark.read.parquet(trades_path)), 1000, 1800))
    want = sorted(tuple(r) for r in one_pass.select("symbol", "bar_start", "open", "high", "low", "close").collect())
    assert got == want and len(got) == len(set((r[0], r[1]) for r in got))
    # second 60 of 09:59 opens the 10:00 bar; 10:03 is in the same bar
    assert ("S0", dt.datetime(2024, 3, 4, 10, 0), 7.0, 15.0, 7.0, 15.0) in got


def test_uncommitted_attempt_is_ignored(spark, scratch):
    run = os.path.join(scratch, f"backfill-{uuid.uuid4().hex[:8]}")
    trades_path = os.path.join(run, "trades")
    trades_frame(spark, _trades()).write.parquet(trades_path)
    out, progress = os.path.join(run, "candles"), os.path.join(run, "progress")
    # A date whose candles were written but never committed (the job stopped in between).
    spark.createDataFrame([("S0", dt.datetime(2024, 3, 4, 10, 0), 1.0, 1.0, 1.0, 1.0)],
                          "symbol string, bar_start timestamp_ntz, open double, high double, low double, close double"
                          ).write.parquet(os.path.join(out, "trade_date=2024-03-04", "attempt=a0"))
    backfill_candles(spark, trades_path, out, progress)
    got = read_backfill(spark, out, progress).filter("bar_start = timestamp_ntz'2024-03-04 10:00:00'").collect()
    assert [(r.open, r.close) for r in got] == [(7.0, 15.0)]
