"""Live bursts, corrected candles and the hand-off from a backfill, on small landed files."""

import datetime as dt
import os

import pytest
from builders import trades_frame
from test_streaming import T0, land, sec, trade

from tickframe.streaming import corrections, handoff
from tickframe.streaming import trades as live


@pytest.fixture()
def closing():
    return trade("Z", sec(86_400 + 7200), 99, 1.0, sec(86_400 + 7200))  # made up, to move the watermark past every bar


def test_bursts_end_after_the_gap_and_a_late_trade_joins_two(spark, run_dir, closing):
    landing = os.path.join(run_dir, "landing")
    batches = [
        [trade("A", sec(0), 1, 1.0, sec(0)), trade("A", sec(9.999), 2, 2.0, sec(10)), trade("A", sec(19.999), 3, 3.0, sec(20))],
        [trade("B", sec(0), 4, 4.0, sec(1)), trade("B", sec(15), 5, 5.0, sec(16)), trade("B", sec(0), 4, 3.5, sec(17))],
        [trade("B", sec(8), 6, 6.0, sec(500)), trade("A", sec(12), 7, 9.0, sec(12 + 600))],  # in time, and just too late
        [closing],
    ]
    for i, rows in enumerate(batches):
        land(spark, landing, rows, i)
    out = os.path.join(run_dir, "bursts")
    live.start_append(live.live_bursts(live.read_trade_stream(spark, landing)), out, os.path.join(run_dir, "ck")).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("symbol", "first_ts", "last_ts", "trades", "open", "close").collect())
    assert got == [("A", sec(0), sec(9.999), 2, 1.0, 2.0), ("A", sec(19.999), sec(19.999), 1, 3.0, 3.0), ("B", sec(0), sec(15), 3, 3.5, 5.0)]


def test_only_bars_with_late_trades_are_built_anew(spark, run_dir):
    day = 86_400
    feed = [
        trade("A", sec(1), 1, 10.0, sec(1)), trade("A", sec(70), 2, 11.0, sec(70)), trade("A", sec(day), 3, 12.0, sec(day)),
        trade("A", sec(2), 4, 50.0, sec(5000)), trade("A", sec(70), 2, 11.0, sec(5000)), trade("B", sec(3), 5, 1.0, sec(5000)),
    ]
    path, late, fixes = (os.path.join(run_dir, n) for n in ("candles", "late", "corrections"))
    trades = trades_frame(spark, feed)
    spark.createDataFrame(
        [("A", T0, 10.0, 10.0, 10.0, 10.0), ("A", sec(60), 11.0, 11.0, 11.0, 11.0), ("A", sec(day), 0.0, 0.0, 0.0, 0.0)],
        "symbol string, bar_start timestamp_ntz, open double, high double, low double, close double",
    ).write.parquet(path)
    live.late_trades(trades).write.parquet(late)
    changed = corrections.correct_candles(spark, trades, path, late, fixes)
    assert sorted((r.symbol, r.bar_start, r.close, r.status) for r in changed.collect()) == [("A", T0, 50.0, "changed"), ("B", T0, 1.0, "missing")]
    current = {(r.symbol, r.bar_start): r.close for r in corrections.corrected_candles(spark, path, fixes).collect()}
    # The last one is deliberately wrong: no late trade touches it, so it must be left alone.
    assert current == {("A", T0): 50.0, ("A", sec(60)): 11.0, ("B", T0): 1.0, ("A", sec(day)): 0.0}
    assert corrections.correct_candles(spark, trades, path, late, fixes, run=1).count() == 0
    assert corrections.changed_candles(trades, corrections.corrected_candles(spark, path, None), live.late_trades(trades).limit(0)).count() == 0


def test_correction_reads_only_the_dates_it_touches(spark, run_dir):
    path = os.path.join(run_dir, "feed")
    trades_frame(spark, [trade("A", sec(1), 1, 10.0, sec(9000))]).write.parquet(path)
    feed = spark.read.parquet(path)
    live_bars = spark.createDataFrame([], "symbol string, bar_start timestamp_ntz, open double, high double, low double, close double")
    plan = corrections.changed_candles(feed, live_bars, live.late_trades(feed))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(moment,20240303)" in plan and "LessThan(moment,20240305)" in plan


def test_handoff_repeats_and_loses_no_bar_over_a_restart(spark, run_dir):
    landing, table = os.path.join(run_dir, "landing"), os.path.join(run_dir, "series")
    day, last = 86_400, dt.date(2024, 3, 5)
    trades = [[trade("A", sec(d * day + m), d * 10 + i, float(d * 10 + i), sec(d * day + m)) for i, m in enumerate((0, 299, 300))] for d in range(5)]
    trades[3].append(trade("A", sec(day), 3, -5.0, sec(3 * day + 400)))  # a day late: counts in the backfill only
    for i, rows in enumerate(trades[:3]):
        land(spark, landing, rows, i)
    feed = os.path.join(run_dir, "feed")
    trades_frame(spark, sum(trades, [])).write.parquet(feed)
    assert len(handoff.backfill_until(spark, feed, last, table, max_dates=1)) == 1
    assert handoff.backfill_until(spark, feed, last, table) == [last]
    handoff.start_live_after(live.read_trade_stream(spark, landing), last, table).awaitTermination()
    for i, rows in enumerate(trades[3:], start=3):
        land(spark, landing, rows, i)
    land(spark, landing, [trade("Z", sec(9 * day), 99, 1.0, sec(9 * day))], 9)  # made up, to end the feed
    handoff.start_live_after(live.read_trade_stream(spark, landing), last, table).awaitTermination()
    got = sorted((r.bar_start, r.open, r.close) for r in handoff.read_series(spark, last, table).collect())
    want = [(sec(d * day + m), float(d * 10 + a), float(d * 10 + b)) for d in range(5) for m, a, b in ((0, 0, 1), (300, 2, 2))]
    want[2] = (sec(day), -5.0, 11.0)
    assert got == want
