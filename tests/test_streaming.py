"""Live jobs on small landed files: results must not depend on batching, replays or restarts."""

import datetime as dt
import glob
import os
import shutil
import time


from builders import trades_frame
from tickframe.sources.text import NOTICE_LINE_SCHEMA
from tickframe.streaming import text as live_text
from tickframe.streaming import trades as live


def moment(t: dt.datetime) -> str:
    return t.strftime("%Y%m%d%H%M%S") + f"{t.microsecond // 1000:03d}"


def trade(symbol, t, deal, price, recv):
    return (symbol, "F", moment(t) if isinstance(t, dt.datetime) else t, deal, price, 1, 0, "B", recv)


T0 = dt.datetime(2024, 3, 4, 10, 0, 0)


def sec(s: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=s)


def land_frame(df, folder, index):
    """Land a DataFrame as one arriving file, later files getting later times so they are read in order."""
    staged = f"{folder}-staged-{index:04d}"
    df.coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{index:04d}.parquet")
    shutil.copyfile(glob.glob(os.path.join(staged, "part-*.parquet"))[0], target)
    moment = time.time() + index
    os.utime(target, (moment, moment))


def land(spark, folder, rows, index):
    land_frame(trades_frame(spark, rows), folder, index)


def test_ingest_drops_replays_quarantines_faults_and_survives_restart(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    first = [
        trade("A", sec(1), 1, 10.0, sec(1.5)),
        trade("A", sec(2), 2, 11.0, sec(2.5)),
        trade("A", "2024030410000", 3, 12.0, sec(3)),  # made-up broken moment
        trade("B", sec(3), None, 5.0, sec(3.5)),
    ]
    second = [
        trade("A", sec(2), 2, 11.0, sec(9)),  # replay of deal 2, arriving later
        trade("B", sec(4), 4, None, sec(9.5)),
        trade("B", sec(5), 5, 6.0, sec(10)),
    ]
    land(spark, landing, first, 0)
    ticks, quarantine, ck = (os.path.join(run_dir, n) for n in ("ticks", "quarantine", "ck"))
    live.start_ingest(live.read_trade_stream(spark, landing), ticks, quarantine, ck).awaitTermination()
    land(spark, landing, second, 1)
    # A second run resumes from the checkpoint and reads only the new file.
    live.start_ingest(live.read_trade_stream(spark, landing), ticks, quarantine, ck).awaitTermination()
    got = sorted((r.deal_id, r.symbol, r.price, r.recv_ts) for r in live.read_ingested(spark, ticks).collect())
    assert got == [(1, "A", 10.0, sec(1.5)), (2, "A", 11.0, sec(2.5)), (5, "B", 6.0, sec(10))]
    bad = sorted(r.reason for r in live.read_ingested(spark, quarantine).collect())
    assert len(bad) == 3 and all(bad)


def test_replayed_batch_is_kept_once(spark, run_dir):
    rows = [trade("A", sec(1), 1, 10.0, sec(1)), trade("A", sec(1), 1, 10.0, sec(2))]
    batch = trades_frame(spark, rows)
    ticks, quarantine = os.path.join(run_dir, "ticks"), os.path.join(run_dir, "quarantine")
    live.ingest_batch(batch, 0, ticks, quarantine)
    live.ingest_batch(batch, 0, ticks, quarantine)  # the same batch run again after a failure
    got = [(r.deal_id, r.recv_ts) for r in live.read_ingested(spark, ticks).collect()]
    assert got == [(1, sec(1))]


def test_candles_count_only_trades_before_the_deadline(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    late_recv = sec(60 + 600 + 5)  # after the first bar's end plus ten minutes
    batches = [
        [trade("A", sec(1), 1, 10.0, sec(1)), trade("A", sec(30), 2, 12.0, sec(30))],
        [trade("A", sec(59), 3, 9.0, sec(61)), trade("A", sec(61), 4, 20.0, sec(62))],
        [trade("A", sec(40), 5, 99.0, late_recv)],  # too late for its bar
        # made-up closing trade a day later, to move the watermark past every bar
        [trade("Z", sec(86_400 + 7200), 6, 1.0, sec(86_400 + 7200))],
    ]
    for i, rows in enumerate(batches):
        land(spark, landing, rows, i)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    live.start_append(live.live_candles(live.read_trade_stream(spark, landing)), out, ck).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("symbol", "bar_start", "open", "high", "low", "close").collect())
    assert got == [("A", T0, 10.0, 12.0, 9.0, 9.0), ("A", sec(60), 20.0, 20.0, 20.0, 20.0)]

    late_out, late_ck = os.path.join(run_dir, "late"), os.path.join(run_dir, "late-ck")
    late = live.late_trades(live.read_trade_stream(spark, landing))
    live.start_append(late, late_out, late_ck).awaitTermination()
    assert [(r.deal_id, r.bar_start) for r in spark.read.parquet(late_out).collect()] == [(5, T0)]


def test_a_trade_dated_ahead_waits_in_its_bar_and_loses_no_other(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    week = 7 * 86_400
    ahead = trade("A", sec(week), 9, 99.0, sec(2))  # made-up wrong date
    land(spark, landing, [trade("A", sec(1), 1, 10.0, sec(1)), ahead], 0)
    for i, at in enumerate((61, 121, 4000, week + 1, week + 9000), start=1):
        land(spark, landing, [trade("A", sec(at), i + 1, 10.0 + i, sec(at))], i)
    stream = live.live_candles(live.read_trade_stream(spark, landing))
    out, ck = os.path.join(run_dir, "candles"), os.path.join(run_dir, "ck")
    live.start_append(stream, out, ck).awaitTermination()
    bars = {r.bar_start: (r.open, r.close) for r in spark.read.parquet(out).collect()}
    assert bars == {sec(0): (10.0, 10.0), sec(60): (11.0, 11.0), sec(120): (12.0, 12.0), sec(3960): (13.0, 13.0), sec(week): (99.0, 14.0)}


def test_running_word_count_resumes_without_recounting(spark, run_dir):
    landing, out, ck = (os.path.join(run_dir, n) for n in ("landing", "out", "ck"))
    first = [("a.txt", 1, "the cat\r"), ("a.txt", 2, "the  dog")]
    second = [("b.txt", 1, "the cat"), ("b.txt", 2, "the cat")]
    land_frame(spark.createDataFrame(first, NOTICE_LINE_SCHEMA), landing, 0)
    live_text.start_word_count(
        live_text.running_word_count(live_text.read_line_stream(spark, landing)), out, ck
    ).awaitTermination()
    land_frame(spark.createDataFrame(second, NOTICE_LINE_SCHEMA), landing, 1)
    live_text.start_word_count(
        live_text.running_word_count(live_text.read_line_stream(spark, landing)), out, ck
    ).awaitTermination()
    got = {r.word: r["count"] for r in live_text.current_counts(spark, out).collect()}
    assert got == {"the": 4, "cat": 3, "dog": 1, "": 1}


def test_state_has_a_few_parts_for_each_core_whatever_the_shuffle_setting(spark, run_dir):
    """Every batch opens and stores each part, so hundreds of them would take longer than the trades."""
    landing, out, ck = (os.path.join(run_dir, n) for n in ("landing", "out", "ck"))
    land(spark, landing, [trade("A", sec(1), 1, 10.0, sec(1))], 0)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, 150)
    try:
        live.start_append(live.live_close_bars(live.read_trade_stream(spark, landing)), out, ck).awaitTermination()
        assert spark.conf.get(key) == "150"
    finally:
        spark.conf.set(key, before)
    parts = [name for name in os.listdir(os.path.join(ck, "state", "0")) if name.isdigit()]
    assert len(parts) == max(24, 2 * spark.sparkContext.defaultParallelism)


def test_only_trades_that_can_be_dated_ahead_are_parsed_a_second_time(spark, run_dir):
    """Those are told by their text; second 60, which is the next minute's first, is no exception."""
    rows = [
        trade("A", sec(1), 1, 10.0, sec(2)),
        trade("A", sec(500), 2, 10.0, sec(2)),  # made-up wrong time
        trade("A", "20240304100060000", 3, 10.0, sec(-1)),
        trade("A", None, 4, 10.0, sec(2)),
    ]
    assert sorted(r.id_deal for r in live._perhaps_ahead(trades_frame(spark, rows)).collect()) == [2, 3]
