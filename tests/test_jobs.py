"""Whole jobs over made-up trade files and feeds, with results worked out by hand."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from builders import at, trades_frame
from tickframe.__main__ import main
from tickframe.operators.correlation import best_lag, rank_by_strength, sort_report
from tickframe.operators.ticks import dedupe_trades
from tickframe.plans import trade_queries

HEADER = "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION"
PRICES = {"AA": [100, 110, 88, 132], "BB": [50, 55, 44, 66], "CC": [10, 9, 9.9, 4.95]}


def _new(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _read(path: str) -> list[str]:
    return [line for f in sorted(os.listdir(path)) if f.startswith("part-") for line in open(os.path.join(path, f)).read().splitlines()]


@pytest.fixture()
def trade_files(scratch) -> str:
    """Two made-up files, one a day: each symbol trades every 30 seconds from 10:00."""
    folder = _new(scratch, "files")
    os.makedirs(folder)
    for day, picks in (("20240304", (0, 1)), ("20240305", (2, 3))):
        lines, deal = [HEADER], 0
        for n, pick in enumerate(picks):
            for symbol, prices in PRICES.items():
                deal += 1
                lines.append(f"{symbol},F,{day}1000{30 * n:02d}000,{deal},{prices[pick]},1,,B")
        lines.append(f"AA,F,{day}100100000,99,N/A,1,,B")
        with open(os.path.join(folder, f"{day}.csv"), "w") as out:
            out.write("\r\n".join(lines) + "\r\n")
    return folder


def _trade(symbol, moment, deal, price, recv):
    return (symbol, "F", moment, deal, price, 1, 0, "B", recv)


def test_trade_feed_jobs(spark, scratch):
    """Made-up feed: AA and BB move together on the first day; the second day is outside the dates asked for."""
    rows, recv = [], at("20240304", 12, 0)
    for day in ("20240304", "20240305"):
        for n in range(4):
            for symbol in ("AA", "BB"):
                price = PRICES[symbol][n] if day == "20240304" or symbol == "AA" else 7.0 * (n + 1)
                rows.append(_trade(symbol, f"{day}1000{n:02d}000", len(rows), float(price), recv))
    rows.append(_trade("AA", "20240230100000000", 99, 1.0, recv))
    feed, ticks, rejected, text = (_new(scratch, n) for n in ("feed", "ticks", "rejected", "text"))
    trades_frame(spark, rows).write.parquet(feed)
    trade_queries.run_trade_ingest(spark, feed, ticks, rejected)
    assert spark.read.parquet(ticks).count() == 16
    assert [(r.id_deal, r.reason) for r in spark.read.parquet(rejected).collect()] == [(99, "moment")]
    trade_queries.run_trade_correlation_job(
        spark, feed, text, _new(scratch, "table"), date_to="20240305", widths_s=(1,), shifts=(0,)
    )
    (line,) = _read(text)
    assert line.startswith("AA BB 1 0 ") and float(line.split(" ")[4]) == pytest.approx(1.0)


def test_earliest_delivery_of_each_deal(spark):
    early, late = at("20240304", 10, 0), at("20240304", 11, 0)
    rows = [_trade("AA", "m", 1, 2.0, late), _trade("AA", "m", 1, 1.0, early), _trade("AA", "m", 1, 1.0, early),
            _trade("BB", None, 2, None, late), _trade("CC", "m", None, 3.0, early)]
    got = {(r.id_deal, r.price_deal, r.recv_ts) for r in dedupe_trades(trades_frame(spark, rows)).collect()}
    assert got == {(1, 1.0, early), (2, None, late)}


CANDLES = "symbol string, moment string, width_ms bigint, open double, high double, low double, close double"


def _candles(spark, *rows):
    return spark.createDataFrame([(s, f"20240304{t}00000", 60000, p, p, p, p) for s, t, p in rows], CANDLES)


def test_orders_of_pairs(spark):
    rows = [("A", "B", 1000, 2, 0.5), ("A", "B", 1000, -1, -0.9), ("A", "B", 1000, 1, 0.9), ("A", "C", 1000, 3, 0.95)]
    corr = spark.createDataFrame(rows, "sec1 string, sec2 string, width_ms bigint, shift int, corr double")
    best = {(r.sec2, r.best_shift, r.corr, r.leader) for r in best_lag(corr).collect()}
    assert best == {("B", -1, -0.9, "sec1"), ("C", 3, 0.95, "sec2")}
    ranked = rank_by_strength(corr, ["shift"]).orderBy("position").collect()
    assert [(r.position, r.sec2, r.shift) for r in ranked] == [(1, "C", 3), (2, "B", -1), (3, "B", 1), (4, "B", 2)]
    report = corr.select("sec1", "sec2", (F.when(F.col("shift") == 2, 5).otherwise(1)).alias("width"), F.abs("shift").alias("shift"), "corr")
    assert [(r.sec2, r.width, r.corr) for r in sort_report(report).collect()] == [
        ("B", 5, 0.5), ("B", 1, -0.9), ("B", 1, 0.9), ("C", 1, 0.95)
    ]


def test_jobs_start_from_the_command_line(spark, scratch, trade_files):
    candles, text, table, ranks, rank_table, words = (_new(scratch, n) for n in ("candles", "text", "table", "ranks", "rank-table", "words"))
    days = ["--date-from", "20240305", "--date-to", "20240306"]
    main(["candles", trade_files, candles, "--securities", "A.|B.", "--width", "60000", "--time-from", "0930", *days])
    assert _read(os.path.join(candles, "symbol=BB")) == ["BB,20240305100000000,44.0,66.0,44.0,66.0"]
    main(["correlation", trade_files, text, table, "--securities", "A|B", "--widths", "30", "--shifts", "0,1"])
    assert ["AA", "BB", "30", "0"] in [line.split(" ")[:4] for line in _read(text)]
    assert spark.read.parquet(table).count() == len(_read(text))
    main(["ranking", trade_files, ranks, rank_table, "--width", "30"])
    assert [line.split(" ")[:4] for line in _read(ranks)] == [["1", "AA", "BB", "30000"], ["2", "AA", "CC", "30000"], ["3", "BB", "CC", "30000"]]
    with pytest.raises(FileExistsError):
        main(["ranking", trade_files, ranks, rank_table])

    notices = _new(scratch, "notices")
    os.makedirs(notices)
    for name, content in (("a.txt", "one two  two\n\n"), ("b.txt", "two\tthree one")):
        with open(os.path.join(notices, name), "w") as out:
            out.write(content)
    main(["words", notices, words])
    assert _read(words) == [" 2", "one 2", "two 2", "two\tthree 1"]
