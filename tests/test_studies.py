"""Market studies on small feeds: hand-worked results, pandas and brute force."""

import datetime as dt
import random

import pandas as pd
import pytest
from builders import at, ticks_frame

from tickframe.operators import contracts, feed_reports, nearest, order_flow

DAY = "20260310"
TRADES = "symbol string, ts timestamp_ntz, deal_id bigint, price double, volume bigint, direction string"


def test_order_flow_matches_pandas(spark):
    rng = random.Random(3)
    rows = []
    for day in (DAY, "20260311"):
        for s in "AB":
            for i in range(120):
                t = at(day, 9, 59) + dt.timedelta(seconds=rng.randrange(400))
                rows.append((s, t, len(rows), float(rng.randrange(5)), rng.choice([None, 1, 5]), rng.choice(["B", "S", None])))
    feed = spark.createDataFrame(rows + rows[:20], TRADES)
    got = {(r.leader, r.follower, r.shift): r.corr for r in order_flow.flow_correlation(order_flow.flow_bars(feed), (0, 2)).collect()}

    t = pd.DataFrame(rows, columns=["symbol", "ts", "deal", "price", "volume", "side"]).sort_values(["ts", "deal"])
    t["flow"] = t.volume.fillna(0) * t.side.map({"B": 1, "S": -1}).fillna(0)
    bars = t.groupby(["symbol", t.ts.dt.floor("10s").rename("bar")]).agg(close=("price", "last"), flow=("flow", "sum")).reset_index()
    before = bars.groupby("symbol").close.shift()
    bars["ret"] = ((bars.close - before) / before).where(before > 0)
    inside = bars[bars.ret.notna() & (bars.bar.dt.hour >= 10)]
    want = {}
    for lag in (0, 2):
        both = inside.merge(bars.assign(bar=bars.bar + pd.Timedelta(seconds=10 * lag)), on="bar", suffixes=("", "_l"))
        for (a, b), g in both.groupby(["symbol_l", "symbol"]):
            want[a, b, lag] = g.flow_l.corr(g.ret)
    assert got.keys() == want.keys() and len(want) == 8
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_leg_prices_match_pandas_merge_asof(spark):
    rng = random.Random(5)
    places = [(at(DAY, 9 + rng.randrange(6), rng.randrange(60)), i) for i in range(400)]
    rows = [(rng.choice(["AA", "AA", "AA", "BB", "AA-BB", "BB-CC"]), t, i, float(rng.randrange(-9, 9))) for t, i in places]
    got = {r.deal_id: (r.leg1_price, r.leg1_ts, r.leg2_price, r.leg2_ts) for r in nearest.leg_prices(ticks_frame(spark, rows + rows[:9])).collect()}
    t = pd.DataFrame(rows, columns=["symbol", "ts", "deal", "price"])
    t["place"] = t.ts.astype("int64") // 1000 * 1000 + t.deal
    t = t.sort_values("place")
    assert len(got) == t.symbol.str.contains("-").sum()
    for leg in (0, 1):
        spreads = t[t.symbol.str.contains("-")].assign(leg=lambda x: x.symbol.str.split("-").str[leg])
        legs = t.rename(columns={"symbol": "leg", "price": "last", "ts": "last_ts"})[["leg", "last", "last_ts", "place"]]
        for r in pd.merge_asof(spreads, legs, on="place", by="leg", allow_exact_matches=False).itertuples():
            want = (None, None) if pd.isna(r.last) else (r.last, r.last_ts.to_pydatetime())
            assert got[r.deal][2 * leg : 2 * leg + 2] == want


def test_tied_leg_prices_and_equal_places(spark):
    t = at(DAY, 10, 0)
    rows = [("A", t, 1, 5.0), ("A", t, 1, 3.0), ("A", t, 2, 9.0), ("A-B", t, 2, 1.0), ("A-B-C", t, 3, 1.0), ("-B", t, 3, 1.0), ("A-", t, 3, 1.0)]
    (row,) = nearest.leg_prices(ticks_frame(spark, rows)).collect()
    assert (row.deal_id, row.leg1_price, row.leg1_ts, row.leg2_price, row.leg2_ts) == (2, 3.0, t, None, None)


def test_halted_trades_match_brute_force(spark):
    rng = random.Random(7)
    time = lambda: at(DAY, 0, 0) + dt.timedelta(minutes=rng.randrange(4000))
    halts = []
    for _ in range(60):
        start = time()
        halts.append((rng.choice("AB"), start, start + dt.timedelta(minutes=rng.choice([-5, 0, 1, 30, 30, 3000]))))
    trades = [(rng.choice("ABC"), rng.choice([time(), halts[i % 60][1], halts[i % 60][2]]), i, 1.0) for i in range(300)]
    want = set()
    for s, t, i, p in trades:
        held = [(a, b) for h, a, b in halts if h == s and a <= t < b]
        if held:
            want.add((s, t, i, p, min(a for a, _ in held), max(b for _, b in held)))
    table = spark.createDataFrame(halts + halts[:5], "symbol string, start timestamp_ntz, end timestamp_ntz")
    got = nearest.halted(ticks_frame(spark, trades + trades[:5]), table).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_price_spikes(spark):
    prices = [100.0, 0.0, 100.0, 105.0, 100.0, 120.0, 140.0, -5.0, -5.0]
    rows = [("A", at(DAY, 9 + i, 59), i, p) for i, p in enumerate(prices)]
    got = nearest.price_spikes(ticks_frame(spark, rows + rows)).collect()
    assert sorted((r.deal_id, r.prev_price, r.next_price) for r in got) == [(1, 100.0, 100.0), (6, 120.0, -5.0)]


def test_front_contract_changes_by_volume(spark):
    row = lambda s, day, hour, deal, price, volume: (s, at(day, hour, 0), deal, price, volume, "B")
    rows = [
        row("ABH6", DAY, 10, 1, 10.0, 5), row("ABM6", DAY, 11, 2, 20.0, 3), row("ABM6", DAY, 11, 2, 20.0, 3),  # a copy counts once
        row("ABH6", "20260311", 10, 3, 11.0, 4), row("ABM6", "20260311", 11, 4, 21.0, 1), row("ABM6", "20260311", 20, 5, 22.0, 3),  # a tie
        row("ABH6", "20260312", 10, 6, 12.0, -9), row("ABM6", "20260312", 11, 7, 23.0, None), row("ABM6", "20260312", 20, 8, 1.0, 1),
        row("ABH6W", DAY, 10, 9, 1.0, 99), row("abh6", DAY, 10, 10, 1.0, 99),
    ]
    got = contracts.front_contract_candles(spark.createDataFrame(rows, TRADES)).collect()
    want = [("AB", at(DAY, 10, 0), "ABH6", 10.0), ("AB", at("20260311", 10, 0), "ABH6", 11.0), ("AB", at("20260312", 11, 0), "ABM6", 23.0)]
    assert sorted((r.root, r.bar_start, r.symbol, r.open) for r in got) == want
    with pytest.raises(ValueError):
        contracts.front_contract_candles(spark.createDataFrame(rows, TRADES), width_ms=7 * 60_000)


def test_quantiles_are_exact_over_wide_ranges(spark):
    rng = random.Random(9)
    values = {g: [rng.choice([0, 5, 10**9, -(10**7)]) + rng.randrange(100_000) for _ in range(n)] for g, n in (("a", 1), ("b", 200), ("c", 333))}
    rows = [(g, v) for g, vs in values.items() for v in vs]
    percents = {"least": 1, "half": 50, "most": 99}
    for r in feed_reports.exact_quantiles(spark.createDataFrame(rows, "g string, v bigint"), "g", "v", percents).collect():
        ordered = sorted(values[r.g])
        assert [r.least, r.half, r.most] == [ordered[-(-len(ordered) * p // 100) - 1] for p in percents.values()]


def test_turnover_adds_up(spark):
    t = at(DAY, 10, 0)
    rows = [("A", t, 1, 1.0, 5, "B"), ("A", t, 1, 1.0, 5, "S"), ("A", t, 1, 2.0, 2, "B"), ("B", at(DAY, 11, 0), 2, 1.0, None, "B")]
    got = {(r.day, r.hour, r.symbol): (r.deals, r.volume) for r in feed_reports.turnover(spark.createDataFrame(rows, TRADES)).collect()}
    assert got[t.date(), 10, "A"] == got[None, None, "A"] == (1, 7) and got[None, None, None] == (2, 7) and got[None, 11, None] == (1, 0)
    assert len(got) == 2 * 6 + 2  # the day alone and the grand total hold both
    assert feed_reports.turnover(spark.createDataFrame([], TRADES)).count() == 0


def test_turnover_tasks_follow_the_trades(spark, monkeypatch):
    """More trades give more tasks, not larger ones."""
    monkeypatch.setattr(feed_reports, "TASK_TRADES", 10)
    trades = spark.range(1000).selectExpr("'A' symbol", "timestamp_ntz'2024-03-04 10:00:00' ts", "id deal_id", "1D price", "1L volume")
    report = feed_reports.turnover(trades)
    assert "101), REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
    assert {(r.deals, r.volume) for r in report.collect()} == {(1000, 1000)}
