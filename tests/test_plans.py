"""Physical plans: built-in operators only, pruned scans, pushed-down ranges."""

import datetime as dt
import os
import uuid

from tickframe.plans import trade_queries
from tickframe.plans.backfill import day_candles
from tickframe.sources.trades import read_trades
from tickframe.storage import write_batch
from tickframe.streaming.trades import id_gaps, stored_deals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(trade_queries.trade_candles(spark, sf001))
    assert "ReadSchema: struct<symbol:string,moment:string,id_deal:bigint,price_deal:double>" in plan


def test_date_range_reaches_the_scan(spark, sf001):
    plan = _plan(trade_queries.session_ticks(spark, sf001))
    pushed = plan[plan.index("PushedFilters: [") :].splitlines()[0]
    for part in ("IsNotNull(moment)", "GreaterThanOrEqual(moment,20260308)", "LessThan(moment,20260314)", "IsNotNull(id_"):
        assert part in pushed


def test_parse_is_not_repeated(spark, sf001):
    optimized = trade_queries.pair_correlation_signed(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("try_make_timestamp_ntz") <= 2


def test_backfill_date_reaches_the_scan(spark, sf001):
    trades = read_trades(spark, os.path.join(sf001, "trades.parquet"))
    plan = _plan(day_candles(trades, dt.date(2026, 3, 10)))
    assert "GreaterThanOrEqual(moment,20260309)" in plan and "LessThan(moment,20260311)" in plan


def test_replay_check_reads_only_the_batch_id_range(spark, scratch):
    path = os.path.join(scratch, f"stored-{uuid.uuid4().hex[:8]}")
    rows = [("A", dt.datetime(2024, 1, 2, 10), i, 1.0, dt.datetime(2024, 1, 2, 10)) for i in range(10)]
    stored = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, deal_id bigint, price double, recv_ts timestamp_ntz")
    write_batch(stored, path, 0)
    seen = stored_deals(spark, path, 1, 3, 5)
    assert sorted(r.deal_id for r in seen.collect()) == [3, 4, 5]
    plan = _plan(seen)
    assert "GreaterThanOrEqual(deal_id,3)" in plan and "LessThanOrEqual(deal_id,5)" in plan
    assert stored_deals(spark, path, 0, 3, 5).count() == 0


def test_replay_check_passes_over_the_gaps_of_a_batch_with_stale_deals(spark, scratch):
    path = os.path.join(scratch, f"stored-{uuid.uuid4().hex[:8]}")
    write_batch(spark.range(10_000).withColumnRenamed("id", "deal_id"), path, 0)
    batch = spark.createDataFrame([(i,) for i in (3, 9_000, 9_001, 9_002)], "deal_id bigint")
    gaps = id_gaps(batch, 3, 9_002)
    assert gaps == [(3, 9_000)]
    seen = stored_deals(spark, path, 1, 3, 9_002, gaps)
    assert sorted(r.deal_id for r in seen.collect()) == [3, 9_000, 9_001, 9_002]


def test_pair_queries_scan_the_feed_once(spark, sf001):
    for query in (trade_queries.aligned_bar_pairs, trade_queries.lead_lag_beta):
        assert "trades.parquet" not in _plan(query(spark, sf001))  # the feed has been read into stored bars by then
