"""Named queries for market studies over a trade feed: who leads whom, spreads, halts, spikes and the feed's own health."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import parse_moment
from tickframe.operators import contracts, feed_reports, nearest, order_flow
from tickframe.operators.bars import close_bars
from tickframe.operators.correlation import align_pairs, combine_days, correlation_of_moments, day_moments, shift_bars
from tickframe.operators.ticks import tag_trades
from tickframe.plans import sql
from tickframe.plans.trade_queries import trade_ticks, trades_table
from tickframe.sources.results import read_candle_history
from tickframe.storage import store


def _valid(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    valid = tag_trades(trades_table(spark, tables_dir)).filter(F.col("reason").isNull())
    return valid.select("symbol", "ts", F.col("id_deal").alias("deal_id"), F.col("price_deal").alias("price"), *extra)


_VALID = (
    f"(SELECT * EXCLUDE (id_deal, price_deal), id_deal AS deal_id, price_deal AS price FROM "
    f"(SELECT *, {sql.parse_moment_sql('moment')} AS ts FROM trades) p "
    "WHERE ts IS NOT NULL AND id_deal IS NOT NULL AND price_deal IS NOT NULL)"
)
_SESSION = sql.session_sql("bar_start", 36_000_000, 64_800_000)


def order_flow_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every symbol's net buying with every symbol's returns up to five 10-second bars later."""
    return order_flow.flow_correlation(order_flow.flow_bars(_valid(spark, tables_dir, "volume", "direction")), range(6))


ORDER_FLOW_LEAD_LAG_SQL = f"""
WITH t AS (SELECT DISTINCT symbol, ts, deal_id, price, volume, direction FROM {_VALID} v),
bars AS (
  SELECT symbol, {sql.bar_start_sql('ts', '10000')} AS bar_start, arg_max(price, (ts, deal_id, price)) AS close,
         coalesce(sum(CASE direction WHEN 'B' THEN volume WHEN 'S' THEN -volume END), 0)::DOUBLE AS flow
  FROM t GROUP BY ALL
),
rets AS (
  SELECT symbol, bar_start, (close - q) / q AS ret FROM
  (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_start) AS q FROM bars) b WHERE q <> 0 AND {_SESSION}
),
sums AS (
  SELECT l.symbol AS leader, f.symbol AS follower, k AS shift, count(*) AS n,
         covar_pop(flow, ret) AS cv, var_pop(flow) AS v1, var_pop(ret) AS v2
  FROM rets f, range(0, 6) s(k), bars l
  WHERE l.bar_start = f.bar_start - to_milliseconds(k * 10000) AND l.bar_start::DATE = f.bar_start::DATE
  GROUP BY ALL
)
SELECT leader, follower, shift::INT AS shift, cv / (sqrt(v1) * sqrt(v2)) AS corr FROM sums WHERE n >= 2 AND v1 > 0 AND v2 > 0
"""


def lead_lag_holdout(spark: SparkSession, tables_dir: str, split: dt.date = dt.date(2026, 3, 16)) -> DataFrame:
    """Each pair's strongest lead/lag relation before ``split``, and how strong the same lag is from then on.

    Days are reduced to return moments once; each period combines its own days.
    Returns ``sec1, sec2, shift, train_corr, test_corr``; the latter is null
    where the later dates give no correlation.
    """
    bars = store(close_bars(trade_ticks(spark, tables_dir), (10_000,)), "close-bars")
    days = store(day_moments(align_pairs(bars, shift_bars(bars, range(6), listed=False), (1000, 1800))), "day-moments")
    train, test = (correlation_of_moments(combine_days(days.filter(part))) for part in (F.col("day") < split, F.col("day") >= split))
    rank = F.struct(-F.round(F.abs("corr"), 6), F.abs("shift"), F.col("shift"))
    best = train.groupBy("sec1", "sec2").agg(F.min_by(F.struct("shift", F.col("corr").alias("train_corr")), rank).alias("best"))
    later = test.select("sec1", "sec2", "shift", F.col("corr").alias("test_corr"))
    return best.select("sec1", "sec2", "best.*").join(later, ["sec1", "sec2", "shift"], "left")


def _period_sql(condition: str) -> str:
    bars = sql.close_bars_sql(f"(SELECT * FROM ({sql.VALID_TICKS_SQL}) v WHERE {condition}) w", [10000])
    return sql.signed_corr_sql(bars, list(range(-5, 6)))


LEAD_LAG_HOLDOUT_SQL = f"""
SELECT a.sec1, a.sec2, a.shift, a.corr AS train_corr, b.corr AS test_corr FROM (
  SELECT *, row_number() OVER (PARTITION BY sec1, sec2 ORDER BY round(abs(corr), 6) DESC, abs(shift), shift) AS rn
  FROM ({_period_sql("ts < TIMESTAMP '2026-03-16'")}) x
) a LEFT JOIN ({_period_sql("ts >= TIMESTAMP '2026-03-16'")}) b ON a.sec1 = b.sec1 AND a.sec2 = b.sec2 AND a.shift = b.shift
WHERE rn = 1
"""


def front_contract_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute session candles per futures root, each date from its most traded contract."""
    return contracts.front_contract_candles(_valid(spark, tables_dir, "volume"))


FRONT_CONTRACT_CANDLES_SQL = f"""
WITH t AS (
  SELECT DISTINCT symbol, ts, deal_id, price, volume, symbol[1:2] AS root, ts::DATE AS day FROM {_VALID} v
  WHERE regexp_full_match(symbol, '[A-Za-z0-9]{{2}}[FGHJKMNQUVXZ][0-9]')
),
front AS (
  SELECT root, day, symbol, row_number() OVER (PARTITION BY root, day ORDER BY sum(greatest(coalesce(volume, 0), 0)) DESC, symbol) AS rn
  FROM t GROUP BY root, day, symbol
)
SELECT root, {sql.bar_start_sql('ts', '300000')} AS bar_start, symbol, arg_min(price, (ts, deal_id, price)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (ts, deal_id, price)) AS close
FROM t JOIN front USING (root, day, symbol) WHERE rn = 1 AND {sql.session_sql('ts', 36_000_000, 64_800_000)} GROUP BY ALL
"""


def spread_leg_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar spread trade beside the last earlier price of each leg."""
    return nearest.leg_prices(trade_ticks(spark, tables_dir))


SPREAD_LEG_PRICES_SQL = f"""
WITH t AS (SELECT DISTINCT symbol, ts, deal_id, price FROM {_VALID} v),
s AS (SELECT *, string_split(symbol, '-') AS legs FROM t WHERE regexp_full_match(symbol, '[^-]+-[^-]+')),
-- One number for time and deal, so that an as-of join can order by both.
p AS (SELECT symbol, epoch_ms(ts)::HUGEINT * 10000000000000 + deal_id AS place, ts, min(price) AS price FROM t GROUP BY ALL),
q AS (SELECT *, epoch_ms(ts)::HUGEINT * 10000000000000 + deal_id AS place, legs[1] AS leg1, legs[2] AS leg2 FROM s)
SELECT q.symbol, q.ts, q.deal_id, q.price, a.price AS leg1_price, a.ts AS leg1_ts, b.price AS leg2_price, b.ts AS leg2_ts
FROM q ASOF LEFT JOIN p a ON q.leg1 = a.symbol AND q.place > a.place ASOF LEFT JOIN p b ON q.leg2 = b.symbol AND q.place > b.place
"""


def halted_trades(spark: SparkSession, tables_dir: str, bars: int = 10) -> DataFrame:
    """Trades dated within a halt of their symbol; stored candles stand for halts of ``bars`` bar widths from their start."""
    history = read_candle_history(spark, os.path.join(tables_dir, "candle_history.parquet"))
    halts = history.select("symbol", parse_moment(F.col("moment")).alias("start"), "width_ms")
    return nearest.halted(
        trade_ticks(spark, tables_dir),
        halts.withColumn("end", F.timestamp_add("MILLISECOND", F.col("width_ms") * bars, F.col("start"))),
    )


HALTED_TRADES_SQL = f"""
WITH h AS (
  SELECT DISTINCT symbol, start, start + to_milliseconds(width_ms * 10) AS stop
  FROM (SELECT *, {sql.parse_moment_sql('moment')} AS start FROM candle_history) c WHERE start IS NOT NULL AND width_ms >= 1
)
SELECT t.symbol, t.ts, t.deal_id, t.price, min(start) AS halt_start, max(stop) AS halt_end
FROM (SELECT DISTINCT symbol, ts, deal_id, price FROM {_VALID} v) t JOIN h ON t.symbol = h.symbol AND t.ts >= start AND t.ts < stop
GROUP BY ALL
"""


def price_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades whose price jumps away by over a tenth and straight back."""
    return nearest.price_spikes(trade_ticks(spark, tables_dir))


PRICE_SPIKES_SQL = f"""
SELECT symbol, ts, deal_id, price, a AS prev_price, b AS next_price FROM (
  SELECT *, lag(price) OVER w AS a, lead(price) OVER w AS b FROM (SELECT DISTINCT symbol, ts, deal_id, price FROM {_VALID} v) t
  WINDOW w AS (PARTITION BY symbol ORDER BY ts, deal_id, price)
) n WHERE ((price > a AND price > b) OR (price < a AND price < b)) AND abs(price - a) > 0.1 * abs(a) AND abs(price - b) > 0.1 * abs(b)
"""


def feed_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late trades reach the collector, per trading date, to choose the lateness limits of live jobs."""
    return feed_reports.feed_delays(trade_ticks(spark, tables_dir, keep_recv_ts=True))


FEED_DELAY_REPORT_SQL = f"""
WITH d AS (
  SELECT ts::DATE AS day, floor((epoch_us(min(recv_ts)) - epoch_us(ts)) / 1000.0)::BIGINT AS delay FROM {_VALID} v GROUP BY symbol, ts, deal_id
)
SELECT day, count(*) AS trades, quantile_disc(delay, 0.5) AS median_ms, quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms,
       count(*) FILTER (delay >= 60000) AS over_1min, count(*) FILTER (delay >= 600000) AS over_10min
FROM d GROUP BY day
"""


def turnover_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals and contracts traded by date, hour and symbol, with every subtotal."""
    return feed_reports.turnover(_valid(spark, tables_dir, "volume"))


TURNOVER_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT symbol, ts, deal_id, price, volume FROM {_VALID} v),
d AS (SELECT symbol, ts, deal_id, sum(greatest(coalesce(volume, 0), 0)) AS volume FROM r GROUP BY ALL)
SELECT day, hour, symbol, count(*) AS deals, sum(volume)::BIGINT AS volume
FROM (SELECT ts::DATE AS day, hour(ts)::INT AS hour, symbol, volume FROM d) c GROUP BY CUBE (day, hour, symbol)
HAVING count(*) > 0
"""
