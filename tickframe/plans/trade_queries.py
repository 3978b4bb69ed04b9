"""Named queries over a trade feed stored as ``trades.parquet`` in a tables folder.

Each query takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in SQL over a table named
``trades``, for cross-checks.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.bars import close_bars as close_bars_op
from tickframe.operators.candles import (
    candle_gaps as candle_gaps_op,
    candle_ladder,
    daily_ohlc,
    format_candles,
    intraday_ohlc,
    multi_width_ohlc,
    ohlc,
)
from tickframe.operators.correlation import (
    report_order,
    align_pairs,
    best_lag,
    correlation_report,
    lead_lag_beta as lead_lag_beta_op,
    matched_bars,
    pair_correlation,
    pair_returns as pair_returns_op,
    same_bar_pairs,
    shift_bars,
    top_by_strength,
    with_position,
)
from tickframe.operators.graph import connected_components
from tickframe.operators.sketches import distinct_estimate
from tickframe.operators.ticks import (
    bucket_time,
    clean_trades,
    dedupe_trades,
    filter_dates,
    filter_session,
    filter_symbols,
    quarantine_trades,
)
from tickframe.plans import sql
from tickframe.plans.pipelines import correlation_ranking, lagged_correlation
from tickframe.sources.sinks import write_report, write_ticks
from tickframe.sources.trades import moment_prefilter, read_trades
from tickframe.storage import cut_lineage, store


def trades_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trades(spark, os.path.join(tables_dir, "trades.parquet"))


def trade_ticks(spark: SparkSession, tables_dir: str, keep_recv_ts: bool = False) -> DataFrame:
    return clean_trades(trades_table(spark, tables_dir), keep_recv_ts=keep_recv_ts)


# --- validation and selection ---------------------------------------------------------------


def trade_ticks_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable trades as typed ticks, with their arrival time."""
    return trade_ticks(spark, tables_dir, keep_recv_ts=True)


TRADE_TICKS_CLEAN_SQL = sql.VALID_TICKS_SQL


def trade_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that cannot become ticks, with the first failed check."""
    return quarantine_trades(trades_table(spark, tables_dir))


TRADE_QUARANTINE_SQL = (
    "SELECT * EXCLUDE (ts), CASE WHEN ts IS NULL THEN 'moment' WHEN id_deal IS NULL THEN 'id' "
    "ELSE 'price' END AS reason FROM "
    f"(SELECT *, {sql.parse_moment_sql('moment')} AS ts FROM trades) p "
    "WHERE ts IS NULL OR id_deal IS NULL OR price_deal IS NULL"
)


def run_trade_ingest(spark: SparkSession, trades_path: str, ticks_path: str, quarantine_path: str) -> None:
    """Write a trade feed's usable rows as typed ticks, and the others with a reason to a quarantine."""
    raw = read_trades(spark, trades_path)
    write_ticks(clean_trades(raw), quarantine_trades(raw), ticks_path, quarantine_path)


def trade_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal once, from its earliest delivery."""
    return dedupe_trades(trades_table(spark, tables_dir))


TRADE_DEDUPE_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_deal ORDER BY recv_ts NULLS FIRST, "
    "symbol NULLS FIRST, system NULLS FIRST, moment NULLS FIRST, price_deal NULLS FIRST, volume NULLS FIRST, "
    "open_pos NULLS FIRST, direction NULLS FIRST) AS rn FROM trades "
    "WHERE id_deal IS NOT NULL) d WHERE rn = 1"
)


def symbol_filter_full(spark: SparkSession, tables_dir: str, pattern: str = "LMM6|TPM6") -> DataFrame:
    """Trades whose whole symbol matches ``pattern``."""
    return filter_symbols(trades_table(spark, tables_dir), pattern, "full")


SYMBOL_FILTER_FULL_SQL = "SELECT * FROM trades WHERE regexp_full_match(symbol, 'LMM6|TPM6')"


def symbol_filter_prefix(spark: SparkSession, tables_dir: str, pattern: str = "LMM6|TPM6") -> DataFrame:
    """Trades whose symbol starts with a match of ``pattern``."""
    return filter_symbols(trades_table(spark, tables_dir), pattern, "prefix")


SYMBOL_FILTER_PREFIX_SQL = "SELECT * FROM trades WHERE regexp_matches(symbol, '^(?:LMM6|TPM6)')"


def session_ticks(
    spark: SparkSession,
    tables_dir: str,
    date_from: dt.date = dt.date(2026, 3, 9),
    date_to: dt.date = dt.date(2026, 3, 14),
    session: tuple[int, int] = (1000, 1800),
) -> DataFrame:
    """Valid ticks of a date range, inside the daily session.

    A coarse range on the raw moment string reaches the Parquet scan; the exact
    date and session tests follow on the parsed time.
    """
    raw = trades_table(spark, tables_dir).filter(moment_prefilter(date_from, date_to))
    ticks = clean_trades(raw, keep_recv_ts=False)
    return filter_session(filter_dates(ticks, date_from, date_to), *session)


SESSION_TICKS_SQL = (
    f"SELECT symbol, ts, deal_id, price FROM ({sql.VALID_TICKS_SQL}) t "
    "WHERE ts >= TIMESTAMP '2026-03-09' AND ts < TIMESTAMP '2026-03-14' "
    f"AND {sql.session_sql('ts', 36_000_000, 64_800_000)}"
)


def tick_buckets(spark: SparkSession, tables_dir: str, width_ms: int = 420_000) -> DataFrame:
    """Every valid tick with the start of its bar, counted from that day's midnight."""
    return bucket_time(trade_ticks(spark, tables_dir), width_ms)


TICK_BUCKETS_SQL = (
    f"SELECT symbol, ts, deal_id, price, {sql.bar_start_sql('ts', '420000')} AS bar_start "
    f"FROM ({sql.VALID_TICKS_SQL}) t"
)


# --- candles -------------------------------------------------------------------------------

_SESSION_TICKS = f"(SELECT * FROM ({sql.VALID_TICKS_SQL}) v WHERE {sql.session_sql('ts', 36_000_000, 64_800_000)})"


def trade_candles(spark: SparkSession, tables_dir: str, width_ms: int = 300_000) -> DataFrame:
    """Five-minute session candles per symbol and day."""
    return ohlc(filter_session(trade_ticks(spark, tables_dir), 1000, 1800), width_ms)


TRADE_CANDLES_SQL = sql.ohlc_sql(
    f"(SELECT *, {sql.bar_start_sql('ts', '300000')} AS bar_start FROM {_SESSION_TICKS} s)",
    "symbol, bar_start",
    "symbol, bar_start",
)


def multi_width_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute, five-minute and hourly session candles in one job."""
    ticks = filter_session(trade_ticks(spark, tables_dir), 1000, 1800)
    return multi_width_ohlc(ticks, (60_000, 300_000, 3_600_000))


MULTI_WIDTH_CANDLES_SQL = sql.ohlc_sql(
    f"(SELECT s.*, w.width_ms, {sql.bar_start_sql('ts', 'w.width_ms')} AS bar_start FROM {_SESSION_TICKS} s, "
    "(VALUES (60000), (300000), (3600000)) w(width_ms))",
    "symbol, width_ms, bar_start",
    "symbol, CAST(width_ms AS BIGINT) AS width_ms, bar_start",
)


def candle_rollup_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute and hourly candles merged level by level from one-minute candles."""
    ticks = filter_session(trade_ticks(spark, tables_dir), 1000, 1800)
    return candle_ladder(ticks, (60_000, 300_000, 3_600_000))


CANDLE_ROLLUP_LADDER_SQL = MULTI_WIDTH_CANDLES_SQL


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candle per symbol and calendar day over all trading hours."""
    return daily_ohlc(trade_ticks(spark, tables_dir))


DAILY_CANDLES_SQL = sql.ohlc_sql(
    f"(SELECT *, CAST(ts AS DATE) AS day FROM ({sql.VALID_TICKS_SQL}) v)", "symbol, day", "symbol, day"
)


def intraday_profile_candles(spark: SparkSession, tables_dir: str, width_ms: int = 300_000) -> DataFrame:
    """Five-minute session candles keyed by time of day, pooling all days."""
    return intraday_ohlc(filter_session(trade_ticks(spark, tables_dir), 1000, 1800), width_ms)


INTRADAY_PROFILE_CANDLES_SQL = sql.ohlc_sql(
    f"(SELECT *, {sql.ms_of_day_sql('ts')} // 300000 * 300000 AS bar_offset_ms FROM {_SESSION_TICKS} s)",
    "symbol, bar_offset_ms",
    "symbol, CAST(bar_offset_ms AS BIGINT) AS bar_offset_ms",
)


def format_trade_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute session candles rendered as candle-job text lines."""
    return format_candles(trade_candles(spark, tables_dir)).select("symbol", "moment", "line")


FORMAT_TRADE_CANDLES_SQL = (
    "SELECT symbol, strftime(bar_start, '%Y%m%d%H%M%S') || lpad(CAST(epoch_ms(bar_start) % 1000 AS VARCHAR), 3, '0') "
    "AS moment, concat_ws(',', symbol, strftime(bar_start, '%Y%m%d%H%M%S') || "
    "lpad(CAST(epoch_ms(bar_start) % 1000 AS VARCHAR), 3, '0'), "
    f"{sql.text1_sql('open')}, {sql.text1_sql('high')}, {sql.text1_sql('low')}, {sql.text1_sql('close')}) AS line "
    f"FROM ({TRADE_CANDLES_SQL}) c"
)


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty five-minute session bars of symbols on days they traded in the session."""
    return candle_gaps_op(trade_ticks(spark, tables_dir), 300_000, 1000, 1800)


CANDLE_GAPS_SQL = f"""
WITH s AS {_SESSION_TICKS},
days AS (SELECT DISTINCT symbol, CAST(ts AS DATE) AS day FROM s),
slots AS (SELECT symbol, make_timestamp(epoch_ms(CAST(day AS TIMESTAMP)) * 1000 + (36000000 + g * 300000) * 1000) AS bar_start
          FROM days, range(0, 96) r(g)),
filled AS (SELECT DISTINCT symbol, {sql.bar_start_sql('ts', '300000')} AS bar_start FROM s)
SELECT symbol, bar_start FROM slots EXCEPT SELECT symbol, bar_start FROM filled
"""


def approx_deals_per_symbol_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct deals per symbol and trading date, from theta sketches.

    The sketches are exact up to 131,072 deals per group, within 2% beyond, and merge across
    tasks, so copies and replays are never gathered or de-duplicated whole.
    """
    ticks = trade_ticks(spark, tables_dir)
    return ticks.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        distinct_estimate(F.col("deal_id"), lg_nominal=17, is_string=False).alias("approx_deals")
    )


APPROX_DEALS_PER_SYMBOL_DAY_SQL = (
    "SELECT symbol, CAST(ts AS DATE) AS day, count(DISTINCT deal_id) AS approx_deals "
    f"FROM ({sql.VALID_TICKS_SQL}) v GROUP BY ALL"
)


# --- close bars and lead/lag correlation ------------------------------------------------------


def close_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing price per symbol and bar at widths of 1, 5 and 10 seconds."""
    return close_bars_op(trade_ticks(spark, tables_dir), (1000, 5000, 10000))


CLOSE_BARS_SQL = sql.close_bars_sql(f"({sql.VALID_TICKS_SQL}) v", [1000, 5000, 10000])


def _bars_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return close_bars_op(trade_ticks(spark, tables_dir), (10_000,))


_BARS_10S_SQL = sql.close_bars_sql(f"({sql.VALID_TICKS_SQL}) v", [10000])


def shifted_close_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second close bars moved by -2 to 2 widths, kept on their own day."""
    return shift_bars(_bars_10s(spark, tables_dir), (0, 1, 2))


SHIFTED_CLOSE_BARS_SQL = f"""
WITH bars AS ({_BARS_10S_SQL})
SELECT symbol, CAST(width_ms AS BIGINT) AS width_ms, k AS shift, bar_start,
       bar_start + to_milliseconds(k * width_ms) AS shifted_start, close
FROM bars, (VALUES (-2), (-1), (0), (1), (2)) s(k)
WHERE CAST(bar_start + to_milliseconds(k * width_ms) AS DATE) = CAST(bar_start AS DATE)
"""


def _aligned_10s(spark: SparkSession, tables_dir: str, max_shift: int) -> DataFrame:
    # Both legs read the bars: stored once, the feed is scanned and aggregated once.
    bars = store(_bars_10s(spark, tables_dir), "close-bars")
    return align_pairs(bars, shift_bars(bars, range(max_shift + 1), listed=False), (1000, 1800))


def aligned_bar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session bar starts where two symbols both have a 10-second bar, second leg lagged -2..2."""
    return matched_bars(_aligned_10s(spark, tables_dir, 2))


ALIGNED_BAR_PAIRS_SQL = f"""
WITH bars AS ({_BARS_10S_SQL}),
shifted AS (
  SELECT symbol, width_ms, k, close, bar_start + to_milliseconds(k * width_ms) AS t
  FROM bars, (VALUES (-2), (-1), (0), (1), (2)) s(k)
  WHERE CAST(bar_start + to_milliseconds(k * width_ms) AS DATE) = CAST(bar_start AS DATE)
)
SELECT a.symbol AS sec1, b.symbol AS sec2, CAST(a.width_ms AS BIGINT) AS width_ms, b.k AS shift, a.bar_start,
       a.close AS p1, b.close AS p2
FROM bars a JOIN shifted b ON a.width_ms = b.width_ms AND a.bar_start = b.t AND a.symbol < b.symbol
WHERE {sql.session_sql('a.bar_start', 36_000_000, 64_800_000)}
"""


def pair_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns of both legs between consecutive matched 10-second bars, shifts -2..2."""
    return pair_returns_op(_aligned_10s(spark, tables_dir, 2))


PAIR_RETURNS_SQL = f"""
WITH pairs AS ({ALIGNED_BAR_PAIRS_SQL}),
lagged AS (
  SELECT *, lag(p1) OVER w AS q1, lag(p2) OVER w AS q2 FROM pairs
  WINDOW w AS (PARTITION BY sec1, sec2, width_ms, shift ORDER BY bar_start)
)
SELECT sec1, sec2, width_ms, shift, bar_start, (p1 - q1) / q1 AS r1, (p2 - q2) / q2 AS r2 FROM lagged
WHERE q1 IS NOT NULL AND q2 IS NOT NULL AND q1 <> 0 AND q2 <> 0
"""


def _signed(spark: SparkSession, tables_dir: str, widths_s=(1, 5, 10), shifts=range(6)) -> DataFrame:
    return lagged_correlation(
        trade_ticks(spark, tables_dir), widths_s=widths_s, shifts=shifts, report=False
    )


def pair_correlation_signed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed lead/lag correlations at 1, 5, 10 s and shifts -5..5, with return counts."""
    return _signed(spark, tables_dir)


_ALL_BARS_SQL = sql.close_bars_sql(f"({sql.VALID_TICKS_SQL}) v", [1000, 5000, 10000])
PAIR_CORRELATION_SIGNED_SQL = sql.signed_corr_sql(_ALL_BARS_SQL, list(range(-5, 6)))


def trade_lagged_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead/lag correlation report (unsigned shifts) from the trade feed."""
    return correlation_report(_signed(spark, tables_dir))


TRADE_LAGGED_CORRELATION_SQL = sql.report_sql(PAIR_CORRELATION_SIGNED_SQL)


def run_trade_correlation_job(
    spark: SparkSession, trades_path: str, text_path: str, parquet_path: str, date_from=None, date_to=None, **params
) -> DataFrame:
    """Write the sorted lead/lag report of a trade feed as one text file and one Parquet file."""
    ticks = clean_trades(read_trades(spark, trades_path), keep_recv_ts=False, date_from=date_from, date_to=date_to)
    return write_report(lagged_correlation(ticks, **params), text_path, parquet_path, report_order())


def correlation_report_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation report with its 1-based position in published order."""
    report = trade_lagged_correlation(spark, tables_dir)
    return with_position(report, report_order()).select("position", "sec1", "sec2", "width", "shift", "corr")


CORRELATION_REPORT_SORTED_SQL = (
    "SELECT row_number() OVER (ORDER BY sec1, sec2, width DESC, shift, round(abs(corr), 10), corr) AS position, * "
    f"FROM ({TRADE_LAGGED_CORRELATION_SQL}) r"
)


def rank_pairs_by_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs ranked by absolute same-bar correlation of 30-second returns in 10:00-20:00."""
    return correlation_ranking(trade_ticks(spark, tables_dir), session=(1000, 2000), width_s=30)


_RANK_BARS_SQL = sql.close_bars_sql(
    f"(SELECT * FROM ({sql.VALID_TICKS_SQL}) v WHERE {sql.session_sql('ts', 36_000_000, 72_000_000)})", [30000]
)
RANK_PAIRS_BY_STRENGTH_SQL = (
    "SELECT row_number() OVER (ORDER BY round(abs(corr), 10) DESC, sec1, sec2) AS position, sec1, sec2, "
    "CAST(width_ms AS BIGINT) AS width_ms, corr FROM "
    f"({sql.signed_corr_sql(_RANK_BARS_SQL, [0], session=False)}) c"
)


def top_pairs_by_strength(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 strongest signed lead/lag relations at the 10-second width."""
    corr = _signed(spark, tables_dir, widths_s=(10,))
    return top_by_strength(corr, k, extra=("shift",)).select("position", "sec1", "sec2", "shift", "corr")


_SIGNED_10S_SQL = sql.signed_corr_sql(_BARS_10S_SQL, list(range(-5, 6)))
TOP_PAIRS_BY_STRENGTH_SQL = (
    "SELECT row_number() OVER (ORDER BY round(abs(corr), 10) DESC, sec1, sec2, shift) AS position, sec1, sec2, shift, corr "
    f"FROM ({_SIGNED_10S_SQL}) c ORDER BY position LIMIT 20"
)


def best_lag_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and width, the signed shift of strongest correlation and the leading symbol."""
    return best_lag(_signed(spark, tables_dir))


BEST_LAG_PER_PAIR_SQL = (
    "SELECT sec1, sec2, CAST(width_ms AS BIGINT) AS width_ms, shift AS best_shift, corr, "
    "CASE WHEN shift > 0 THEN 'sec2' WHEN shift < 0 THEN 'sec1' ELSE 'none' END AS leader FROM ("
    "SELECT *, row_number() OVER (PARTITION BY sec1, sec2, width_ms ORDER BY round(abs(corr), 10) DESC, abs(shift), shift) AS rn "
    f"FROM ({PAIR_CORRELATION_SIGNED_SQL}) c) r WHERE rn = 1"
)


def lead_lag_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of one symbol's 10-second returns on another's lagged returns, with correlation."""
    return lead_lag_beta_op(_aligned_10s(spark, tables_dir, 5))


LEAD_LAG_BETA_SQL = (
    "SELECT sec1, sec2, CAST(width_ms AS BIGINT) AS width_ms, shift, cv / v2 AS beta, "
    "CASE WHEN v1 > 0 THEN cv / (sqrt(v1) * sqrt(v2)) END AS corr FROM ("
    + sql.signed_corr_sql(_BARS_10S_SQL, list(range(-5, 6)), keep_undefined=True, extra="cv, v1, v2, ")
    + ") c WHERE n_returns >= 2 AND v2 > 0"
)


def correlation_clusters(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Symbols grouped by links of strong same-bar 10-second return correlation.

    Each symbol's cluster is the least symbol reachable through pairs with
    ``|corr| >= threshold``.
    """
    bars = store(_bars_10s(spark, tables_dir), "close-bars")
    corr = pair_correlation(align_pairs(bars, shift_bars(bars, (0,), listed=False), (1000, 1800)))
    links = corr.filter(F.abs("corr") >= threshold).select(F.col("sec1").alias("src"), F.col("sec2").alias("dst"))
    symbols = bars.select(F.col("symbol").alias("id")).distinct()
    # Every round of the component search reads these; store them once.
    labels = connected_components(cut_lineage(symbols), cut_lineage(links))
    return labels.select(F.col("id").alias("symbol"), F.col("component").alias("cluster"))


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE corr AS ({sql.signed_corr_sql(_BARS_10S_SQL, [0])}),
links AS (
  SELECT sec1 AS src, sec2 AS dst FROM corr WHERE abs(corr) >= 0.5
  UNION SELECT sec2, sec1 FROM corr WHERE abs(corr) >= 0.5
),
syms AS (SELECT DISTINCT symbol FROM ({sql.VALID_TICKS_SQL}) v),
reach(symbol, other) AS (
  SELECT symbol, symbol FROM syms
  UNION SELECT r.symbol, l.dst FROM reach r JOIN links l ON r.other = l.src
)
SELECT symbol, min(other) AS cluster FROM reach GROUP BY symbol
"""


def approx_lagged_correlation(
    spark: SparkSession, tables_dir: str, fraction: float = 0.25, width_s: int = 10, max_shift: int = 5
) -> DataFrame:
    """Lead/lag correlations estimated from a sample of whole trading days.

    Only the bars of a hashed ``fraction`` of days are paired, which bounds the
    cost when the symbol list is very wide. Returns are taken between matched
    bars as in the exact report, to which the estimate is equal at fraction 1.
    The sample is the same on every run, and may be empty over a few days.
    Returns ``sec1, sec2, width_ms, shift, corr, n_returns``.
    """
    sampled = F.pmod(F.xxhash64(F.to_date("ts")), F.lit(10_000)) < int(fraction * 10_000)
    return lagged_correlation(
        trade_ticks(spark, tables_dir).filter(sampled),
        widths_s=(width_s,),
        shifts=range(max_shift + 1),
        report=False,
    )
