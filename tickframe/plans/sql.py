"""Reference SQL fragments for the queries' DuckDB cross-checks.

The queries themselves are DataFrame plans; these statements say the same
thing in plain SQL over tables registered under their own names (``trades``,
``tick_lines``, ``candle_history``, ``notice_lines``, ``documents``,
``events``), so that tests can compare the two on real data.
"""

from __future__ import annotations


def parse_moment_sql(col: str) -> str:
    """SQL timestamp of a 17-digit moment column, null when not a real time."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{17}}') AND TRY_CAST(substr({col},13,2) AS INT) <= 60 "
        f"THEN try_strptime(substr({col},1,4)||'-'||substr({col},5,2)||'-'||substr({col},7,2)||' '||"
        f"substr({col},9,2)||':'||substr({col},11,2), '%Y-%m-%d %H:%M') + "
        f"to_milliseconds(TRY_CAST(substr({col},13,2) AS INT)*1000 + TRY_CAST(substr({col},15,3) AS INT)) END"
    )


def ms_of_day_sql(ts: str) -> str:
    return f"(epoch_ms({ts}) % 86400000)"


def bar_start_sql(ts: str, width: str) -> str:
    return (
        f"make_timestamp((epoch_ms({ts}) - epoch_ms({ts}) % 86400000 + "
        f"(epoch_ms({ts}) % 86400000) // ({width}) * ({width})) * 1000)"
    )


def session_sql(ts: str, lo_ms: int, hi_ms: int) -> str:
    return f"({ms_of_day_sql(ts)} >= {lo_ms} AND {ms_of_day_sql(ts)} < {hi_ms})"


def round1_sql(x: str) -> str:
    """Round half away from zero to one decimal from the shortest decimal form."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE)"


def text1_sql(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 1) AS VARCHAR)"


VALID_TICKS_SQL = (
    "SELECT symbol, ts, id_deal AS deal_id, price_deal AS price, recv_ts FROM "
    f"(SELECT *, {parse_moment_sql('moment')} AS ts FROM trades) p "
    "WHERE ts IS NOT NULL AND id_deal IS NOT NULL AND price_deal IS NOT NULL"
)


PARSED_LINES_SQL = (
    "SELECT file_name, line_no, value, line, f, "
    f"f[1] AS symbol, {parse_moment_sql('f[3]')} AS ts, "
    "CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS deal_id, "
    "CASE WHEN regexp_full_match(f[5], '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS price "
    "FROM (SELECT *, string_split(line, ',') AS f FROM "
    "(SELECT *, regexp_replace(regexp_replace(value, '\\r$', ''), '^﻿', '') AS line FROM tick_lines) a) b "
    "WHERE trim(line) <> '' AND NOT starts_with(line, '#')"
)

LINE_TICKS_SQL = (
    "SELECT file_name, line_no, symbol, ts, deal_id, price FROM "
    f"({PARSED_LINES_SQL}) q WHERE len(f) >= 5 AND symbol <> '' AND ts IS NOT NULL "
    "AND deal_id IS NOT NULL AND price IS NOT NULL"
)


def ohlc_sql(ticks: str, keys: str, key_select: str) -> str:
    """OHLC per ``keys`` over a ticks relation."""
    return (
        f"SELECT {key_select}, arg_min(price, (ts, deal_id, price)) AS open, max(price) AS high, "
        f"min(price) AS low, arg_max(price, (ts, deal_id, price)) AS close FROM {ticks} GROUP BY {keys}"
    )


def close_bars_sql(ticks: str, widths: list[int]) -> str:
    values = ", ".join(f"({w})" for w in widths)
    return (
        f"SELECT symbol, w.width_ms, {bar_start_sql('ts', 'w.width_ms')} AS bar_start, "
        f"arg_max(price, (ts, deal_id, price)) AS close FROM {ticks}, (VALUES {values}) w(width_ms) "
        "GROUP BY ALL"
    )


def signed_corr_sql(bars: str, ks: list[int], lo_ms: int = 36_000_000, hi_ms: int = 64_800_000,
                    keep_undefined: bool = False, session: bool = True, extra: str = "") -> str:
    """Signed lead/lag correlations from a close-bars relation (``sec1 .. n_returns``)."""
    kvals = ", ".join(f"({k})" for k in ks)
    where = f"WHERE {session_sql('a.bar_start', lo_ms, hi_ms)}" if session else ""
    keep = "n >= 1" if keep_undefined else "n >= 2 AND v1 > 0 AND v2 > 0"
    corr = "CASE WHEN n >= 2 AND v1 > 0 AND v2 > 0 THEN cv / (sqrt(v1) * sqrt(v2)) END"
    return f"""
WITH bars AS ({bars}),
shifted AS (
  SELECT b.symbol, b.width_ms, s.k, b.close, b.bar_start + to_milliseconds(s.k * b.width_ms) AS t
  FROM bars b, (VALUES {kvals}) s(k)
  WHERE CAST(b.bar_start + to_milliseconds(s.k * b.width_ms) AS DATE) = CAST(b.bar_start AS DATE)
),
pairs AS (
  SELECT a.symbol AS sec1, b.symbol AS sec2, a.width_ms, b.k AS shift, a.bar_start, a.close AS p1, b.close AS p2
  FROM bars a JOIN shifted b ON a.width_ms = b.width_ms AND a.bar_start = b.t AND a.symbol < b.symbol
  {where}
),
lagged AS (
  SELECT *, lag(p1) OVER w AS q1, lag(p2) OVER w AS q2 FROM pairs
  WINDOW w AS (PARTITION BY sec1, sec2, width_ms, shift ORDER BY bar_start)
),
rets AS (
  SELECT sec1, sec2, width_ms, shift, bar_start, (p1 - q1) / q1 AS r1, (p2 - q2) / q2 AS r2 FROM lagged
  WHERE q1 IS NOT NULL AND q2 IS NOT NULL AND q1 <> 0 AND q2 <> 0
),
stats AS (
  SELECT sec1, sec2, width_ms, shift, count(*) AS n, covar_pop(r1, r2) AS cv, var_pop(r1) AS v1, var_pop(r2) AS v2
  FROM rets GROUP BY ALL
)
SELECT sec1, sec2, width_ms, shift, {extra}{corr} AS corr, n AS n_returns FROM stats WHERE {keep}
"""


def report_sql(signed: str) -> str:
    return (
        "SELECT sec1, sec2, CAST(width_ms / 1000 AS INT) AS width, CAST(abs(shift) AS INT) AS shift, corr "
        f"FROM ({signed}) c"
    )
