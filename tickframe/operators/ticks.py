"""Tick-level operators: validation, de-duplication and selection.

A *tick* is one usable trade: ``symbol string, ts timestamp_ntz, deal_id bigint,
price double``. Every operator here is a narrow transformation (no shuffle)
except :func:`dedupe_trades`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions import bar_start, hhmm_to_ms, ms_of_day, parse_moment, truncate_to_ms
from tickframe.sources.trades import TRADE_COLUMNS, moment_prefilter

TICK_COLUMNS = ["symbol", "ts", "deal_id", "price"]


def trade_fault(ts: Column, id_deal: Column, price_deal: Column) -> Column:
    """First failed check of a trade row: ``moment``, ``id`` or ``price``; null if usable.

    A price of zero is a real (if odd) print and passes.
    """
    return (
        F.when(ts.isNull(), F.lit("moment"))
        .when(id_deal.isNull(), F.lit("id"))
        .when(price_deal.isNull(), F.lit("price"))
    )


def tag_trades(raw: DataFrame) -> DataFrame:
    """All trade columns plus the parsed ``ts`` and the first failed check, ``reason``."""
    ts = parse_moment(F.col("moment"))
    return parse_once(raw, [*[F.col(c) for c in TRADE_COLUMNS], ts.alias("ts")]).withColumn(
        "reason", trade_fault(F.col("ts"), F.col("id_deal"), F.col("price_deal"))
    )


def parse_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` through a one-row generator.

    Filters on a plain projection are pushed below it with each derived column
    substituted back in, so a costly parse would be repeated inside every later
    predicate (and can outgrow a generated method). Filters cannot move below a
    generator's output, so the parse runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def clean_trades(raw: DataFrame, keep_recv_ts: bool = True, date_from=None, date_to=None) -> DataFrame:
    """Usable trade rows as ticks, repeated rows kept.

    The symbol is kept exactly as stored: case and spaces are part of it. Only
    the time goes through the one-row generator, so filters on the other columns
    run before it and reach the scan, as does a range of dates given here.
    """
    rough = moment_prefilter(_as_date(date_from), _as_date(date_to))
    ticks = (raw if rough is None else raw.filter(rough)).select(
        "symbol",
        F.inline(F.array(F.struct(parse_moment(F.col("moment")).alias("ts")))),
        F.col("id_deal").alias("deal_id"),
        F.col("price_deal").alias("price"),
        *(["recv_ts"] if keep_recv_ts else []),
    )
    usable = ticks.filter(F.col("ts").isNotNull() & F.col("deal_id").isNotNull() & F.col("price").isNotNull())
    return filter_dates(usable, date_from, date_to)


def quarantine_trades(raw: DataFrame) -> DataFrame:
    """Trade rows that cannot become ticks, unchanged, with the first failed check."""
    return tag_trades(raw).filter(F.col("reason").isNotNull()).select(*TRADE_COLUMNS, "reason")


def dedupe_trades(raw: DataFrame) -> DataFrame:
    """One row per deal: the earliest delivery (least ``recv_ts``), all columns unchanged.

    Rows without a deal number are dropped. The choice is an aggregate, so
    map-side partial aggregation collapses copies before the shuffle and a
    deal delivered many times never lands whole in one task. Deliveries tied
    on arrival time are ordered by their other columns, so the pick is stable.
    """
    others = [c for c in TRADE_COLUMNS if c != "id_deal"]
    order = ["recv_ts"] + [c for c in others if c != "recv_ts"]
    row = F.struct(*[F.col(c) for c in order])
    first = F.min(row).alias("row")
    return (
        raw.filter(F.col("id_deal").isNotNull())
        .groupBy("id_deal")
        .agg(first)
        .select(*[F.col(f"row.{c}").alias(c) if c != "id_deal" else F.col(c) for c in TRADE_COLUMNS])
    )


def events_as_ticks(events: DataFrame) -> DataFrame:
    """Read a generic event log as ticks: event type as symbol, value as price.

    Times are cut to the millisecond, the resolution of trade moments.
    """
    return events.select(
        F.col("event_type").alias("symbol"),
        truncate_to_ms(F.col("ts")).alias("ts"),
        F.col("event_id").alias("deal_id"),
        F.col("value").alias("price"),
    ).filter(" AND ".join(f"{c} IS NOT NULL" for c in TICK_COLUMNS))


def symbol_regex(pattern: str, match: str = "full") -> str:
    """Anchored form of a symbol pattern: the whole symbol, or a prefix of it."""
    if match == "full":
        return f"^(?:{pattern})\\z"
    if match == "prefix":
        return f"^(?:{pattern})"
    raise ValueError(f"match must be 'full' or 'prefix', not {match!r}")


def filter_symbols(df: DataFrame, pattern: str, match: str = "full", col: str = "symbol") -> DataFrame:
    """Keep rows whose symbol matches ``pattern``: over the whole symbol, or from its start.

    Case and spaces matter; ``.*`` (the default of the jobs) keeps every row.
    """
    if pattern in (".*", "") and match == "prefix":
        return df
    if pattern == ".*":
        return df.filter(F.col(col).isNotNull())
    return df.filter(F.col(col).rlike(symbol_regex(pattern, match)))


def _as_date(d: dt.date | str | int | None) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    text = str(d).replace("-", "")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))


def filter_dates(df: DataFrame, date_from=None, date_to=None, time_col: str = "ts") -> DataFrame:
    """Keep rows with ``date_from <= date(time_col) < date_to``; either bound may be open.

    The test is a range on the raw timestamp, so it reaches a Parquet scan of
    stored ticks. Dates may be ``datetime.date``, ``yyyymmdd`` or ``yyyy-mm-dd``.
    """
    lo, hi = _as_date(date_from), _as_date(date_to)
    t = F.col(time_col)
    if lo is not None:
        df = df.filter(t >= F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz"))
    if hi is not None:
        df = df.filter(t < F.lit(dt.datetime.combine(hi, dt.time())).cast("timestamp_ntz"))
    return df


def session_condition(start_hhmm: int, end_hhmm: int, time_col: str = "ts") -> Column:
    """``start <= time of day < end`` on ``time_col``, bounds given as ``hhmm``."""
    ms = ms_of_day(F.col(time_col))
    return (ms >= F.lit(hhmm_to_ms(start_hhmm))) & (ms < F.lit(hhmm_to_ms(end_hhmm)))


def filter_session(df: DataFrame, start_hhmm: int = 1000, end_hhmm: int = 1800, time_col: str = "ts") -> DataFrame:
    """Keep rows whose time of day is in the session ``[start, end)``, on every day."""
    return df.filter(session_condition(start_hhmm, end_hhmm, time_col))


def bucket_time(ticks: DataFrame, width_ms: int | Column, out: str = "bar_start") -> DataFrame:
    """Add the start of each tick's fixed-width bar, counted from that day's midnight."""
    return ticks.withColumn(out, bar_start(F.col("ts"), width_ms))
