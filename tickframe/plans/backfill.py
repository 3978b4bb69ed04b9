"""Restartable candle backfill, one trading date at a time.

A backfill over a long trade history runs as a sequence of per-date jobs, so a
failure costs at most one date of work. For each date, in ascending order:

1. its session candles are written to a new folder of the output table,
   ``trade_date=YYYY-MM-DD/attempt=<id>``;
2. the date and attempt are then appended to the progress table, which is
   the commit log of the backfill.

A restart reads the progress table and carries on with the first date after
the last finished one. Readers take only committed attempts, so a date cut
short between steps 1 and 2 is simply redone in a new attempt, nothing is
deleted, and no bar is ever seen twice. The union of all committed dates
equals a single pass over the feed.

Each date's job reads the feed through a range filter on the raw ``moment``
string, which reaches the Parquet scan, so a feed sorted or partitioned by
time is read once in total across the whole backfill.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.candles import ohlc
from tickframe.operators.ticks import clean_trades, filter_dates, filter_session
from tickframe.plans import sql
from tickframe.sources.trades import moment_prefilter, read_trades
from tickframe.storage import scratch_path

PROGRESS_SCHEMA = T.StructType([T.StructField("trade_date", T.DateType()), T.StructField("attempt", T.StringType())])
CANDLE_COLUMNS = ["symbol", "bar_start", "open", "high", "low", "close"]


def trade_dates(trades: DataFrame) -> list[dt.date]:
    """Dates holding at least one valid trade, ascending.

    One row per calendar day reaches the driver, so the list is bounded by the
    span of the feed, never by its volume.
    """
    days = clean_trades(trades).select(F.to_date("ts").alias("d")).distinct()
    return sorted(r.d for r in days.collect())


def read_progress(spark: SparkSession, progress_path: str) -> DataFrame | None:
    """The committed ``(trade_date, attempt)`` rows, or ``None`` before the first commit."""
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def last_finished_date(spark: SparkSession, progress_path: str) -> dt.date | None:
    """The latest date recorded in the progress table, or ``None`` before the first."""
    progress = read_progress(spark, progress_path)
    return None if progress is None else progress.agg(F.max("trade_date")).first()[0]


def day_candles(
    trades: DataFrame, day: dt.date, width_ms: int = 300_000, session: tuple[int, int] = (1000, 1800)
) -> DataFrame:
    """Session candles of one trading date: ``symbol, bar_start, open, high, low, close``."""
    nxt = day + dt.timedelta(days=1)
    # The raw-string range may keep a few rows of neighbouring dates; the exact
    # date test on the parsed time removes them.
    chosen = trades.filter(moment_prefilter(day, nxt))
    ticks = filter_session(filter_dates(clean_trades(chosen), day, nxt), *session)
    return ohlc(ticks, width_ms).select(*CANDLE_COLUMNS)


def backfill_candles(
    spark: SparkSession,
    trades_path: str,
    output_path: str,
    progress_path: str,
    width_ms: int = 300_000,
    session: tuple[int, int] = (1000, 1800),
    max_dates: int | None = None,
    last_date: dt.date | None = None,
) -> list[dt.date]:
    """Build candles date by date into ``output_path``, resuming after the last finished date.

    ``max_dates`` bounds the work of one run (the next run continues), and
    ``last_date`` is the last date to build. Returns the dates finished by this
    run.
    """
    trades = read_trades(spark, trades_path)
    done = last_finished_date(spark, progress_path)
    todo = [d for d in trade_dates(trades) if (done is None or d > done) and (last_date is None or d <= last_date)]
    if max_dates is not None:
        todo = todo[: max(0, max_dates)]
    for day in todo:
        attempt = f"a{uuid.uuid4().hex[:16]}"
        target = f"{output_path.rstrip('/')}/trade_date={day.isoformat()}/attempt={attempt}"
        day_candles(trades, day, width_ms, session).write.mode("errorifexists").parquet(target)
        commit = spark.createDataFrame([(day, attempt)], PROGRESS_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(progress_path)
    return todo


def read_backfill(spark: SparkSession, output_path: str, progress_path: str) -> DataFrame:
    """The committed candles stored so far by :func:`backfill_candles`.

    The progress table holds one row per date, so joining it keeps only
    committed attempts and lets Spark prune the other folders.
    """
    progress = read_progress(spark, progress_path)
    if progress is None:
        return spark.createDataFrame([], day_candles_schema())
    stored = spark.read.option("basePath", output_path).parquet(output_path)
    stored = stored.withColumn("trade_date", F.col("trade_date").cast("date")).withColumn(
        "attempt", F.col("attempt").cast("string")
    )
    return stored.join(F.broadcast(progress), ["trade_date", "attempt"], "left_semi").select(*CANDLE_COLUMNS)


def day_candles_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("symbol", T.StringType()), T.StructField("bar_start", T.TimestampNTZType())]
        + [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")]
    )


def backfill_candles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute session candles built one date at a time, run as a first run cut short and a resume.

    The first run stops after one date, as if the job had been stopped; the
    second picks up from the progress table. The result is the stored table.
    """
    run = scratch_path(spark, "candle-backfill")
    out, progress = f"{run}/candles", f"{run}/progress"
    trades_path = os.path.join(tables_dir, "trades.parquet")
    backfill_candles(spark, trades_path, out, progress, max_dates=1)
    backfill_candles(spark, trades_path, out, progress)
    return read_backfill(spark, out, progress)



# The backfill must equal one pass of the five-minute session candle query.
BACKFILL_CANDLES_BY_DAY_SQL = sql.ohlc_sql(
    f"(SELECT *, {sql.bar_start_sql('ts', '300000')} AS bar_start FROM ({sql.VALID_TICKS_SQL}) v "
    f"WHERE {sql.session_sql('ts', 36_000_000, 64_800_000)})",
    "symbol, bar_start",
    "symbol, bar_start",
)
