"""The trade feed as received: one row per delivered trade, in arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("system", T.StringType()),
        T.StructField("moment", T.StringType()),
        T.StructField("id_deal", T.LongType()),
        T.StructField("price_deal", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("open_pos", T.LongType()),
        T.StructField("direction", T.StringType()),
        T.StructField("recv_ts", T.TimestampNTZType()),
    ]
)
TRADE_COLUMNS = [f.name for f in TRADE_SCHEMA.fields]


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet trade feed with its declared columns.

    Column selection and filters applied later reach the Parquet scan.
    """
    return spark.read.schema(TRADE_SCHEMA).parquet(path)


def moment_prefilter(
    date_from: dt.date | None, date_to: dt.date | None, moment: Column | None = None
) -> Column | None:
    """A coarse, pushable filter on the raw ``moment`` string for a date range.

    A 17-digit moment sorts like its time, so comparing the raw string lets
    Parquet skip row groups outside the range. One extra day is kept before the
    start because second 60 of 23:59 rolls into the next day; the exact date
    test on the parsed time follows in :func:`tickframe.operators.ticks.filter_dates`.
    Returns ``None`` when the range is open on both sides.
    """
    moment = F.col("moment") if moment is None else moment
    cond = None
    if date_from is not None:
        lo = (date_from - dt.timedelta(days=1)).strftime("%Y%m%d")
        cond = moment >= F.lit(lo)
    if date_to is not None:
        hi = moment < F.lit(date_to.strftime("%Y%m%d"))
        cond = hi if cond is None else cond & hi
    return cond
