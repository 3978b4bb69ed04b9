"""Lead/lag return model over the trade feed, judged on held-out days.

The trading days are split in time order: the last fifth (at least one day)
is held out, the rest trains the model. Each symbol's next 10-second return is
predicted from the others' returns of the previous three bars.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.return_model import (
    bar_returns,
    design_entries,
    fit_lead_lag,
    score_lead_lag,
    session_bars,
    strongest_leader,
)
from tickframe.operators.ticks import filter_session
from tickframe.plans.trade_queries import trade_ticks
from tickframe.storage import cut_lineage

MODEL_COLUMNS = [
    "symbol",
    "features",
    "train_rows",
    "test_rows",
    "intercept",
    "test_rmse",
    "zero_rmse",
    "test_r2",
    "top_leader",
    "top_lag",
    "top_beta",
]


def split_days(days: list[dt.date], held_out: float = 0.2) -> tuple[list[dt.date], list[dt.date]]:
    """Earlier days for training, the last ``held_out`` share (at least one) for testing."""
    days = sorted(days)
    if len(days) < 2:
        return days, []
    n_test = min(len(days) - 1, max(1, math.ceil(len(days) * held_out)))
    return days[: len(days) - n_test], days[len(days) - n_test :]


def lead_lag_model(
    ticks: DataFrame,
    width_ms: int = 10_000,
    lags: int = 3,
    session: tuple[int, int] = (1000, 1800),
    held_out: float = 0.2,
    ridge: float = 0.01,
) -> DataFrame:
    """Fit and score the lead/lag model on ``ticks`` (``symbol, ts, deal_id, price``); one row per symbol.

    The symbol and day lists reach the driver: one row per instrument and per
    calendar day, bounded by the market, not the trade volume.
    """
    spark = ticks.sparkSession
    in_session = filter_session(ticks, *session)
    keys = in_session.select("symbol", F.to_date("ts").alias("d")).distinct().persist()
    try:
        symbols = sorted(r.symbol for r in keys.select("symbol").distinct().collect())
        days = [r.d for r in keys.select("d").distinct().collect()]
    finally:
        keys.unpersist()
    train_days, test_days = split_days(days, held_out)
    per_day = session_bars(width_ms, session)
    # The sparse design is used twice (fit and scoring); it is stored once in
    # the checkpoint folder so neither pass re-reads the trades.
    entries = cut_lineage(design_entries(bar_returns(ticks, width_ms, session), width_ms, lags, session))
    day_of = F.to_date("t")
    train = entries.filter(day_of.isin(train_days)) if test_days else entries
    test = entries.filter(day_of.isin(test_days))
    fit = fit_lead_lag(spark, train, symbols, lags, per_day * len(train_days), ridge)
    scores = score_lead_lag(fit, test, per_day * len(test_days))
    return (
        scores.join(fit.intercepts.withColumnRenamed("target", "symbol"), "symbol")
        .join(strongest_leader(fit.coefficients), "symbol", "left")
        .withColumn("train_rows", F.lit(per_day * len(train_days)).cast("long"))
        .select(*MODEL_COLUMNS)
    )


def lead_lag_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: held-out accuracy of predicting its next 10-second return from the others' last three."""
    return lead_lag_model(trade_ticks(spark, tables_dir))
