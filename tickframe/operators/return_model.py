"""Lead/lag return model: predict each symbol's next bar return from the others' recent returns.

For bar width ``w`` and lags ``1..K`` the model for symbol ``s`` is the ridge
regression

    r(s, t) ~ a_s + sum over o != s, k in 1..K of b_s(o, k) * r(o, t - k*w)

where ``r(o, t)`` is the log change of ``o``'s last price from before bar ``t``
to the close of bar ``t`` (zero when ``o`` did not trade in bar ``t``). The
rows are every session bar of every trading day, most of which hold no
trade, so the design is stored sparse: one entry per symbol, bar and lag
that carries a return.

All heavy work is Spark's:

* returns come from one aggregation of ticks to close bars and a window over
  each symbol-day (at most one row per bar, however many trades);
* the normal equations' sums come from a self-join of the sparse entries on
  the bar time, reduced by feature pair; a bar holds at most one entry per
  symbol and lag, so no task gets more than that whatever the skew of the
  trades;
* held-out rows are scored with joins on the sparse entries only.

The reduced sums form one symmetric system for all symbols. It is inverted in
square blocks spread over the cluster, one block of features per step, so no
machine holds it whole and any number of symbols can be fitted. A rank-K
correction per target then removes the target's own lags.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.bars import close_bars
from tickframe.operators.ticks import filter_session, session_condition
from tickframe.functions import hhmm_to_ms
from tickframe.storage import store

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("lag", T.IntegerType()),
        T.StructField("beta", T.DoubleType()),
    ]
)
INTERCEPT_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("features", T.IntegerType()),
    ]
)


def bar_returns(ticks: DataFrame, width_ms: int = 10_000, session: tuple[int, int] = (1000, 1800)) -> DataFrame:
    """Log return of each symbol in each bar with a trade: ``symbol, bar_start, ret``.

    The return runs from the symbol's previous close on the same day to this
    bar's close; a symbol's first bar of a day has none. Non-positive prices
    give no return.
    """
    bars = close_bars(filter_session(ticks, *session), [width_ms])
    day = Window.partitionBy("symbol", F.to_date("bar_start")).orderBy("bar_start")
    prev = F.lag("close").over(day)
    ret = F.when((F.col("close") > 0) & (prev > 0), F.log(F.col("close")) - F.log(prev))
    return bars.select("symbol", "bar_start", ret.alias("ret")).filter(F.col("ret").isNotNull())


def design_entries(
    returns: DataFrame, width_ms: int, lags: int, session: tuple[int, int] = (1000, 1800)
) -> DataFrame:
    """Sparse design: ``t, symbol, lag, value`` with ``lag`` 0 for targets and 1..K for features.

    A return at bar ``b`` is the target at ``t = b`` and the lag-k feature at
    ``t = b + k*w``; entries whose ``t`` falls outside the session are
    dropped, as the model has no row there. Zero returns carry nothing.
    """
    ks = F.explode(F.sequence(F.lit(0), F.lit(lags)))
    entries = (
        returns.filter(F.col("ret") != 0)
        .select("symbol", "bar_start", F.col("ret").alias("value"), ks.alias("lag"))
        .withColumn("t", F.timestamp_add("MILLISECOND", F.col("lag") * F.lit(width_ms), F.col("bar_start")))
    )
    return entries.filter(session_condition(*session, time_col="t")).select(
        "t", "symbol", F.col("lag").cast("int").alias("lag"), "value"
    )


def session_bars(width_ms: int, session: tuple[int, int]) -> int:
    """Number of bars of ``width_ms`` whose start lies in the session."""
    lo, hi = hhmm_to_ms(session[0]), hhmm_to_ms(session[1])
    first = math.ceil(lo / width_ms) * width_ms
    return max(0, math.ceil((hi - first) / width_ms))


def gram_sums(entries: DataFrame) -> DataFrame:
    """Cross sums of the sparse design: ``sym_a, lag_a, sym_b, lag_b, s`` for every feature ``a``.

    ``b`` ranges over features and targets. Rows ``sym_a = '', lag_a = 0``
    carry the plain sums.
    """
    a = entries.filter(F.col("lag") > 0).select(
        "t", F.col("symbol").alias("sym_a"), F.col("lag").alias("lag_a"), F.col("value").alias("va")
    )
    b = entries.select("t", F.col("symbol").alias("sym_b"), F.col("lag").alias("lag_b"), F.col("value").alias("vb"))
    cross = a.join(b, "t").groupBy("sym_a", "lag_a", "sym_b", "lag_b").agg(F.sum(F.col("va") * F.col("vb")).alias("s"))
    plain = entries.groupBy("symbol", "lag").agg(F.sum("value").alias("s"))
    first = plain.select(
        F.lit("").alias("sym_a"), F.lit(0).alias("lag_a"), F.col("symbol").alias("sym_b"), F.col("lag").alias("lag_b"), "s"
    )
    return cross.unionByName(first)


@dataclass
class LeadLagFit:
    """Fitted coefficients and intercepts of every target symbol."""

    coefficients: DataFrame
    intercepts: DataFrame


BLOCK_SCHEMA = "i int, j int, cells binary"


def _matrix(cells: bytes, size: int) -> np.ndarray:
    return np.frombuffer(cells, np.float64).reshape(size, -1)


def _fill(size: int, diagonal: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Dense block from its sparse cells. The diagonal gets the ridge, except for the intercept, which is not shrunk."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key)
        block = np.zeros((size, size))
        np.add.at(block, (table["row"].to_numpy() % size, table["col"].to_numpy() % size), table["s"].to_numpy())
        if i == j:
            block[np.diag_indices(size)] += diagonal
            if i == 0:
                block[0, 0] -= diagonal
        return pa.table({"i": pa.array([i], pa.int32()), "j": pa.array([j], pa.int32()), "cells": [block.tobytes()]})

    return run


def _eliminate(size: int, step: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """One step of block Gauss-Jordan elimination for the block ``(i, j)``, from the blocks it depends on."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key)
        part = {role: _matrix(cells, size) for role, cells in zip(table["role"].to_pylist(), table["cells"].to_pylist())}
        inverse = np.linalg.inv(part["pivot"])
        if i == step:
            block = inverse if j == step else inverse @ part["own"]
        elif j == step:
            block = -part["own"] @ inverse
        else:
            block = part["own"] - part["left"] @ (inverse @ part["above"])
        return pa.table({"i": pa.array([i], pa.int32()), "j": pa.array([j], pa.int32()), "cells": [block.tobytes()]})

    return run


def _invert(blocks: DataFrame, size: int, rows: int, columns: int) -> DataFrame:
    """Invert the first ``rows`` columns of blocks and multiply the inverse with the other columns.

    The square part must be positive definite, so blocks can be eliminated in
    order. Each step is stored, as the next one reads it several times.
    """
    every_row, every_column = F.sequence(F.lit(0), F.lit(rows - 1)), F.sequence(F.lit(0), F.lit(columns - 1))
    for step in range(rows):
        in_row, in_column = F.col("i") == step, F.col("j") == step

        def sent(role: str, to_rows: Column, to_columns: Column) -> DataFrame:
            to = blocks.select(F.explode(to_rows).alias("to_i"), "i", "j", "cells", to_columns.alias("to_columns"))
            return to.select("to_i", F.explode("to_columns").alias("to_j"), F.lit(role).alias("role"), "cells", "i", "j")

        own = sent("own", F.array("i"), F.array("j"))
        pivot = sent("pivot", every_row, every_column).filter(in_row & in_column)
        left = sent("left", F.array("i"), every_column).filter(in_column & ~in_row & (F.col("to_j") != step))
        above = sent("above", every_row, F.array("j")).filter(in_row & ~in_column & (F.col("to_i") != step))
        needed = own.unionByName(pivot).unionByName(left).unionByName(above).drop("i", "j")
        blocks = store(needed.groupBy("to_i", "to_j").applyInArrow(_eliminate(size, step), BLOCK_SCHEMA), "elimination")
    return blocks


def _columns(size: int) -> Callable:
    """Every column of a block as a row of its own."""

    def run(batches):
        for batch in batches:
            for i, j, cells in zip(*(c.to_pylist() for c in batch.columns)):
                block = _matrix(cells, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(size, i, np.int32)),
                        pa.array(np.arange(j * size, (j + 1) * size, dtype=np.int64)),
                        pa.array([c.tobytes() for c in np.ascontiguousarray(block.T)], pa.binary()),
                    ],
                    ["i", "col", "cells"],
                )

    return run


def _coefficients(lags: int, first_target: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """A target's coefficients from its solution and the inverse's columns of its own lags, which become zero."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        target = key[0].as_py()
        table = table.sort_by([("col", "ascending"), ("i", "ascending")])
        values = np.frombuffer(b"".join(table["cells"].to_pylist()), np.float64).reshape(lags + 1, -1)
        own = np.arange(1 + target * lags, 1 + (target + 1) * lags)
        inverse, free = values[:lags].T, values[lags]
        beta = free - inverse @ np.linalg.solve(inverse[own], free[own])
        beta[own] = 0.0
        at = np.flatnonzero(beta[:first_target])
        at = at if len(at) and at[0] == 0 else np.concatenate(([0], at))
        return pa.table({"target": np.full(len(at), target, np.int32), "feature": at.astype(np.int32), "beta": beta[at]})

    return run


def fit_lead_lag(
    spark: SparkSession,
    train_entries: DataFrame,
    symbols: list[str],
    lags: int,
    n_rows: int,
    ridge: float = 0.01,
    block: int = 1024,
) -> LeadLagFit:
    """Ridge fit of every symbol's return on the others' lagged returns, from sparse training entries.

    ``n_rows`` is the number of design rows (session bars of the training
    days), most of them all zero and so absent from the entries. ``ridge`` is
    positive, in units of the features' mean variance. ``block`` features a
    side are held in a task at a time.
    """
    if ridge <= 0:
        raise ValueError(f"ridge must be positive: {ridge}")
    if n_rows <= 0 or not symbols:
        empty = spark.createDataFrame([], COEFFICIENT_SCHEMA)
        return LeadLagFit(empty, spark.createDataFrame([], INTERCEPT_SCHEMA))
    # Column 0 is the intercept, then come the features by symbol and lag, then, from a new block on, the targets.
    features = 1 + len(symbols) * lags
    size = min(block, features)
    rows = -(-features // size)
    first_target = rows * size
    columns = rows + -(-len(symbols) // size)
    named = spark.createDataFrame(list(enumerate(symbols)), "place int, name string")

    def position(sums: DataFrame, side: str, out: str) -> DataFrame:
        symbol, lag = F.col(f"sym_{side}"), F.col(f"lag_{side}")
        at = F.when(symbol == "", 0).when(lag == 0, first_target + F.col("place")).otherwise(F.col("place") * lags + lag)
        return sums.join(named, symbol == F.col("name"), "left").withColumn(out, at.cast("bigint")).drop("place", "name")

    sums = position(position(gram_sums(train_entries), "a", "row"), "b", "col").select("row", "col", (F.col("s") / n_rows).alias("s"))
    sums = store(sums, "return-sums")
    variance = sums.filter((F.col("row") == F.col("col")) & (F.col("row") > 0)).agg(F.sum("s")).first()[0] or 0.0
    means = sums.filter((F.col("row") == 0) & (F.col("col") < first_target))
    variance -= means.agg(F.sum(F.col("s") ** 2)).first()[0] or 0.0
    scale = variance / (features - 1)
    mirrored = means.select(F.col("col").alias("row"), F.col("row").alias("col"), "s")
    # Every block exists, if only as a zero, and the intercept's own cell is 1.
    grid = spark.range(rows * columns).select(
        (F.floor(F.col("id") / columns) * size).alias("row"),
        (F.col("id") % columns * size).alias("col"),
        F.when(F.col("id") == 0, 1.0).otherwise(0.0).alias("s"),
    )
    cells = sums.unionByName(mirrored).unionByName(grid)
    keyed = cells.withColumn("i", F.floor(F.col("row") / size).cast("int")).withColumn("j", F.floor(F.col("col") / size).cast("int"))
    diagonal = ridge * scale if scale > 0 else ridge
    blocks = store(keyed.groupBy("i", "j").applyInArrow(_fill(size, diagonal), BLOCK_SCHEMA), "return-system")

    solved = _invert(blocks, size, rows, columns).mapInArrow(_columns(size), "i int, col bigint, cells binary")
    target = F.when(F.col("col") >= first_target, F.col("col") - first_target).otherwise(F.floor((F.col("col") - 1) / lags))
    wanted = solved.filter("col > 0").withColumn("target", target.cast("int")).filter(
        (F.col("target") < len(symbols)) & ((F.col("col") < features) | (F.col("col") >= first_target))
    )
    found = wanted.groupBy("target").applyInArrow(_coefficients(lags, features), "target int, feature int, beta double")
    found = store(found, "return-coefficients").join(named.select(F.col("place").alias("target"), F.col("name")), "target").drop("target")
    source = named.select(F.col("place"), F.col("name").alias("symbol"))
    coefficients = found.filter("feature > 0").join(source, F.floor((F.col("feature") - 1) / lags) == F.col("place")).select(
        F.col("name").alias("target"), "symbol", ((F.col("feature") - 1) % lags + 1).cast("int").alias("lag"), "beta"
    )
    intercepts = found.filter("feature = 0").select(
        F.col("name").alias("target"), F.col("beta").alias("intercept"), F.lit((len(symbols) - 1) * lags).alias("features")
    )
    return LeadLagFit(coefficients, intercepts)


def score_lead_lag(fit: LeadLagFit, test_entries: DataFrame, n_rows: int) -> DataFrame:
    """Held-out error of every target: ``symbol, test_rows, test_rmse, zero_rmse, test_r2``.

    With ``e = y - p`` (``p`` the lag part of the prediction, ``c`` the
    intercept), the squared error over all ``n`` rows is
    ``sum e^2 - 2 c sum e + n c^2``; ``e`` is non-zero only where an entry
    exists, so rows without trades are never materialized. ``zero_rmse`` is
    the error of predicting no change; ``test_r2`` compares with predicting
    the held-out mean.
    """
    feats = test_entries.filter(F.col("lag") > 0)
    pred = (
        feats.join(fit.coefficients, (feats.symbol == fit.coefficients.symbol) & (feats.lag == fit.coefficients.lag))
        .groupBy("t", "target")
        .agg(F.sum(F.col("beta") * F.col("value")).alias("p"))
    )
    actual = test_entries.filter(F.col("lag") == 0).select("t", F.col("symbol").alias("target"), F.col("value").alias("y"))
    err = actual.join(pred, ["t", "target"], "full_outer").select(
        "target", F.coalesce("y", F.lit(0.0)).alias("y"), (F.coalesce("y", F.lit(0.0)) - F.coalesce("p", F.lit(0.0))).alias("e")
    )
    sums = err.groupBy("target").agg(
        F.sum("e").alias("se"), F.sum(F.col("e") ** 2).alias("see"), F.sum("y").alias("sy"), F.sum(F.col("y") ** 2).alias("syy")
    )
    n = F.lit(float(n_rows))
    per = fit.intercepts.join(sums, "target", "left").na.fill(0.0, ["se", "see", "sy", "syy"])
    c = F.col("intercept")
    sse = F.col("see") - 2 * c * F.col("se") + n * c * c
    sst = F.col("syy") - F.col("sy") * F.col("sy") / n
    return per.select(
        F.col("target").alias("symbol"),
        F.lit(n_rows).cast("long").alias("test_rows"),
        F.when(n > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / n)).alias("test_rmse"),
        F.when(n > 0, F.sqrt(F.col("syy") / n)).alias("zero_rmse"),
        F.when((n > 0) & (sst > 0), 1 - sse / sst).alias("test_r2"),
    )


def strongest_leader(coefficients: DataFrame) -> DataFrame:
    """The largest-magnitude coefficient of each target: ``symbol, top_leader, top_lag, top_beta``."""
    best = F.max_by(F.struct("symbol", "lag", "beta"), F.struct(F.abs("beta"), F.col("symbol"), -F.col("lag")))
    return coefficients.groupBy("target").agg(best.alias("b")).select(
        F.col("target").alias("symbol"),
        F.col("b.symbol").alias("top_leader"),
        F.col("b.lag").alias("top_lag"),
        F.col("b.beta").alias("top_beta"),
    )
