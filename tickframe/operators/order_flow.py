"""Order flow and its lead over prices: does one symbol's net buying tell another's next returns?

Unlike the correlation of returns, the two series differ: the leader's flow
and the follower's return. So pairs are ordered, and a symbol is also paired
with itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import bar_start, tick_order_key
from tickframe.operators.ticks import session_condition
from tickframe.storage import store


def flow_bars(trades: DataFrame, width_ms: int = 10_000) -> DataFrame:
    """Close and net bought volume per symbol and bar: ``symbol, bar_start, close, flow``.

    ``trades`` has ``symbol, ts, deal_id, price, volume, direction``; equal rows
    count once. ``flow`` is the volume of buyers (``B``) less that of sellers
    (``S``); a missing volume or direction adds nothing.
    """
    sign = F.when(F.col("direction") == "B", F.col("volume")).when(F.col("direction") == "S", -F.col("volume"))
    key = tick_order_key(F.col("ts"), F.col("deal_id"), F.col("price"))
    once = trades.distinct().withColumn("bar_start", bar_start(F.col("ts"), width_ms))
    return once.groupBy("symbol", "bar_start").agg(
        F.max_by("price", key).alias("close"), F.coalesce(F.sum(sign), F.lit(0)).alias("flow")
    )


def bar_returns(bars: DataFrame) -> DataFrame:
    """``bars`` with ``ret``, the change of ``close`` since the symbol's previous bar, across gaps and nights.

    It is null for a symbol's first bar and after a close of zero. Each day is
    sorted on its own; only its last close is handed to the next day.
    """
    by_day = bars.withColumn("day", F.to_date("bar_start"))
    in_day = Window.partitionBy("symbol", "day").orderBy("bar_start")
    days = by_day.groupBy("symbol", "day").agg(F.max_by("close", "bar_start").alias("last"))
    night = days.select("symbol", "day", F.lag("last").over(Window.partitionBy("symbol").orderBy("day")).alias("night"))
    before = by_day.withColumn("before", F.lag("close").over(in_day)).join(night, ["symbol", "day"])
    previous = F.coalesce("before", "night")
    change = F.when(previous != 0, (F.col("close") - previous) / previous)
    return before.withColumn("ret", change).drop("day", "before", "night")


def flow_correlation(
    bars: DataFrame, shifts: Sequence[int], width_ms: int = 10_000, session: tuple[int, int] = (1000, 1800)
) -> DataFrame:
    """Correlation of each leader's flow with each follower's return ``shift`` bars later: ``leader, follower, shift, corr``.

    A follower's bar must start in the session and have a return, and the
    leader must have a bar ``shift`` widths earlier on the same day. Pairs with
    fewer than two such bars, or without variance on a side, give no row.
    ``bars`` comes from :func:`flow_bars`.
    """
    bars = store(bars, "flow-bars")
    followers = bar_returns(bars).filter(F.col("ret").isNotNull() & session_condition(*session, time_col="bar_start"))
    followers = followers.select(F.col("symbol").alias("follower"), "bar_start", "ret")
    moved = F.timestamp_add("MILLISECOND", F.col("shift") * width_ms, F.col("start"))
    leaders = bars.select(
        F.col("symbol").alias("leader"), F.col("bar_start").alias("start"), F.col("flow").cast("double").alias("flow"),
        F.explode(F.array(*[F.lit(int(s)) for s in sorted(set(shifts))])).alias("shift"),
    ).withColumn("bar_start", moved)
    leaders = leaders.filter(F.to_date("bar_start") == F.to_date("start")).drop("start")
    # A merge join can spill, and Spark underestimates the leaders: there is one copy for each shift.
    sums = followers.hint("merge").join(leaders, "bar_start").groupBy("leader", "follower", "shift").agg(
        F.count("*").alias("n"), F.covar_pop("flow", "ret").alias("cov"), F.var_pop("flow").alias("var1"), F.var_pop("ret").alias("var2")
    )
    moving = sums.filter("n >= 2 AND var1 > 0 AND var2 > 0")
    return moving.select("leader", "follower", "shift", (F.col("cov") / (F.sqrt("var1") * F.sqrt("var2"))).alias("corr"))
