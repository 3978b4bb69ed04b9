"""Reports on the trade feed itself: how late trades arrive, and what is traded when."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.storage import store

#: Values in one range when quantiles are searched.
RANGE = 1 << 16
#: Trades among which one task looks for repeated deals.
TASK_TRADES = 1_000_000


def exact_quantiles(values: DataFrame, by: str, value: str, percents: Mapping[str, int]) -> DataFrame:
    """Exact quantiles of a whole number per group: ``by`` and a column for each of ``percents``.

    A quantile is the least value that at least so many percent of the rows do
    not exceed. Rows are counted by value, and values by ranges; the range that
    holds a quantile is found first, and only its values are looked at. So no
    task holds a group, however large it is.
    """
    counts = values.groupBy(by, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    counts = store(counts.withColumn("range", F.floor(F.col("value") / RANGE)), "value-counts")
    ranges = counts.groupBy(by, "range").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(by)
    ranges = ranges.select(by, "range", "n", F.sum("n").over(whole.orderBy("range")).alias("to"), F.sum("n").over(whole).alias("all"))
    wanted = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.lit(p).alias("percent")) for k, p in percents.items()]))
    reached = lambda n: n * 100 >= F.col("want.percent") * F.col("all")
    ranges = ranges.select("*", wanted.alias("want")).filter(reached(F.col("to")) & ~reached(F.col("to") - F.col("n")))
    inside = counts.join(ranges.select(by, "range", "want", "all", (F.col("to") - F.col("n")).alias("below")), [by, "range"])
    upward = Window.partitionBy(by, "want.name").orderBy("value")
    inside = inside.withColumn("to", F.col("below") + F.sum("n").over(upward)).filter(reached(F.col("to")))
    return inside.groupBy(by).agg(*[F.min(F.when(F.col("want.name") == k, F.col("value"))).alias(k) for k in percents])


def feed_delays(ticks: DataFrame) -> DataFrame:
    """How late trades reach the collector, per trading date, in milliseconds.

    ``ticks`` has ``symbol, ts, deal_id, recv_ts``. A deal delivered repeatedly
    arrives with its first delivery. Returns ``day, trades, median_ms, p99_ms,
    max_ms, over_1min, over_10min``; a trade dated ahead has a negative delay.
    """
    first = ticks.groupBy("symbol", "ts", "deal_id").agg(F.min("recv_ts").alias("recv_ts"))
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("recv_ts")) / 1000).cast("bigint")
    delays = store(first.select(F.to_date("ts").alias("day"), delay.alias("delay")), "delays")

    def over(ms: int) -> Column:
        return F.count_if(F.col("delay") >= ms)

    totals = delays.groupBy("day").agg(
        F.count("*").alias("trades"), F.max("delay").alias("max_ms"), over(60_000).alias("over_1min"), over(600_000).alias("over_10min")
    )
    found = totals.join(exact_quantiles(delays, "day", "delay", {"median_ms": 50, "p99_ms": 99}), "day")
    return found.select("day", "trades", "median_ms", "p99_ms", "max_ms", "over_1min", "over_10min")


def turnover(trades: DataFrame) -> DataFrame:
    """Deals and contracts traded by date, hour and symbol, with all subtotals: ``day, hour, symbol, deals, volume``.

    ``trades`` has ``symbol, ts, deal_id, price, volume``. Null stands for all
    values of a column. Repeated deals and volumes count once; a missing or
    negative volume adds nothing. A deal belongs to one date, hour and symbol,
    so only these are counted from trades, and all subtotals from their sums.
    ``trades`` are counted first, so that a task's share doesn't grow with them.
    """
    deal = ["symbol", "ts", "deal_id"]
    # Dealt out by deal once: both steps of counting then need no further shuffle.
    tasks = max(trades.sparkSession.sparkContext.defaultParallelism, trades.count() // TASK_TRADES + 1)
    rows = trades.select(*deal, "price", "volume").repartition(tasks, *deal).distinct()
    deals = rows.groupBy(*deal).agg(F.sum(F.greatest(F.coalesce("volume", F.lit(0)), F.lit(0))).alias("volume"))
    cells = deals.groupBy(F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), "symbol").agg(
        F.count("*").alias("deals"), F.sum("volume").alias("volume")
    )
    return cells.cube("day", "hour", "symbol").agg(F.sum("deals").alias("deals"), F.sum("volume").alias("volume"))
