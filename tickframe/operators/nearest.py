"""What came last before a trade, or first after it, without gathering a symbol's history in one task.

Rows are cut by the hour. Each hour of a symbol is sorted on its own, and what
it ends with is carried on through a small table of one row per symbol and
hour. As-of prices, trading halts and price spikes are all questions of this
kind: the greatest (or least) value among the rows before (or after) a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.joins import broadcast_if_small
from tickframe.storage import store

TRADE_KEY = ["symbol", "ts", "deal_id", "price"]


def greatest_before(rows: DataFrame, name: str, value: str, order: list[str], by: str = "symbol", time: str = "ts", after: bool = False) -> DataFrame:
    """``rows`` with ``name``, the greatest ``value`` among the rows of the same ``by`` that come before a row in ``order``.

    With ``after`` it is the least value among those that come after. Null
    values don't count. ``order`` must begin with ``time`` and be total. The
    rows are read twice, so they should be stored.
    """
    pick, end, sort = (F.min, F.least, F.desc) if after else (F.max, F.greatest, F.asc)
    hour = rows.withColumn("hour_", F.date_trunc("hour", time))
    own = Window.partitionBy(by, "hour_").orderBy(*map(sort, order)).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(by).orderBy(sort("hour_")).rowsBetween(Window.unboundedPreceding, -1)
    ends = hour.groupBy(by, "hour_").agg(pick(value).alias("end_"))
    carried = ends.select(by, "hour_", pick("end_").over(earlier).alias("carried_"))
    found = hour.withColumn("own_", pick(value).over(own)).join(carried, [by, "hour_"])
    return found.withColumn(name, end("own_", "carried_")).drop("hour_", "own_", "carried_")


def leg_prices(ticks: DataFrame) -> DataFrame:
    """Every calendar spread trade beside the last earlier trade of each of its two legs.

    A spread's symbol is those of its legs with one ``-`` between. A leg's last
    trade is the one of greatest time and deal number below the spread's own;
    of several prices at that place the lowest counts. Returns ``symbol, ts,
    deal_id, price, leg1_price, leg1_ts, leg2_price, leg2_ts``, null where a leg
    has no earlier trade; repeated trades count once.
    """
    legs = F.split("symbol", "-")
    spreads = ticks.filter(F.col("symbol").rlike(r"^[^-]+-[^-]+\z")).select(
        *TRADE_KEY, F.posexplode(legs).alias("leg", "leg_symbol")
    )
    spreads = store(spreads, "spread-trades")
    names = broadcast_if_small(store(spreads.select(F.col("leg_symbol").alias("symbol")).distinct(), "leg-symbols"))
    # Negated, so that the lowest of tied prices is the greatest value.
    last = F.struct("ts", "deal_id", (-F.col("price")).alias("price")).alias("last")
    prices = ticks.join(names, "symbol", "left_semi").select(F.col("symbol").alias("leg_symbol"), "ts", "deal_id", F.lit(1).alias("side"), last)
    # At an equal place the spread comes first: only trades before it count.
    rows = store(spreads.withColumn("side", F.lit(0)).unionByName(prices, allowMissingColumns=True), "leg-trades")
    found = greatest_before(rows, "before", "last", ["ts", "deal_id", "side"], by="leg_symbol").filter("side = 0")
    leg = lambda i: F.max(F.when(F.col("leg") == i, F.col("before")))
    both = found.groupBy(*TRADE_KEY).agg(leg(0).alias("leg1"), leg(1).alias("leg2"))
    columns = [c for i in "12" for c in ((-F.col(f"leg{i}.price")).alias(f"leg{i}_price"), F.col(f"leg{i}.ts").alias(f"leg{i}_ts"))]
    return both.select(*TRADE_KEY, *columns)


def halted(ticks: DataFrame, halts: DataFrame) -> DataFrame:
    """Trades within a halt of their symbol: ``symbol, ts, deal_id, price, halt_start, halt_end``.

    ``halts`` has ``symbol, start, end``; a halt holds its start but not its
    end. Of the halts that hold a trade, the least start and greatest end are
    given. Halts may repeat, overlap and last for any time: no trade is paired
    with each halt that holds it. Among the halts that have begun, the greatest
    end tells whether one is still on; among those still to end, the least start.
    """
    halts = halts.filter("symbol IS NOT NULL AND start < end").distinct()
    trades = ticks.select(*TRADE_KEY).distinct()
    # At an equal time a start counts for a trade, and an end doesn't.
    begun = halts.select("symbol", F.col("start").alias("ts"), F.lit(0).alias("side"), "end")
    rows = store(trades.withColumn("side", F.lit(1)).unionByName(begun, allowMissingColumns=True), "halt-starts")
    held = greatest_before(rows, "halt_end", "end", ["ts", "side", "deal_id", "price", "end"]).filter("side = 1 AND halt_end > ts")
    ending = halts.select("symbol", F.col("end").alias("ts"), F.lit(0).alias("side"), "start")
    rows = store(held.select(*TRADE_KEY, "side", "halt_end").unionByName(ending, allowMissingColumns=True), "halt-ends")
    found = greatest_before(rows, "halt_start", "start", ["ts", "side", "deal_id", "price", "start"], after=True).filter("side = 1")
    return found.select(*TRADE_KEY, "halt_start", "halt_end")


def price_spikes(ticks: DataFrame, share: float = 0.1) -> DataFrame:
    """Trades whose price jumps away from both neighbours, to the same side, by over ``share`` of each neighbour's price.

    Neighbours are the previous and next trade of the symbol by time, deal
    number and price, however far away; repeated trades count once. Returns
    ``symbol, ts, deal_id, price, prev_price, next_price``.
    """
    place = F.struct("ts", "deal_id", "price")
    order = ["ts", "deal_id", "price"]
    rows = store(ticks.select(*TRADE_KEY).distinct().withColumn("place", place), "trades-once")
    rows = store(greatest_before(rows, "prev", "place", order), "trades-after")
    found = greatest_before(rows, "next", "place", order, after=True)
    price, before, after = F.col("price"), F.col("prev.price"), F.col("next.price")

    def away(other: Column) -> Column:
        return F.abs(price - other) > share * F.abs(other)

    same_side = ((price > before) & (price > after)) | ((price < before) & (price < after))
    return found.filter(same_side & away(before) & away(after)).select(*TRADE_KEY, before.alias("prev_price"), after.alias("next_price"))
