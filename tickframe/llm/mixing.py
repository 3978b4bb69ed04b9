"""Mix a corpus to target weights over a tree such as domain, language and source.

The token budget flows from the root down. Siblings share their parent's budget
by weight; one that has too little text takes what it has, and the others share
the rest. Only what all siblings together can't fill goes back to their
parent's siblings. Each leaf is then read in seeded random order, epoch after
epoch, up to its budget: the last document is cut where the budget ends.
Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.text import WORD, unused
from tickframe.operators.joins import broadcast_if_small
from tickframe.storage import store


def _weight(weights: Mapping[tuple[str, ...], float], levels: list[str]) -> Column:
    named = {k: v for k, v in weights.items() if len(k) == len(levels)}
    if not named:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for k, v in named.items() for x in ("\n".join(k), float(v))])
    return F.coalesce(F.try_element_at(table, F.concat_ws("\n", *levels)), F.lit(1.0))


def budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple[str, ...], float], total: float) -> DataFrame:
    """``leaves`` with ``budget``, at most their ``capacity``.

    ``weights`` has a node's weight among its siblings by its path from the root;
    a node that isn't named weighs 1.
    """
    above, parent = leaves.groupBy().agg(F.lit(float(total)).alias("budget")), []
    for level in levels:
        node = [*parent, level]
        nodes = leaves.groupBy(*node).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(weights, node))
        nodes = nodes.join(above, parent) if parent else nodes.withColumn("budget", F.lit(float(total)))
        # Siblings fill up in the order of capacity by weight. The water level at the first that doesn't is the highest.
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), level)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        open_weight = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        water = nodes.withColumn("water", F.when(F.col("weight") > 0, F.try_divide(left, open_weight)))
        share = F.col("weight") * F.coalesce(F.max("water").over(siblings), F.lit(0.0))
        above = water.select(*node, F.least("capacity", F.greatest(share, F.lit(0.0))).alias("budget"))
        parent = node
    return leaves.join(above, levels)


def _rank(seed: int) -> Column:
    """A row's place in the leaf's current epoch, as a random long."""
    return F.xxhash64("key", F.lit(seed), "epochs")


def _bucket(rank: Column) -> Column:
    return F.floor((rank.cast("double") / 2.0**64 + 0.5) * F.col("buckets"))


def _place(copy: str, seed: int) -> Column:
    """Where a copy stands in the seeded order of its epoch."""
    return F.xxhash64("key", F.lit(seed), copy)


def _times(seed: int) -> Column:
    """How often a row that has its leaf's plan is taken: once for each full epoch, and once if it is in the last, open one."""
    rank = _rank(seed)
    inside = (_bucket(rank) < F.col("open_bucket")) | ((_bucket(rank) == F.col("open_bucket")) & (rank <= F.col("cut")))
    return (F.col("epochs") + F.coalesce(inside, F.lit(False)).cast("int")).cast("int")


def _part(seed: int) -> Column:
    """Words taken from the beginning of a row in the last epoch, if that ends within it."""
    return F.coalesce(F.when(_rank(seed) == F.col("ending.rank"), F.col("ending.words")), F.lit(0)).cast("bigint")


def plan(
    rows: DataFrame, levels: list[str], weights: Mapping[tuple[str, ...], float], total: int | None, max_epochs: int, seed: int
) -> DataFrame:
    """For every leaf its budget, full epochs, and where its last epoch ends.

    ``rows`` has the ``levels``, ``key`` and ``n_tokens``. A leaf's random order is cut
    into about as many buckets as each of them has rows, so running sums take the
    square root of its rows at a time, and no leaf is ever sorted whole.
    """
    sums = rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n"))
    leaves = store(sums.filter("tokens > 0").withColumn("capacity", F.col("tokens") * float(max_epochs)), "leaves")
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shared = budgets(leaves, levels, weights, total)
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    shared = shared.withColumn("epochs", epochs).withColumn("buckets", F.ceil(F.sqrt("n")))
    shared = store(shared.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "leaf-budgets")

    ranked = rows.join(broadcast_if_small(shared), levels).select(*levels, "n_tokens", "rest", "buckets", _rank(seed).alias("rank"))
    ranked = ranked.withColumn("bucket", _bucket(F.col("rank")))
    filled = ranked.groupBy(*levels, "bucket").agg(F.sum("n_tokens").alias("in_bucket"), F.first("rest").alias("rest"))
    running = F.sum("in_bucket").over(Window.partitionBy(*levels).orderBy("bucket"))
    over = filled.withColumn("upto", running).filter(F.col("upto") > F.col("rest"))
    first = F.min(F.struct("bucket", (F.col("upto") - F.col("in_bucket")).alias("before"))).alias("first")
    opened = over.groupBy(*levels).agg(first).select(*levels, F.col("first.bucket").alias("open_bucket"), "first.before")
    opened = store(opened, "open-buckets")
    last = ranked.join(broadcast_if_small(opened), levels).filter(F.col("bucket") == F.col("open_bucket"))
    # Equal rows have one place in the order: all are taken whole, or as many words of each.
    last = last.groupBy(*levels, "rank", "rest", "before").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n"))
    last = last.withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*levels).orderBy("rank")))
    words = F.floor((F.col("rest") - F.col("upto") + F.col("tokens")) / F.col("n") + 1e-6)
    cut = last.groupBy(*levels).agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.col("rank"))).alias("cut"),
        F.min(F.when(F.col("upto") > F.col("rest"), F.struct("rank", words.alias("words")))).alias("ending"),
    )
    return store(shared.join(opened, levels, "left").join(cut, levels, "left"), "mix-plan")


def _rows(docs: DataFrame, levels: Mapping[str, str]) -> DataFrame:
    named = [F.coalesce(F.expr(c).cast("string"), F.lit("unknown")).alias(n) for n, c in levels.items()]
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n_tokens")
    return docs.select("doc_id", *named, F.xxhash64("doc_id", "text").alias("key"), words)


def mix(
    docs: DataFrame,
    levels: Mapping[str, str],
    weights: Mapping[tuple[str, ...], float],
    total: int | None = None,
    max_epochs: int = 4,
    seed: int = 42,
) -> DataFrame:
    """``doc_id``, the levels, ``n_tokens`` (words), ``times`` and ``part`` of every document that is taken.

    A document is taken whole ``times`` times, and the first ``part`` words of it once more.

    ``levels`` names the tree's levels from the root with their SQL expressions
    over ``docs``; a null value is the node ``unknown``. ``total`` is the budget in
    words, the corpus size if null; no document is taken more than ``max_epochs``
    times. A leaf's last epoch ends within a document, where its budget does, so a
    leaf with enough text misses it by less than a word, or a word for each of
    several equal rows there, which share their fate. Documents without words are
    never taken.
    """
    rows = store(_rows(docs, levels), "mix-rows")
    leaves = plan(rows, list(levels), weights, total, max_epochs, seed)
    taken = rows.join(broadcast_if_small(leaves), list(levels)).withColumns({"times": _times(seed), "part": _part(seed)})
    return taken.filter("times + part > 0 AND n_tokens > 0").select("doc_id", *levels, "n_tokens", "times", "part")


def mixed_documents(
    docs: DataFrame,
    levels: Mapping[str, str],
    weights: Mapping[tuple[str, ...], float],
    total: int | None = None,
    max_epochs: int = 4,
    seed: int = 42,
) -> DataFrame:
    """The rows of ``docs`` that :func:`mix` takes, each as often as it is taken, with their own columns only.

    Where a leaf's last epoch ends within a document, that row's ``text`` is cut after the words taken.
    Copies don't stay side by side: they are dealt out over all partitions, each in a random order of its own.
    """
    leaves = plan(store(_rows(docs, levels).drop("doc_id"), "mix-rows"), list(levels), weights, total, max_epochs, seed)
    row = unused("row", docs.columns)
    named = [F.coalesce(F.expr(c).cast("string"), F.lit("unknown")).alias(n) for n, c in levels.items()]
    whole = docs.select(F.struct(*docs.columns).alias(row), F.xxhash64("doc_id", "text").alias("key"), *named)
    some = whole.filter(F.col(row)["text"].rlike(WORD)).join(broadcast_if_small(leaves), list(levels))
    # A copy is the number of words to keep; null keeps all.
    copies = F.concat(F.array_repeat(F.lit(None).cast("bigint"), _times(seed)), F.array_repeat(_part(seed), (_part(seed) > 0).cast("int")))
    each = some.select(row, "key", F.posexplode(copies).alias("copy", "words"))
    each = each.hint("rebalance").sortWithinPartitions(_place("copy", seed))
    text = F.col(row)["text"]
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), 0), 1, F.col("words").cast("int")), "")
    cut = F.when(F.col("words").isNull(), text).otherwise(start)
    return each.select(*[cut.alias(c) if c == "text" else F.col(row)[c].alias(c) for c in docs.columns])
