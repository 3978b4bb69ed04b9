"""Find documents that contain passages of benchmark items, also with some words replaced.

Fixed masks pick some of the words in a short span and skip the others, so a
replaced word in a skipped place doesn't hide a match. The picked words'
hashes of items and documents are joined. Each hit says how an item lies over a
document. All of the item's words are then compared there one by one, and every
stretch that is long enough counts as a passage if enough of its words agree.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.text import WORD
from tickframe.operators.joins import broadcast_if_small
from tickframe.storage import store

#: Places in a span that must agree. One of the masks still fits in any passage of 12 words or more.
MASKS = ((0, 1, 5, 7, 8), (0, 1, 2, 3, 6))
#: Items too short for the masks are looked for as a whole, down to this many words: fewer occur anywhere.
SHORTEST = 3
#: The least words of a passage, or all words of a shorter item, and the part of them that must agree.
PASSAGE = 13
AGREE = 0.8
#: Replaced words looked for in a passage. One with more is over 25 words long, and a part of it agrees as well.
REPLACED = 5


def _word_hashes(text: str | Column) -> Column:
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0), lambda w: F.xxhash64(w))


def _seeds(words: str, mask: tuple[int, ...]) -> Column:
    """The hash of the words that a mask picks, at every place where the mask fits."""
    n = F.size(words)
    places = F.when(n > mask[-1], F.sequence(F.lit(0), n - mask[-1] - 1))
    return F.transform(places, lambda at: F.xxhash64(F.lit(str(mask)), *[F.get(words, at + o) for o in mask]))


def _spread(rows: DataFrame, masks: list[tuple[int, ...]], *keep: str, whole: bool = False) -> DataFrame:
    """A row with ``at`` and ``seed`` for each mask and place of ``words``; with ``whole``, short items only as a whole."""
    fits = lambda mask: F.lit(True) if mask in MASKS or not whole else F.size("words") == len(mask)
    parts = rows.select(*keep, F.explode(F.array(*[F.when(fits(m), _seeds("words", m)) for m in masks])).alias("seeds"))
    return parts.select(*keep, F.posexplode("seeds").alias("at", "seed"))


def _best_passage(differing: Column, least: Column) -> Column:
    """``part``, ``length`` and ``start`` of the passage that agrees best; null if there is none.

    ``differing`` has the places of an item that differ, with those before its first and after its last word.
    """

    def stretches(replaced: int) -> Column:
        def after(place: Column, i: Column) -> Column:
            length = F.get(differing, i + replaced + 1) - place - 1
            return F.struct(F.try_divide(length - replaced, length).alias("part"), length.alias("length"), (place + 1).alias("start"))

        return F.transform(differing, after)

    found = F.flatten(F.array(*[stretches(n) for n in range(REPLACED + 1)]))
    return F.array_max(F.filter(found, lambda p: (p["length"] >= least) & (p["part"] >= AGREE)))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document with each benchmark item of which it has a passage.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    A passage is any ``PASSAGE`` or more words in a row of an item, or the whole of a
    shorter one, of which the part ``AGREE`` stands in the document at the same distances.
    Returns ``doc_id``, ``key`` (a hash of the row's id and text), ``item_id``,
    ``position`` (where the first such passage begins in the document, from 0) and
    ``agreeing``, the largest part of a passage that agrees. Words are compared in lower case.
    In items under 12 words replaced words can hide a match from all masks, and
    items that no mask fits must stand in the document as they are. Those under
    ``SHORTEST`` words, and null texts, match nothing.
    """
    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), _word_hashes("text").alias("words"))
    items = store(items.filter(F.size("words") > 0).distinct(), "items")
    # A few lengths at most: those of items that the shorter mask doesn't fit.
    short = items.select(F.size("words").alias("n")).distinct().filter(F.col("n").between(SHORTEST, min(m[-1] for m in MASKS)))
    masks = [*MASKS, *[tuple(range(r.n)) for r in short.sort("n").collect()]]
    seeds = _spread(items.withColumn("n", F.size("words")), masks, "item", "n", whole=True).select("seed", "item", "n", F.col("at").alias("back"))
    seeds = broadcast_if_small(store(seeds, "item-seeds"))
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    spread = _spread(rows.select("key", _word_hashes("text").alias("words")), masks, "key")
    found = spread.join(seeds, "seed").select("key", F.struct((F.col("at") - F.col("back")).alias("at"), "item", "n").alias("hit"))
    hits = broadcast_if_small(store(found.groupBy("key").agg(F.collect_set("hit").alias("hits")), "seed-hits"), 100_000)
    hit_docs = rows.join(hits, "key").select("doc_id", "key", "hits", _word_hashes("text").alias("own"))

    def beneath(hit: Column) -> Column:
        under = F.transform(F.sequence(F.lit(0), hit["n"] - 1), lambda i: F.get("own", hit["at"] + i))
        return F.struct(hit["item"].alias("item"), hit["at"].alias("at"), under.alias("under"))

    laid = hit_docs.select("doc_id", "key", F.inline(F.transform("hits", beneath))).join(broadcast_if_small(items), "item")
    # Beyond both ends of the item there is no word, so these places always differ.
    differs = lambda i: ~F.coalesce(F.get("under", i) == F.get("words", i), F.lit(False))
    least = F.least(F.lit(PASSAGE), F.size("words"))
    compared = laid.withColumn("differing", F.filter(F.sequence(F.lit(-1), F.size("words")), differs))
    likely = compared.filter(F.size("words") + 2 - F.size("differing") >= AGREE * least)
    passages = likely.withColumn("best", _best_passage(F.col("differing"), least)).filter("best IS NOT NULL")
    position = F.greatest(F.lit(0), F.col("at") + F.col("best.start"))
    return passages.groupBy("doc_id", "key", "item_id").agg(F.min(position).alias("position"), F.max("best.part").alias("agreeing"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have no passage of a benchmark item."""
    leaked = broadcast_if_small(store(leaks(docs, benchmark).select(F.col("key").alias("leaked")).distinct(), "leaked"))
    return docs.join(leaked, F.xxhash64(docs["doc_id"], docs["text"]) == leaked["leaked"], "left_anti")
