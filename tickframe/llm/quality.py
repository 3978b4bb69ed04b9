"""Quality rules for texts: fixed limits first, then robust outliers among documents of a language and source.

Each document is described by a few counts. Their logarithmic ratios form a
vector, and every language and source has its own minimum-covariance-
determinant (MCD) estimate of centre and spread, from the most central
documents only, so that junk doesn't widen the limits that should reject it.
A document too far from its centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.text import unused, utf8, words
from tickframe.operators.joins import broadcast_if_small
from tickframe.storage import store

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_punctuation", "n_capitals")

#: The outlier vector: each count as a percentage of another, and what is added to the spread of its logarithm. It is
#: little, so that the documents decide; but most texts have no repeats at all, which leaves those without a spread,
#: yet one repeated line is no fault.
RATIOS = (
    ("n_symbols", "word_chars", 0.05),
    ("n_punctuation", "word_chars", 0.05),
    ("n_capitals", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 1.0),
    ("n_repeat_words", "n_words", 1.0),
)
#: The last component is the logarithm of the mean word length.
FLOORS = (*(f for *_, f in RATIOS), 0.02)
SIZE = len(RATIOS) + 1
#: Added to each divisor, as a few characters or lines say little about a text.
DAMPING = 50
#: In a text of so many characters chance adds as much to the spread as documents differ; longer ones have less of it.
CHANCE = 400


def repeated_words(parts: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more, the first occurrence included."""
    n = len(parts) - window + 1
    if n < 2:
        return 0
    ids = {w: xxhash.xxh64_intdigest(w) for w in set(parts)}
    hashes = np.fromiter(map(ids.__getitem__, parts), np.uint64, len(parts))
    mixed = hashes[:n].copy()
    for i in range(1, window):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[i : i + n]
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    repeated = np.concatenate((order[1:][same], order[:-1][same]))
    change = np.zeros(len(parts) + 1, np.int64)
    covered = np.unique(repeated)
    change[covered] += 1
    np.subtract.at(change, covered + window, 1)
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def describe(text: bytes | None) -> tuple[int, ...]:
    """``COUNTS`` of one UTF-8 text; all 0 for a null or empty one."""
    text = text or b""
    parts = words(text)
    joined = b"".join(parts)
    chars = len(joined) - int(np.count_nonzero(np.frombuffer(joined, np.uint8) & 0xC0 == 0x80))
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda some: len(joined) - len(joined.translate(None, some))
    return (
        len(parts), chars, count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(parts),
        len(lines), count(PUNCTUATION), count(CAPITALS),
    )


def text_counts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """The columns ``keep`` and ``COUNTS`` of every row of ``docs``; texts are read whole and dropped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([describe(t.as_py()) for t in batch.column(0)], np.int64).reshape(-1, len(COUNTS))
            columns = [*batch.columns[1:], *(pa.array(c) for c in found.T)]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *COUNTS])

    types = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep] + [f"{c} bigint" for c in COUNTS]
    return docs.select(utf8(text), *keep).mapInArrow(run, ", ".join(types))


def base_failed(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _chi_square(z: float, size: int = SIZE) -> float:
    """The chi-square value as far out as ``z`` standard deviations are for a normal (Wilson and Hilferty)."""
    return size * (1 - 2 / (9 * size) + z * (2 / (9 * size)) ** 0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance of the vector ``x`` from ``centre`` under ``precision``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum(off[i] * off[j] * F.col("precision")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE))


def _estimator(floors: Sequence[float]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from the moments of groups to their centres, inverse covariances and determinants, with ``floors`` added."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for n, first, second in zip(batch["n"], batch["first"], batch["second"]):
                centre = np.array(first) / n
                spread = np.array(second).reshape(SIZE, SIZE) / n - np.outer(centre, centre) + np.diag(np.square(floors))
                out.append((centre, np.linalg.inv(spread).ravel(), np.linalg.slogdet(spread)[1]))
            columns = dict(zip(("centre", "precision", "size"), map(list, zip(*out)))) if out else dict.fromkeys(("centre", "precision", "size"), [])
            yield batch[["group", "start"]].assign(**columns)

    return run


def outliers(
    counts: DataFrame,
    by: tuple[str, str] = ("lang", "source"),
    min_docs: int = 200,
    share: float = 0.75,
    settled: float = 0.01,
    limit: float = 5.0,
    floors: Sequence[float] = FLOORS,
) -> DataFrame:
    """``counts`` with ``distance``, squared, from the centre of a row's group, and ``outlier``.

    Short texts vary more by chance, so their distance counts for less.

    Groups are the values of ``by``; those under ``min_docs`` documents are
    judged by the estimate of their first column, or of all documents if that
    is small too. Every document counts towards all of these estimates, whichever
    judges it. A null value is a value of its own. From the medians, with three
    guesses at the spread, each concentration step takes the ``share`` of every
    group closest to its centre and estimates centre and covariance anew from sums
    over all of these rows, until the logarithm of its determinant falls by no more
    than ``settled``. The start that ends with the least determinant counts. Rows
    without words have no vector and a null distance.
    """
    ratio = [F.log1p(100.0 * F.col(a) / (F.col(b) + DAMPING)) for a, b, _ in RATIOS]
    length = F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1)))
    sizes = store(counts.filter("n_words > 0").groupBy(*by).agg(F.count("*").alias("n")), "group-sizes")
    wide = sizes.groupBy(by[0]).agg(F.sum("n").alias("n_wide"), F.min("n").alias("least_n"))
    whole = wide.agg(F.min("n_wide").alias("least_wide"))
    level = lambda n, *names: F.struct(F.lit(n).alias("level"), *[x.cast("string").alias(k) for x, k in zip(names, "ab")])
    none = F.lit(None)
    pair, first, every = level(2, F.col("a"), F.col("b")), level(1, F.col("a"), none), level(0, none, none)
    group = F.when(F.col("n") >= min_docs, pair).when(F.col("n_wide") >= min_docs, first).otherwise(every)
    # Wider estimates are made only where a small group needs them.
    shapes = F.array_compact(
        F.array(
            F.when(F.col("n") >= min_docs, pair),
            F.when((F.col("n_wide") >= min_docs) & (F.col("least_n") < min_docs), first),
            F.when(F.col("least_wide") < min_docs, every),
        )
    )
    named = sizes.select(F.col(by[0]).alias("a"), F.col(by[1]).alias("b"), "n").join(
        wide.select(F.col(by[0]).alias("a_"), "n_wide", "least_n"), F.col("a").eqNullSafe(F.col("a_"))
    )
    named = named.crossJoin(whole).select("a", "b", group.alias("group"), shapes.alias("shapes"))
    named = broadcast_if_small(store(named, "groups"))
    placed = counts.join(named, counts[by[0]].eqNullSafe(F.col("a")) & counts[by[1]].eqNullSafe(F.col("b")), "left")
    placed = store(placed.drop("a", "b").withColumn("x", F.when(F.col("n_words") > 0, F.array(*ratio, length))), "vectors")

    vectors = placed.filter(F.col("x").isNotNull()).select(F.explode("shapes").alias("group"), "x")
    at = lambda q: F.array(*[F.percentile_approx(F.col("x")[i], q) for i in range(SIZE)])
    middle = vectors.groupBy("group").agg(at(0.5).alias("centre"), at(0.25).alias("low"), at(0.75).alias("high"))
    quarter = [(F.col("high")[i] - F.col("low")[i]) / 1.35 for i in range(SIZE)]
    guesses = [[F.lit(1.0)] * SIZE, [F.lit(f) for f in floors], [F.sqrt(q * q + f * f) for q, f in zip(quarter, floors)]]
    unit = [F.array(*[1 / (g[i] * g[i]) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)]) for g in guesses]
    starts = middle.select("group", "centre", F.posexplode(F.array(*unit)).alias("start", "precision"))
    estimate = store(starts.withColumn("size", F.lit(float("inf"))), "centres")
    second = F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(SIZE) for j in range(SIZE)])
    kind = vectors.schema["group"].dataType.simpleString()
    schema = f"group {kind}, start int, centre array<double>, precision array<double>, size double"
    ended, falling = [], estimate
    while not falling.isEmpty():
        far = vectors.join(broadcast_if_small(falling), "group").select("group", "start", "x", _distance().alias("d"))
        edge = far.groupBy("group", "start").agg(F.percentile_approx("d", share, 1000).alias("edge"))
        core = far.join(broadcast_if_small(store(edge, "edges")), ["group", "start"]).filter(F.col("d") <= F.col("edge"))
        sums = core.groupBy("group", "start").agg(
            F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(SIZE)]).alias("first"), second.alias("second")
        )
        before = falling.select("group", "start", F.col("size").alias("before"))
        found = sums.mapInPandas(_estimator(floors), schema).join(before, ["group", "start"])
        found = store(found.withColumn("falls", F.col("size") < F.col("before") - settled), "centres")
        # What has settled stays so: the edges are approximate, and by chance a determinant could rise and fall for ever.
        ended.append(found.filter(~F.col("falls")).drop("before", "falls"))
        falling = found.filter("falls").drop("before", "falls")
    estimate = reduce(DataFrame.unionByName, ended, estimate.limit(0))
    least = estimate.groupBy("group").agg(F.min_by(F.struct("centre", "precision"), F.struct("size", "start")).alias("best"))
    estimate = broadcast_if_small(store(least.select("group", "best.*"), "least-determinants"))
    # The core is narrower than the whole; the median distance tells by how much.
    far = vectors.join(estimate, "group").select("group", _distance().alias("d"))
    scale = far.groupBy("group").agg(F.greatest(F.percentile_approx("d", 0.5) / _chi_square(0.0), F.lit(1.0)).alias("scale"))
    estimate = broadcast_if_small(store(estimate.join(scale, "group"), "scaled-centres"))
    judged = placed.join(estimate, "group", "left")
    certain = F.col("word_chars") / (F.col("word_chars") + CHANCE)
    judged = judged.withColumn("distance", _distance() / F.col("scale") * certain)
    return judged.withColumn("outlier", F.coalesce(F.col("distance") > _chi_square(limit), F.lit(False))).drop(
        "group", "shapes", "x", "centre", "precision", "scale"
    )


def judge(docs: DataFrame, **outlier_settings) -> DataFrame:
    """Every document's counts with ``base_failed`` and ``kept``: it passes the fixed limits and is no outlier.

    Only documents within the limits shape the estimates.
    """
    counts = store(text_counts(docs).withColumn("base_failed", base_failed()), "text-counts")
    passed = outliers(counts.filter(~F.col("base_failed")), **outlier_settings).withColumn("kept", ~F.col("outlier"))
    failed = counts.filter("base_failed").withColumn("kept", F.lit(False))
    return passed.unionByName(failed, allowMissingColumns=True)


def passing(docs: DataFrame, **outlier_settings) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their own columns only.

    A row is known by a hash of its id, text, language and source, so equal rows share their fate.
    """
    key = F.xxhash64("doc_id", "text", "lang", "source")
    row = unused("row_key", docs.columns)
    keyed = docs.select(key.alias("doc_id"), "text", "lang", "source")
    rejected = judge(keyed, **outlier_settings).filter(~F.col("kept")).select(F.col("doc_id").alias(row)).distinct()
    rejected = broadcast_if_small(store(rejected, "rejected"))
    return docs.join(rejected, key == F.col(row), "left_anti")
