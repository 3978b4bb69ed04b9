"""Approximate counts in bounded memory.

* Distinct counts use theta sketches, which are exact while a group holds
  fewer distinct values than the sketch's nominal size and estimate beyond it.
* Heavy hitters use mergeable Misra-Gries summaries: every task keeps at most
  ``k`` counters, summaries are merged by a shuffle on the word, and every
  count is under-estimated by at most ``N / (k + 1)`` for ``N`` tokens in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Theta sketches skip empty strings; a fixed prefix keeps "" countable and
# leaves distinct strings distinct.
_TOKEN_PREFIX = "t:"


def distinct_estimate(value: Column, lg_nominal: int = 12, is_string: bool = True) -> Column:
    """Aggregate: estimated number of distinct ``value``, exact below ``2**lg_nominal``."""
    v = F.concat(F.lit(_TOKEN_PREFIX), value) if is_string else value
    return F.theta_sketch_estimate(F.theta_sketch_agg(v, lg_nominal)).cast("bigint")


def approx_distinct_per_group(df: DataFrame, by: list[str], value: str, lg_nominal: int = 12) -> DataFrame:
    """Estimated distinct ``value`` per group of ``by``, as ``approx_distinct``."""
    is_string = dict(df.dtypes)[value] == "string"
    return df.groupBy(*by).agg(distinct_estimate(F.col(value), lg_nominal, is_string).alias("approx_distinct"))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            counts = batch["word"].value_counts(dropna=False)
            seen += int(counts.sum())
            counters = pd.concat([counters, counts]).groupby(level=0, dropna=False).sum()
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"word": counters.index.astype(object), "est_count": counters.values.astype("int64")})
        out["tokens"] = 0
        yield pd.concat(
            [out, pd.DataFrame({"word": [None], "est_count": [0], "tokens": [seen]})], ignore_index=True
        )

    return summarize


def heavy_hitters(tokens: DataFrame, support: float = 0.01, k: int = 2000, word: str = "word") -> DataFrame:
    """Words making up at least ``support`` of all tokens, with estimated counts.

    Each task summarizes its tokens in ``k`` counters, so memory is bounded by
    ``k`` no matter how many distinct words there are. With error at most
    ``N/(k+1)``, reporting estimates from ``0.75 * support * N`` keeps every
    word of share ``>= support`` and drops every word under half of it.
    Returns ``word, est_count``.
    """
    summaries = tokens.select(F.col(word).alias("word")).mapInPandas(
        _misra_gries(k), "word string, est_count bigint, tokens bigint"
    )
    marker = F.col("word").isNull()
    words = summaries.filter(~marker).groupBy("word").agg(F.sum("est_count").alias("est_count"))
    total = summaries.filter(marker).agg(F.sum("tokens")).scalar()
    return words.filter(F.col("est_count") >= F.lit(0.75 * support) * total).select("word", "est_count")
