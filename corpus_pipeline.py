"""From raw documents to packed training data, in stages that are each stored before the next one reads them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm import decontamination, mixing, packing, quality, simhash
from tickframe.llm.queries import MIX_LEVELS, MIX_WEIGHTS, token_ranks
from tickframe.storage import store


def pass_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or are outliers of their language and source."""
    return quality.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash over 3-word shingles at 3 bits or fewer."""
    return simhash.keep_one(docs, simhash.near_groups(simhash.fingerprints(docs, shingle=3), max_bits=3))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents up to the target weights, some of them several times."""
    return mixing.mixed_documents(docs, MIX_LEVELS, MIX_WEIGHTS)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode and pack what is left."""
    return packing.pack(docs, token_ranks())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", pass_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("pack", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing each result but the last."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
