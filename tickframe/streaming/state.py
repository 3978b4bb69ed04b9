"""How many parts the state of a live job has.

Every micro-batch opens each part of the state and stores it again, which takes a
good part of a second however few rows have arrived. The number of parts is set
when a job first starts and holds for the life of its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Parts of the state at least, so that a job started before its executors are up has enough of them later.
LEAST_PARTS = 24
PARTS_PER_CORE = 2


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state has a few parts for each core, or ``spark.sql.shuffle.partitions`` if that is less.

    A micro-batch holds a bounded number of rows, so this number follows the
    cluster and not the length of the feed.
    """
    key = "spark.sql.shuffle.partitions"
    chosen = spark.conf.get(key)
    spark.conf.set(key, min(int(chosen), max(LEAST_PARTS, PARTS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        # A query keeps the settings that hold when it starts.
        return writer.start()
    finally:
        spark.conf.set(key, chosen)
