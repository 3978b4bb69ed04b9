"""Running word count over text lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.text import tokens_of_lines, word_count
from tickframe.sources.text import NOTICE_LINE_SCHEMA
from tickframe.storage import read_batches, write_batch
from tickframe.streaming.state import start_with_state


def read_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming scan of bulletin-line files (doc_name, line_no, value)."""
    return (
        spark.readStream.schema(NOTICE_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def running_word_count(lines: DataFrame) -> DataFrame:
    """Totals per token, kept in the state store and updated as lines arrive."""
    return word_count(tokens_of_lines(lines))


def start_word_count(counts: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed totals to ``output/batch_id=<n>``.

    Totals only grow, so the current count of a word is its largest written
    value (:func:`current_counts`); a replayed batch adds an attempt with the
    same totals, which changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state(counts.sparkSession, writer)


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest total of every word written by :func:`start_word_count`."""
    return read_batches(spark, output).groupBy("word").agg(F.max("count").alias("count"))
