"""Parse trade files into ticks as the files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.sources.tick_files import LINE_SCHEMA, classify_tick_lines
from tickframe.storage import read_batches, write_batch


def read_tick_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming scan of trade-file lines (file_name, line_no, value), one landed file at a time."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def ingest_line_batch(batch: DataFrame, batch_id: int, ticks_path: str, quarantine_path: str) -> None:
    """Parse one micro-batch once; usable lines go to the ticks, faulty data lines to the quarantine.

    Each batch writes a new attempt under its own ``batch_id=<n>`` folder;
    readers keep one attempt per batch, so a batch run again after a failure
    counts once.
    """
    parsed = classify_tick_lines(batch).filter(F.col("kind") == "data").persist()
    try:
        usable = parsed.filter(F.col("reason").isNull())
        write_batch(usable.select("file_name", "line_no", "symbol", "ts", "deal_id", "price"), ticks_path, batch_id)
        faulty = parsed.filter(F.col("reason").isNotNull())
        write_batch(faulty.select("file_name", "line_no", "value", "reason"), quarantine_path, batch_id)
    finally:
        parsed.unpersist()


def start_line_ingest(
    lines: DataFrame, ticks_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Continuously parse landed trade files into ``ticks_path`` and ``quarantine_path``."""
    writer = lines.writeStream.foreachBatch(
        lambda df, i: ingest_line_batch(df, i, ticks_path, quarantine_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_line_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The tick (or quarantine) table written by :func:`start_line_ingest`."""
    return read_batches(spark, path).drop("batch_id")
