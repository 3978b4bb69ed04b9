"""Lines of text: bulletins stored as a table, or plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOTICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("doc_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files, one row per line: doc_name (the file) and value."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("doc_name"), F.col("value")
    )


def read_notice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table of bulletin lines (doc_name, line_no, value)."""
    return spark.read.schema(NOTICE_LINE_SCHEMA).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet document collection; only ``doc_id`` and ``text`` are used."""
    return spark.read.parquet(path).select("doc_id", "text")
