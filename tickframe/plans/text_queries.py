"""Named queries over text: bulletin lines (``notice_lines``) and documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.sketches import approx_distinct_per_group, heavy_hitters
from tickframe.operators.text import count_line_words, document_tokens, tokenize, tokens_of_lines, word_count
from tickframe.sources.sinks import write_report_text
from tickframe.sources.text import read_documents, read_notice_lines


def notice_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_notice_lines(spark, os.path.join(tables_dir, "notice_lines.parquet"))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated token in the bulletin lines."""
    return count_line_words(notice_lines_table(spark, tables_dir))


_LINE_TOKENS_SQL = (
    "SELECT doc_name, line_no, unnest(string_split(regexp_replace(value, '\\r$', ''), ' ')) AS token "
    "FROM notice_lines"
)
WORD_COUNT_JOB_SQL = f"SELECT token AS word, count(*) AS count FROM ({_LINE_TOKENS_SQL}) t GROUP BY 1"


def run_word_count_job(spark: SparkSession, lines_path: str, output_path: str) -> None:
    """Count tokens of text files at ``lines_path``; write ``word count`` lines, most frequent first."""
    from tickframe.sources.text import read_lines

    counts = count_line_words(read_lines(spark, lines_path))
    write_report_text(counts, output_path, [F.col("count").desc(), F.col("word")])


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of every bulletin line, with its 1-based position."""
    return tokenize(notice_lines_table(spark, tables_dir), keep=("doc_name", "line_no"))


TOKENIZE_LINES_SQL = (
    "SELECT doc_name, line_no, CAST(generate_subscripts(t, 1) AS INT) AS position, unnest(t) AS token FROM "
    "(SELECT doc_name, line_no, string_split(regexp_replace(value, '\\r$', ''), ' ') AS t FROM notice_lines) s"
)


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over whole documents, split into lines as a text scan would."""
    docs = read_documents(spark, os.path.join(tables_dir, "documents.parquet"))
    return word_count(document_tokens(docs))


DOCUMENT_WORD_COUNT_SQL = """
WITH d AS (SELECT text FROM documents WHERE text IS NOT NULL AND text <> ''),
l AS (SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) AS line FROM d)
SELECT token AS word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS token FROM l) t GROUP BY 1
"""


def approx_heavy_words(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Tokens making up at least 1% of all bulletin tokens, with bounded-memory counts."""
    return heavy_hitters(tokens_of_lines(notice_lines_table(spark, tables_dir)), support=support)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens of each bulletin (exact up to 16,384, within 5% beyond)."""
    tokens = tokens_of_lines(notice_lines_table(spark, tables_dir), keep=("doc_name",))
    return approx_distinct_per_group(tokens, ["doc_name"], "word", lg_nominal=14)


APPROX_DISTINCT_WORDS_SQL = (
    f"SELECT doc_name, count(DISTINCT token) AS approx_distinct FROM ({_LINE_TOKENS_SQL}) t GROUP BY 1"
)
