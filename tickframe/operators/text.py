"""Tokens and word counts over lines of text.

Tokens are what a split on every single space (U+0020) gives: case,
punctuation, tabs and other white space stay inside tokens, and runs of spaces
give empty tokens. Counting is a two-phase aggregate, so a very common word is
combined within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import split_lines, split_spaces, strip_trailing_cr


def tokenize(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``*keep, position`` (1-based in its line), ``token``.

    One trailing carriage return is dropped first. Joining a line's tokens in
    position order with single spaces gives the line back.
    """
    tokens = split_spaces(strip_trailing_cr(F.col(value)))
    return lines.select(*keep, F.posexplode(tokens).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def tokens_of_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Token occurrences without positions: ``*keep, word``."""
    return lines.select(*keep, F.explode(split_spaces(strip_trailing_cr(F.col(value)))).alias("word"))


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of every distinct token: ``word, count``."""
    return tokens.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def count_line_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Word count of lines: every space-separated token, repeated lines counted each time."""
    return word_count(tokens_of_lines(lines, value))


def document_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Tokens of whole documents, as a line-by-line text scan of them would give.

    Each text is split into lines at CRLF, CR or LF (a final break adds no
    empty line; an empty text has none), then each line on single spaces.
    Documents without text are skipped.
    """
    tokens = F.flatten(F.transform(split_lines(F.col(text)), lambda ln: F.split(ln, " ", -1)))
    return docs.filter(F.col(text).isNotNull()).select(F.explode(tokens).alias("word"))
