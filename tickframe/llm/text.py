"""How this package reads texts: words, letter case and which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of anything but the blank and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; ``bytes.split`` splits at exactly the characters that ``WORD`` leaves out."""
    return text.split() if text else []


def fold(doc_id: str | Column, folds: int) -> Column:
    """A stable fold from 0 to ``folds - 1`` of a document's id; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def utf8(text: str | Column) -> Column:
    """A text column as bytes, so that Python tasks read it without decoding."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def unused(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name
