"""Readers and writers: trade feeds, raw trade files, text, stored results."""
from tickframe.sources.sinks import write_candle_lines, write_report_parquet, write_report_text
from tickframe.sources.text import read_documents, read_lines, read_notice_lines
from tickframe.sources.trades import read_trades

__all__ = [
    "read_documents",
    "read_lines",
    "read_notice_lines",
    "read_trades",
    "write_candle_lines",
    "write_report_parquet",
    "write_report_text",
]
