"""Writers for candles and reports.

Every writer fails when its output path already exists, so a rerun never mixes
its files with an earlier run's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.storage import require_new, store


def write_candle_lines(lines: DataFrame, path: str, folders: Sequence[str] = ("symbol",)) -> None:
    """Write candle text lines, one folder per value of ``folders``, lines in time order.

    ``lines`` holds the folder columns, ``bar_start`` (or ``moment``) and
    ``line``. Candles are few next to trades (one per symbol and bar), so each
    folder is written by one task and its file is in time order.
    """
    order_col = "bar_start" if "bar_start" in lines.columns else "moment"
    folders = list(folders)
    (
        lines.repartition(*folders)
        .sortWithinPartitions(*folders, order_col)
        .select(*folders, "line")
        .write.mode("errorifexists")
        .partitionBy(*folders)
        .text(path)
    )


def _single_sorted(report: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # A report is small (one row per pair and parameter), so one task writes it;
    # the shuffle to one partition keeps the upstream stages fully parallel.
    return report.repartition(1).sortWithinPartitions(*order) if order else report.repartition(1)


def write_report_text(
    report: DataFrame, path: str, order: Sequence[Column | str] = (), sep: str = " "
) -> None:
    """Write a report as one headerless text file of ``sep``-joined fields, in ``order``.

    Doubles are printed at full precision.
    """
    cols = [F.col(c).cast("string") for c in report.columns]
    (
        _single_sorted(report, order)
        .select(F.concat_ws(sep, *cols).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_report_parquet(
    report: DataFrame,
    path: str,
    order: Sequence[Column | str] = (),
    single_file: bool = True,
) -> None:
    """Write a report as Parquet: one file in ``order``, or one file per task."""
    out = _single_sorted(report, order) if single_file else report
    out.write.mode("errorifexists").parquet(path)


def write_report(report: DataFrame, text_path: str, parquet_path: str, order: Sequence[Column | str]) -> DataFrame:
    """Write a report in ``order`` as one text file and one Parquet file, computing it once; returns the stored report."""
    require_new(report.sparkSession, text_path, parquet_path)
    stored = store(report, "report")
    write_report_text(stored, text_path, order)
    write_report_parquet(stored, parquet_path, order)
    return stored


def write_ticks(ticks: DataFrame, rejected: DataFrame, ticks_path: str, quarantine_path: str) -> None:
    """Write usable rows as a table of typed ticks and the others, with their reason, as a quarantine table."""
    require_new(ticks.sparkSession, ticks_path, quarantine_path)
    ticks.write.mode("errorifexists").parquet(ticks_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
