"""Start a job from the command line or with spark-submit: ``python -m tickframe candles <trade files> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickframe.plans import file_queries, text_queries


def _whole_numbers(text: str) -> list[int]:
    return [int(part) for part in text.split(",")]


def parser() -> argparse.ArgumentParser:
    """The command line of all jobs; options left out keep the jobs' own defaults."""
    trades = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    trades.add_argument("lines_path", metavar="INPUT", help="trade files, or with --table a Parquet table of their lines")
    trades.add_argument("--table", dest="raw_files", action="store_false", help="read a Parquet table instead of text files")
    trades.add_argument("--securities", help="regular expression of the symbols; the whole symbol for candles, else its beginning")
    trades.add_argument("--date-from", type=int, metavar="YYYYMMDD", help="first date")
    trades.add_argument("--date-to", type=int, metavar="YYYYMMDD", help="first date no longer read")
    trades.add_argument("--time-from", type=int, metavar="HHMM", help="start of the daily session (default 1000)")
    trades.add_argument("--time-to", type=int, metavar="HHMM", help="end of the daily session (default 1800; for the ranking 2000)")

    jobs = argparse.ArgumentParser(prog="python -m tickframe", description="Exchange trade analytics on Apache Spark")
    job = jobs.add_subparsers(dest="job", required=True)
    candles = job.add_parser("candles", parents=[trades], help="candles as text files per symbol")
    candles.add_argument("output_path", metavar="OUTPUT")
    candles.add_argument("--width", dest="width_ms", type=int, metavar="MS", default=argparse.SUPPRESS, help="bar width in milliseconds (default 300000)")

    correlation = job.add_parser("correlation", parents=[trades], help="lead/lag correlation of all symbol pairs")
    correlation.add_argument("--widths", dest="widths_s", type=_whole_numbers, metavar="S,S", default=argparse.SUPPRESS, help="bar widths in seconds (default 1,5,10)")
    correlation.add_argument("--shifts", type=_whole_numbers, metavar="N,N", default=argparse.SUPPRESS, help="lags in bars (default 0,1,2,3,4,5)")
    ranking = job.add_parser("ranking", parents=[trades], help="symbol pairs by the strength of their correlation")
    ranking.add_argument("--width", dest="width_s", type=int, metavar="S", default=argparse.SUPPRESS, help="bar width in seconds (default 30)")
    for report in (correlation, ranking):
        report.add_argument("text_path", metavar="TEXT", help="folder for the report as one text file")
        report.add_argument("parquet_path", metavar="PARQUET", help="folder for the report as Parquet")

    words = job.add_parser("words", help="count of every space-separated word of text files")
    words.add_argument("lines_path", metavar="INPUT")
    words.add_argument("output_path", metavar="OUTPUT")
    return jobs


RUNS = {
    "candles": (file_queries.run_candle_job, 1800),
    "correlation": (file_queries.run_lagged_correlation_job, 1800),
    "ranking": (file_queries.run_correlation_ranking_job, 2000),
    "words": (text_queries.run_word_count_job, None),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job to its end; it fails if an output path exists."""
    options = vars(parser().parse_args(arguments))
    run, close = RUNS[options.pop("job")]
    if close:
        options["session"] = (options.pop("time_from", 1000), options.pop("time_to", close))
        options.setdefault("raw_files", True)
    run(SparkSession.builder.appName("tickframe").getOrCreate(), **options)


if __name__ == "__main__":
    main()
