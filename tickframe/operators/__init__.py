"""DataFrame-to-DataFrame operators; each composes with ``DataFrame.transform``."""

from tickframe.operators.bars import close_bars, expand_widths
from tickframe.operators.candles import (
    candle_gaps,
    candle_ladder,
    daily_ohlc,
    format_candles,
    intraday_ohlc,
    multi_width_ohlc,
    ohlc,
)
from tickframe.operators.correlation import (
    align_pairs,
    best_lag,
    correlation_report,
    lead_lag_beta,
    matched_bars,
    pair_correlation,
    pair_returns,
    rank_by_strength,
    same_bar_pairs,
    shift_bars,
    signed_shifts,
    sort_report,
    top_by_strength,
    with_position,
)
from tickframe.operators.graph import connected_components
from tickframe.operators.sketches import approx_distinct_per_group, distinct_estimate, heavy_hitters
from tickframe.operators.text import (
    count_line_words,
    document_tokens,
    tokenize,
    tokens_of_lines,
    word_count,
)
from tickframe.operators.ticks import (
    bucket_time,
    clean_trades,
    dedupe_trades,
    events_as_ticks,
    filter_dates,
    filter_session,
    filter_symbols,
    quarantine_trades,
    tag_trades,
)

__all__ = [
    "align_pairs",
    "approx_distinct_per_group",
    "best_lag",
    "bucket_time",
    "candle_gaps",
    "candle_ladder",
    "clean_trades",
    "close_bars",
    "connected_components",
    "correlation_report",
    "count_line_words",
    "daily_ohlc",
    "dedupe_trades",
    "distinct_estimate",
    "document_tokens",
    "events_as_ticks",
    "expand_widths",
    "filter_dates",
    "filter_session",
    "filter_symbols",
    "format_candles",
    "heavy_hitters",
    "intraday_ohlc",
    "lead_lag_beta",
    "matched_bars",
    "multi_width_ohlc",
    "ohlc",
    "pair_correlation",
    "pair_returns",
    "quarantine_trades",
    "rank_by_strength",
    "same_bar_pairs",
    "shift_bars",
    "signed_shifts",
    "sort_report",
    "tag_trades",
    "tokenize",
    "tokens_of_lines",
    "top_by_strength",
    "with_position",
    "word_count",
]
