"""Scalar column expressions shared by the operators."""
from tickframe.functions.time import (
    bar_offset,
    bar_start,
    day_start,
    event_time,
    format_moment,
    hhmm_to_ms,
    ms_of_day,
    parse_moment,
    tick_order_key,
    truncate_to_ms,
)

__all__ = [
    "bar_offset",
    "bar_start",
    "day_start",
    "event_time",
    "format_moment",
    "hhmm_to_ms",
    "ms_of_day",
    "parse_moment",
    "tick_order_key",
    "truncate_to_ms",
]
