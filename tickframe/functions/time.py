"""Column expressions for exchange trade times.

Trade moments arrive as 17-digit ``yyyyMMddHHmmssSSS`` strings in exchange local
time, with no zone. They become ``timestamp_ntz`` values so that nothing depends
on the session time zone. Bars are counted from each day's midnight, never from
the epoch, so a width that does not divide the day still starts afresh every day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def parse_moment(moment: Column) -> Column:
    """Timestamp of a ``yyyyMMddHHmmssSSS`` string, or null when it is not a real time.

    The string must be exactly 17 ASCII digits forming a real calendar date and
    time. Second 60 is accepted and rolls into the next minute (also across
    midnight), as exchange feeds emit it on leap-second days.
    """
    # Read as one number and taken apart, which is much faster than a cast for each part of the string.
    number = moment.try_cast("bigint")

    def part(place: int, size: int = 100) -> Column:
        return (F.call_function("div", number, F.lit(place)) % size).cast("int")

    minute_start = F.try_make_timestamp_ntz(
        part(10**13, 10_000), part(10**11), part(10**9), part(10**7), part(10**5), F.lit(0)
    )
    return F.when(
        moment.rlike(r"^[0-9]{17}\z") & (part(1000) <= 60),
        F.timestamp_add("MILLISECOND", part(1, 100_000), minute_start),
    )


def day_start(ts: Column) -> Column:
    """Midnight of the day holding ``ts``, as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


def ms_of_day(ts: Column) -> Column:
    """Milliseconds since that day's midnight (0 to 86,399,999)."""
    return F.timestamp_diff("MILLISECOND", day_start(ts), ts)


def bar_start(ts: Column, width_ms: Column | int) -> Column:
    """Start of the fixed-width bar holding ``ts``, counted from that day's midnight.

    The last bar of a day is short when the width does not divide the day, so a
    bar never crosses midnight.
    """
    w = width_ms if isinstance(width_ms, Column) else F.lit(int(width_ms))
    offset = F.floor(ms_of_day(ts) / w) * w
    return F.timestamp_add("MILLISECOND", offset, day_start(ts))


def bar_offset(ts: Column, width_ms: int) -> Column:
    """Bar start as milliseconds since midnight, for bars pooled across days."""
    return F.floor(ms_of_day(ts) / F.lit(int(width_ms))) * F.lit(int(width_ms))


def truncate_to_ms(ts: Column) -> Column:
    """Cut a ``timestamp_ntz`` to whole milliseconds (toward the past)."""
    micros = F.timestamp_diff("MICROSECOND", day_start(ts), ts)
    return F.timestamp_add("MICROSECOND", -(micros % 1000), ts)


def event_time(ts: Column) -> Column:
    """A ``timestamp_ntz`` as a ``timestamp`` instant, reading the wall-clock value as UTC.

    Streaming watermarks need instants; this mapping keeps order and spacing
    exactly and does not depend on the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def format_moment(ts: Column) -> Column:
    """``yyyyMMddHHmmssSSS`` rendering of a timestamp, the inverse of :func:`parse_moment`."""
    return F.date_format(ts, "yyyyMMddHHmmssSSS")


def hhmm_to_ms(hhmm: int) -> int:
    """Session bound given as ``hhmm`` (e.g. 1000 or 930) in milliseconds since midnight.

    Hours and minutes are split arithmetically, so ``930`` means 09:30; ``2400``
    is allowed as an end bound meaning midnight.
    """
    hours, minutes = divmod(int(hhmm), 100)
    if minutes > 59 or hours > 24 or (hours == 24 and minutes) or hhmm < 0:
        raise ValueError(f"not a valid hhmm session bound: {hhmm}")
    return (hours * 60 + minutes) * 60_000


def tick_order_key(ts: Column, deal_id: Column, price: Column | None = None) -> Column:
    """Ordering key of trades: by time, then by deal number within a millisecond.

    A repeated deal reported with two prices is ordered by price as a last
    resort, so the open and close never depend on the order rows arrive in.
    """
    fields = [ts.alias("ts"), deal_id.alias("deal_id")]
    if price is not None:
        fields.append(price.alias("price"))
    return F.struct(*fields)
