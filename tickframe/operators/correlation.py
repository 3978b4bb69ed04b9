"""Lead/lag correlation of close-to-close returns between every two symbols.

For symbols ``a < b``, a bar width ``w`` and a signed shift ``k``, the close of
``a`` at bar start ``t`` is paired with the close of ``b`` at ``t - k*w`` on the
same day, so a positive ``k`` means ``b`` leads. Returns are taken between
consecutive *matched* bars of each pair, across gaps and nights, and their
Pearson correlation measures how strongly one symbol's moves follow the other's.

Plan shape: close bars are shuffled once, by width and *stretch*, a run of
``STRETCH_BARS`` bar starts of one day. A bar goes there once for each leg, with the
list of its shifts, and is moved where it is matched. A task matches all pairs of a
stretch with NumPy (:mod:`tickframe.operators.matching`) and hands on one row of
return moments per pair; only these small rows are shuffled again and combined per
pair. So the rows exchanged grow with the bars, not with their shifts or matches, and
no matched row is sorted or stored. A task holds the bars of one stretch, at most
(symbols) x ``STRETCH_BARS`` for each leg: a bound set by the instrument list, not by
the trade count, the bar width or the span of the history.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import hhmm_to_ms, ms_of_day
from tickframe.functions.time import MS_PER_DAY
from tickframe.operators.matching import changes, matches, moments
from tickframe.storage import cut_lineage

PAIR_KEY = ["sec1", "sec2", "width_ms", "shift"]

#: What tells stretches apart.
STRETCH = ["width_ms", "day", "stretch"]
#: Bar starts in one stretch of a day, whose pairs one task matches. Every pair has a row for each stretch, so these are long.
STRETCH_BARS = 8192
#: Bars that a task should have, about, where they belong to several stretches; each task has to set up its Python worker.
TASK_BARS = 50_000


def signed_shifts(shifts: Sequence[int]) -> list[int]:
    """Each shift ``s`` as ``+s`` and ``-s``, zero once, without repeats."""
    return sorted({sign * abs(int(s)) for s in shifts for sign in (1, -1)})


def shift_bars(bars: DataFrame, shifts: Sequence[int], signed: bool = False, listed: bool = True) -> DataFrame:
    """Move every close bar by ``k`` whole widths for each signed shift ``k``.

    ``shifts`` are unsigned lags expanded by :func:`signed_shifts`, unless
    ``signed`` is set. Bars moved onto another day are dropped. Returns
    ``symbol, width_ms, shift, bar_start, shifted_start, close``.

    Without ``listed``, a bar stays one row with all of its moves in the array
    ``shifts``: ``symbol, width_ms, shifts, bar_start, close``. :func:`align_pairs`
    takes both forms, and this one costs it one row instead of one for each shift.
    """
    ks = sorted(set(int(s) for s in shifts)) if signed else signed_shifts(shifts)
    moves = F.array(*[F.lit(k) for k in ks])
    if not listed:
        return bars.select("symbol", "width_ms", moves.cast("array<int>").alias("shifts"), "bar_start", "close")
    by = F.col("shift") * F.col("width_ms")
    # The time of day is worked out once for each bar, before it is copied to every shift.
    copies = bars.withColumn("_ms", ms_of_day(F.col("bar_start"))).withColumn("shift", F.explode(moves))
    return copies.filter((F.col("_ms") + by >= 0) & (F.col("_ms") + by < MS_PER_DAY)).select(
        "symbol", "width_ms", "shift", "bar_start", F.timestamp_add("MILLISECOND", by, F.col("bar_start")).alias("shifted_start"), "close"
    )


def align_pairs(
    bars: DataFrame,
    shifted: DataFrame,
    session: tuple[int, int] | None = (1000, 1800),
) -> DataFrame:
    """Bring the bars of every two symbols together at common bar starts, the second leg lagged.

    ``bars`` gives the first leg at ``t``; ``shifted`` (from :func:`shift_bars`)
    gives the second leg moved to ``t``. With ``session``, only bar starts ``t``
    in ``[start, end)`` are kept, tested on both sides first, so that only
    bars that reach the session are shuffled. ``bars`` is read for a count, so it
    should be stored or cheap to read.

    Returns the bars of both legs, all of a stretch in one partition: ``width_ms,
    day, stretch, at, symbol, shifts, close``, where ``stretch`` counts the day's
    stretches and ``at`` the bar starts from the stretch's first. ``shifts`` is null for
    the first leg; for the second one it has the moves, space-separated, and a bar that
    moves into two stretches is in both. Each pair's matches follow from them:
    :func:`matched_bars` lists these, :func:`pair_returns` and
    :func:`day_moments` take returns between them.
    """
    moves = F.col("shifts") if "shifts" in shifted.columns else F.array(F.col("shift").cast("int"))
    start, end = (0, MS_PER_DAY) if session is None else (hhmm_to_ms(t) for t in session)

    def leg(of: DataFrame, shifts: Column, least: Column, most: Column) -> DataFrame:
        """The bars that reach the session by a move between ``least`` and ``most``, in each stretch that they reach."""
        width, ms = F.col("width_ms"), F.col("ms")
        place = F.floor(ms / width)
        reached = F.sequence(F.floor((place + F.col("least")) / STRETCH_BARS), F.floor((place + F.col("most")) / STRETCH_BARS))
        day = F.to_date("bar_start").alias("day")
        timed = of.filter(F.col("symbol").isNotNull() & F.col("close").isNotNull()).select(
            "width_ms", day, ms_of_day(F.col("bar_start")).alias("ms"), "symbol", "close",
            shifts.alias("shifts"), least.alias("least"), most.alias("most"),
        )
        near = timed.filter((ms + F.col("most") * width >= start) & (ms + F.col("least") * width < end))
        spread = near.withColumn("stretch", F.explode(reached))
        at = (place - F.col("stretch") * STRETCH_BARS).cast("int")
        return spread.select("width_ms", "day", F.col("stretch").cast("int").alias("stretch"), at.alias("at"), "symbol", "shifts", "close")

    one = leg(bars, F.lit(None).cast("string"), F.lit(0), F.lit(0))
    two = leg(shifted, F.array_join(moves, " "), F.array_min(moves), F.array_max(moves))
    # Few bars make very many pairs, so the number of tasks follows the bars and not their size.
    tasks = max(bars.sparkSession.sparkContext.defaultParallelism, bars.count() // TASK_BARS)
    return one.unionByName(two).repartition(tasks, *STRETCH)


def matched_bars(aligned: DataFrame) -> DataFrame:
    """One row per pair, shift and bar start at which both legs have a bar: ``sec1, sec2, width_ms, shift, bar_start, p1, p2``."""
    one = F.when(F.col("shifts").isNull(), F.struct(F.col("symbol").alias("sec1"), F.col("close").alias("p1")))
    two = F.when(F.col("shifts").isNotNull(), F.struct(F.col("symbol").alias("sec2"), "shift", F.col("close").alias("p2")))
    moves = F.split(F.coalesce("shifts", F.lit("0")), " ").cast("array<int>")
    moved = aligned.withColumn("shift", F.explode(moves)).withColumn("at", F.col("at") + F.col("shift"))
    ms = (F.col("stretch") * STRETCH_BARS + F.col("at")) * F.col("width_ms")
    start = F.timestamp_add("MILLISECOND", ms, F.col("day").cast("timestamp_ntz"))
    return (
        moved.filter(F.col("at").between(0, STRETCH_BARS - 1))
        .groupBy(*STRETCH, "at")
        .agg(F.collect_list(one).alias("ones"), F.collect_list(two).alias("twos"))
        .select("width_ms", start.alias("bar_start"), "twos", F.inline("ones"))
        .select("width_ms", "bar_start", "sec1", "p1", F.inline("twos"))
        .filter(F.col("sec1") < F.col("sec2"))
        .select(*PAIR_KEY, "bar_start", "p1", "p2")
    )


def same_bar_pairs(bars: DataFrame) -> DataFrame:
    """Pairs of symbols with a bar at the same start: :func:`align_pairs` at shift 0 only."""
    shifted = bars.select(
        "symbol", "width_ms", F.lit(0).alias("shift"), "bar_start",
        F.col("bar_start").alias("shifted_start"), "close",
    )
    return align_pairs(bars, shifted, session=None)


def _start_us(key: tuple[pa.Scalar, ...]) -> int:
    """Start of a stretch in microseconds since 1970."""
    width, day, stretch = key[0].as_py(), key[1].value, key[2].as_py()
    return (day * MS_PER_DAY + stretch * STRETCH_BARS * width) * 1000


def _returns_inside(key: tuple[pa.Scalar, ...], legs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Returns between the matched bars of one stretch."""
    width, begin = key[0].as_py(), _start_us(key)
    symbols, pairs = matches(pa.Table.from_batches(legs))
    for found in pairs:
        defined, r1, r2 = changes(found)
        series = np.repeat(np.arange(len(found.counts)), found.counts)[defined]
        start = begin + found.at[defined] * width * 1000
        yield pa.RecordBatch.from_pydict({
            "sec1": symbols.take(pa.array(np.full(len(series), found.sec1))),
            "sec2": symbols.take(pa.array(found.sec2[series])),
            "width_ms": np.full(len(series), width),
            "shift": found.shift[series].astype(np.int32),
            "bar_start": pa.array(start).cast(pa.timestamp("us")),
            "r1": r1,
            "r2": r2,
        })


def pair_returns(aligned: DataFrame) -> DataFrame:
    """Simple returns of both legs between consecutive matched bars of each pair series.

    A return whose previous price is zero is undefined and its row is dropped
    for both legs. The first bar of a series gives no return.
    Returns ``sec1, sec2, width_ms, shift, bar_start, r1, r2``.

    A series can span years, so it is never held by one task: returns inside
    a stretch are taken where its pairs are matched; the return into each
    stretch's first bar comes from a window over one row per stretch.
    """
    schema = "sec1 string, sec2 string, width_ms bigint, shift int, bar_start timestamp_ntz, r1 double, r2 double"
    inside = aligned.groupBy(*STRETCH).applyInArrow(_returns_inside, schema)
    opened = F.timestamp_add("MILLISECOND", F.col("opened") * F.col("width_ms"), F.col("stretch"))
    into = _into_stretches(_stretch_moments(aligned)).filter(F.col("into1").isNotNull())
    return inside.unionByName(
        into.select(*PAIR_KEY, opened.alias("bar_start"), F.col("into1").alias("r1"), F.col("into2").alias("r2"))
    )


def _change(leg: str, price: str, before: str) -> Column:
    """Simple return of one leg from ``before`` to ``price``, null if either leg's previous price was zero."""
    now, then = F.col(f"{price}{leg}"), F.col(f"{before}{leg}")
    return F.when((F.col(f"{before}1") != 0) & (F.col(f"{before}2") != 0), (now - then) / then)


MOMENTS = ["mean1", "mean2", "cov", "var1", "var2"]
ENDS = ["open1", "open2", "close1", "close2"]


def _moments_inside(key: tuple[pa.Scalar, ...], legs: pa.Table) -> pa.Table:
    """One row of moments for each pair series of one stretch."""
    symbols, pairs = matches(legs)
    parts = []
    for found in pairs:
        if len(found.counts):
            names = {"sec1": np.full(len(found.counts), found.sec1), "sec2": found.sec2, "shift": found.shift.astype(np.int32)}
            parts.append(names | moments(found))
    if not parts:
        parts = [{c: np.zeros(0, np.int64) for c in ("sec1", "sec2", "shift", "n", "opened", *MOMENTS, *ENDS)}]
    whole = {c: np.concatenate([part[c] for part in parts]) for c in parts[0]}
    rows, none = len(whole["n"]), whole["n"] == 0
    return pa.table({
        "sec1": symbols.take(pa.array(whole["sec1"])),
        "sec2": symbols.take(pa.array(whole["sec2"])),
        "width_ms": pa.repeat(key[0], rows),
        "shift": pa.array(whole["shift"], pa.int32()),
        "stretch": pa.repeat(pa.scalar(_start_us(key), pa.timestamp("us")), rows),
        "n": whole["n"],
        **{c: pa.array(whole[c], pa.float64(), mask=none) for c in MOMENTS},
        **{c: pa.array(whole[c], pa.float64()) for c in ENDS},
        "opened": pa.array(whole["opened"], pa.int64()),
    })


def _stretch_moments(aligned: DataFrame) -> DataFrame:
    doubles = ", ".join(f"{c} double" for c in [*MOMENTS, *ENDS])
    schema = f"sec1 string, sec2 string, width_ms bigint, shift int, stretch timestamp_ntz, n bigint, {doubles}, opened bigint"
    return aligned.groupBy(*STRETCH).applyInArrow(_moments_inside, schema)


def day_moments(aligned: DataFrame) -> DataFrame:
    """Moments of each pair's returns inside each stretch of a day, with its first and last matched prices.

    Returns ``PAIR_KEY, day, stretch, n, mean1, mean2, cov, var1, var2, open1,
    open2, close1, close2``, one row per pair series and stretch. Days are
    independent of each other, so a change to one day's bars replaces only that
    day's rows.
    """
    return _stretch_moments(aligned).drop("opened").withColumn("day", F.to_date("stretch"))


def _into_stretches(stretches: DataFrame) -> DataFrame:
    """``stretches`` with the returns ``into1`` and ``into2`` from the pair's stretch before into each one."""
    in_order = Window.partitionBy(*PAIR_KEY).orderBy("stretch")
    before = stretches.select("*", *[F.lag(f"close{leg}").over(in_order).alias(f"before{leg}") for leg in "12"])
    return before.select("*", *[_change(leg, "open", "before").alias(f"into{leg}") for leg in "12"])


def combine_days(days: DataFrame) -> DataFrame:
    """Moments of whole pair series from :func:`day_moments`, with the returns from one stretch into the next.

    Returns ``PAIR_KEY, n_returns, cov, var1, var2``. Sums are taken about the
    series' first mean, so equal returns have a variance of exactly zero and
    little precision is lost to subtraction.
    """
    series = Window.partitionBy(*PAIR_KEY).orderBy("stretch").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joined = _into_stretches(days).select("*", *[
        F.first(F.coalesce(f"mean{leg}", f"into{leg}"), ignorenulls=True).over(series).alias(f"about{leg}") for leg in "12"
    ])
    inside = [F.col(f"mean{leg}") - F.col(f"about{leg}") for leg in "12"]
    into = [F.col(f"into{leg}") - F.col(f"about{leg}") for leg in "12"]

    def total(within: Column, between: Column) -> Column:
        return F.sum(F.coalesce(F.col("n") * within, F.lit(0.0)) + F.coalesce(between, F.lit(0.0)))

    sums = joined.groupBy(*PAIR_KEY).agg(
        (F.sum("n") + F.count("into1")).alias("n_returns"),
        total(inside[0], into[0]).alias("s1"),
        total(inside[1], into[1]).alias("s2"),
        total(F.col("cov") + inside[0] * inside[1], into[0] * into[1]).alias("s12"),
        total(F.col("var1") + inside[0] * inside[0], into[0] * into[0]).alias("s11"),
        total(F.col("var2") + inside[1] * inside[1], into[1] * into[1]).alias("s22"),
    )
    n = F.col("n_returns")
    return sums.filter(n > 0).select(
        *PAIR_KEY,
        "n_returns",
        (F.col("s12") / n - F.col("s1") / n * F.col("s2") / n).alias("cov"),
        (F.col("s11") / n - F.col("s1") / n * F.col("s1") / n).alias("var1"),
        (F.col("s22") / n - F.col("s2") / n * F.col("s2") / n).alias("var2"),
    )


def _corr_expr() -> Column:
    defined = (F.col("n_returns") >= 2) & (F.col("var1") > 0) & (F.col("var2") > 0)
    return F.when(defined, F.col("cov") / (F.sqrt("var1") * F.sqrt("var2")))


def pair_correlation(aligned: DataFrame, keep_undefined: bool = False) -> DataFrame:
    """Pearson correlation of the two legs' returns per pair, width and signed shift.

    ``aligned`` comes from :func:`align_pairs`. See :func:`correlation_of_moments`.
    """
    return correlation_of_moments(combine_days(day_moments(aligned)), keep_undefined)


def correlation_of_moments(moments: DataFrame, keep_undefined: bool = False) -> DataFrame:
    """Pearson correlation from return moments: ``sec1, sec2, width_ms, shift, corr, n_returns``.

    A correlation needs two returns and non-zero variance on both legs; other
    groups are dropped, or kept with a null ``corr`` when ``keep_undefined``.
    Flat instruments are ordinary, so the ratio is guarded rather than left to
    raise.
    """
    out = moments.select(*PAIR_KEY, _corr_expr().alias("corr"), "n_returns")
    return out if keep_undefined else out.filter(F.col("corr").isNotNull())


def lead_lag_beta(aligned: DataFrame) -> DataFrame:
    """Least-squares slope of the first leg's returns on the second's, beside their correlation.

    ``beta = cov(r1, r2) / var(r2)`` needs two returns and a moving second leg;
    ``corr`` is null when the first leg is flat.
    Returns ``sec1, sec2, width_ms, shift, beta, corr``.
    """
    ok = (F.col("n_returns") >= 2) & (F.col("var2") > 0)
    return combine_days(day_moments(aligned)).filter(ok).select(
        *PAIR_KEY, (F.col("cov") / F.col("var2")).alias("beta"), _corr_expr().alias("corr")
    )


def correlation_report(corr: DataFrame, signed_shift: bool = False) -> DataFrame:
    """Report rows ``sec1, sec2, width, shift, corr``: width in seconds, shift unsigned.

    Dropping the sign means a non-zero lag can give two rows for one pair and
    width, one per direction; ``signed_shift`` keeps the sign instead.
    """
    shift = F.col("shift") if signed_shift else F.abs("shift")
    return corr.select(
        "sec1",
        "sec2",
        (F.col("width_ms") / 1000).cast("int").alias("width"),
        shift.cast("int").alias("shift"),
        "corr",
    )


# Correlations that are equal in exact arithmetic can differ in their last bits
# (1.0 against 0.9999999999999998), so orderings compare |corr| to 10 decimals
# and break the remaining ties explicitly.
ORDER_DECIMALS = 10


def strength(col: str = "corr") -> Column:
    """|corr| rounded for ordering."""
    return F.round(F.abs(col), ORDER_DECIMALS)


def report_order() -> list[Column]:
    """Published report order: sec1, sec2, width descending, shift, |corr|, then corr."""
    return [
        F.col("sec1").asc(),
        F.col("sec2").asc(),
        F.col("width").desc(),
        F.col("shift").asc(),
        strength().asc(),
        F.col("corr").asc(),
    ]


def sort_report(report: DataFrame) -> DataFrame:
    """Order a report by sec1, sec2, width descending, shift, then |corr| ascending."""
    return report.orderBy(*report_order())


def with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` (which must be a total order).

    A distributed range sort puts the rows in order across partitions; each
    row's position is its partition's offset plus its index in the partition.
    Only one count per partition reaches the offsets, so no task ever holds
    more than its own partition.
    """
    ranked = cut_lineage(
        df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    )
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the offsets table is as small as the partition count.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )


def strength_order() -> list[Column]:
    """Strongest first: |corr| descending, then sec1, sec2."""
    return [strength().desc(), F.col("sec1").asc(), F.col("sec2").asc()]


def rank_by_strength(corr: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Order pairs by absolute correlation, strongest first, with a ``position``.

    Ties are broken by sec1, sec2 and then ``extra`` columns; there is no
    limit, so ``.filter(position <= k)`` or ``limit(k)`` makes it a top-k.
    """
    order = strength_order() + [F.col(c).asc() for c in extra]
    return with_position(corr, order)


def top_by_strength(corr: DataFrame, k: int, extra: Sequence[str] = ("shift",)) -> DataFrame:
    """The ``k`` strongest rows by |corr| (ties by sec1, sec2, then ``extra``), with ``position``.

    Each task keeps its own top ``k`` before one merge, so only ``k`` rows per
    task move, whatever the input size.
    """
    order = strength_order() + [F.col(c).asc() for c in extra]
    top = corr.orderBy(*order).limit(k)
    return with_position(top, order)


def best_lag(corr: DataFrame) -> DataFrame:
    """Per pair and width, the signed shift of strongest correlation and who leads.

    Ties go to the smaller |shift|, then to the negative one. ``leader`` is
    ``sec2`` for a positive shift, ``sec1`` for a negative one and ``none`` at 0.
    Returns ``sec1, sec2, width_ms, best_shift, corr, leader``.
    """
    rank = F.struct(-strength(), F.abs("shift"), F.col("shift"))
    best = corr.groupBy("sec1", "sec2", "width_ms").agg(
        F.min_by(F.struct("shift", "corr"), rank).alias("b")
    )
    k = F.col("b.shift")
    return best.select(
        "sec1",
        "sec2",
        "width_ms",
        k.alias("best_shift"),
        F.col("b.corr").alias("corr"),
        F.when(k > 0, "sec2").when(k < 0, "sec1").otherwise("none").alias("leader"),
    )
