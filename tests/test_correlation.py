import datetime as dt
import random

import pytest

from builders import at, ticks_frame
from tickframe.operators.bars import close_bars
from tickframe.operators.correlation import (
    align_pairs,
    combine_days,
    day_moments,
    matched_bars,
    pair_returns,
    same_bar_pairs,
    shift_bars,
    signed_shifts,
)

CELLS = {
    "A": [None, 100, 110, 88, None, 66, 132],
    "B": [50, 55, 44, 66, 33, 66, 60],
    "C": [None, 7, 7, 7, 7, 7, 7],
    "D": [None, 1, 2, None, None, None, None],
}
SECONDS = [(9, 59, 59), (10, 0, 0), (10, 0, 1), (10, 0, 2), (10, 0, 3), (10, 0, 4), (10, 0, 5)]


@pytest.fixture()
def lead_lag_ticks(spark):
    rows, deal = [], 0
    for sym, prices in CELLS.items():
        for (h, m, s), p in zip(SECONDS, prices):
            if p is not None:
                deal += 1
                rows.append((sym, at("20110111", h, m, s), deal, float(p)))
    return ticks_frame(spark, rows)


def test_repeated_shifts_are_merged():
    assert signed_shifts([1, 1, -1, 0]) == [-1, 0, 1]


def test_shift_never_crosses_midnight(spark):
    rows = [("A", at("20110111", 23, 59, 59), 1, 1.0), ("A", at("20110112", 0, 0, 0), 2, 2.0)]
    from tickframe.operators.bars import close_bars
    from tickframe.operators.correlation import shift_bars

    moved = shift_bars(close_bars(ticks_frame(spark, rows), [1000]), [0, 1]).collect()
    assert all(r.shifted_start.date() == r.bar_start.date() for r in moved)
    assert len(moved) == 4


def test_three_digit_session_bound(lead_lag_ticks):
    from tickframe.functions import hhmm_to_ms

    assert hhmm_to_ms(930) == 9 * 3_600_000 + 30 * 60_000
    assert hhmm_to_ms(2400) == 86_400_000
    with pytest.raises(ValueError):
        hhmm_to_ms(975)


@pytest.mark.parametrize("widths", [[1000, 5000, 10_000], [2000, 3000]])
def test_close_bars_of_several_widths_equal_those_of_each(spark, widths):
    start = dt.datetime(2024, 1, 2, 10)
    rows = [(s, start + dt.timedelta(milliseconds=700 * i), i, float(i * i % 17)) for i in range(60) for s in "AB"]
    ticks = ticks_frame(spark, rows)
    single = [tuple(r) for w in widths for r in close_bars(ticks, [w]).collect()]
    assert sorted(map(tuple, close_bars(ticks, widths).collect())) == sorted(single)


def test_pair_returns_by_hand(spark):
    """A rises by 10%, B falls by 50% over the gap at the second bar; the next day opens from the last matched bar."""
    prices = {"A": [(0, 100.0), (1, 50.0), (2, 110.0), (86_400, 55.0), (86_401, 0.0), (86_402, 7.0)], "B": [(0, 8.0), (2, 4.0), (86_400, 5.0), (86_401, 5.0), (86_402, 6.0)]}
    start = at("20110111", 10, 0)
    rows = [(s, start + dt.timedelta(seconds=t), i, p) for s, ps in prices.items() for i, (t, p) in enumerate(ps)]
    bars = close_bars(ticks_frame(spark, rows), (1000,))
    got = sorted((r.bar_start, r.r1, r.r2) for r in pair_returns(same_bar_pairs(bars)).collect())
    want = [(2, 0.1, -0.5), (86_400, -0.5, 0.25), (86_401, -1.0, 0.0)]  # nothing follows a price of zero
    assert [t for t, *_ in got] == [start + dt.timedelta(seconds=t) for t, *_ in want]
    assert [r for _, *rs in got for r in rs] == pytest.approx([r for _, *rs in want for r in rs])


def test_pairs_are_exchanged_as_moments_not_as_rows(spark):
    """Pairs are matched and reduced where their bars lie: between the two, nothing is shuffled."""
    start = at("20110111", 10, 0)
    rows = [(s, start + dt.timedelta(seconds=t), t, float(t * t % 7 + i + 1)) for i, s in enumerate("AB") for t in range(0, 1200, 1 + i)]
    bars = close_bars(ticks_frame(spark, rows), (1000,)).localCheckpoint()
    days = day_moments(align_pairs(bars, shift_bars(bars, (0, 1))))
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert days.count() == 3  # one stretch for each shift
    assert {r["shift"]: r.n_returns for r in combine_days(days).collect()} == {-1: 598, 0: 599, 1: 599}


def test_matched_bars_are_neither_listed_nor_sorted(spark):
    """Moments come straight from the bars of a stretch; rows of single matches would outgrow any disk."""
    rows = [(s, at("20110111", 10, 0, t), t, float(t + 1)) for s in "AB" for t in range(5)]
    bars = close_bars(ticks_frame(spark, rows), (1000,)).localCheckpoint()
    plan = day_moments(align_pairs(bars, shift_bars(bars, (0, 1))))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Generate inline" not in plan


def test_returns_of_sparse_series_equal_those_taken_pair_by_pair(spark):
    start, draw = at("20110111", 10, 0), random.Random(5)
    closes = {s: {t: float(draw.randrange(4)) for t in range(1500) if draw.random() < share} for s, share in (("A", 0.9), ("Z", 0.3), ("a", 0.02))}
    rows = [(s, start + dt.timedelta(seconds=t), t, p) for s, ps in closes.items() for t, p in ps.items()]
    bars = close_bars(ticks_frame(spark, rows), (1000,)).localCheckpoint()
    want = {}
    for one, two in (("A", "Z"), ("A", "a"), ("Z", "a")):
        for k in (-1, 0, 1):
            both = [(t, closes[one][t], closes[two][t - k]) for t in sorted(closes[one]) if t - k in closes[two]]
            for (_, q1, q2), (t, p1, p2) in zip(both, both[1:]):
                if q1 and q2:
                    want[one, two, k, start + dt.timedelta(seconds=t)] = ((p1 - q1) / q1, (p2 - q2) / q2)
    got = pair_returns(align_pairs(bars, shift_bars(bars, (0, 1)))).collect()
    assert {(r.sec1, r.sec2, r.shift, r.bar_start): (r.r1, r.r2) for r in got} == want and len(got) == len(want)


def test_a_bar_is_exchanged_once_for_each_leg_whatever_its_shifts(spark):
    """Nine bars lie within one stretch; the tenth moves into the next one as well, which begins at 11:22:40."""
    rows = [(s, at("20110111", 11, 22, t), t, float(t + 1)) for s in "AB" for t in (*range(9), 37)]
    bars = close_bars(ticks_frame(spark, rows), (1000,)).localCheckpoint()
    legs = align_pairs(bars, shift_bars(bars, range(6), listed=False))
    assert legs.filter("shifts IS NULL").count() == 20 and legs.filter("shifts IS NOT NULL").count() == 22


def test_pairs_are_matched_across_stretches_in_both_forms_of_shifted_bars(spark):
    start, draw = at("20110111", 11, 20), random.Random(7)
    closes = {s: {t: float(draw.randrange(1, 9)) for t in range(320) if draw.random() < 0.6} for s in "ABC"}
    rows = [(s, start + dt.timedelta(seconds=t), t, p) for s, ps in closes.items() for t, p in ps.items()]
    bars = close_bars(ticks_frame(spark, rows), (1000,)).localCheckpoint()
    want = {(a, b, k, start + dt.timedelta(seconds=t), p, closes[b][t - k])
            for a, b in ("AB", "AC", "BC") for k in (-3, 0, 3) for t, p in closes[a].items() if t - k in closes[b]}
    for listed in (True, False):
        aligned = align_pairs(bars, shift_bars(bars, (0, 3), listed=listed))
        got = [(r.sec1, r.sec2, r["shift"], r.bar_start, r.p1, r.p2) for r in matched_bars(aligned).collect()]
        assert set(got) == want and len(got) == len(want)
        assert pair_returns(aligned).count() == len(want) - 9  # all but the first of each series
