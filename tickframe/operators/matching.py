"""Matched bars of all pairs within one stretch of a day, as arrays.

These are the steps that a task runs for each stretch of
:func:`tickframe.operators.correlation.align_pairs`. A stretch is held as one
price per series and bar start, and the matches of many pairs are worked out at
once, so memory follows the bars of a stretch and not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Prices compared at once, so that the arrays in work stay in a core's cache.
BLOCK = 65_536


class Matches(NamedTuple):
    """Matched bars of one first leg with several second legs; the arrays ``at``, ``p1``, ``p2`` hold one series after the other."""

    sec1: int
    sec2: np.ndarray
    shift: np.ndarray
    counts: np.ndarray
    at: np.ndarray
    p1: np.ndarray
    p2: np.ndarray


def _grid(row: np.ndarray, at: np.ndarray, close: np.ndarray, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    prices, there = np.zeros(shape), np.zeros(shape, bool)
    prices[row, at], there[row, at] = close, True
    return prices, there


def matches(legs: pa.Table) -> tuple[pa.Array, Iterator[Matches]]:
    """The symbols in order, and the matches of every two of them, which name symbols by their place in that order."""
    coded = legs.column("symbol").combine_chunks().dictionary_encode()
    names = coded.dictionary.to_pylist()
    order = sorted(range(len(names)), key=names.__getitem__)
    in_order = pa.array([names[i] for i in order], pa.string())
    symbol = np.argsort(order)[coded.indices.to_numpy()]
    at, close = (legs.column(c).to_numpy() for c in ("at", "close"))
    moves = legs.column("shifts").combine_chunks().dictionary_encode()
    lists = [np.array(text.split(), int) for text in moves.dictionary.to_pylist()]
    listed = moves.indices.fill_null(-1).to_numpy()
    one, two = listed < 0, listed >= 0
    if not one.any() or not two.any():
        return in_order, iter(())
    length = int(at[one].max()) + 1
    first, first_there = _grid(symbol[one], at[one], close[one], (len(names), length))
    # The second leg has one row of prices for each symbol and list of shifts. Shifted series are that row read from another place.
    least, most = min(int(ks.min()) for ks in lists), max(int(ks.max()) for ks in lists)
    begin = min(int(at[two].min()), -most)
    width = max(int(at[two].max()), length - 1 - least) - begin + 1
    rows, row = np.unique(symbol[two] * len(lists) + listed[two], return_inverse=True)
    second, second_there = (grid.ravel() for grid in _grid(row, at[two] - begin, close[two], (len(rows), width)))
    series = [(r // len(lists), k, i * width - begin - k) for i, r in enumerate(rows.tolist()) for k in lists[r % len(lists)].tolist()]
    sec2, shift, place = np.array(sorted(series)).T

    def pairs() -> Iterator[Matches]:
        for sec1 in range(len(names)):
            starts = np.flatnonzero(first_there[sec1])
            later = int(np.searchsorted(sec2, sec1 + 1))
            step = max(1, BLOCK // max(1, len(starts)))
            for low in range(later, len(sec2) if len(starts) else later, step):
                cells = place[low : low + step, None] + starts
                there = second_there.take(cells)
                counts = np.count_nonzero(there, axis=1)
                some = counts > 0
                found = np.flatnonzero(there)
                at = np.tile(starts, len(cells)).take(found)
                yield Matches(
                    sec1,
                    sec2[low : low + step][some],
                    shift[low : low + step][some],
                    counts[some],
                    at,
                    first[sec1].take(at),
                    second.take(cells.ravel().take(found)),
                )

    return in_order, pairs()


def changes(found: Matches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a matched bar has a return, and the returns of both legs there; none follows a price of zero."""
    defined = np.ones(len(found.p1), bool)
    defined[np.cumsum(found.counts) - found.counts] = False
    defined[1:] &= (found.p1[:-1] != 0) & (found.p2[:-1] != 0)
    now = np.flatnonzero(defined)
    with np.errstate(all="ignore"):
        r1, r2 = ((p[now] - p[now - 1]) / p[now - 1] for p in (found.p1, found.p2))
    return defined, r1, r2


def moments(found: Matches) -> dict[str, np.ndarray]:
    """Number of returns, means, covariance and variances of each series, with its first and last matched bar."""
    first = np.cumsum(found.counts) - found.counts
    last = first + found.counts - 1
    defined, r1, r2 = changes(found)
    n = np.add.reduceat(defined, first, dtype=np.int64)
    out = {"n": n, "opened": found.at[first]}
    for leg, prices in (("1", found.p1), ("2", found.p2)):
        out[f"open{leg}"], out[f"close{leg}"] = prices[first], prices[last]
    some = n > 0
    size = n[some]
    start = np.cumsum(size) - size

    def mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, start) / size if len(size) else np.zeros(0)

    def spread(part: np.ndarray) -> np.ndarray:
        whole = np.full(len(n), np.nan)
        whole[some] = part
        return whole

    with np.errstate(all="ignore"):
        for leg, r in (("1", r1), ("2", r2)):
            # Taken about the first return, equal returns have a variance of exactly zero.
            about = r[start]
            r -= np.repeat(about, size)
            rest = mean(r)
            r -= np.repeat(rest, size)
            out[f"mean{leg}"], out[f"var{leg}"] = spread(about + rest), spread(mean(r * r))
        out["cov"] = spread(mean(r1 * r2))
    return out
