"""Sampled lead/lag correlation on a sparse feed: equal to brute force at fraction 1, close to it and stable when sampled."""

import datetime as dt
import os
import uuid

import numpy as np
import pandas as pd
import pytest

from builders import trades_frame
from tickframe.plans.trade_queries import approx_lagged_correlation

WIDTH = dt.timedelta(seconds=10)


@pytest.fixture(scope="module")
def feed(spark, scratch):
    """Made-up feed over 24 days: B repeats A's moves one bar later, C is independent; each skips a third of the bars."""
    rng = np.random.default_rng(3)
    rows, closes, deal = [], [], 0
    for day in range(24):
        start = dt.datetime(2024, 3, 1, 10) + dt.timedelta(days=day)
        a = np.cumsum(rng.normal(0, 1e-2, 200))
        paths = {"A": a, "B": np.r_[0.0, a[:-1]] + rng.normal(0, 1e-3, 200), "C": np.cumsum(rng.normal(0, 1e-2, 200))}
        for symbol, path in paths.items():
            for bar in np.flatnonzero(rng.random(200) < 2 / 3):
                at, price, deal = start + bar * WIDTH, float(100 * np.exp(path[bar])), deal + 1
                moment = (at + dt.timedelta(seconds=3)).strftime("%Y%m%d%H%M%S") + "000"
                rows.append((symbol, "F", moment, deal, price, 1, 0, "B", at))
                closes.append((symbol, at, price))
    tables = os.path.join(scratch, f"approx-{uuid.uuid4().hex[:8]}")
    trades_frame(spark, rows).write.parquet(os.path.join(tables, "trades.parquet"))
    return tables, pd.DataFrame(closes, columns=["symbol", "at", "price"])


def _brute_force(closes: pd.DataFrame) -> dict:
    """Returns between consecutive bars that both legs have, over nights and gaps."""
    series = {s: g.set_index("at")["price"] for s, g in closes.groupby("symbol")}
    out = {}
    for a, b in (("A", "B"), ("A", "C"), ("B", "C")):
        for k in range(-5, 6):
            moved = series[b].copy()
            moved.index = moved.index + k * WIDTH
            both = pd.concat([series[a], moved], axis=1, join="inner").sort_index()
            both = both[both.index.hour >= 10].pct_change().dropna()
            out[(a, b, k)] = (np.corrcoef(both.to_numpy().T)[0, 1], len(both))
    return out


def _estimate(spark, tables: str, fraction: float) -> dict:
    rows = approx_lagged_correlation(spark, tables, fraction=fraction).collect()
    return {(r.sec1, r.sec2, r.shift): (r.corr, r.n_returns) for r in rows}


def test_full_fraction_equals_brute_force(spark, feed):
    tables, closes = feed
    got, want = _estimate(spark, tables, 1.0), _brute_force(closes)
    assert set(got) == set(want)
    for key, (corr, n) in want.items():
        assert got[key][1] == n
        assert got[key][0] == pytest.approx(corr, abs=1e-9)


def test_sample_is_stable_and_close(spark, feed):
    tables, closes = feed
    got, want = _estimate(spark, tables, 0.5), _brute_force(closes)
    assert got == _estimate(spark, tables, 0.5)
    assert set(got) == set(want)
    for key, (corr, n) in got.items():
        assert 0 < n < want[key][1]
        assert abs(corr - want[key][0]) < 5 / np.sqrt(n)
    assert got[("A", "B", -1)][0] > 0.9
