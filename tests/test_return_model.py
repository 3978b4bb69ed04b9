"""Lead/lag return model: held-out accuracy on a planted lead and a dense brute-force ridge fit."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import ticks_frame
from tickframe.operators.return_model import (
    bar_returns,
    design_entries,
    fit_lead_lag,
    score_lead_lag,
    session_bars,
    strongest_leader,
)
from tickframe.plans.model_queries import lead_lag_model, split_days

DAYS = ["20240102", "20240103", "20240104", "20240105", "20240108"]
BARS = 90
WIDTH = 10_000


def _planted(seed: int = 7):
    """Made-up prices: F follows L's return of the previous bar with beta 0.8; N is independent.

    Returns the tick rows and the log returns per (symbol, day, bar).
    """
    rng = np.random.default_rng(seed)
    rows, rets, deal = [], {}, 0
    for day in DAYS:
        base = dt.datetime.strptime(day, "%Y%m%d").replace(hour=10)
        price = {"L": 100.0, "F": 50.0, "N": 20.0}
        r_l = rng.normal(0, 1e-3, BARS)
        r_f = np.r_[0.0, 0.8 * r_l[:-1]] + rng.normal(0, 2e-5, BARS)
        r_n = rng.normal(0, 1e-3, BARS)
        for b in range(BARS):
            t = base + dt.timedelta(milliseconds=b * WIDTH + 1500)
            for sym, r in (("L", r_l[b]), ("F", r_f[b]), ("N", r_n[b])):
                if b > 0:
                    price[sym] *= math.exp(r)
                    rets[(sym, day, b)] = math.log(price[sym]) - math.log(prev[sym])
                deal += 1
                # an earlier trade in the same bar that the close must ignore
                rows.append((sym, t - dt.timedelta(milliseconds=500), deal, price[sym] * 1.5))
                deal += 1
                rows.append((sym, t, deal, price[sym]))
            prev = dict(price)
    return rows, rets


@pytest.fixture(scope="module")
def planted(spark):
    rows, rets = _planted()
    return ticks_frame(spark, rows), rets


def test_split_days_holds_out_the_latest():
    days = [dt.date(2024, 1, d) for d in (5, 2, 3, 4, 8)]
    train, test = split_days(days)
    assert train == [dt.date(2024, 1, d) for d in (2, 3, 4, 5)] and test == [dt.date(2024, 1, 8)]
    assert split_days(days[:1]) == ([dt.date(2024, 1, 5)], [])


def test_planted_lead_is_found_and_predicts_held_out_days(planted):
    ticks, _ = planted
    report = {r.symbol: r for r in lead_lag_model(ticks).collect()}
    assert set(report) == {"F", "L", "N"}
    f = report["F"]
    assert (f.top_leader, f.top_lag) == ("L", 1)
    assert f.top_beta == pytest.approx(0.8, abs=0.02)
    assert f.test_r2 > 0.95 and f.test_rmse < 0.2 * f.zero_rmse
    assert report["L"].test_r2 < 0.1 and report["N"].test_r2 < 0.1
    assert f.features == 6 and f.train_rows == 4 * 2880 and f.test_rows == 2880


@pytest.mark.parametrize("block", [1024, 3])
def test_fit_matches_dense_ridge(spark, planted, block):
    ticks, rets = planted
    ridge, lags, symbols = 0.01, 2, ["F", "L", "N"]
    train_days = DAYS[:3]
    per_day = session_bars(WIDTH, (1000, 1800))
    assert per_day == 2880
    entries = design_entries(bar_returns(ticks, WIDTH), WIDTH, lags)
    train = entries.filter("to_date(t) < date'2024-01-05'")
    fit = fit_lead_lag(spark, train, symbols, lags, per_day * len(train_days), ridge, block)
    got = {(r.target, r.symbol, r.lag): r.beta for r in fit.coefficients.collect()}
    icpt = {r.target: r.intercept for r in fit.intercepts.collect()}

    # Dense design over every session bar of the training days, built from the generator's returns.
    def r(sym, day, b):
        return rets.get((sym, day, b), 0.0)

    feats = [(s, k) for s in symbols for k in range(1, lags + 1)]
    x = np.array([[r(s, d, b - k) for s, k in feats] for d in train_days for b in range(per_day)])
    for target in symbols:
        y = np.array([r(target, d, b) for d in train_days for b in range(per_day)])
        keep = [i for i, (s, _) in enumerate(feats) if s != target]
        xs = x[:, keep]
        xc, yc = xs - xs.mean(0), y - y.mean()
        cov_full = (x - x.mean(0)).T @ (x - x.mean(0)) / len(y)
        lam = ridge * np.mean(np.diag(cov_full))
        beta = np.linalg.solve(xc.T @ xc / len(y) + lam * np.eye(len(keep)), xc.T @ yc / len(y))
        for j, i in enumerate(keep):
            s, k = feats[i]
            assert got.get((target, s, k), 0.0) == pytest.approx(beta[j], rel=1e-6, abs=1e-12)
        assert icpt[target] == pytest.approx(y.mean() - xs.mean(0) @ beta, rel=1e-6, abs=1e-12)
        assert not any(key[0] == target and key[1] == target for key in got)

    # Held-out error of the sparse scoring equals the dense computation.
    test_days = DAYS[3:]
    scores = {r.symbol: r for r in score_lead_lag(fit, entries.filter("to_date(t) >= date'2024-01-05'"), per_day * 2).collect()}
    xt = np.array([[r(s, d, b - k) for s, k in feats] for d in test_days for b in range(per_day)])
    for target in symbols:
        yt = np.array([r(target, d, b) for d in test_days for b in range(per_day)])
        b = np.array([got.get((target, s, k), 0.0) for s, k in feats])
        pred = icpt[target] + xt @ b
        assert scores[target].test_rmse == pytest.approx(math.sqrt(np.mean((yt - pred) ** 2)), rel=1e-6)
        assert scores[target].zero_rmse == pytest.approx(math.sqrt(np.mean(yt**2)), rel=1e-9)
        sst = np.sum((yt - yt.mean()) ** 2)
        assert scores[target].test_r2 == pytest.approx(1 - np.sum((yt - pred) ** 2) / sst, rel=1e-6)


def test_symbols_without_returns_get_a_row(spark):
    # Made-up ticks: one symbol trades once a day, so it never has a return.
    rows = [("Q", dt.datetime(2024, 1, d, 11), d, 5.0) for d in (2, 3)]
    rows += [("P", dt.datetime(2024, 1, d, 11, 0, s), 10 * d + s, 5.0 + s) for d in (2, 3) for s in range(3)]
    report = {r.symbol: r for r in lead_lag_model(ticks_frame(spark, rows)).collect()}
    assert set(report) == {"P", "Q"}
    assert report["Q"].zero_rmse == 0.0 and report["Q"].test_r2 is None


def test_more_than_a_thousand_symbols(spark):
    # Made-up returns: each odd symbol repeats half of its left neighbour's last return.
    rng = np.random.default_rng(3)
    symbols = [f"S{i:04d}" for i in range(1100)]
    start, rows = dt.datetime(2024, 1, 2, 11), []
    for i in range(0, len(symbols), 2):
        for b in rng.choice(300, 12, replace=False) * 2:
            ret = float(rng.choice([-1, 1])) * 1e-3
            rows.append((symbols[i], start + dt.timedelta(seconds=10 * int(b)), ret))
            rows.append((symbols[i + 1], start + dt.timedelta(seconds=10 * int(b) + 10), ret / 2))
    returns = spark.createDataFrame(rows, "symbol string, bar_start timestamp_ntz, ret double")
    lags, n, ridge = 3, 20_000, 0.01
    fit = fit_lead_lag(spark, design_entries(returns, WIDTH, lags), symbols, lags, n, ridge)
    assert fit.intercepts.count() == len(symbols)
    best = {r.symbol: r for r in strongest_leader(fit.coefficients).collect()}
    for i in range(1, len(symbols), 2):
        assert (best[symbols[i]].top_leader, best[symbols[i]].top_lag) == (symbols[i - 1], 1)

    # Dense design over the bars that hold a return; all other rows are zero.
    x, y = np.zeros((610, len(symbols) * lags)), np.zeros((610, len(symbols)))
    for symbol, at, ret in rows:
        bar, place = int((at - start).total_seconds()) // 10, int(symbol[1:])
        y[bar, place] = ret
        for k in range(1, lags + 1):
            x[bar + k, place * lags + k - 1] = ret
    mean = x.sum(0) / n
    cov = x.T @ x / n - np.outer(mean, mean)
    cov += ridge * np.mean(np.diag(cov)) * np.eye(len(cov))
    for target in (1, 700):
        keep = np.flatnonzero(np.arange(len(cov)) // lags != target)
        cxy = x.T @ y[:, target] / n - mean * y[:, target].sum() / n
        beta = np.zeros(len(cov))
        beta[keep] = np.linalg.solve(cov[np.ix_(keep, keep)], cxy[keep])
        got = np.zeros(len(cov))
        for r in fit.coefficients.filter(F.col("target") == symbols[target]).collect():
            got[int(r.symbol[1:]) * lags + r.lag - 1] = r.beta
        np.testing.assert_allclose(got, beta, rtol=1e-6, atol=1e-9)
