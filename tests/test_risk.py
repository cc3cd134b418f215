"""Price series and risk jobs: SQL for the series and moments, NumPy for fits and tails."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.oracle import assert_same, duck_rows
from tidewater.operators import risk
from tidewater.plans import risk as plans

CASES = [
    (plans.price_series_filled, plans.PRICE_SERIES_FILLED_SQL),
    (plans.two_week_returns, plans.TWO_WEEK_RETURNS_SQL),
    (plans.factor_moments, plans.FACTOR_MOMENTS_SQL),
    (plans.return_density, plans.RETURN_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def _returns(base):
    _, rows = duck_rows(plans.TWO_WEEK_RETURNS_SQL, base)
    return rows


def test_factor_weights_match_numpy(spark, sf001):
    rows = _returns(sf001)
    factors = sorted({r[0] for r in rows if r[1] == "factor"})
    by_day = {}
    for sym, kind, day, ret in rows:
        if kind == "factor":
            by_day.setdefault(day, {})[sym] = ret
    days = {d: v for d, v in by_day.items() if len(v) == len(factors)}
    got = {}
    for r in plans.factor_weights(spark, sf001).collect():
        got.setdefault(r["symbol"], {})[r["term"]] = r["weight"]
    assert got
    stock = sorted(got)[0]
    pts = [(d, ret) for s, k, d, ret in rows if s == stock and d in days]
    x = np.array([[days[d][f] for f in factors] for d, _ in pts])
    feats = np.hstack([np.sign(x) * x ** 2, np.sign(x) * np.sqrt(np.abs(x)), x])
    design = np.hstack([np.ones((len(pts), 1)), feats])
    coef = np.linalg.lstsq(design, np.array([r for _, r in pts]), rcond=None)[0]
    assert np.allclose([got[stock]["intercept"]] + [got[stock][f"f{i}"]
                                                   for i in range(feats.shape[1])],
                       coef, rtol=1e-6, atol=1e-8)


def test_smallest_stats_exact(spark):
    vals = np.random.default_rng(5).normal(size=20_000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    v, t = risk.smallest_stats(df, "x", 1000, len(vals))
    s = np.sort(vals)
    assert v == s[999] and abs(t - s[:1000].mean()) < 1e-12


def test_historical_backtest_matches_numpy(spark, sf001):
    rows = _returns(sf001)
    stocks = {r[0] for r in rows if r[1] == "stock"}
    per_day = {}
    for s, k, d, ret in rows:
        if k == "stock":
            per_day.setdefault(d, []).append(ret)
    port = np.sort([sum(v) for v in per_day.values() if len(v) == len(stocks)])
    n = len(port)
    var = port[max(n // 20, 1) - 1]
    fails = int((port < var).sum())
    got = plans.historical_var_backtest(spark, sf001).first()
    assert got["days"] == n and got["failures"] == fails and abs(got["var"] - var) < 1e-9
    lr, p = risk.kupiec(n, fails, 0.05)
    assert abs(got["lr"] - lr) < 1e-9 and 0 <= got["p_value"] <= 1
    assert abs(risk.kupiec(100, 0, 0.05)[0] - (-2 * 100 * math.log(0.95))) < 1e-9


def test_monte_carlo_close_to_numpy(spark, sf001):
    mean, cov, w, b = plans._model(spark, sf001)
    got = plans.monte_carlo_var(spark, sf001, trials=400_000).first()
    x = np.random.default_rng(1).multivariate_normal(mean, cov, size=400_000)
    f = np.hstack([np.sign(x) * x ** 2, np.sign(x) * np.sqrt(np.abs(x)), x])
    r = np.sort(b + f @ w)
    m = len(r) // 20
    tol = 0.02 * r.std()
    assert abs(got["var"] - r[m - 1]) <= max(0.02 * abs(r[m - 1]), tol)
    assert abs(got["cvar"] - r[:m].mean()) <= max(0.02 * abs(r[:m].mean()), tol)


def test_bootstrap_interval_brackets_var(spark, sf001):
    got = plans.var_bootstrap_interval(spark, sf001, trials=200_000).first()
    point = plans.monte_carlo_var(spark, sf001, trials=200_000).first()["var"]
    assert got["low_position"] == 1 and got["high_position"] == 98
    assert got["low"] <= point <= got["high"]
