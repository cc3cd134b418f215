"""Linkage and connection jobs: SQL for aggregates, NumPy for encodings and model optima."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import duck_rows
from tidewater.plans import linkage


def _linkage_matrix(base):
    cols = ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END"
                     for c in linkage.COMPARISONS)
    _, rows = duck_rows(f"SELECT is_match::DOUBLE, {cols} FROM linkage_pairs "
                        "WHERE is_match IS NOT NULL", base)
    a = np.array(rows, dtype=float)
    return a[:, 1:], a[:, 0]


def _newton_logistic(x, y, reg):
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    pen = np.full(d + 1, 2 * reg)
    pen[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) / n + pen * w
        hess = (xb * (p * (1 - p))[:, None]).T @ xb / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_coefficients_match_newton(spark, sf001):
    x, y = _linkage_matrix(sf001)
    want = _newton_logistic(x, y, linkage.L2)
    got = {r["term"]: (r["coefficient"], r["train_auc"])
           for r in linkage.linkage_logistic_model(spark, sf001).collect()}
    names = linkage.COMPARISONS + ["intercept"]
    for name, w in zip(names, want):
        c = got[name][0]
        assert abs(c - w) <= max(1e-3 * abs(w), 1e-4), (name, c, w)
    assert 0.5 < got["intercept"][1] <= 1.0


def test_linear_svm_margins_near_optimum(spark, sf001):
    x, y = _linkage_matrix(sf001)
    rows = linkage.linkage_linear_svm(spark, sf001).collect()
    assert len(rows) == len(y)
    assert all(r["prediction"] == int(r["margin"] > 0) for r in rows)
    ys = 2 * y - 1
    margins = np.array([r["margin"] for r in rows])
    xb = np.hstack([x, np.ones((len(y), 1))])
    w = np.linalg.lstsq(xb, margins, rcond=None)[0]

    def objective(v):
        return np.maximum(0, 1 - ys * (xb @ v)).mean() + linkage.L2 * float(v[:-1] @ v[:-1])

    best = objective(w)
    assert best < objective(np.zeros_like(w))
    rng = np.random.default_rng(3)
    for _ in range(50):
        step = rng.normal(size=w.shape) * 1e-2
        assert objective(w + step) > best - 1e-6
