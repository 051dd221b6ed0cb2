"""Models against hand-computed cases and brute-force NumPy references."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from vitalspark.operators import naive_bayes
from vitalspark.operators.metrics import binary_metrics


def _frame(spark, X, y, names):
    rows = [(i, int(t), *[float(v) for v in x]) for i, (x, t) in enumerate(zip(X, y))]
    schema = "No long, Target int, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def test_metrics_case(spark):
    df = spark.createDataFrame(list(zip([1, 1, 0, 0, 0], [1, 0, 1, 0, 0])), "Target int, prediction int")
    r = binary_metrics(df).first()
    assert (r["n"], r["accuracy"], r["f1"], r["tn"], r["fp"], r["fn"], r["tp"]) == (5, 0.6, 0.5, 2, 1, 1, 1)


def test_f1_without_positives_is_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "Target int, prediction int")
    assert binary_metrics(df).first()["f1"] == 0.0


def _nb_reference(X, y, Xt):
    eps = 1e-9 * X.var(axis=0).max()
    out = []
    stats = {c: (np.mean(y == c), X[y == c].mean(0), X[y == c].var(0) + eps) for c in (0, 1)}
    for x in Xt:
        s = {c: math.log(p) + float(np.sum(-0.5 * np.log(2 * math.pi * v) - (x - m) ** 2 / (2 * v)))
             for c, (p, m, v) in stats.items()}
        out.append(1 if s[1] > s[0] else 0)
    return out


def test_naive_bayes_matches_numpy(spark):
    rng = np.random.default_rng(3)
    X = np.round(rng.normal(size=(60, 3)) * 2, 1)
    y = (X[:, 0] + rng.normal(size=60) > 0).astype(int)
    df = _frame(spark, X, y, ["a", "b", "c"])
    model = naive_bayes.fit(df, ["a", "b", "c"])
    got = [r["prediction"] for r in naive_bayes.predict(df, model, ["a", "b", "c"]).orderBy("No").collect()]
    assert got == _nb_reference(X, y, X)
    table = {(r["Target"], r["feature"]): r for r in naive_bayes.model_table(model, ["a", "b", "c"]).collect()}
    assert math.isclose(table[(1, "b")]["mean"], X[y == 1, 1].mean())
    assert math.isclose(table[(0, "c")]["var"], X[y == 0, 2].var() + 1e-9 * X.var(axis=0).max())


def _best_split(X, y, feats):
    best = None
    for f in feats:
        vals = np.unique(X[:, f])
        for a, b in zip(vals[:-1], vals[1:]):
            t = (a + b) / 2
            left = X[:, f] <= t
            g = 0.0
            for side in (left, ~left):
                n = side.sum()
                p1 = y[side].mean()
                g += n * (1 - p1 ** 2 - (1 - p1) ** 2)
            cand = (round(g / len(y), 12), f, t)
            best = cand if best is None or cand < best else best
    return best


def _tree_reference(X, y, depth=0, node=1, out=None):
    out = {} if out is None else out
    n, n1 = len(y), int(y.sum())
    split = None
    if depth < 2 and 0 < n1 < n:
        split = _best_split(X, y, range(X.shape[1]))
    out[node] = (n, n1, None if split is None else (split[1], split[2]))
    if split is not None:
        left = X[:, split[1]] <= split[2]
        _tree_reference(X[left], y[left], depth + 1, 2 * node, out)
        _tree_reference(X[~left], y[~left], depth + 1, 2 * node + 1, out)
    return out


def plain_descent(X, y, updates, decay=-0.75, step=0.1, tol=1e-7):
    """The update rule as a plain loop."""
    phi = np.column_stack([np.ones(len(X)), X])
    w = np.zeros(phi.shape[1])
    for i in range(1, updates + 1):
        change = step * (phi.T @ (1 / (1 + np.exp(-phi @ w)) - y) + decay * w) / len(y)
        w = w - change
        if np.linalg.norm(change) < tol:
            break
    return w, i
