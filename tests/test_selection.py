"""Mutual information against a brute-force all-pairs computation, and top-k selection."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from vitalspark.functions.columns import digamma_scalar
from vitalspark.operators.folds import split_rows, stratified_folds
from vitalspark.operators.mutual_info import mutual_information
from vitalspark.operators.selection import select_k_best


def _mi_reference(keys, x, y, name, seed=0):
    keys, x, y = np.asarray(keys), np.asarray(x, float), np.asarray(y)
    counts = {c: int((y == c).sum()) for c in set(y.tolist())}
    keep = np.array([counts[c] >= 2 for c in y])
    keys, x, y = keys[keep], x[keep], y[keep]
    n = len(x)
    sd = x.std()
    if sd == 0:
        return 0.0
    z = (x - x.mean()) / sd
    h = [int(hashlib.md5(f"{seed}:{name}:{k}".encode()).hexdigest()[:7], 16) for k in keys]
    v = np.array([int(round(zz * 1e6)) * (1 << 28) + hh for zz, hh in zip(z, h)], dtype=object)
    total = digamma_scalar(n)
    acc_k = acc_nc = acc_m = 0.0
    for i in range(n):
        same = [abs(v[i] - v[j]) for j in range(n) if j != i and y[j] == y[i]]
        nc = len(same) + 1
        k = min(3, nc - 1)
        d = sorted(same)[k - 1]
        m = sum(1 for j in range(n) if abs(v[i] - v[j]) < d)
        acc_k += digamma_scalar(k)
        acc_nc += digamma_scalar(nc)
        acc_m += digamma_scalar(max(m, 1))
    return max(0.0, total + (acc_k - acc_nc - acc_m) / n)


def test_mutual_information_matches_all_pairs(spark):
    rng = np.random.default_rng(11)
    n = 70
    y = rng.integers(0, 2, size=n)
    cont = np.round(rng.normal(size=n) + y, 2)
    tied = rng.integers(0, 3, size=n).astype(float)
    const = np.ones(n)
    keys = rng.choice(10**8, size=n, replace=False)
    rows = [(int(k), int(t), float(a), float(b), float(c)) for k, t, a, b, c in zip(keys, y, cont, tied, const)]
    df = spark.createDataFrame(rows, "No long, Target int, cont double, tied double, const double")
    got = {r["feature"]: r["score"] for r in mutual_information(df, ["cont", "tied", "const"]).collect()}
    for name, col in (("cont", cont), ("tied", tied), ("const", const)):
        assert math.isclose(got[name], _mi_reference(keys, col, y, name), abs_tol=1e-9), name


def test_selection_tie_favours_later_column(spark):
    scores = spark.createDataFrame([("a", 1, 0.5), ("b", 2, 0.0), ("c", 3, 0.0)], "feature string, position int, score double")
    picked = sorted(r["feature"] for r in select_k_best(scores, [2]).collect())
    assert picked == ["a", "c"]


def test_selections_are_nested(spark):
    scores = spark.createDataFrame([(f"f{i}", i, s) for i, s in enumerate([0.1, 0.3, 0.3, 0.0, 0.2], 1)],
                                   "feature string, position int, score double")
    sel = select_k_best(scores, range(1, 6)).collect()
    sets = {k: {r["feature"] for r in sel if r["k"] == k} for k in range(1, 6)}
    assert all(sets[k] <= sets[k + 1] for k in range(1, 5))


def test_folds_partition_and_balance(spark):
    rows = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1, 203)], "No long, Target int")
    folds = stratified_folds(rows.repartition(7), repeats=3, n_folds=5).collect()
    again = stratified_folds(rows.orderBy("No").coalesce(1), repeats=3, n_folds=5).collect()
    assert sorted(map(tuple, folds)) == sorted(map(tuple, again))
    for r in range(3):
        mine = [f for f in folds if f["repeat"] == r]
        assert len(mine) == 202 and len({f["No"] for f in mine}) == 202
        for c in (0, 1):
            sizes = [sum(1 for f in mine if f["Target"] == c and f["fold"] == k) for k in range(5)]
            assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    splits = split_rows(spark.createDataFrame(folds)).collect()
    tests = [s for s in splits if s["role"] == "test"]
    assert len(splits) == 5 * len(folds) and len(tests) == len(folds)


def test_sliced_and_window_mutual_information_agree(spark, monkeypatch):
    from vitalspark.operators import mutual_info
    rng = np.random.default_rng(21)
    rows = [(int(k), int(t), float(a), float(b)) for k, t, a, b in
            zip(rng.choice(10**8, 90, replace=False), rng.integers(0, 2, 90),
                np.round(rng.normal(size=90), 1), rng.integers(0, 4, 90))]
    df = spark.createDataFrame(rows, "No long, Target int, a double, b double")
    window = {r["feature"]: r["score"] for r in mutual_information(df, ["a", "b"]).collect()}
    monkeypatch.setattr(mutual_info, "WINDOW_ROWS_BOUND", 0)
    sliced = {r["feature"]: r["score"] for r in mutual_information(df, ["a", "b"]).collect()}
    assert window.keys() == sliced.keys()
    assert all(math.isclose(window[f], sliced[f], abs_tol=1e-12) for f in window)


def test_splits_are_scored_from_one_copy_of_the_rows(spark, monkeypatch):
    from vitalspark.operators import mutual_info
    from vitalspark.plans.validation import Folds, split_scores
    rng = np.random.default_rng(5)
    rows = [(int(k), int(t), float(a), float(b)) for k, t, a, b in
            zip(rng.choice(10**8, 60, replace=False), rng.integers(0, 2, 60), rng.normal(size=60), rng.integers(0, 3, 60))]
    df = spark.createDataFrame(rows, "No long, Target int, a double, b double")
    folds = Folds(df, stratified_folds(df, repeats=2))
    held = {(r["repeat"], r["No"]): r["fold"] for r in folds.assignment.collect()}
    got = {(r["repeat"], r["fold"], r["feature"]): r["score"] for r in split_scores(folds, ["a", "b"]).collect()}
    assert len(got) == 20
    for (repeat, fold, name), score in got.items():
        keys, y, *xs = zip(*[r for r in rows if held[repeat, r[0]] != fold])
        assert math.isclose(score, _mi_reference(keys, xs["ab".index(name)], y, name), abs_tol=1e-9)
    assert folds.tagged().count() == 60
    monkeypatch.setattr(mutual_info, "WINDOW_ROWS_BOUND", 0)
    sliced = {(r["repeat"], r["fold"], r["feature"]): r["score"] for r in split_scores(folds, ["a"]).collect()}
    assert len(sliced) == 10 and all(math.isclose(got[k], v, abs_tol=1e-12) for k, v in sliced.items())


def test_rows_of_one_key_share_their_counts(spark):
    rows = [(k, i % 2, float(i * i % 17) + 20 * (i % 2)) for i, k in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 1, 2, None, None])]
    df = spark.createDataFrame(rows, "No long, Target int, a double")
    x = np.array([r[2] for r in rows])
    v = [int(round(z * 1e6)) * (1 << 28) + int(hashlib.md5(":".join(["0", "a"] + [str(k)] * (k is not None)).encode()).hexdigest()[:7], 16)
         for z, (k, *_) in zip((x - x.mean()) / x.std(), rows)]
    counts = {}
    for i, (k, y, _) in enumerate(rows):
        d = sorted(abs(v[i] - v[j]) for j in range(12) if j != i and rows[j][1] == y)[2]
        # A copy with the same value has no distance; the row itself then doesn't count either.
        counts[k] = counts.get(k, 0) + sum(abs(v[i] - w) < d for w in v)
    mean = np.mean([digamma_scalar(max(counts[k], 1)) for k, *_ in rows if k is not None])
    expected = max(0.0, digamma_scalar(12) + digamma_scalar(3) - digamma_scalar(6) - mean)
    assert expected > 0.1 and math.isclose(mutual_information(df, ["a"]).first()["score"], expected, abs_tol=1e-9)
