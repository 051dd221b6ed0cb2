"""Cross-validation shortcuts against direct per-split computations."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tests.compare import same_rows
from vitalspark.operators import naive_bayes
from vitalspark.operators.folds import split_rows, stratified_folds
from vitalspark.plans.validation import  folds_of

NAMES = ["a", "b", "c"]


def _rows(spark, n=150, seed=2):
    rng = np.random.default_rng(seed)
    X = np.round(rng.normal(size=(n, 3)), 2)
    y = (X[:, 0] + 0.5 * X[:, 2] + rng.normal(size=n) > 0).astype(int)
    data = [(int(i), int(t), *map(float, x)) for i, (x, t) in enumerate(zip(X, y))]
    return spark.createDataFrame(data, "No long, Target int, a double, b double, c double")


def test_complement_statistics_equal_direct_fits(spark):
    rows = _rows(spark)
    folds = stratified_folds(rows, repeats=2, n_folds=3)
    assigned = folds.select("repeat", "fold", "No").join(rows, "No")
    train = (split_rows(folds, n_folds=3).where("role = 'train'").select("repeat", "fold", "No").join(rows, "No"))
    fast = naive_bayes.complement_statistics(assigned, NAMES)
    direct = naive_bayes.class_statistics(train, NAMES, by=["repeat", "fold"])
    cols = fast.columns
    same_rows([tuple(r) for r in fast.select(cols).collect()],
              [tuple(r) for r in direct.select(cols).collect()], rel=1e-9, abs_=1e-12)


def test_folds_are_kept_with_the_rows(spark):
    rows = _rows(spark)
    folds = folds_of(rows.withColumnRenamed("a", "x"), repeats=3)
    held = sorted(map(tuple, folds.assignment.select("repeat", "No", "fold").collect()))
    for r in range(3):
        for y in (0, 1):
            keys = [row["No"] for row in rows.where(F.col("Target") == y).collect()]
            keys.sort(key=lambda k: (hashlib.md5(f"0:{r}:{k}".encode()).hexdigest(), k))
            assert {(r, k, i % 5) for i, k in enumerate(keys)} <= set(held)
    assert len(held) == 450 and held == sorted(map(tuple, folds.test().select("repeat", "No", "fold").collect()))
    train = {(x["repeat"], x["fold"], x["No"]) for x in folds.train().collect()}
    assert train == {(r, f, k) for r, k, h in held for f in range(5) if f != h}
    # Neither held-out nor training rows are joined or sent between tasks again.
    for frame in (folds.test(), folds.train()):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" not in plan
