"""Gaussian naive Bayes, fitted for many runs at once.

A run is any group of training rows (a cross-validation split, a split and a
feature subset, or the whole table). Fitting is one aggregation of class counts,
means and population variances; the model is a table with one row per run,
small enough to broadcast, since its size depends on the number of runs and
features, not on the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import sigmoid

VAR_SMOOTHING = 1e-9
_ONE = "_one"


def _keys(rows: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return rows, list(by)
    return rows.withColumn(_ONE, F.lit(0)), [_ONE]


def class_statistics(rows: DataFrame, features: Sequence[str], label: str = "Target",
                     by: Sequence[str] = ()) -> DataFrame:
    """Per run: class counts, class means and variances, and overall variances.

    One wide row per run: ``n0, n1``, ``m0_f, m1_f, v0_f, v1_f`` (class mean and
    population variance of feature ``f``) and ``vall_f`` (population variance
    over all the run's rows), the basis of the variance floor.
    """
    rows, keys = _keys(rows, by)
    per_class = []
    for c in (0, 1):
        in_c = F.col(label) == c
        per_class.append(F.count_if(in_c).alias(f"n{c}"))
        for f in features:
            x = F.when(in_c, F.col(f).cast("double"))
            per_class += [F.avg(x).alias(f"m{c}_{f}"), F.var_pop(x).alias(f"v{c}_{f}")]
    overall = [F.var_pop(F.col(f).cast("double")).alias(f"vall_{f}") for f in features]
    return rows.groupBy(*keys).agg(*per_class, *overall)


def with_selection(stats: DataFrame, features: Sequence[str], selected: dict[str, Column] | None = None) -> DataFrame:
    """Add per-feature selection flags ``s_f`` and the variance floor ``eps``.

    ``eps`` is 1e-9 times the largest overall variance among the selected
    features, as the model adds to every class variance.
    """
    out = stats
    for f in features:
        flag = selected[f] if selected else F.lit(True)
        out = out.withColumn(f"s_{f}", flag)
    largest = F.greatest(*[F.when(F.col(f"s_{f}"), F.col(f"vall_{f}")) for f in features]) \
        if len(features) > 1 else F.when(F.col(f"s_{features[0]}"), F.col(f"vall_{features[0]}"))
    return out.withColumn("eps", F.lit(VAR_SMOOTHING) * F.coalesce(largest, F.lit(0.0)))


def model_table(model: DataFrame, features: Sequence[str], label: str = "Target",
                by: Sequence[str] = ()) -> DataFrame:
    """The fitted model as one row per (run, class, feature): n, prior, mean, var."""
    parts = []
    for c in (0, 1):
        for f in features:
            parts.append(F.struct(
                F.lit(c).alias(label), F.lit(f).alias("feature"), F.col(f"n{c}").alias("n"),
                (F.col(f"n{c}") / (F.col("n0") + F.col("n1"))).alias("prior"),
                F.col(f"m{c}_{f}").alias("mean"), (F.col(f"v{c}_{f}") + F.col("eps")).alias("var"),
                F.col(f"s_{f}").alias("_sel")))
    return (model.select(*by, F.explode(F.array(*parts)).alias("p"))
            .select(*by, "p.*").where("_sel").drop("_sel"))


def fit(rows: DataFrame, features: Sequence[str], label: str = "Target", by: Sequence[str] = ()) -> DataFrame:
    """Fit one model per run on all ``features``; returns the wide model table."""
    return with_selection(class_statistics(rows, features, label, by), features)


def _with_densities(model: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the parts of every normal density that are the same for all rows, so that they are computed once for each run."""
    found = []
    for c in (0, 1):
        for f in features:
            var = F.col(f"v{c}_{f}") + F.col("eps")
            found += [(F.lit(-0.5) * F.log(F.lit(2 * math.pi) * var)).alias(f"_top{c}_{f}"), (F.lit(2.0) * var).alias(f"_width{c}_{f}")]
    return model.select("*", *found)


def _log_joint(c: int, features: Sequence[str]) -> Column:
    n_c = F.col(f"n{c}").cast("double")
    total = n_c + F.col(f"n{1 - c}").cast("double")
    score = F.log(n_c / total)
    for f in features:
        away = F.col(f).cast("double") - F.col(f"m{c}_{f}")
        term = F.col(f"_top{c}_{f}") - away * away / F.col(f"_width{c}_{f}")
        score = score + F.when(F.col(f"s_{f}"), term).otherwise(F.lit(0.0))
    return F.when(n_c > 0, score)


def predict(rows: DataFrame, model: DataFrame, features: Sequence[str], by: Sequence[str] = (),
            output: str = "prediction", join_on: Sequence[str] | None = None, probability: str | None = None) -> DataFrame:
    """Attach each row's run model and predict the class with the larger log posterior.

    Ties go to class 0; a class absent from training is never predicted, and a
    row with a missing selected feature gets a null prediction. The model table
    is broadcast: one row per run. With ``join_on`` (a subset of ``by``) every
    row is scored by all runs sharing those keys, and the other run columns
    are kept in the output. ``probability`` names a further column for the
    probability of class 1, null where the prediction is.
    """
    keep = [c for c in by if join_on is not None and c not in join_on]
    model = _with_densities(model, features)
    if by:
        joined = rows.join(F.broadcast(model), list(join_on if join_on is not None else by))
    else:
        joined = rows.withColumn(_ONE, F.lit(0)).join(F.broadcast(model), _ONE).drop(_ONE)
    s0, s1 = _log_joint(0, features), _log_joint(1, features)
    missing = F.lit(False)
    for f in features:
        missing = missing | (F.col(f"s_{f}") & F.col(f).isNull())
    # A class absent from training has a null score and never wins; ties go to 0.
    lowest = F.lit(float("-inf"))
    wins = F.coalesce(s1, lowest) > F.coalesce(s0, lowest)
    pred = F.when(missing, F.lit(None)).otherwise(wins.cast("int")).cast("int")
    found = [pred.alias(output)]
    if probability:
        share = F.coalesce(sigmoid(s1 - s0), s1.isNotNull().cast("double"))
        found.append(F.when(~missing, share).alias(probability))
    return joined.select(*rows.columns, *keep, *found)


def complement_statistics(assigned: DataFrame, features: Sequence[str], label: str = "Target",
                          repeat: str = "repeat", fold: str = "fold") -> DataFrame:
    """Class statistics of every cross-validation training set, without building them.

    ``assigned`` holds each row once per repeat with its held-out fold. The
    training set of split (repeat, fold) is the repeat's rows minus that fold,
    so its counts and (shifted) sums are the repeat totals minus the fold's.
    Only one aggregation over the assignment rows is needed, and the result
    has the columns of :func:`class_statistics`, one row per split.
    """
    centre = assigned.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features]).first()
    shift = {f: float(centre[f] or 0.0) for f in features}
    sums = []
    for c in (0, 1):
        in_c = F.col(label) == c
        sums.append(F.count_if(in_c).alias(f"n{c}"))
        for f in features:
            x = F.when(in_c, F.col(f).cast("double") - F.lit(shift[f]))
            sums += [F.sum(x).alias(f"s{c}_{f}"), F.sum(x * x).alias(f"q{c}_{f}")]
    per_fold = assigned.groupBy(repeat, fold).agg(*sums)
    value_cols = [c for c in per_fold.columns if c not in (repeat, fold)]
    totals = per_fold.groupBy(repeat).agg(*[F.sum(c).alias(f"t_{c}") for c in value_cols])
    # One row per split: the product of repeats and folds, not of the data.
    train = per_fold.join(F.broadcast(totals), repeat).select(
        repeat, fold, *[(F.col(f"t_{c}") - F.coalesce(F.col(c), F.lit(0))).alias(c) for c in value_cols])
    out = [repeat, fold, F.col("n0").cast("long").alias("n0"), F.col("n1").cast("long").alias("n1")]
    for c in (0, 1):
        n = F.col(f"n{c}").cast("double")
        for f in features:
            m = F.col(f"s{c}_{f}") / n
            out += [(m + F.lit(shift[f])).alias(f"m{c}_{f}"),
                    F.greatest(F.col(f"q{c}_{f}") / n - m * m, F.lit(0.0)).alias(f"v{c}_{f}")]
    n_all = F.col("n0").cast("double") + F.col("n1").cast("double")
    for f in features:
        m = (F.col(f"s0_{f}") + F.col(f"s1_{f}")) / n_all
        out.append(F.greatest((F.col(f"q0_{f}") + F.col(f"q1_{f}")) / n_all - m * m, F.lit(0.0)).alias(f"vall_{f}"))
    return train.select(*out)
