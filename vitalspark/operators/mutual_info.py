"""Mutual information between continuous features and a binary label.

The k-nearest-neighbour estimator for a discrete label and a continuous
feature (Ross, "Mutual Information between Discrete and Continuous Data Sets",
PLoS ONE 9(2), 2014), with k = 3. Each feature is one-dimensional, so the
neighbour search becomes sorting:

1. Values become exact integers ``round(z * 1e6) * 2**28 + h``: the population
   z-score, plus a jitter ``h`` from the first 7 hex digits of
   ``md5('seed:feature:key')`` that breaks ties reproducibly.
2. Within a class, a row's radius ``d`` is the k-th smallest gap to its three
   preceding and three following rows (k = min(3, class size - 1)), found by
   numbering each class in value order and joining on rank +- 1..3.
3. ``m``, the rows of any class strictly within ``d``, comes from one running
   count over the rows merged with two probes per row at ``x - d`` and ``x + d``.
4. score = max(0, psi(N) + mean psi(k) - mean psi(n_class) - mean psi(m)).

A column of up to a fixed number of rows is sorted and scored in one task, for all
cross-validation splits from a single copy of its rows. Beyond that bound, neighbours and
running counts are computed over range-partitioned slices with per-slice offsets
(neighbours by joining on rank +- 1..3), so no task sorts a whole class or feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import digamma, md5_hex, md5_prefix_int
from vitalspark.operators import column_scores
from vitalspark.operators.ranking import global_running_sum

# Ship the NumPy kernel with each task instead of importing the package there.
cloudpickle.register_pickle_by_value(column_scores)

NEIGHBOURS = 3
_SCALE = 1_000_000
_JITTER_BITS = 28
# Largest column that one task sorts (about 40 bytes a row); larger inputs are
# numbered over range slices instead.
WINDOW_ROWS_BOUND = 8_000_000


def long_features(rows: DataFrame, features: Sequence[str], key: str, label: str,
                  by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per (run, feature, key) with the value as double."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"),
                 F.col(f).cast("double").alias("x"))
        for i, f in enumerate(features)]))
    return rows.select(*by, key, label, cells.alias("c")).select(*by, key, label, "c.*")


def _radius_by_slices(coded: DataFrame, by: list[str], key: str, label: str) -> DataFrame:
    """Radius d without a whole-class window: rank over range slices, then join on rank +- 1..3."""
    base = [*by, "feature", key]
    ranked = global_running_sum(coded, [*by, "feature", label], [F.col("v").asc(), F.col(key).asc()],
                                F.lit(1), "_rank")
    offsets = F.array(*[F.lit(o) for o in range(-NEIGHBOURS, NEIGHBOURS + 1) if o])
    wanted = (ranked.select(*base, label, "v", "_rank", F.explode(offsets).alias("_off"))
              .select(*base, label, "v", (F.col("_rank") + F.col("_off")).alias("_nrank")))
    others = ranked.select(*by, "feature", label, F.col("_rank").alias("_nrank"), F.col("v").alias("_nv"))
    gaps = (wanted.join(others, [*by, "feature", label, "_nrank"])
            .groupBy(*base).agg(F.array_sort(F.collect_list(F.abs(F.col("_nv") - F.col("v")))).alias("_gaps")))
    return ranked.drop("_rank").join(gaps, base).withColumn("d", F.element_at(F.col("_gaps"), F.col("k"))).drop("_gaps")


def _jitter(seed: int, feature, key: str):
    return md5_prefix_int(md5_hex(str(seed), feature, F.col(key)))


def _by_column(rows: DataFrame, features: Sequence[str], key: str, label: str, by: list[str], seed: int, folds: str | None, n_folds: int) -> DataFrame:
    """Scores from one task for each column."""
    kept = rows.where(F.col(label).isNotNull())
    for c in by:
        kept = kept.where(F.col(c).isNotNull())
    if folds:
        kept = kept.withColumn("folds", F.col(folds).cast("array<tinyint>"))
    held = ["folds"] if folds else []
    columns = long_features(kept, features, key, label, by + held).select(
        *by, "position", "x", _jitter(seed, F.col("feature"), key).cast("int").alias("jitter"), F.col(key).alias("key"), F.col(label).alias("label"), *held)
    types = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in by] + (["repeat int", "fold int"] if folds else [])
    score = column_scores.scorer(by, list(features), n_folds if folds else 0, NEIGHBOURS, _SCALE, _JITTER_BITS)
    return columns.groupBy(*by, "position").applyInArrow(score, ", ".join([*types, "feature string, position int, score double"]))


def mutual_information(rows: DataFrame, features: Sequence[str], key: str = "No", label: str = "Target",
                       by: Sequence[str] = (), seed: int = 0, folds: str | None = None, n_folds: int = 5) -> DataFrame:
    """Score every feature of every run: ``(by..., feature, position, score)``.

    ``folds`` names an array column with the row's fold in each repeat of a cross-validation. Each (repeat, fold)
    is then scored on the rows outside that fold, and the result has these two columns as well.
    """
    by = list(by)
    largest = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    if largest <= WINDOW_ROWS_BOUND:
        return _by_column(rows, features, key, label, by, seed, folds, n_folds)
    if folds:
        rows = (rows.select("*", F.posexplode(folds).alias("repeat", "_held"))
                .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))).where("fold != _held").drop("_held", folds))
        by += ["repeat", "fold"]
    class_sizes = rows.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_c"))
    kept = (rows.join(F.broadcast(class_sizes.where("n_c >= 2")), [*by, label])
            .withColumn("k", F.least(F.lit(NEIGHBOURS), F.col("n_c") - 1).cast("int")))
    longf = long_features(kept, features, key, label, by + ["n_c", "k"])
    moments = longf.groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("n_all"), F.avg("x").alias("_mean"), F.stddev_pop("x").alias("_sd"))
    # One row per (run, feature): bounded by the parameter grid, safe to broadcast.
    with_z = longf.join(F.broadcast(moments), [*by, "feature"])
    varying = with_z.where(F.col("_sd") > 0)
    z = (F.col("x") - F.col("_mean")) / F.col("_sd")
    jitter = _jitter(seed, F.col("feature"), key)
    coded = varying.withColumn(
        "v", F.round(z * F.lit(_SCALE)).cast("bigint") * F.lit(1 << _JITTER_BITS) + jitter)

    base = [*by, "feature", key]
    with_d = _radius_by_slices(coded, by, key, label)
    points = with_d.select(*base, F.col("v").alias("pos"), F.lit(1).alias("ord"), F.lit(1).alias("w"))
    upper = with_d.select(*base, (F.col("v") + F.col("d")).alias("pos"), F.lit(0).alias("ord"), F.lit(0).alias("w"))
    lower = with_d.select(*base, (F.col("v") - F.col("d")).alias("pos"), F.lit(2).alias("ord"), F.lit(0).alias("w"))
    merged = points.unionByName(upper).unionByName(lower)
    order = [F.col("pos").asc(), F.col("ord").asc(), F.col(key).asc()]
    # Rows at or below each probe: a running count over range slices of the merged order.
    counted = global_running_sum(merged, [*by, "feature"], order, F.col("w"), "below")
    within = (counted.where(F.col("ord") != 1).groupBy(*base)
              .agg((F.sum(F.when(F.col("ord") == 0, F.col("below")))
                    - F.sum(F.when(F.col("ord") == 2, F.col("below")))).alias("m")))
    per_row = with_d.select(*base, "n_c", "k", "n_all").join(within, base)
    scored = (per_row.groupBy(*by, "feature")
              .agg(F.first("n_all").alias("n_all"),
                   F.avg(digamma(F.col("k"))).alias("psi_k"),
                   F.avg(digamma(F.col("n_c"))).alias("psi_nc"),
                   F.avg(digamma(F.greatest(F.col("m"), F.lit(1)))).alias("psi_m")))
    raw = digamma(F.col("n_all")) + F.col("psi_k") - F.col("psi_nc") - F.col("psi_m")
    varying_scores = scored.select(*by, "feature", F.greatest(raw, F.lit(0.0)).alias("score"))
    constant_scores = moments.where(F.coalesce(F.col("_sd"), F.lit(0.0)) == 0).select(
        *by, "feature", F.lit(0.0).alias("score"))
    positions = rows.sparkSession.createDataFrame(
        [(f, i + 1) for i, f in enumerate(features)], "feature string, position int")
    return (varying_scores.unionByName(constant_scores)
            .join(F.broadcast(positions), "feature")
            .select(*by, "feature", "position", "score"))
