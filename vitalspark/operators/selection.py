"""Top-k feature selection from per-feature scores.

Features are ranked once per run by (score rounded to 6 places, descending;
position, descending), so equal rounded scores favour the later column and the
selection for k is always contained in the selection for k + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_DIGITS = 6


def rank_features(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (1 = best) within each run.

    The window holds one run's features, so its size is the feature count.
    """
    order = [F.round(F.col("score"), SCORE_DIGITS).desc(), F.col("position").desc()]
    w = (Window.partitionBy(*by) if by else Window).orderBy(*order)
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def select_k_best(scores: DataFrame, ks: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """One row per (run, k, selected feature): feature, position, score, rank."""
    ranked = rank_features(scores, by)
    grid = F.array(*[F.lit(int(k)) for k in sorted(set(ks))])
    # Each ranked feature is copied once for every k that keeps it.
    return (ranked.withColumn("k", F.explode(F.filter(grid, lambda k: k >= F.col("rank"))))
            .select(*by, "k", "feature", "position", "score", "rank"))
