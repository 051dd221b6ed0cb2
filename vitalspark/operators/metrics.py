"""Binary classification metrics, computed per group of runs in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import safe_ratio


def binary_metrics(scored: DataFrame, truth: str = "Target", prediction: str = "prediction",
                   by: Sequence[str] = (), count_name: str = "n", times: str | None = None) -> DataFrame:
    """Accuracy, F1 for class 1 and the confusion counts, per ``by`` group.

    ``tn, fp, fn, tp`` count (truth, prediction) pairs (0,0), (0,1), (1,0),
    (1,1). F1 is 2tp / (2tp + fp + fn), and 0 when that denominator is 0.
    ``times`` names a column that says how many rows each row stands for.
    """
    y, p = F.col(truth), F.col(prediction)

    def count(cell):
        return F.sum(F.when(cell, F.col(times)).otherwise(0)) if times else F.count_if(cell)

    counts = scored.groupBy(*by).agg(
        count(F.lit(True)).alias(count_name),
        count((y == 0) & (p == 0)).alias("tn"),
        count((y == 0) & (p == 1)).alias("fp"),
        count((y == 1) & (p == 0)).alias("fn"),
        count((y == 1) & (p == 1)).alias("tp"),
    )
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return counts.select(
        *by, count_name,
        safe_ratio(tp + tn, F.col(count_name)).alias("accuracy"),
        safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
        "tn", "fp", "fn", "tp")
