"""Per-patient reading aggregates and the vital-sign scaler."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import VITALS, nan_to_null


def patient_means(vitals: DataFrame, key: str = "No",
                  measures: Sequence[str] = VITALS) -> DataFrame:
    """One row per patient: reading count and the mean of each measurement.

    Rows without a key are ignored, NaN counts as missing, and repeated rows
    count like any other. A mean is null when the patient has no value for it.
    Spark aggregates partially before the shuffle, so only one partial row per
    patient and partition crosses the network.
    """
    return (vitals.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 *[F.avg(nan_to_null(F.col(m))).alias(m) for m in measures]))


def vital_moments(means: DataFrame, measures: Sequence[str] = VITALS) -> DataFrame:
    """Scaler moments: mean and population variance of the per-patient means.

    Every patient weighs the same, however many readings it has. One row per
    measurement.
    """
    aggs = []
    for m in measures:
        aggs += [F.count(F.col(m)).alias(f"n_{m}"), F.avg(F.col(m)).alias(f"mean_{m}"),
                 F.var_pop(F.col(m)).alias(f"var_{m}")]
    wide = means.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("feature"), F.col(f"n_{m}").alias("n_patients"),
                 F.col(f"mean_{m}").alias("mean"), F.col(f"var_{m}").alias("var_pop"))
        for m in measures]))
    return (wide.select(rows.alias("r")).select("r.*")
            .withColumn("sd", F.sqrt(F.col("var_pop"))))


class Scaler:
    """Fitted vital-sign scaler: moments gathered once, applied as literals.

    The fitted state is one (mean, sd) pair per measurement, so it travels in
    the query plan instead of being joined to every row.
    """

    def __init__(self, moments: DataFrame):
        self.moments = moments
        self.params = {r["feature"]: (r["mean"], r["sd"]) for r in moments.collect()}

    @classmethod
    def fit(cls, means: DataFrame, measures: Sequence[str] = VITALS) -> "Scaler":
        return cls(vital_moments(means, measures))

    def transform(self, means: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
        """(value - mean) / sd, or value - mean where sd is 0; null stays null."""
        out = means
        for m in measures or list(self.params):
            mean, sd = self.params[m]
            mean_lit = F.lit(mean).cast("double")
            centred = F.col(m) - mean_lit
            out = out.withColumn(m, centred if not sd else centred / F.lit(float(sd)))
        return out
