"""Whether the patients to be scored still resemble those that the models were trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import FEATURES
from vitalspark.operators.ranking import global_running_sum
from vitalspark.plans.preparation import scoring_inputs, stage


def feature_drift(cohort: DataFrame, roster: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compare each feature's values in two tables: feature, n_cohort, n_roster, shift, max_gap.

    ``shift`` is the difference of the means in standard deviations of the cohort (undivided if that is 0).
    ``max_gap`` is the largest difference between the shares of values up to any value, the Kolmogorov-Smirnov
    distance, with values rounded to 6 decimals. Missing values are left out; both are null if a side has none.
    Equal values are counted before they are put in order, and the order is cut into slices.
    """
    def cells(rows: DataFrame, ours: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        return rows.select(pairs.alias("c")).select("c.*", F.lit(ours).alias("ours"))

    values = stage(cells(cohort, 1).union(cells(roster, 0)), "drift_values")
    mine, theirs = F.when(F.col("ours") == 1, F.col("value")), F.when(F.col("ours") == 0, F.col("value"))
    sd = F.stddev_pop(mine)
    moments = values.groupBy("feature").agg(
        F.count(mine).alias("n_cohort"), F.count(theirs).alias("n_roster"),
        ((F.avg(theirs) - F.avg(mine)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)).alias("shift"))
    counted = (values.where("value IS NOT NULL").groupBy("feature", F.round("value", 6).alias("value"))
               .agg(F.sum("ours").alias("n_mine"), F.sum(1 - F.col("ours")).alias("n_theirs")))
    for count, through in (("n_mine", "mine_through"), ("n_theirs", "theirs_through")):
        counted = global_running_sum(counted, ["feature"], [F.col("value").asc()], F.col(count), through)
    # One row per feature on the right.
    gaps = (counted.join(F.broadcast(moments.where("n_cohort > 0 AND n_roster > 0")), "feature")
            .groupBy("feature").agg(F.max(F.abs(F.col("mine_through") / F.col("n_cohort") - F.col("theirs_through") / F.col("n_roster"))).alias("max_gap")))
    return moments.join(gaps, "feature", "left").select("feature", "n_cohort", "n_roster", "shift", "max_gap")


def roster_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the roster's patients has moved from the cohort's."""
    inputs = scoring_inputs(spark, folder)
    return feature_drift(inputs.training, inputs.scoring)
