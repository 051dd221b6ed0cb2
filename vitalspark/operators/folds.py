"""Repeated stratified k-fold assignment and split materialisation.

Within each repeat and class, patients are ordered by the md5 of
``'seed:repeat:key'`` (then by key) and dealt round-robin into folds, so fold
sizes per class differ by at most one, lower folds are never smaller, and the
assignment depends only on keys and labels, never on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import md5_hex, md5_prefix_int

ROLE_TRAIN = "train"
ROLE_TEST = "test"


def stratified_folds(rows: DataFrame, key: str = "No", label: str = "Target", repeats: int = 10,
                     n_folds: int = 5, seed: int = 0) -> DataFrame:
    """One row per (repeat, key): its class and its fold in that repeat.

    The first hex digits of the hash cut every class into slices of about equal size that follow each other in hash
    order. Patients are numbered within their slice, after all patients of the slices before it.
    """
    group = ["repeat", label]
    patients = rows.select(key, label).distinct()
    expanded = patients.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    hashed = md5_hex(str(seed), F.col("repeat"), F.col(key))
    sliced = expanded.withColumn("_slice", md5_prefix_int(hashed, 3).cast("int"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (repeat, class, slice), however many patients there are.
    offsets = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_size")).select(
        *group, "_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    # The hash is computed again behind the exchange, which is cheaper than sending it.
    dealt = sliced.repartition(*group, "_slice").withColumn("_h", hashed)
    place = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy("_h", key))
    return dealt.withColumn("_i", place).join(F.broadcast(offsets), [*group, "_slice"]).select(
        F.col("repeat").cast("int").alias("repeat"), key, label,
        ((F.col("_before") + F.col("_i") - 1) % n_folds).cast("int").alias("fold"))


def folds_by_patient(folds: DataFrame, repeats: int, key: str = "No", label: str = "Target") -> DataFrame:
    """One row per patient and class, with the array ``folds``: the fold in each repeat in order."""
    held = [F.max(F.when(F.col("repeat") == r, F.col("fold"))) for r in range(repeats)]
    return folds.repartition(key).groupBy(key, label).agg(F.array(*held).alias("folds"))


def split_rows(folds: DataFrame, key: str = "No", n_folds: int = 5) -> DataFrame:
    """One row per (repeat, fold, key) with role 'test' in its own fold, else 'train'."""
    return (folds.withColumn("_assigned", F.col("fold"))
            .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
            .select("repeat", F.col("fold").cast("int").alias("fold"), key,
                    F.when(F.col("_assigned") == F.col("fold"), F.lit(ROLE_TEST))
                    .otherwise(F.lit(ROLE_TRAIN)).alias("role")))
