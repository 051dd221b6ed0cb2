"""Merge daily batches of readings into a stored per-patient table of counts and sums.

Counts and sums add up, so the stored table is kept as one partition of
per-patient partial sums per batch day plus a compacted snapshot. Applying a
day overwrites that day's partition (dynamic partition overwrite), so applying
the same day again after a stop replaces it instead of counting it twice, and
any number of days can be applied in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import VITALS, nan_to_null, utc_day

DAY = "batch_day"


def daily_partials(readings: DataFrame, days: Sequence | None = None) -> DataFrame:
    """Per (batch day of received_at, patient): reading count and per-measurement count and sum."""
    keyed = readings.where(F.col("No").isNotNull()).withColumn(DAY, utc_day(F.col("received_at")))
    if days is not None:
        keyed = keyed.where(F.col(DAY).isin(list(days)))
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for v in VITALS:
        x = nan_to_null(F.col(v))
        aggs += [F.count(x).alias(f"n_{v}"), F.sum(x).alias(f"sum_{v}")]
    return keyed.groupBy(DAY, "No").agg(*aggs)


def apply_days(readings: DataFrame, table: str, days: Sequence | None = None) -> None:
    """Merge the given batch days (all days when None) into the stored table."""
    spark = readings.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (daily_partials(readings, days).repartition(DAY)
         .write.mode("overwrite").partitionBy(DAY).parquet(f"{table}/days"))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged table: per patient, reading count, T and P counts and sums, and all five means."""
    parts = spark.read.parquet(f"{table}/days")
    sums = parts.groupBy("No").agg(
        F.sum("n_readings").alias("n_readings"),
        *[F.sum(f"n_{v}").alias(f"n_{v}") for v in VITALS],
        *[F.sum(f"sum_{v}").alias(f"sum_{v}") for v in VITALS])
    means = [(F.col(f"sum_{v}") / F.when(F.col(f"n_{v}") > 0, F.col(f"n_{v}"))).alias(v) for v in VITALS]
    return sums.select("No", "n_readings", "n_T", "sum_T", "n_P", "sum_P", *means)
