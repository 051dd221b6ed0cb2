"""Data-quality reports and approximate summaries of the patient tables.

Each report is one or two aggregations keyed by patient (or day, or feature),
with map-side partial aggregation, so a hot key such as the admissions
placeholder, which may hold a large share of all readings, is combined on the
executors before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import VITALS, nan_to_null, utc_day
from vitalspark.sources.tables import read_table

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Relative accuracy parameter of percentile_approx: rank error below n / 10,000.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01


def key_conflicts(tables: dict[str, DataFrame], key: str = "No") -> DataFrame:
    """Keys that occur on more than one row of a table, and how many distinct versions they have."""
    out = None
    for source, table in tables.items():
        rows = table.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        versions = table.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n_distinct"))
        part = (rows.where("n_rows > 1").join(versions, key)
                .select(F.lit(source).alias("source"), key, "n_rows", "n_distinct"))
        out = part if out is None else out.unionByName(part)
    return out


def repeated_rows(table: DataFrame, key: str = "No") -> DataFrame:
    """Per key, rows and exact repeats (rows minus distinct rows); null equals null, NaN equals NaN."""
    versions = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(key)
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("_distinct"))
            .where(F.col("n_rows") > F.col("_distinct"))
            .select(key, F.col("n_rows").cast("long"), (F.col("n_rows") - F.col("_distinct")).cast("long").alias("n_repeats")))


def orphans(readings: DataFrame, info: DataFrame, key: str = "No") -> DataFrame:
    """Patients with readings but no attribute row: reading count and charting span."""
    per_patient = (readings.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("n_rows"), F.min("taken_at").alias("first_taken"),
                        F.max("taken_at").alias("last_taken")))
    return per_patient.join(info.select(key).distinct(), key, "left_anti")


def without_readings(info: DataFrame, readings: DataFrame, key: str = "No", label: str = "Target") -> DataFrame:
    """Attribute rows whose patient has no reading at all."""
    charted = readings.where(F.col(key).isNotNull()).select(key).distinct()
    return info.select(key, label).distinct().join(charted, key, "left_anti")


def coverage(roster: DataFrame, info: DataFrame, readings: DataFrame, key: str = "No") -> DataFrame:
    """Every distinct roster key: how often it is listed and whether it can be scored."""
    listed = roster.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_listed"))
    has_info = info.select(key).distinct().withColumn("_info", F.lit(True))
    has_readings = readings.select(key).distinct().withColumn("_readings", F.lit(True))
    joined = listed.join(has_info, key, "left").join(has_readings, key, "left")
    status = (F.when(F.col("_info").isNull(), F.lit("no_info"))
              .when(F.col("_readings").isNull(), F.lit("no_readings"))
              .otherwise(F.lit("scored")))
    return joined.select(key, "n_listed", status.alias("status"))


def missing_profile(tables: dict[str, DataFrame], measures: Sequence[str] = VITALS) -> DataFrame:
    """Per table and measurement: rows, nulls, NaNs and remaining values."""
    out = None
    for source, table in tables.items():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for m in measures:
            aggs += [F.count_if(F.col(m).isNull()).alias(f"null_{m}"), F.count_if(F.isnan(m)).alias(f"nan_{m}")]
        wide = table.agg(*aggs)
        cells = F.explode(F.array(*[
            F.struct(F.lit(m).alias("feature"), F.col(f"null_{m}").alias("n_null"), F.col(f"nan_{m}").alias("n_nan"))
            for m in measures]))
        part = (wide.select("n_rows", cells.alias("c"))
                .select(F.lit(source).alias("source"), "c.feature", "n_rows", "c.n_null", "c.n_nan",
                        (F.col("n_rows") - F.col("c.n_null") - F.col("c.n_nan")).alias("n_value")))
        out = part if out is None else out.unionByName(part)
    return out


def approx_quantiles(readings: DataFrame, measures: Sequence[str] = VITALS,
                     quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Approximate percentiles of each measurement over its non-missing values.

    percentile_approx keeps a bounded sketch per partition and merges them, so
    no task ever holds all values.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    wide = readings.agg(*[F.percentile_approx(nan_to_null(F.col(m)), qs, QUANTILE_ACCURACY).alias(m)
                          for m in measures])
    cells = F.explode(F.array(*[
        F.struct(F.lit(m).alias("feature"), F.lit(float(q)).alias("q"), F.col(m)[i].alias("value"))
        for m in measures for i, q in enumerate(quantiles)]))
    return wide.select(cells.alias("c")).select("c.*")


def approx_daily(readings: DataFrame, key: str = "No") -> DataFrame:
    """Readings per UTC day of charting, exact, and distinct patients, approximate."""
    return (readings.where(F.col(key).isNotNull())
            .groupBy(utc_day(F.col("taken_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.approx_count_distinct(key, DISTINCT_RSD).cast("double").alias("approx_patients")))


# -- jobs ------------------------------------------------------------------------------

def info_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Patient numbers on more than one attribute row, and whether the copies agree."""
    return key_conflicts({"cohort": read_table(spark, folder, "cohort_info"),
                          "scoring": read_table(spark, folder, "scoring_info")})


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated reading rows per patient: the re-sent batches of the feed."""
    return repeated_rows(read_table(spark, folder, "cohort_vitals"))


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with readings but no attribute row; they still shape the scaler."""
    return orphans(read_table(spark, folder, "cohort_vitals"), read_table(spark, folder, "cohort_info"))


def patients_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled patients without any reading, who drop out of training."""
    return without_readings(read_table(spark, folder, "cohort_info"), read_table(spark, folder, "cohort_vitals"))


def roster_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster key: scored, lacking attributes or lacking readings, and its listing count."""
    return coverage(read_table(spark, folder, "roster"), read_table(spark, folder, "scoring_info"),
                    read_table(spark, folder, "scoring_vitals"))


def vital_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and NaN values of each vital sign in both readings tables."""
    return missing_profile({"cohort": read_table(spark, folder, "cohort_vitals"),
                            "scoring": read_table(spark, folder, "scoring_vitals")})


def approx_vital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles of each vital sign over all cohort readings."""
    return approx_quantiles(read_table(spark, folder, "cohort_vitals"))


def approx_daily_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct patients charted per UTC day, with exact reading counts."""
    return approx_daily(read_table(spark, folder, "cohort_vitals"))
