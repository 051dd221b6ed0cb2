"""Declared schemas and readers for the patient tables.

Every table is read with an explicit schema, never inferred, so a drifted
export fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.columns import VITALS, nan_to_null

INFO_SCHEMA = T.StructType([
    T.StructField("No", T.LongType()),
    T.StructField("Gender", T.IntegerType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("Comorbidities", T.StringType()),
    T.StructField("Antibiotics", T.StringType()),
    T.StructField("Bacteria", T.StringType()),
])
LABELLED_INFO_SCHEMA = T.StructType(INFO_SCHEMA.fields + [T.StructField("Target", T.IntegerType())])
VITALS_SCHEMA = T.StructType(
    [T.StructField("No", T.LongType())]
    + [T.StructField(v, T.DoubleType()) for v in VITALS]
    + [T.StructField("taken_at", T.TimestampType()), T.StructField("received_at", T.TimestampType())]
)
ROSTER_SCHEMA = T.StructType([T.StructField("No", T.LongType()), T.StructField("Target", T.IntegerType())])
SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

SCHEMAS = {
    "cohort_info": LABELLED_INFO_SCHEMA,
    "scoring_info": INFO_SCHEMA,
    "cohort_vitals": VITALS_SCHEMA,
    "scoring_vitals": VITALS_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the patient tables (``{folder}/{name}.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read any other parquet table of a folder, schema taken from the files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Split(NamedTuple):
    """Rows a job accepts and the rows it sets aside with a reason."""

    accepted: DataFrame
    rejected: DataFrame


def clean_vitals(vitals: DataFrame) -> DataFrame:
    """Readings with NaN turned into null; every row kept, repeats included."""
    return vitals.select("No", *[nan_to_null(F.col(v)).alias(v) for v in VITALS],
                         "taken_at", "received_at")


def load_vitals(vitals: DataFrame) -> Split:
    """Cleaned readings, with rows whose patient number was lost set aside.

    Rows without a patient number cannot be attributed to anyone; they go to the
    quarantine instead of being silently dropped.
    """
    cleaned = clean_vitals(vitals)
    accepted = cleaned.where(F.col("No").isNotNull())
    rejected = cleaned.where(F.col("No").isNull()).withColumn("reason", F.lit("missing patient number"))
    return Split(accepted, rejected)


def load_info(info: DataFrame, labelled: bool = True) -> Split:
    """One row per valid patient of an attribute table.

    Re-exported copies (rows equal in every column) collapse to one. A patient
    number is valid when all its rows agree and its Gender (and Target, when
    labelled) is 0 or 1; every row of an invalid patient goes to the quarantine.
    Values are kept exactly as stored: no trimming, case folding or encoding.
    """
    cols = info.columns
    distinct = info.dropDuplicates()
    checks = [F.count(F.lit(1)).alias("_versions"),
              F.bool_and(F.col("Gender").isin(0, 1)).alias("_gender_ok")]
    if labelled:
        checks.append(F.bool_and(F.col("Target").isin(0, 1)).alias("_target_ok"))
    verdict = distinct.groupBy("No").agg(*checks)
    ok = (F.col("_versions") == 1) & F.coalesce(F.col("_gender_ok"), F.lit(False))
    if labelled:
        ok = ok & F.coalesce(F.col("_target_ok"), F.lit(False))
    reason = (F.when(F.col("_versions") > 1, F.lit("conflicting copies"))
              .otherwise(F.lit("invalid code")))
    judged = verdict.select("No", ok.alias("_ok"), reason.alias("reason"))
    accepted = distinct.join(judged.where("_ok").select("No"), "No", "left_semi").select(*cols)
    rejected = (info.where(F.col("No").isNull()).withColumn("reason", F.lit("missing patient number"))
                .unionByName(info.join(judged.where(~F.col("_ok")).select("No", "reason"), "No")
                             .select(*cols, "reason")))
    return Split(accepted, rejected)


def distinct_info(info: DataFrame) -> DataFrame:
    """Attribute rows with exact copies collapsed (copies share every column)."""
    return info.dropDuplicates()
