"""Jobs that load, clean, encode and scale the patient tables.

Each job takes the session and the folder holding the tables
(``{folder}/{table}.parquet``) and returns a lazy DataFrame. Jobs that must
persist a table (the feature table, quarantines) write it under the shared
checkpoint folder and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalspark.operators.encoding import category_codes as build_codes
from vitalspark.operators.vitals import Scaler, patient_means, vital_moments as moments_of
from vitalspark.plans import features as fx
from vitalspark.plans.stored import stored_table
from vitalspark.session import fresh_path
from vitalspark.sources.tables import load_info, load_vitals, read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder of this run and read it back."""
    return fx.write_table(df, fresh_path(df.sparkSession, "staged", name))


def load_cohort_info(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled attribute rows: declared schema, copies collapsed, invalid patients quarantined."""
    (info,) = _tables(spark, folder, "cohort_info")
    split = load_info(info, labelled=True)
    split.rejected.write.mode("overwrite").parquet(fresh_path(spark, "quarantine", "cohort_info"))
    return split.accepted


def load_cohort_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort readings with NaN as null; rows without a patient number quarantined."""
    (vitals,) = _tables(spark, folder, "cohort_vitals")
    split = load_vitals(vitals)
    split.rejected.write.mode("overwrite").parquet(fresh_path(spark, "quarantine", "cohort_vitals"))
    return split.accepted


def patient_vital_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort patient's reading count and mean of each vital sign."""
    (vitals,) = _tables(spark, folder, "cohort_vitals")
    return patient_means(vitals)


def vital_moments(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort scaler: mean and population variance of per-patient means."""
    (vitals,) = _tables(spark, folder, "cohort_vitals")
    return moments_of(patient_means(vitals))


def cohort_fit(spark: SparkSession, folder: str) -> fx.CohortVitals:
    """The cohort's stored per-patient means and the scaler fitted on them; the readings are scanned once."""
    means = stored_table(spark, folder, "cohort_means", ["cohort_vitals"], lambda: patient_vital_means(spark, folder))
    return fx.CohortVitals(means, Scaler.fit(means))


def standardized_vital_means(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort patients' vital means as z-scores of the cohort scaler."""
    (vitals,) = _tables(spark, folder, "cohort_vitals")
    return fx.standardized_vital_means(vitals, cohort_fit(spark, folder))


def scoring_vital_means_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring patients' vital means, scaled with the cohort moments (never refit)."""
    (scoring,) = _tables(spark, folder, "scoring_vitals")
    return fx.scoring_vital_means_scaled(scoring, cohort_fit(spark, folder).scaler)


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal dictionary of the cohort's comorbidity cells."""
    (info,) = _tables(spark, folder, "cohort_info")
    return build_codes(info)


def encode_cohort_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort attributes as numbers: comorbidity code and two presence flags."""
    (info,) = _tables(spark, folder, "cohort_info")
    return fx.encode_cohort(info).select("No", "Gender", "Age", "Comorbidities", "Antibiotics",
                                         "Bacteria", "Target")


def roster_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring patients on the roster, once each, with an empty Target."""
    scoring_info, roster = _tables(spark, folder, "scoring_info", "roster")
    return fx.roster_scoring_rows(scoring_info, roster)


def tagged_info_union(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rows and roster-restricted scoring rows stacked with an origin tag."""
    info, scoring_info, roster = _tables(spark, folder, "cohort_info", "scoring_info", "roster")
    return fx.roster_info_union(info, scoring_info, roster)


def joint_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """One comorbidity dictionary over cohort and roster-restricted scoring rows."""
    info, scoring_info, roster = _tables(spark, folder, "cohort_info", "scoring_info", "roster")
    return fx.joint_category_codes(info, scoring_info, roster)


def encode_scoring_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Roster patients' attributes encoded with the shared dictionary."""
    info, scoring_info, roster = _tables(spark, folder, "cohort_info", "scoring_info", "roster")
    return fx.encode_scoring_attributes(info, scoring_info, roster)


def prepare_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """One encoded, scaled feature row per labelled patient, written once and reused until its inputs change."""
    info, vitals = _tables(spark, folder, "cohort_info", "cohort_vitals")
    return stored_table(spark, folder, "training_features", ["cohort_info", "cohort_vitals"],
                        lambda: fx.prepare_training_features(info, vitals, cohort_fit(spark, folder)))


def complete_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows of the stored feature table: the input of selection, models and validation."""
    return fx.complete_rows(prepare_training_features(spark, folder))


def scoring_inputs(spark: SparkSession, folder: str) -> fx.ScoringInputs:
    """Training and roster feature tables sharing one dictionary and the cohort scaler."""
    tables = _tables(spark, folder, "cohort_info", "cohort_vitals", "scoring_info", "scoring_vitals", "roster")
    return fx.prepare_scoring(*tables, cohort_fit(spark, folder))


def prepare_joint_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort feature rows with comorbidity codes from the shared dictionary."""
    return scoring_inputs(spark, folder).training


def prepare_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per roster patient, consistent with the cohort encoding and scaler."""
    return scoring_inputs(spark, folder).scoring
