"""Feature tables: one encoded, scaled row per patient.

The cohort scaler is fitted on every patient with readings, including readings
whose patient has no attribute row, before the join. Scoring rows are scaled
with the cohort moments and never refit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import FEATURES, VITALS
from vitalspark.operators.encoding import ORIGIN_TRAIN, category_codes, encode_attributes, split_tagged, tagged_union
from vitalspark.operators.vitals import Scaler, patient_means
from vitalspark.sources.tables import distinct_info

TRAINING_COLUMNS = ("No", "Target") + FEATURES
SCORING_COLUMNS = ("No",) + FEATURES


def roster_scoring_rows(scoring_info: DataFrame, roster: DataFrame) -> DataFrame:
    """Scoring patients that are on the roster, one row each, with an empty Target."""
    keys = roster.where(F.col("No").isNotNull()).select("No").distinct()
    return (distinct_info(scoring_info).join(keys, "No", "left_semi")
            .withColumn("Target", F.lit(None).cast("int")))


def roster_info_union(cohort_info: DataFrame, scoring_info: DataFrame, roster: DataFrame) -> DataFrame:
    """Cohort rows plus the scoring rows whose patient is on the roster, tagged."""
    keys = roster.where(F.col("No").isNotNull()).select("No").distinct()
    return tagged_union(cohort_info, scoring_info.join(keys, "No", "left_semi"))


def joint_category_codes(cohort_info: DataFrame, scoring_info: DataFrame, roster: DataFrame) -> DataFrame:
    """Comorbidity dictionary over cohort rows and roster-restricted scoring rows."""
    return category_codes(roster_info_union(cohort_info, scoring_info, roster))


class CohortVitals(NamedTuple):
    """Cohort per-patient means and the scaler fitted on them."""

    means: DataFrame
    scaler: Scaler


def fit_cohort_vitals(cohort_vitals: DataFrame) -> CohortVitals:
    means = patient_means(cohort_vitals)
    return CohortVitals(means, Scaler.fit(means))


def standardized_vital_means(cohort_vitals: DataFrame, fitted: CohortVitals | None = None) -> DataFrame:
    """Each cohort patient's vital means as z-scores of the cohort scaler."""
    fitted = fitted or fit_cohort_vitals(cohort_vitals)
    return fitted.scaler.transform(fitted.means.select("No", *VITALS))


def scoring_vital_means_scaled(scoring_vitals: DataFrame, scaler: Scaler) -> DataFrame:
    """Each scoring patient's vital means, scaled with the cohort moments."""
    return scaler.transform(patient_means(scoring_vitals).select("No", *VITALS))


def encode_cohort(cohort_info: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Encoded cohort attributes, one row per patient."""
    info = distinct_info(cohort_info)
    codes = codes if codes is not None else category_codes(info)
    return encode_attributes(info, codes).select("No", *FEATURES[:5], "Target")


def _training_rows(encoded: DataFrame, scaled: DataFrame) -> DataFrame:
    return encoded.join(scaled, "No").select(*TRAINING_COLUMNS)


def prepare_training_features(cohort_info: DataFrame, cohort_vitals: DataFrame,
                              fitted: CohortVitals | None = None) -> DataFrame:
    """One feature row per labelled patient with both attributes and readings."""
    scaled = standardized_vital_means(cohort_vitals, fitted)
    return _training_rows(encode_cohort(cohort_info), scaled)


class ScoringInputs(NamedTuple):
    """Training and scoring feature tables encoded with one shared dictionary."""

    training: DataFrame
    scoring: DataFrame
    codes: DataFrame
    scaler: Scaler


def prepare_scoring(cohort_info: DataFrame, cohort_vitals: DataFrame, scoring_info: DataFrame,
                    scoring_vitals: DataFrame, roster: DataFrame, fitted: CohortVitals | None = None) -> ScoringInputs:
    """Training rows and roster feature rows, consistent with each other.

    The comorbidity dictionary spans the cohort and the roster's scoring rows,
    so both sides share codes. Scoring readings are averaged first, which adds up
    a patient's readings before any shuffle, and only the means are joined to the roster.
    """
    stacked = roster_info_union(cohort_info, scoring_info, roster)
    codes = category_codes(stacked)
    fitted = fitted or fit_cohort_vitals(cohort_vitals)
    training = _training_rows(encode_cohort(split_tagged(stacked, ORIGIN_TRAIN), codes),
                              standardized_vital_means(cohort_vitals, fitted))
    to_score = roster_scoring_rows(scoring_info, roster)
    encoded = encode_attributes(to_score, codes).select("No", *FEATURES[:5])
    scaled = scoring_vital_means_scaled(scoring_vitals, fitted.scaler)
    scoring = encoded.join(scaled, "No").select(*SCORING_COLUMNS)
    return ScoringInputs(training, scoring, codes, fitted.scaler)


def encode_scoring_attributes(cohort_info: DataFrame, scoring_info: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster patients' attributes encoded with the shared dictionary."""
    codes = joint_category_codes(cohort_info, scoring_info, roster)
    return encode_attributes(roster_scoring_rows(scoring_info, roster), codes).select("No", *FEATURES[:5])


def complete_rows(features: DataFrame, columns=FEATURES) -> DataFrame:
    """Rows with a value in every feature; models and selection use only these."""
    return features.dropna(subset=list(columns))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as parquet, replacing earlier output, and read it back.

    The overwrite commits only when every task has finished, so a rerun after a
    stop leaves one complete copy. Reading back cuts the lineage: later jobs
    start from the stored table, not from the raw readings.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
