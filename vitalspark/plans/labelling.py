"""Label patients with a stored model, or straight from intake workbooks.

A labelling model holds all that new patients need: the selected features, the classes' statistics, the
comorbidity dictionary and the cohort's vital moments. It is saved once and loaded by later sessions, which
then label patients without reading the cohort again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import FEATURES
from vitalspark.operators import naive_bayes
from vitalspark.operators.encoding import category_codes, encode_attributes
from vitalspark.operators.mutual_info import mutual_information
from vitalspark.operators.selection import select_k_best
from vitalspark.operators.vitals import Scaler
from vitalspark.plans import features as fx
from vitalspark.plans.preparation import cohort_fit, complete_training_features, stage
from vitalspark.session import fresh_path
from vitalspark.sources import sheets
from vitalspark.sources.tables import distinct_info, read_table

TOP_FEATURES = 7


def best_features(rows: DataFrame, k: int = TOP_FEATURES) -> list[str]:
    """The k features with the highest mutual information with Target, in feature order."""
    picked = select_k_best(mutual_information(rows, FEATURES), [k]).select("feature", "position").collect()
    return [r["feature"] for r in sorted(picked, key=lambda r: r["position"])]


@dataclass
class LabellingModel:
    """Naive Bayes on selected features, with what encodes and scales a patient's raw rows."""

    features: list[str]
    classes: DataFrame
    codes: DataFrame
    scaler: Scaler

    @classmethod
    def fit(cls, spark: SparkSession, folder: str, k: int = TOP_FEATURES) -> LabellingModel:
        """Fit on the complete feature rows of the cohort in ``folder``."""
        rows = complete_training_features(spark, folder)
        chosen = best_features(rows, k)
        codes = category_codes(read_table(spark, folder, "cohort_info"))
        return cls(chosen, naive_bayes.fit(rows, chosen), codes, cohort_fit(spark, folder).scaler)

    def save(self, path: str) -> None:
        """Write the model to a new folder. The features come last: without them, a save was stopped midway and can't be loaded."""
        self.classes.write.parquet(f"{path}/classes")
        self.codes.write.parquet(f"{path}/codes")
        self.scaler.moments.write.parquet(f"{path}/moments")
        names = self.codes.sparkSession.createDataFrame(list(enumerate(self.features)), "position int, feature string")
        names.coalesce(1).write.parquet(f"{path}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabellingModel:
        names = [r["feature"] for r in sorted(spark.read.parquet(f"{path}/features").collect(), key=lambda r: r["position"])]
        classes, codes, moments = (spark.read.parquet(f"{path}/{part}") for part in ("classes", "codes", "moments"))
        return cls(names, classes, codes, Scaler(moments))

    def label(self, info: DataFrame, vitals: DataFrame) -> DataFrame:
        """No, Target and probability of class 1 for every patient with attributes and readings.

        Both are null where a selected feature is missing, which includes a category that the cohort never had.
        A patient's row depends on nobody else's.
        """
        has_missing = bool(self.codes.where("category IS NULL").take(1))
        encoded = encode_attributes(distinct_info(info), self.codes, keep_unknown=True, missing_code=0 if has_missing else None)
        rows = encoded.select("No", *FEATURES[:5]).join(fx.scoring_vital_means_scaled(vitals, self.scaler), "No")
        return naive_bayes.predict(rows, self.classes, self.features, output="Target", probability="probability").select(
            "No", "Target", "probability")


def score_with_stored_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Label all scoring patients with the model saved at ``path``; without a path, one is fitted on the cohort and saved first."""
    if path is None:
        path = fresh_path(spark, "models", "labelling")
        LabellingModel.fit(spark, folder).save(path)
    model = LabellingModel.load(spark, path)
    return model.label(read_table(spark, folder, "scoring_info"), read_table(spark, folder, "scoring_vitals"))


def settle_patients(info: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attribute rows with copies collapsed: those of patients with one row, and those of patients whose rows differ."""
    rows = info.drop("workbook", "row_num").distinct()
    disputed = rows.groupBy("No").count().where("count > 1").select("No")
    return rows.join(disputed, "No", "left_anti"), rows.join(disputed, "No", "left_semi")


def label_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Train on the workbooks whose file name starts with ``train_`` and label the patients of all others.

    Returns No, Target and probability for each patient to label with attributes and readings. Rejected
    sheet rows and patients whose attribute rows contradict each other go to the quarantine.
    """
    spark = sheet_rows.sparkSession
    sheets.rejects(sheet_rows).write.parquet(fresh_path(spark, "quarantine", "sheets"))
    info, vitals = stage(sheets.ingest_info(sheet_rows).accepted, "sheet_info"), stage(sheets.ingest_tpr(sheet_rows).accepted, "sheet_vitals")
    labelled = F.element_at(F.split("workbook", "/"), -1).startswith("train_")
    cohort, cohort_disputed = settle_patients(info.where(labelled))
    others, others_disputed = settle_patients(info.where(~labelled))
    cohort_disputed.unionByName(others_disputed).write.parquet(fresh_path(spark, "quarantine", "disputed_patients"))
    cohort, others = stage(cohort, "sheet_cohort"), stage(others.drop("Target"), "sheet_others")
    inputs = fx.prepare_scoring(cohort, vitals.where(labelled), others, vitals.where(~labelled), others.select("No"))
    rows = stage(fx.complete_rows(inputs.training), "joint_training")
    chosen = best_features(rows)
    return naive_bayes.predict(inputs.scoring, naive_bayes.fit(rows, chosen), chosen, output="Target", probability="probability").select(
        "No", "Target", "probability")


def label_workbook_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the unlabelled workbooks' patients, from the raw sheet rows of ``folder``."""
    return label_sheets(read_table(spark, folder, "sheet_rows"))
