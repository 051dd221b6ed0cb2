"""The stored labelling model, and labels from raw workbooks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vitalspark.functions.columns import FEATURES, VITALS
from vitalspark.operators import naive_bayes
from vitalspark.plans import labelling, models
from vitalspark.plans.validation import confusion_summary, score_summary
from vitalspark.sources.tables import read_table


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('model')}/labelling"
    labelling.LabellingModel.fit(spark, f"{data_dir}/odd").save(path)
    return path


def test_loaded_model_labels_each_patient_alone(spark, data_dir, stored):
    folder = f"{data_dir}/odd"
    everyone = {r["No"]: r for r in labelling.score_with_stored_model(spark, folder, stored).collect()}
    info, vitals = read_table(spark, folder, "scoring_info"), read_table(spark, folder, "scoring_vitals")
    assert everyone.keys() == {r["No"] for r in info.join(vitals, "No", "left_semi").select("No").distinct().collect()}
    some = sorted(everyone)[:3]
    model = labelling.LabellingModel.load(spark, stored)
    alone = model.label(info.where(F.col("No").isin(some)), vitals.where(F.col("No").isin(some))).collect()
    assert len(alone) == len(some)
    for row in alone:
        assert row["Target"] == everyone[row["No"]]["Target"]
        assert row["probability"] == pytest.approx(everyone[row["No"]]["probability"], rel=1e-9)


def test_unknown_categories_have_no_label(spark, data_dir, stored):
    model = labelling.LabellingModel.load(spark, stored)
    # Made-up patients: one with a category that the cohort lacks, one without any category.
    info = spark.createDataFrame([(1, 0, 50.0, "no such illness", None, None), (2, 0, 50.0, None, None, None)],
                                 "No bigint, Gender int, Age double, Comorbidities string, Antibiotics string, Bacteria string")
    vitals = spark.createDataFrame([(1, 37.0, 80.0, 18.0, 120.0, 70.0), (2, 37.0, 80.0, 18.0, 120.0, 70.0)],
                                   "No bigint, " + ", ".join(f"{v} double" for v in VITALS))
    model.features = [f for f in FEATURES if f in {*model.features, "Comorbidities"}]
    model.classes = naive_bayes.fit(labelling.complete_training_features(spark, f"{data_dir}/odd"), model.features)
    found = {r["No"]: r for r in model.label(info, vitals).collect()}
    assert found[1]["Target"] is None and found[1]["probability"] is None
    has_missing = model.codes.where("category IS NULL").count() > 0
    assert (found[2]["Target"] is not None) == has_missing


def test_probability_is_the_share_of_class_1(spark):
    rows = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 4.0), (1, 5.0), (1, 8.0)], "Target int, x double")
    found = naive_bayes.predict(rows, naive_bayes.fit(rows, ["x"]), ["x"], probability="p").collect()
    floor = 1e-9 * 6.0

    def joint(x, values):
        mean = sum(values) / len(values)
        var = sum((v - mean) ** 2 for v in values) / len(values) + floor
        return len(values) / 5 * math.exp(-(x - mean) ** 2 / (2 * var)) / math.sqrt(2 * math.pi * var)

    for row in found:
        zero, one = joint(row["x"], [1.0, 2.0, 4.0]), joint(row["x"], [5.0, 8.0])
        assert row["p"] == pytest.approx(one / (zero + one), rel=1e-6)
        assert row["prediction"] == int(one > zero)


def test_disputed_patients_are_set_aside(spark):
    info = spark.createDataFrame([("a", 2, 1, 30.0), ("b", 5, 1, 30.0), ("a", 3, 2, 40.0), ("b", 2, 2, 41.0), ("b", 3, 3, None)],
                                 "workbook string, row_num int, No bigint, Age double")
    settled, disputed = labelling.settle_patients(info)
    assert sorted(r["No"] for r in settled.collect()) == [1, 3]
    assert sorted(r["Age"] for r in disputed.collect()) == [40.0, 41.0]


def test_summaries_are_plain_means(spark):
    splits = [("tree", 2, repeat, fold, 0.5 + 0.1 * fold, 0.2 * repeat, 10 + fold, 1, repeat, 3) for repeat in range(2) for fold in range(3)]
    frame = spark.createDataFrame(splits, "model string, k int, repeat int, fold int, accuracy double, f1 double, tn int, fp int, fn int, tp int")
    assert tuple(score_summary(frame).first()) == ("tree", 2, 6, pytest.approx(0.6), pytest.approx(0.1))
    assert tuple(confusion_summary(frame, repeats=2).first()) == ("tree", 2, 33.0, 3.0, 1.5, 9.0)


def test_vote_of_three_models(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    bayes = {r["No"]: r["Target"] for r in models.score_roster_naive_bayes_all(spark, folder).collect()}
    rows = models.majority_vote_roster(spark, folder).collect()
    assert {r["No"]: r["nb"] for r in rows} == bayes
    for row in rows:
        votes = [row["nb"], row["svm"], row["tree"]]
        assert row["vote"] == (None if None in votes else int(sum(votes) >= 2))
