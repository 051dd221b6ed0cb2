"""Stored feature tables, exports to a stable folder, and the drift report."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import same_rows
from vitalspark.functions.columns import FEATURES
from vitalspark.plans import drift, models, preparation, stored
from vitalspark.session import shared_path


def test_derived_table_is_built_once_until_its_input_changes(spark, tmp_path):
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(f"{tmp_path}/numbers.parquet").selectExpr("id * 2 AS double_id")

    def read():
        return sorted(r[0] for r in stored.stored_table(spark, str(tmp_path), "doubles", ["numbers"], build).collect())

    spark.range(3).write.parquet(f"{tmp_path}/numbers.parquet")
    assert read() == read() == [0, 2, 4] and len(builds) == 1
    spark.range(3, 5).write.mode("append").parquet(f"{tmp_path}/numbers.parquet")
    assert read() == [0, 2, 4, 6, 8] and len(builds) == 2


def test_models_do_not_read_the_readings_again(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    preparation.prepare_training_features(spark, folder)
    rows = preparation.complete_training_features(spark, folder)
    assert not [f for f in rows.inputFiles() if "cohort_" in f]


def test_shared_folder_is_the_same_for_a_new_session(spark):
    before = shared_path(spark, "exports")
    spark.sparkContext.setCheckpointDir(spark.sparkContext.getCheckpointDir().rpartition("/")[0])
    assert shared_path(spark, "exports") == before


@pytest.mark.parametrize("export,scores,columns", [
    (models.export_roster_predictions, models.score_roster_naive_bayes, ["No", "Target"]),
    (models.export_roster_logistic, models.score_roster_logistic, ["No", "Target", "probability"])])
def test_export_replaces_stale_output(spark, data_dir, tmp_path, export, scores, columns):
    folder, target = f"{data_dir}/sf0.001", str(tmp_path / "out")
    spark.range(5).selectExpr("id AS No", "1 AS Target").write.option("header", True).csv(target)  # stale output, made up
    found = export(spark, folder, target, in_order=True)
    assert found.columns == columns
    same_rows(found.collect(), scores(spark, folder).select(*columns).collect())
    lines = [line for part in sorted((tmp_path / "out").glob("*.csv")) for line in part.read_text().splitlines()]
    numbers = [int(line.split(",")[0]) for line in lines if not line.startswith("No,")]
    assert lines[0] == ",".join(columns) and numbers == sorted(numbers)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_report_matches_numpy(spark, data_dir, scale):
    inputs = preparation.scoring_inputs(spark, f"{data_dir}/{scale}")
    sides = [side.select(*FEATURES).toPandas().astype(float) for side in (inputs.training, inputs.scoring)]
    found = {r.feature: r for r in drift.roster_drift_report(spark, f"{data_dir}/{scale}").collect()}
    assert set(found) == set(FEATURES)
    for feature, row in found.items():
        a, b = (side[feature].dropna().to_numpy() for side in sides)
        assert (row.n_cohort, row.n_roster) == (len(a), len(b))
        if not len(a) or not len(b):
            assert row.shift is None and row.max_gap is None
            continue
        assert math.isclose(row.shift, (b.mean() - a.mean()) / (a.std() or 1), abs_tol=1e-9)
        a, b = np.sort(a.round(6)), np.sort(b.round(6))
        points = np.union1d(a, b)
        gap = np.abs(np.searchsorted(a, points, "right") / len(a) - np.searchsorted(b, points, "right") / len(b)).max()
        assert math.isclose(row.max_gap, gap, abs_tol=1e-9)
