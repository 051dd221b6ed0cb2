"""Per-patient means and the population scaler."""

from __future__ import annotations

import math

from vitalspark.operators.vitals import Scaler, patient_means


def _readings(spark, rows):
    return spark.createDataFrame(rows, "No long, T double, P double, R double, NBPS double, NBPD double")


def test_mean_skips_null_nan_and_null_keys(spark):
    rows = [(1, 36.0, 1.0, 1.0, 1.0, 1.0), (1, None, 1.0, float("nan"), 1.0, 1.0),
            (1, 38.0, 1.0, 3.0, 1.0, 1.0), (None, 99.0, 1.0, 1.0, 1.0, 1.0)]
    out = patient_means(_readings(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["n_readings"] == 3 and out[0]["T"] == 37.0 and out[0]["R"] == 2.0


def _scaled(spark, train, score, col="T"):
    tr = _readings(spark, [(i, v, 0.0, 0.0, 0.0, 0.0) for i, v in enumerate(train)])
    sc = _readings(spark, [(100 + i, v, 0.0, 0.0, 0.0, 0.0) for i, v in enumerate(score)])
    scaler = Scaler.fit(patient_means(tr))
    a = [r[col] for r in scaler.transform(patient_means(tr)).orderBy("No").collect()]
    b = [r[col] for r in scaler.transform(patient_means(sc)).orderBy("No").collect()]
    return a, b


def test_population_scaling(spark):
    assert _scaled(spark, [1.0, 3.0], [5.0]) == ([-1.0, 1.0], [3.0])


def test_constant_column_is_centred_not_divided(spark):
    assert _scaled(spark, [2.0, 2.0], [5.0]) == ([0.0, 0.0], [3.0])


def test_moments_weight_patients_equally(spark):
    rows = [(1, 10.0, 0.0, 0.0, 0.0, 0.0)] * 9 + [(2, 20.0, 0.0, 0.0, 0.0, 0.0)]
    m = {r["feature"]: r for r in Scaler.fit(patient_means(_readings(spark, rows))).moments.collect()}
    assert m["T"]["mean"] == 15.0 and math.isclose(m["T"]["var_pop"], 25.0) and m["T"]["n_patients"] == 2
