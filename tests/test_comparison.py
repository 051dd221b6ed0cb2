"""Cross-validation summaries of all models against their parts."""

from __future__ import annotations

from tests.compare import same_rows
from vitalspark.plans import preparation, validation


def test_all_models_summary_agrees_with_single_sweeps(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n = preparation.complete_training_features(spark, folder).count()
    rows = validation.cv_all_models_summary(spark, folder).collect()
    assert {(r.model, r.k) for r in rows} == {(m, k) for m in ("naive_bayes", "svm", "decision_tree", "vote") for k in range(2, 11)}
    assert all(r.n_splits == 50 and abs(r.tn + r.fp + r.fn + r.tp - n) < 1e-9 for r in rows)
    alone = validation.cv_naive_bayes_k_sweep(spark, folder).groupBy("k").avg("accuracy", "f1").collect()
    same_rows([(r.k, r.mean_accuracy, r.mean_f1) for r in rows if r.model == "naive_bayes"], alone)


def test_cutoffs_move_rows_one_way(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n = preparation.complete_training_features(spark, folder).count()
    rows = sorted(validation.cv_cutoff_table(spark, folder).collect(), key=lambda r: r.cutoff_pct)
    assert [r.cutoff_pct for r in rows] == list(range(10, 100, 10))
    assert all(abs(r.tn + r.fp + r.fn + r.tp - n) < 1e-9 for r in rows)
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(rows, rows[1:]))
    single = validation.cv_logistic_vital_means(spark, folder).selectExpr("sum(accuracy * n_test) / 10").first()[0]
    assert abs(rows[4].tn + rows[4].tp - single) < 1e-6
