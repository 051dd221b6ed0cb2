"""Repeated stratified cross-validation, feature ranking and model comparison.

Splits, feature subsets and models are grouping columns, never driver loops:
every split's mutual information comes from one copy of the rows, every
(split, k) naive Bayes model comes out of one aggregation, every tree level is
grown for all runs together, and the iterative solvers advance every model in
each pass over the cached training rows.

The feature table is scaled once, before splitting, so held-out rows also
contribute to the scaler, exactly as the scaled features are defined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import FEATURES, VITALS, sigmoid
from vitalspark.operators import fold_trees, logistic, naive_bayes, svm, tree
from vitalspark.operators.folds import folds_by_patient, split_rows, stratified_folds
from vitalspark.operators.metrics import binary_metrics
from vitalspark.operators.mutual_info import mutual_information
from vitalspark.operators.selection import select_k_best
from vitalspark.operators.training_rows import Run, TrainingRows
from vitalspark.plans.preparation import complete_training_features, stage
from vitalspark.plans.stored import stored_table

K_VALUES = tuple(range(2, 11))
REPEATS = 10
N_FOLDS = 5
SPLIT = ["repeat", "fold"]
RUN = ["repeat", "fold", "k"]
SPLIT_METRICS = ("n_test", "accuracy", "f1", "tn", "fp", "fn", "tp")


class Folds(NamedTuple):
    """Complete feature rows and their fold in every repeat. Rows that have the array ``folds`` already need no join with the assignment."""

    rows: DataFrame
    assignment: DataFrame

    def splits(self) -> DataFrame:
        return split_rows(self.assignment)

    def train(self) -> DataFrame:
        """Training rows of every split: (repeat, fold, key, label, features)."""
        others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(N_FOLDS - 1)), lambda f: f != F.col("_held")))
        return self.test().withColumnRenamed("fold", "_held").withColumn("fold", others).drop("_held")

    def test(self) -> DataFrame:
        """Held-out rows of every split: each patient once per repeat."""
        rows = self.tagged()
        return rows.select(F.posexplode("folds").alias("repeat", "fold"), *[c for c in rows.columns if c != "folds"])

    def assigned(self) -> DataFrame:
        """Every row once per repeat, with the fold it is held out in."""
        return self.test()

    def tagged(self) -> DataFrame:
        """Every row once, with the array ``folds``: the fold it is held out in, for each repeat in order."""
        if "folds" in self.rows.columns:
            return self.rows
        found = self.assignment.groupBy("No", "Target").agg(F.sort_array(F.collect_list(F.struct("repeat", "fold")))["fold"].alias("folds"))
        return self.rows.join(found.select("No", "folds"), "No")


def _folds(rows: DataFrame, keep: Callable[[str, Callable[[], DataFrame]], DataFrame], repeats: int, n_folds: int, seed: int) -> Folds:
    """Folds whose tables ``keep`` stores: one row per patient, and the feature rows tagged with them."""
    patients = keep("folds", lambda: folds_by_patient(stratified_folds(rows, repeats=repeats, n_folds=n_folds, seed=seed), repeats))
    # Every row is later judged by many models, so even few rows are spread over all cores.
    spread = 2 * rows.sparkSession.sparkContext.defaultParallelism
    tagged = keep("rows_with_folds", lambda: rows.join(patients.select("No", "folds"), "No").repartition(spread, "No"))
    return Folds(tagged, patients.select(F.posexplode("folds").alias("repeat", "fold"), "No", "Target"))


def folds_of(rows: DataFrame, repeats: int = REPEATS, n_folds: int = N_FOLDS, seed: int = 0) -> Folds:
    return _folds(rows, lambda name, build: stage(build(), name), repeats, n_folds, seed)


def cohort_folds(spark: SparkSession, folder: str) -> Folds:
    """The cohort's folds, dealt once and reused by all jobs until the cohort tables change."""
    return _folds(complete_training_features(spark, folder),
                  lambda name, build: stored_table(spark, folder, f"cohort_{name}", ["cohort_info", "cohort_vitals"], build), REPEATS, N_FOLDS, 0)


# -- folds ---------------------------------------------------------------------

def stratified_fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Fold of every labelled patient in each of 10 repeats of 5 stratified folds."""
    return cohort_folds(spark, folder).assignment.select("repeat", "No", "Target", "fold")


def fold_split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training and held-out rows of each of the 50 splits."""
    return cohort_folds(spark, folder).splits()


# -- feature ranking -------------------------------------------------------------

def feature_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual information of each of the ten features with the label."""
    return mutual_information(complete_training_features(spark, folder), FEATURES)


def select_top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The k best features by mutual information for every k from 2 to 10."""
    scores = mutual_information(complete_training_features(spark, folder), FEATURES)
    return select_k_best(scores, K_VALUES)


def split_scores(folds: Folds, features: Sequence[str] = FEATURES) -> DataFrame:
    return mutual_information(folds.tagged(), features, folds="folds")


def split_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual information of each feature on the training part of each split."""
    return split_scores(cohort_folds(spark, folder))


def split_selection(folds: Folds, ks: Sequence[int] = K_VALUES) -> DataFrame:
    scores = stage(split_scores(folds), "split_scores")
    return select_k_best(scores, ks, by=SPLIT).select(*SPLIT, "k", "feature", "position")


def cohort_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The selection for the cohort's 50 splits, scored once and reused by all sweeps until the cohort tables change."""
    return stored_table(spark, folder, "split_selection", ["cohort_info", "cohort_vitals"], lambda: split_selection(cohort_folds(spark, folder)))


def split_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The k best features on each split's training part, k from 2 to 10."""
    return cohort_selection(spark, folder)


# -- naive Bayes -----------------------------------------------------------------

def _split_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return binary_metrics(scored, by=by, count_name="n_test")


def naive_bayes_splits(folds: Folds, features: Sequence[str] = FEATURES) -> DataFrame:
    stats = naive_bayes.complement_statistics(folds.assigned(), features)
    model = naive_bayes.with_selection(stats, features)
    scored = naive_bayes.predict(folds.test(), model, features, by=SPLIT)
    return _split_metrics(scored, SPLIT)


def cv_naive_bayes_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on all ten features, cross-validated over 10 x 5 stratified folds."""
    return naive_bayes_splits(cohort_folds(spark, folder))


def _selection_flags(selection: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per (split, k) with a boolean column per feature: is it selected."""
    return selection.groupBy(*RUN).agg(
        *[F.max(F.col("feature") == F.lit(f)).alias(f"sel_{f}") for f in features])


def naive_bayes_sweep(folds: Folds, selection: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    stats = naive_bayes.complement_statistics(folds.assigned(), features)
    runs = stats.join(F.broadcast(_selection_flags(selection, features)), SPLIT)
    model = naive_bayes.with_selection(runs, features, {f: F.col(f"sel_{f}") for f in features})
    scored = naive_bayes.predict(folds.test(), model, features, by=RUN, join_on=SPLIT)
    return _split_metrics(scored, RUN)


def cv_naive_bayes_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes with per-split mutual-information selection, k from 2 to 10."""
    folds = cohort_folds(spark, folder)
    return naive_bayes_sweep(folds, cohort_selection(spark, folder))


# -- decision tree -----------------------------------------------------------------

def tree_sweep(folds: Folds, selection: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    nodes = fold_trees.fit(folds.tagged(), features, selection.select(*RUN, "position"))
    scored = tree.predict(folds.test(), nodes, features, run_cols=RUN, join_on=SPLIT)
    return _split_metrics(scored, RUN)


def cv_decision_tree_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Exact depth-2 tree with per-split selection, k from 2 to 10."""
    folds = cohort_folds(spark, folder)
    return tree_sweep(folds, cohort_selection(spark, folder))


# -- summaries -----------------------------------------------------------------------

def sweeps(spark: SparkSession, folder: str) -> DataFrame:
    folds = cohort_folds(spark, folder)
    selection = cohort_selection(spark, folder)
    nb = naive_bayes_sweep(folds, selection).withColumn("model", F.lit("naive_bayes"))
    dt = tree_sweep(folds, selection).withColumn("model", F.lit("decision_tree"))
    return nb.unionByName(dt)


def score_summary(per_split: DataFrame) -> DataFrame:
    """Unweighted means of per-split accuracy and F1 by model and k."""
    return per_split.groupBy("model", "k").agg(
        F.count(F.lit(1)).alias("n_splits"), F.avg("accuracy").alias("mean_accuracy"),
        F.avg("f1").alias("mean_f1"))


def confusion_summary(per_split: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Confusion cells summed over splits and divided by the repeat count."""
    return per_split.groupBy("model", "k").agg(
        *[(F.sum(c) / F.lit(float(repeats))).alias(c) for c in ("tn", "fp", "fn", "tp")])


def cv_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-validated accuracy and F1 of naive Bayes and the tree, by k."""
    return score_summary(sweeps(spark, folder))


def cv_confusion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated confusion matrices of naive Bayes and the tree, by k, per repeat."""
    return confusion_summary(sweeps(spark, folder))


# -- linear models ---------------------------------------------------------------------

def _weight_table(spark: SparkSession, fits, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """One row per run: its key columns and one weight column per term."""
    rows = [tuple(int(f.keys[c]) for c in by) + tuple(float(w) for w in f.weights) for f in fits]
    schema = ", ".join([f"`{c}` int" for c in by] + ["w_intercept double"] + [f"`w_{f}` double" for f in features])
    return spark.createDataFrame(rows, schema)


def _linear_score(features: Sequence[str]):
    z = F.col("w_intercept")
    for f in features:
        z = z + F.col(f"w_{f}") * F.col(f).cast("double")
    return z


def _split_runs(folds: Folds) -> list[Run]:
    """A run for each split that has training rows."""
    held = folds.test().groupBy("repeat", "fold").count().collect()
    sizes = {(r["repeat"], r["fold"]): r["count"] for r in held}
    totals = Counter()
    for (repeat, _), n in sizes.items():
        totals[repeat] += n
    return [Run({"repeat": r, "fold": f}, tag=r, value=f, equal=False)
            for r in sorted(totals) for f in range(N_FOLDS) if totals[r] > sizes.get((r, f), 0)]


def _sweep_runs(folds: Folds, masks: dict[tuple, list[str]]) -> list[Run]:
    """A run for each split and number of features, all of a split on the same rows."""
    return [Run({**r.keys, "k": k}, r.tag, r.value, r.equal, masks.get((r.tag, r.value, k))) for r in _split_runs(folds) for k in K_VALUES]


def cv_logistic_fits(folds: Folds, features: Sequence[str] = VITALS, settings: Sequence[logistic.Settings] = (logistic.Settings(),)) -> list[logistic.Fit]:
    """The fits of all splits, for one of the settings after the other. All are made in common passes over one copy of the rows."""
    rows, runs = folds.tagged(), _split_runs(folds)
    if not runs or not settings:
        return []
    # Each partition sends the sums of all fits in every pass, so there are few and large ones.
    with TrainingRows(rows, features, tags="folds", spread=16, most_rows=80_000) as data:
        return logistic.descend(data, runs * len(settings), [s for s in settings for _ in runs])


def logistic_split_metrics(folds: Folds, fits, features: Sequence[str] = VITALS) -> DataFrame:
    spark = folds.rows.sparkSession
    weights = _weight_table(spark, fits, SPLIT, features)
    status = spark.createDataFrame(
        [(int(f.keys["repeat"]), int(f.keys["fold"]), f.iterations, f.converged) for f in fits],
        "repeat int, fold int, iterations int, converged boolean")
    scored = folds.test().join(F.broadcast(weights), SPLIT).withColumn(
        "prediction", (sigmoid(_linear_score(features)) >= 0.5).cast("int"))
    metrics = _split_metrics(scored, SPLIT).select(*SPLIT, "n_test", "accuracy", "f1")
    return metrics.join(F.broadcast(status), SPLIT)


def cv_logistic_vital_means(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-descent logistic regression on the vital means, cross-validated over 50 splits."""
    folds = cohort_folds(spark, folder)
    return logistic_split_metrics(folds, cv_logistic_fits(folds))


#: (learning rate, regularization, penalty) of the settings that are compared; the last two are out of range.
LOGISTIC_SETTINGS = ((0.1, 0, 1.0), (0.1, 1, 1.0), (0.01, 0, 1.0), (0.01, 1, 1.0), (0.1, 2, 1.0), (0.1, 1, -1.0))


def compare_settings(folds: Folds, grid: Sequence[tuple[float, int, float]], features: Sequence[str] = VITALS) -> DataFrame:
    """Cross-validate logistic regression for each (learning rate, regularization, penalty).

    One row for each setting, numbered from 1: valid, mean_accuracy and mean_f1 over all splits, and n_converged, the fits stopped
    by the norm test. Settings out of range are listed but not run. ``folds_of`` sets repeats, folds and seed.
    """
    spark, tried, status, valid = folds.rows.sparkSession, None, [], {}
    for i, (rate, regularization, penalty) in enumerate(grid, 1):
        try:
            valid[i] = logistic.Settings.of(rate, regularization, penalty)
        except ValueError:
            pass
    fits = cv_logistic_fits(folds, features, list(valid.values()))
    per_setting = len(fits) // max(1, len(valid))
    for i, (rate, regularization, penalty) in enumerate(grid, 1):
        if i not in valid:
            status.append((i, float(rate), regularization, float(penalty), False, None))
            continue
        mine, fits = fits[:per_setting], fits[per_setting:]
        status.append((i, float(rate), regularization, float(penalty), True, sum(f.converged for f in mine)))
        found = logistic_split_metrics(folds, mine, features).select(F.lit(i).alias("setting"), "accuracy", "f1")
        tried = found if tried is None else tried.union(found)
    listed = spark.createDataFrame(status, "setting int, learning_rate double, regularization int, penalty double, valid boolean, n_converged long")
    if tried is None:
        return listed.select("*", *(F.lit(None).cast("double").alias(c) for c in ("mean_accuracy", "mean_f1")))
    means = tried.groupBy("setting").agg(F.avg("accuracy").alias("mean_accuracy"), F.avg("f1").alias("mean_f1"))
    return listed.join(means, "setting", "left").select(
        "setting", "learning_rate", "regularization", "penalty", "valid", "mean_accuracy", "mean_f1", "n_converged")


def compare_logistic_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of logistic regression on the vital means for several learning rates and penalties."""
    return compare_settings(cohort_folds(spark, folder), LOGISTIC_SETTINGS)


def weight_summary(spark: SparkSession, fits, features: Sequence[str]) -> DataFrame:
    """Mean weight of each feature over the fits that contain it, intercept excluded."""
    rows = [(t, float(w)) for f in fits for t, w in zip(f.terms, f.weights) if t != "intercept" and t in features]
    frame = spark.createDataFrame(rows, "feature string, weight double")
    return frame.groupBy("feature").agg(F.count(F.lit(1)).alias("n_fits"), F.avg("weight").alias("mean_weight"))


def cv_weight_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean logistic weight of each vital sign across the 50 cross-validation fits."""
    folds = cohort_folds(spark, folder)
    return weight_summary(spark, cv_logistic_fits(folds), VITALS)


def _masks(selection: DataFrame) -> dict[tuple, list[str]]:
    """Selected features of every (split, k) run; the run grid is small."""
    out: dict[tuple, list[str]] = {}
    for r in selection.select(*RUN, "feature").collect():
        out.setdefault((r["repeat"], r["fold"], r["k"]), []).append(r["feature"])
    return out


def linear_sweep_metrics(folds: Folds, fits, features: Sequence[str] = FEATURES, extra=None) -> DataFrame:
    spark = folds.rows.sparkSession
    weights = _weight_table(spark, fits, RUN, features)
    scored = folds.test().join(F.broadcast(weights), SPLIT)
    if extra == "logistic":
        scored = scored.withColumn("prediction", (sigmoid(_linear_score(features)) >= 0.5).cast("int"))
    else:
        scored = scored.withColumn("prediction", (_linear_score(features) > 0).cast("int"))
    return _split_metrics(scored, RUN)


def svm_sweep(folds: Folds, selection: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    fits = svm.fit_tagged(folds.tagged(), features, _sweep_runs(folds, _masks(selection)), "folds")
    return linear_sweep_metrics(folds, fits, features)


def cv_svm_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM with per-split selection, k from 2 to 10: accuracy, F1, confusion per split."""
    folds = cohort_folds(spark, folder)
    selection = cohort_selection(spark, folder)
    return svm_sweep(folds, selection)


def cv_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-descent logistic regression with per-split selection, k from 2 to 10.

    One row per (repeat, fold, k) with accuracy, F1, the fit's update count and
    convergence, and its weights as (term, weight) pairs.
    """
    folds = cohort_folds(spark, folder)
    selection = cohort_selection(spark, folder)
    masks = _masks(selection)
    fits = logistic.fit_runs(folds.tagged(), FEATURES, _sweep_runs(folds, masks), logistic.Settings(), "folds")
    metrics = linear_sweep_metrics(folds, fits, FEATURES, extra="logistic")
    status = spark.createDataFrame(
        [(int(f.keys["repeat"]), int(f.keys["fold"]), int(f.keys["k"]), f.iterations, f.converged,
          [(t, float(w)) for t, w in zip(f.terms, f.weights)
           if t == "intercept" or t in masks.get((f.keys["repeat"], f.keys["fold"], f.keys["k"]), [])])
         for f in fits],
        "repeat int, fold int, k int, iterations int, converged boolean, "
        "weights array<struct<term:string,weight:double>>")
    return metrics.join(F.broadcast(status), RUN)


def _standardized(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Z-score the columns over all rows (population deviation); a constant column becomes 0."""
    found = rows.agg(*[F.struct(F.avg(c), F.stddev_pop(c)).alias(c) for c in columns]).first()
    return rows.withColumns({c: (F.col(c) - found[c][0]) / found[c][1] if found[c][1] else F.lit(0.0) for c in columns})


def weights_by_k(spark: SparkSession, fits, masks: dict[tuple, list[str]]) -> DataFrame:
    """Mean weight for each k, by feature name and by place among the fit's features; intercepts are left out."""
    rows = []
    for f in fits:
        chosen = masks[tuple(f.keys[c] for c in RUN)]
        used = [(t, float(w)) for t, w in zip(f.terms, f.weights) if t in chosen]
        rows += [("feature", int(f.keys["k"]), t, w) for t, w in used]
        rows += [("position", int(f.keys["k"]), str(i), w) for i, (_, w) in enumerate(used)]
    frame = spark.createDataFrame(rows, "grouping string, k int, term string, weight double")
    return frame.groupBy("grouping", "k", "term").agg(
        F.count(F.lit(1)).alias("n_fits"), F.avg("weight").alias("mean_weight"))


def cv_logistic_weights_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-validated logistic weights for each k, by feature and by position.

    Age and the comorbidity code are z-scored first: gradient descent is unstable on their raw values.
    """
    folds = cohort_folds(spark, folder)
    masks = _masks(cohort_selection(spark, folder))
    scaled = Folds(_standardized(folds.rows, ("Age", "Comorbidities")), folds.assignment)
    return weights_by_k(spark, logistic.fit_runs(scaled.tagged(), FEATURES, _sweep_runs(scaled, masks), logistic.Settings(), "folds"), masks)


def cv_compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes, linear SVM, depth-2 tree and their majority vote, per split and k."""
    folds = cohort_folds(spark, folder)
    selection = cohort_selection(spark, folder)
    stats = naive_bayes.complement_statistics(folds.assigned(), FEATURES)
    runs = stats.join(F.broadcast(_selection_flags(selection, FEATURES)), SPLIT)
    nb_model = naive_bayes.with_selection(runs, FEATURES, {f: F.col(f"sel_{f}") for f in FEATURES})
    nodes = fold_trees.fit(folds.tagged(), FEATURES, selection.select(*RUN, "position"))
    fits = svm.fit_tagged(folds.tagged(), FEATURES, _sweep_runs(folds, _masks(selection)), "folds")
    # Each row gets the predictions of all models where it is, and only counts of equal outcomes are sent.
    judged = naive_bayes.predict(folds.test(), nb_model, FEATURES, by=RUN, join_on=SPLIT, output="nb")
    judged = tree.predict(judged, nodes, FEATURES, run_cols=RUN, output="tree")
    judged = judged.join(F.broadcast(_weight_table(spark, fits, RUN, FEATURES)), RUN).withColumn("svm", (_linear_score(FEATURES) > 0).cast("int"))
    outcomes = judged.groupBy(*RUN, "Target", "nb", "svm", "tree").agg(F.count(F.lit(1)).alias("rows"))
    votes = outcomes.withColumn("vote", ((F.col("nb") + F.col("svm") + F.col("tree")) >= 2).cast("int"))
    names = {"nb": "naive_bayes", "svm": "linear_svm", "tree": "decision_tree", "vote": "majority_vote"}
    models = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), F.col(m).alias("prediction")) for m, name in names.items()]))
    return binary_metrics(votes.select(*RUN, "Target", "rows", models.alias("m")).select(*RUN, "Target", "rows", "m.*"),
                          by=["model", *RUN], count_name="n_test", times="rows")


def cv_logistic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-validated accuracy, F1 and update count of logistic regression by k.

    The logistic counterpart of :func:`cv_score_summary`: unweighted means of
    the per-split values of :func:`cv_logistic`, with how many of the 50 fits
    stopped by the norm test.
    """
    per_split = cv_logistic(spark, folder)
    return per_split.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_splits"), F.avg("accuracy").alias("mean_accuracy"),
        F.avg("f1").alias("mean_f1"), F.avg("iterations").alias("mean_iterations"),
        F.count_if("converged").alias("n_converged"))


def cv_all_models_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes, linear SVM, depth-2 tree and their vote compared by k over all splits.

    One row per (model, k): unweighted means of the per-split accuracy and F1, and
    confusion counts of one repeat on average, which sum to the number of rows.
    """
    names = {"naive_bayes": "naive_bayes", "linear_svm": "svm", "decision_tree": "decision_tree", "majority_vote": "vote"}
    short = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return (cv_compare_models(spark, folder).withColumn("model", short[F.col("model")]).groupBy("model", "k").agg(
        F.count(F.lit(1)).alias("n_splits"), F.avg("accuracy").alias("mean_accuracy"), F.avg("f1").alias("mean_f1"),
        *[(F.sum(c) / REPEATS).alias(c) for c in ("tn", "fp", "fn", "tp")]))


def cv_cutoff_table(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out confusion, precision, recall and F1 of the vital-means logistic regression at cutoffs of 10 to 90 percent.

    Counts are those of one repeat on average. Precision, recall and F1 are 0 where undefined.
    """
    folds = cohort_folds(spark, folder)
    weights = _weight_table(spark, cv_logistic_fits(folds), SPLIT, VITALS)
    judged = folds.test().join(F.broadcast(weights), SPLIT).select("Target", sigmoid(_linear_score(VITALS)).alias("p"))
    cutoffs = F.explode(F.array(*[F.lit(c) for c in range(10, 100, 10)])).alias("cutoff_pct")
    said, true = F.col("p") >= F.col("cutoff_pct") / 100, F.col("Target") == 1
    counts = judged.select("Target", "p", cutoffs).groupBy("cutoff_pct").agg(
        *[(F.count_if(cell) / REPEATS).alias(name) for name, cell in (
            ("tn", ~true & ~said), ("fp", ~true & said), ("fn", true & ~said), ("tp", true & said))])

    def share(part, whole):
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (counts.withColumn("precision", share(tp, tp + fp)).withColumn("recall", share(tp, tp + fn))
            .withColumn("f1", share(2 * tp, 2 * tp + fp + fn)))
