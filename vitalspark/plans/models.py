"""Model jobs: fit on the labelled feature table, evaluate in sample, score the roster.

Models are fitted on complete feature rows only (no missing feature). Fitted
state is model-sized (class moments, tree nodes, weights); the rows never leave
the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import FEATURES, VITALS
from vitalspark.operators import logistic, naive_bayes, svm, tree
from vitalspark.operators.metrics import binary_metrics
from vitalspark.operators.mutual_info import mutual_information
from vitalspark.operators.selection import select_k_best
from vitalspark.plans import features as fx
from vitalspark.plans.preparation import complete_training_features, scoring_inputs, stage
from vitalspark.session import shared_path
from vitalspark.sources.csv_io import read_predictions, write_predictions

NODE_COLUMNS = ("node", "depth", "n_rows", "n_pos", "is_leaf", "feature", "threshold", "prediction")
METRIC_COLUMNS = ("n", "accuracy", "f1", "tn", "fp", "fn", "tp")


# -- naive Bayes ---------------------------------------------------------------

def naive_bayes_table(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Fitted naive Bayes as (Target, feature, n, prior, mean, var)."""
    return naive_bayes.model_table(naive_bayes.fit(rows, features), features)


def naive_bayes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes on the ten cohort features: priors, means, smoothed variances."""
    return naive_bayes_table(complete_training_features(spark, folder))


def naive_bayes_insample_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes scored on its own training rows: accuracy, F1, confusion counts."""
    rows = complete_training_features(spark, folder)
    scored = naive_bayes.predict(rows, naive_bayes.fit(rows, FEATURES), FEATURES)
    return binary_metrics(scored)


# -- decision tree -------------------------------------------------------------

def decision_tree_model(spark: SparkSession, folder: str) -> DataFrame:
    """Exact depth-2 Gini tree on the ten cohort features, one row per node."""
    return tree.fit(complete_training_features(spark, folder), FEATURES)


def decision_tree_insample_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-2 tree scored on its training rows."""
    rows = complete_training_features(spark, folder)
    nodes = stage(tree.fit(rows, FEATURES), "tree_nodes")
    return binary_metrics(tree.predict(rows, nodes, FEATURES))


# -- linear SVM ----------------------------------------------------------------

def linear_svm_model(spark: SparkSession, folder: str) -> DataFrame:
    """Linear soft-margin SVM with C = 1: one weight per term, intercept first."""
    rows = complete_training_features(spark, folder)
    return svm.weights_table(spark, svm.fit(rows, FEATURES), FEATURES)


# -- logistic regression -------------------------------------------------------

def logistic_gradient_at_zero(spark: SparkSession, folder: str) -> DataFrame:
    """One full-batch logistic-loss gradient at zero weights over all labelled rows."""
    return logistic.gradient_at_zero(complete_training_features(spark, folder), FEATURES)


def fit_vital_means_logistic(rows: DataFrame) -> logistic.Fit:
    return logistic.fit(rows, VITALS)[0]


def logistic_fit_vital_means(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-descent logistic regression on the five standardized vital means."""
    fitted = fit_vital_means_logistic(complete_training_features(spark, folder))
    return logistic.weights_frame(spark, [fitted])


def logistic_roster_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Roster patients scored by the vital-means logistic model: probability and class."""
    fitted = fit_vital_means_logistic(complete_training_features(spark, folder))
    scoring = scoring_inputs(spark, folder).scoring
    return logistic.predict(scoring, fitted, VITALS).select("No", "probability", "prediction")


# -- roster scoring --------------------------------------------------------------

class RosterScores(NamedTuple):
    labels: DataFrame
    weights: DataFrame | None = None


def score_naive_bayes(training: DataFrame, scoring: DataFrame, top_k: int | None = None) -> DataFrame:
    """Label scoring rows with naive Bayes, optionally on the top-k features by mutual information."""
    rows = fx.complete_rows(training)
    chosen = list(FEATURES)
    if top_k is not None:
        picked = select_k_best(mutual_information(rows, FEATURES), [top_k]).select("feature", "position").collect()
        chosen = [r["feature"] for r in sorted(picked, key=lambda r: r["position"])]
    model = naive_bayes.fit(rows, chosen)
    return naive_bayes.predict(scoring, model, chosen, output="Target").select("No", "Target")


def score_roster_naive_bayes_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster patient labelled by naive Bayes trained on all ten features."""
    inputs = scoring_inputs(spark, folder)
    training = stage(fx.complete_rows(inputs.training), "joint_training")
    return score_naive_bayes(training, inputs.scoring)


def score_roster_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Top 7 features by mutual information, naive Bayes on them, roster labelled."""
    inputs = scoring_inputs(spark, folder)
    training = stage(fx.complete_rows(inputs.training), "joint_training")
    return score_naive_bayes(training, inputs.scoring, top_k=7)


def export_roster_predictions(spark: SparkSession, folder: str, path: str | None = None, in_order: bool = False) -> DataFrame:
    """Write the top-7 naive Bayes roster labels as a headered No,Target CSV folder and read it back.

    Without ``path``, every session writes to the same folder under the shared checkpoint folder.
    """
    labels = score_roster_naive_bayes(spark, folder)
    target = path or shared_path(spark, "exports", "roster_predictions")
    write_predictions(labels, target, in_order=in_order)
    return read_predictions(spark, target)


def export_roster_logistic(spark: SparkSession, folder: str, path: str | None = None, in_order: bool = False) -> DataFrame:
    """Write the roster's logistic labels and probabilities as a headered CSV folder and read it back."""
    target = path or shared_path(spark, "exports", "roster_logistic")
    write_predictions(score_roster_logistic(spark, folder), target, ("No", "Target", "probability"), in_order)
    return spark.read.schema("No bigint, Target int, probability double").option("header", True).option("mode", "FAILFAST").csv(target)


def score_logistic(training: DataFrame, scoring: DataFrame, top_k: int = 5) -> RosterScores:
    """Top-k features by mutual information, gradient-descent logistic regression, roster scored."""
    spark = training.sparkSession
    rows = fx.complete_rows(training)
    picked = select_k_best(mutual_information(rows, FEATURES), [top_k]).select("feature", "position").collect()
    chosen = [r["feature"] for r in sorted(picked, key=lambda r: r["position"])]
    fitted = logistic.fit(rows, chosen)[0]
    scored = logistic.predict(scoring, fitted, chosen).select(
        "No", F.col("prediction").alias("Target"), "probability")
    return RosterScores(scored, logistic.weights_frame(spark, [fitted]))


def score_roster_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Roster labels and probabilities from logistic regression on the top 5 features.

    The fitted weights are attached to every row as (term, weight) pairs.
    """
    inputs = scoring_inputs(spark, folder)
    training = stage(fx.complete_rows(inputs.training), "joint_training")
    result = score_logistic(training, inputs.scoring)
    pairs = [F.struct(F.lit(r["term"]).alias("term"), F.lit(r["weight"]).alias("weight"))
             for r in result.weights.collect()]
    return result.labels.withColumn("weights", F.array(*pairs))


def score_roster_ridge_logistic(spark: SparkSession, folder: str, penalty: float = 1.0) -> DataFrame:
    """Roster labels and probabilities from ridge logistic regression on the top 5 features, fitted to its minimum.

    ``penalty`` shrinks all weights, the intercept included. The weights are written by feature, each with its sign.
    """
    inputs = scoring_inputs(spark, folder)
    rows = stage(fx.complete_rows(inputs.training), "joint_training")
    picked = select_k_best(mutual_information(rows, FEATURES), [5]).select("feature", "position").collect()
    chosen = [r["feature"] for r in sorted(picked, key=lambda r: r["position"])]
    fitted = logistic.ridge(rows, chosen, penalty=penalty)
    stage(logistic.weights_frame(spark, [fitted]), "ridge_weights")
    return logistic.predict(inputs.scoring, fitted, chosen).select("No", F.col("prediction").alias("Target"), "probability")


def majority_vote_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Roster labels by majority vote of naive Bayes, linear SVM and the depth-2 tree."""
    inputs = scoring_inputs(spark, folder)
    training = stage(fx.complete_rows(inputs.training), "joint_training")
    scoring = stage(inputs.scoring, "roster_features")
    nb = naive_bayes.predict(scoring, naive_bayes.fit(training, FEATURES), FEATURES, output="nb")
    weights = svm.fit(training, FEATURES)
    with_svm = svm.predict(nb, weights, FEATURES, output="svm")
    nodes = stage(tree.fit(training, FEATURES), "vote_tree_nodes")
    voted = tree.predict(with_svm, nodes, FEATURES, output="tree")
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    labels = {m: F.when(complete, F.col(m)).cast("int").alias(m) for m in ("nb", "svm", "tree")}
    votes = F.col("nb") + F.col("svm") + F.col("tree")
    return voted.select("No", *labels.values(), F.when(complete, (votes >= 2).cast("int")).alias("vote"))


def svm_objective_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the fitted linear SVM: objective, hinge sum and margin counts, in one aggregation.

    ``n_violating`` counts rows inside the margin or misclassified (y f < 1),
    ``n_on_margin`` rows with |y f - 1| < 1e-6, the support rows of the solution.
    """
    rows = complete_training_features(spark, folder)
    weights = svm.fit(rows, FEATURES)
    y = F.when(F.col("Target") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    margin = y * svm.decision(weights, FEATURES)
    penalty = 0.5 * sum(weights[f] ** 2 for f in FEATURES)
    report = rows.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.greatest(F.lit(0.0), F.lit(1.0) - margin)).alias("hinge_sum"),
                      F.count_if(margin < 1 - 1e-6).alias("n_violating"),
                      F.count_if(F.abs(margin - 1) < 1e-6).alias("n_on_margin"))
    return report.select("n", F.lit(penalty).alias("half_norm_sq"), "hinge_sum",
                         (F.lit(penalty) + F.col("hinge_sum")).alias("objective"), "n_violating", "n_on_margin")
