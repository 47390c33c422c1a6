"""Model selection experiments: single-model fits, comparisons and cross-validation."""

from __future__ import annotations

import logging
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import FEATURES, HIGH_RISK, LABEL, SAMPLE_KEY
from scorelake.ml import recipes
from scorelake.ml.evaluation import Evaluation
from scorelake.ml.learners import Forest, Learner, DecisionTreeLearner
from scorelake.ml.recipes import FitResult, TrainingRecipe
from scorelake.operators.classes import get_class_sizes
from scorelake.operators.splitting import assign_folds
from scorelake.plans.features import ENGINEERED_COLUMNS, with_engineered_features
from scorelake.plans.preparation import clean_samples, is_complete
from scorelake.plans.training import (
    split_train_test,
    select_prediction_columns,
    with_sample_keys,
)
from scorelake.runtime import (
    run_concurrently,
    materialize,
    ensure_min_partitions,
    create_scratch_dir,
)
from scorelake.sources.runs import append_training_run
from scorelake.sources.tables import read_samples

log = logging.getLogger(__name__)

FEATURE_SETS = {"raw": FEATURES, "engineered": FEATURES + ENGINEERED_COLUMNS}
CONVERGED_LOGISTIC = replace(recipes.TUNED_LOGISTIC, tolerance=1e-8)


def crown_champion(
    samples: DataFrame, model_dir: str, recipe: TrainingRecipe = recipes.CONTEST
) -> DataFrame:
    """Evaluate a recipe's models on one train/test split and save the best by weighted F1."""
    spark = samples.sparkSession
    split = split_train_test(clean_samples(samples))
    fitted = recipe.fit(split.train)
    results = _evaluate_members(fitted, recipe, split.test)
    champion = max(results, key=lambda name: results[name].scores["weighted_f1"])
    fitted.classifier.only(champion).save(spark, model_dir)
    results[champion].publish(spark, model_dir, results[champion].headline(digits=4))
    return spark.createDataFrame(
        [
            (
                name,
                fitted.n_rows,
                split.n_test,
                *result.headline().values(),
                name == champion,
            )
            for name, result in results.items()
        ],
        "model_name string, n_train long, n_test long, accuracy double, weighted_f1 double, "
        "is_champion boolean",
    )


def compare_feature_sets(
    samples: DataFrame,
    output_dir: str,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    recipe: TrainingRecipe = recipes.UNTUNED,
) -> DataFrame:
    """Return each model's accuracy on each feature set, using the same train/test split.

    A large jump in accuracy indicates target leakage. Each feature set's scaler and label encoding
    are saved in a subdirectory named after the set.
    """
    spark = samples.sparkSession
    required_cols = sorted(
        {name for features in feature_sets.values() for name in features}
    )
    split = split_train_test(
        with_engineered_features(samples).dropna(subset=[*required_cols, LABEL])
    )

    def evaluate_feature_set(set_name: str) -> list[tuple]:
        fitted = replace(recipe, features=feature_sets[set_name]).fit(split.train)
        fitted.classifier.scaler.save(spark, f"{output_dir}/{set_name}")
        fitted.classifier.codes.save(spark, f"{output_dir}/{set_name}")
        return [
            (set_name, name, fitted.n_rows, split.n_test, result.scores["accuracy"])
            for name, result in _evaluate_members(fitted, recipe, split.test).items()
        ]

    return spark.createDataFrame(
        [
            row
            for rows in run_concurrently(spark, evaluate_feature_set, feature_sets)
            for row in rows
        ],
        "feature_set string, model_name string, n_train long, n_test long, accuracy double",
    )


def cross_validate(
    samples: DataFrame, recipe: TrainingRecipe = recipes.TREE_VOTE, n_folds: int = 5
) -> DataFrame:
    """Return the weighted F1 per stratified fold, with the mean and twice the standard deviation.

    Balancing and scaling are refit on the training folds only, so synthetic rows never leak into
    the test fold.
    """
    spark = samples.sparkSession
    keyed_df = with_sample_keys(clean_samples(samples))
    projected_df = keyed_df.select(SAMPLE_KEY, LABEL, *recipe.features)
    folds_df = materialize(assign_folds(projected_df, SAMPLE_KEY, LABEL, n_folds))

    def evaluate_fold(fold_no: int) -> tuple[int, int, float]:
        is_held_out = F.col("fold_no") == fold_no
        classifier = recipe.fit(folds_df.where(~is_held_out)).classifier
        scores = Evaluation.of(
            classifier.predict(folds_df.where(is_held_out)), LABEL
        ).scores
        return fold_no, scores["n_samples"], scores["weighted_f1"]

    results = run_concurrently(spark, evaluate_fold, range(1, n_folds + 1))
    _, fold_sizes, f1_scores = zip(*results)
    mean_f1 = statistics.fmean(f1_scores)
    spread = 2 * statistics.pstdev(f1_scores)
    return spark.createDataFrame(
        [
            (fold_no, sum(fold_sizes), size, f1, mean_f1, spread)
            for fold_no, size, f1 in results
        ],
        "fold_no int, n_samples long, n_test long, weighted_f1 double, mean_f1 double, "
        "spread double",
    )


def compare_balancing(
    samples: DataFrame,
    runs_dir: str,
    neighbour_counts: Sequence[int] = (1, 3),
    forest: Forest = recipes.TUNED_FOREST,
) -> DataFrame:
    """Train one random forest per class balancing method on the same split and record each run.

    ``parent_distance`` is the mean standardised distance between the two samples that a synthetic
    row is interpolated from.
    """
    spark = samples.sparkSession
    split = split_train_test(clean_samples(samples))
    baseline = TrainingRecipe("balancing", [replace(forest, balanced=False)])
    trials = {
        ("none", 0): baseline,
        ("weights", 0): replace(baseline, learners=[replace(forest, balanced=True)]),
        ("random", 0): replace(baseline, balancing="random"),
        **{
            ("smote", k): replace(baseline, balancing="smote", neighbours=k)
            for k in neighbour_counts
        },
    }
    original_counts = {
        label: size - split.quotas[label] for label, size in split.sizes.items()
    }

    def run_trial(trial: tuple[str, int]) -> tuple[int, dict[str, float | None]]:
        fitted = trials[trial].fit(split.train)
        log.info(
            "%s: class counts %s became %s",
            trial,
            original_counts,
            get_class_sizes(fitted.rows, LABEL),
        )
        evaluation = Evaluation.of(fitted.classifier.predict(split.test), LABEL)
        true_positives = evaluation.confusion().get((HIGH_RISK, HIGH_RISK), 0)
        distance = fitted.rows.agg(F.avg("distance")).first()[0] if trial[1] else None
        return fitted.n_rows, {
            "parent_distance": distance,
            "weighted_f1": evaluation.scores["weighted_f1"],
            "risk_recall": true_positives / (split.quotas.get(HIGH_RISK) or 1),
        }

    rows = []
    for (method, k), (n_train, metrics) in zip(
        trials, run_concurrently(spark, run_trial, trials)
    ):
        parameters = {
            **trials[method, k].parameters(),
            "method": method,
            "k_neighbours": k,
        }
        append_training_run(spark, runs_dir, baseline.name, parameters, metrics)
        rows.append((method, k, n_train, split.n_test, *metrics.values()))
    return spark.createDataFrame(
        rows,
        "method string, k_neighbours int, n_train long, n_test long, parent_distance double, "
        "weighted_f1 double, risk_recall double",
    )


def rank_features(
    samples: DataFrame, forest: Learner = recipes.TUNED_FOREST
) -> DataFrame:
    """Rank features by impurity-based importance in a random forest trained on all samples."""
    fitted = TrainingRecipe("importance", [forest]).fit(
        with_sample_keys(clean_samples(samples))
    )
    members = fitted.classifier.members
    importances = members[0].importances() if members else [0.0] * len(FEATURES)
    ranking = sorted(zip(FEATURES, importances), key=lambda pair: (-pair[1], pair[0]))
    return samples.sparkSession.createDataFrame(
        [
            (name, fitted.n_rows, importance, rank)
            for rank, (name, importance) in enumerate(ranking, start=1)
        ],
        "feature string, n_samples long, importance double, importance_rank int",
    )


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score all complete samples with a class-balanced logistic regression."""
    samples = read_samples(spark, data_dir).where(is_complete())
    predictions = (
        TrainingRecipe("logistic", [CONVERGED_LOGISTIC])
        .fit(samples)
        .classifier.predict(samples)
    )
    return predictions.select(
        SAMPLE_KEY, LABEL, "confidence", "predicted_label", "probabilities"
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-weighted random forest on 80% of the samples and predict on all of them."""
    return _fit_single_learner(read_samples(spark, data_dir), recipes.TUNED_FOREST)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree of depth 10 on 80% of the samples and predict on all of them."""
    return _fit_single_learner(
        read_samples(spark, data_dir), DecisionTreeLearner(depth=10)
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on 80% of the samples and predict on all of them."""
    return _fit_single_learner(read_samples(spark, data_dir), recipes.TUNED_BOOSTED)


def benchmark_champion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, random forest and boosted trees on one split; flag the best."""
    return crown_champion(
        read_samples(spark, data_dir), create_scratch_dir(spark, "model")
    )


def feature_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of three models with and without the engineered features."""
    return compare_feature_sets(
        read_samples(spark, data_dir), create_scratch_dir(spark, "features")
    )


def cross_validate_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation on the voting ensemble of random forest and boosted trees."""
    return cross_validate(read_samples(spark, data_dir))


def balancing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class weights, random oversampling and SMOTE (k=1, k=3) with no balancing."""
    runs_dir = f"{create_scratch_dir(spark, 'balancing')}/runs"
    return compare_balancing(read_samples(spark, data_dir), runs_dir)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four features by random forest importance."""
    return rank_features(read_samples(spark, data_dir))


def _fit_single_learner(samples: DataFrame, learner: Learner) -> DataFrame:
    split = split_train_test(clean_samples(samples))
    classifier = TrainingRecipe(learner.name, [learner]).fit(split.train).classifier
    return select_prediction_columns(
        classifier.predict(ensure_min_partitions(split.rows))
    )


def _evaluate_members(
    fitted: FitResult, recipe: TrainingRecipe, test_df: DataFrame
) -> dict[str, Evaluation]:
    """Evaluate each of a recipe's models individually on the test set."""

    def evaluate(name: str) -> Evaluation:
        evaluation = Evaluation.of(fitted.classifier.only(name).predict(test_df), LABEL)
        log.info("%s on held-out rows:\n%s", name, evaluation.report)
        return evaluation

    names = [learner.name for learner in recipe.learners]
    return dict(zip(names, run_concurrently(test_df.sparkSession, evaluate, names)))
