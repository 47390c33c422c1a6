"""Check that the full-size models meet the lender's quality requirements on the holdout set."""

import math
import statistics

import numpy as np
import pytest

from scorelake.domain import HIGH_RISK, LABEL, RAIN, STATUSES
from scorelake.plans import experiments, preparation_sql, training
from scorelake.runtime import run_concurrently
from tests.support import recall, collect_dicts, run_sql, stored_records, weighted_f1

pytestmark = pytest.mark.slow

TRAINING_QUERIES = (
    experiments.cross_validate_vote,
    experiments.benchmark_champion_model,
    experiments.feature_leakage_check,
    experiments.fit_boosted_trees,
    training.train_production_model,
    training.train_on_fresh_gold,
    training.train_from_exported_set,
    training.retrain_champion,
    training.train_weighted_vote,
    experiments.fit_random_forest,
    experiments.fit_decision_tree,
    experiments.feature_importance,
    experiments.balancing_comparison,
)


@pytest.fixture(scope="module")
def results_of(spark, medium_dir):
    """Run all training queries concurrently and return their rows, keyed by query."""
    results = run_concurrently(
        spark, lambda query: collect_dicts(query(spark, medium_dir)), TRAINING_QUERIES
    )
    return dict(zip(TRAINING_QUERIES, results))


@pytest.fixture(scope="module")
def clean_ids(medium_dir):
    return sorted(
        row[0] for row in run_sql(medium_dir, preparation_sql.CLEAN_TRAINING_ROWS)[1]
    )


@pytest.fixture(scope="module")
def labelled_ids(medium_dir):
    samples = stored_records(medium_dir, "labelled_fields")
    return sorted(
        sample["sample_id"] for sample in samples if sample[LABEL] is not None
    )


def assert_holdout_quality(rows, least_f1):
    test_rows = [row for row in rows if row["is_test"]]
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert weighted_f1(test_rows) >= least_f1
    assert recall(test_rows, HIGH_RISK) >= 0.55


@pytest.mark.parametrize(
    "query, kept",
    [
        (training.train_production_model, "clean_ids"),
        (training.retrain_champion, "labelled_ids"),
        (training.train_weighted_vote, "labelled_ids"),
        (experiments.fit_random_forest, "clean_ids"),
        (experiments.fit_decision_tree, "clean_ids"),
        (experiments.fit_boosted_trees, "clean_ids"),
    ],
)
def test_predictions_are_consistent_and_meet_quality_thresholds(
    results_of, request, query, kept
):
    rows = results_of[query]
    assert sorted(row["sample_id"] for row in rows) == request.getfixturevalue(kept)
    for row in rows:
        assert sum(row["probabilities"]) == pytest.approx(1)
        assert row["predicted_label"] == STATUSES[np.argmax(row["probabilities"])]
    assert_holdout_quality(rows, least_f1=0.8)


def test_model_trained_on_gold_learns_labelling_rule(results_of):
    assert_holdout_quality(results_of[training.train_on_fresh_gold], least_f1=0.78)


def test_serving_model_trained_on_exported_set_meets_accuracy_threshold(results_of):
    (metrics,) = results_of[training.train_from_exported_set]
    assert metrics["accuracy"] >= 0.8
    assert metrics["n_exported"] % 3 == metrics["n_samples_train"] % 3 == 0


def test_champion_and_challengers_meet_f1_thresholds(results_of):
    results = results_of[experiments.benchmark_champion_model]
    assert [row["model_name"] for row in results] == ["logistic", "forest", "boosted"]
    assert all(
        row["weighted_f1"] >= (0.82 if row["is_champion"] else 0.77) for row in results
    )


def test_engineered_features_leak_the_label(results_of):
    results = results_of[experiments.feature_leakage_check]
    assert len(results) == 6 and all(row["accuracy"] >= 0.84 for row in results)
    assert max(results, key=lambda row: row["accuracy"])["feature_set"] == "engineered"


def test_voting_ensemble_is_stable_across_folds(results_of, clean_ids):
    folds = results_of[experiments.cross_validate_vote]
    sizes = [f["n_test"] for f in folds]
    scores = [f["weighted_f1"] for f in folds]
    assert [fold["fold_no"] for fold in folds] == [1, 2, 3, 4, 5]
    assert (
        sum(sizes) == folds[0]["n_samples"] == len(clean_ids)
        and max(sizes) - min(sizes) <= 1
    )
    assert folds[0]["mean_f1"] == pytest.approx(statistics.mean(scores))
    assert folds[0]["spread"] == pytest.approx(2 * np.std(scores))
    assert folds[0]["mean_f1"] >= 0.8


def test_rain_is_the_most_important_feature(results_of, clean_ids):
    ranking = results_of[experiments.feature_importance]
    assert (ranking[0]["feature"], ranking[0]["n_samples"]) == (RAIN, len(clean_ids))
    assert [row["importance_rank"] for row in ranking] == [1, 2, 3, 4]


def test_all_balancing_methods_meet_f1_and_recall_thresholds(results_of, clean_ids):
    runs = results_of[experiments.balancing_comparison]
    assert [(run["method"], run["k_neighbours"]) for run in runs] == [
        ("none", 0),
        ("weights", 0),
        ("random", 0),
        ("smote", 1),
        ("smote", 3),
    ]
    assert all(run["weighted_f1"] >= 0.8 and run["risk_recall"] >= 0.5 for run in runs)
    sizes, distances = (
        [run[name] for run in runs] for name in ("n_train", "parent_distance")
    )
    assert (
        len(clean_ids) - runs[0]["n_test"]
        == sizes[0]
        == sizes[1]
        < sizes[2]
        == sizes[4]
    )
    assert distances[:3] == [None] * 3 and 0 < distances[3] < distances[4]
