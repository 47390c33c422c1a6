"""Test boosting's driver traffic and recomputation, and that trees do not depend on partitioning."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from scorelake.ml import boosting, recipes
from scorelake.ml.boosting import BoostedTreesEstimator
from scorelake.ml.training_set import TrainingSet
from tests.test_models import SCHEMA, labelled


@pytest.fixture(scope="module")
def training(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(6_000, 2))
    label_codes = np.digitize(points.sum(axis=1) + rng.normal(size=6_000), [-1, 1])
    df = spark.createDataFrame(labelled(label_codes, points), SCHEMA)
    return TrainingSet.build(df, ["sample_id"], "loan_status", ["x", "y"])


def fit_in_tasks(estimator, training, n_tasks):
    """Fit with ``n_tasks`` tasks and return the trees and the bytes collected to the driver per pass."""
    collected_bytes = []
    original_collect = RDD.collect

    def collect_and_record_size(rdd):
        rows = original_collect(rdd)
        collected_bytes.append(len(pickle.dumps(rows)))
        return rows

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "task_count", lambda *_: n_tasks)
        patch.setattr(RDD, "collect", collect_and_record_size)
        return estimator.fit(training, 42).trees, collected_bytes


def assert_same_trees(actual, expected):
    for actual_array, expected_array in zip(actual, expected):
        assert actual_array == pytest.approx(expected_array, abs=1e-9)


def test_deep_levels_collect_splits_not_histograms(training):
    _, collected_bytes = fit_in_tasks(BoostedTreesEstimator(1, 0.3, 6), training, 12)
    assert (
        len(collected_bytes) == 6
        and max(collected_bytes[2:]) < 10_000
        and sum(collected_bytes) < 300_000
    )


def test_driver_traffic_does_not_grow_with_task_count(training, monkeypatch):
    monkeypatch.setattr(boosting, "DIRECT_REDUCE_PARTITIONS", 4)
    expected, single_task_bytes = fit_in_tasks(
        BoostedTreesEstimator(1, 0.3, 3), training, 1
    )
    trees, multi_task_bytes = fit_in_tasks(
        BoostedTreesEstimator(1, 0.3, 3), training, 20
    )
    assert_same_trees(trees, expected)
    assert sum(multi_task_bytes) <= 1.1 * sum(single_task_bytes)


@pytest.mark.parametrize("overlap", [False, True])
def test_executors_select_splits_from_sampled_rows_and_features(training, overlap):
    estimator = BoostedTreesEstimator(
        2, 0.3, 4, row_share=0.8, feature_share=0.8, overlap=overlap
    )
    trees, collected_bytes = fit_in_tasks(estimator, training, 8)
    assert_same_trees(trees, fit_in_tasks(estimator, training, 1)[0])
    assert max(collected_bytes) < 170_000


def test_single_task_collects_only_splits(training):
    assert sum(fit_in_tasks(BoostedTreesEstimator(1, 0.05, 6), training, 1)[1]) < 20_000


def test_rows_are_sampled_once_per_iteration_and_trees_are_independent_of_block_size(
    spark, training, monkeypatch
):
    estimator = BoostedTreesEstimator(3, 0.3, 3, row_share=0.8)
    original_drawn_counts = boosting.drawn_counts
    expected = estimator.fit(training, 42).trees
    n_sampled = spark.sparkContext.accumulator(0)

    def drawn_counts_spy(keys, *args):
        n_sampled.add(len(keys))
        return original_drawn_counts(keys, *args)

    monkeypatch.setattr(boosting, "drawn_counts", drawn_counts_spy)
    monkeypatch.setattr(boosting, "CELLS_PER_BLOCK", 501)
    assert_same_trees(estimator.fit(training, 42).trees, expected)
    assert n_sampled.value == 3 * training.cells().n_cells


def test_single_task_runs_one_job_per_checkpoint_and_matches_multi_task_trees(training):
    estimator = BoostedTreesEstimator(
        boosting.CHECKPOINT_INTERVAL + 2, 0.3, 3, row_share=0.8, feature_share=0.8
    )
    trees, collected_bytes = fit_in_tasks(estimator, training, 1)
    assert len(collected_bytes) == 2
    assert_same_trees(trees, fit_in_tasks(estimator, training, 2)[0])


def test_multi_task_fit_recovers_from_cache_eviction(spark, training, monkeypatch):
    estimator = BoostedTreesEstimator(boosting.CHECKPOINT_INTERVAL + 2, 0.3, 2, 0.8)
    original_split = BoostedTreesEstimator._split
    expected, _ = fit_in_tasks(estimator, training, 1)

    def unpersist_then_split(*args):
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        original_split(*args)

    monkeypatch.setattr(BoostedTreesEstimator, "_split", unpersist_then_split)
    assert_same_trees(fit_in_tasks(estimator, training, 2)[0], expected)


@pytest.mark.parametrize("n_tasks", [2, 6])
def test_shallow_levels_do_not_collect_histograms(training, n_tasks):
    _, collected_bytes = fit_in_tasks(
        BoostedTreesEstimator(1, 0.3, 3), training, n_tasks
    )
    assert len(collected_bytes) == 3 and max(collected_bytes) < 500


def test_model_comparison_recipe_collects_under_7_kb_per_iteration(training):
    estimator = replace(recipes.CONTEST.learners[-1], iterations=1)
    assert sum(fit_in_tasks(estimator, training, 3)[1]) < 7_000


def test_scaling_beyond_one_task_does_not_increase_driver_traffic(training):
    estimator = replace(recipes.TUNED_BOOSTED, iterations=1)
    one_task_bytes, two_task_bytes, five_task_bytes = (
        sum(fit_in_tasks(estimator, training, n)[1]) for n in (1, 2, 5)
    )
    assert five_task_bytes == two_task_bytes <= 1.02 * one_task_bytes
