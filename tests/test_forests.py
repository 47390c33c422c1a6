"""Tests for task-parallel forest training and the packed format used for inference and storage."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from scorelake.ml import forest_model, learners, recipes, training_set
from scorelake.ml.binning import Binning
from scorelake.ml.classifier import Classifier, copy_ensemble_members
from scorelake.ml.forest_growth import grow_tree
from scorelake.ml.learners import Forest, MllibModel, DecisionTreeLearner
from scorelake.runtime import run_concurrently
from tests.test_models import SCHEMA, fit, labelled, probabilities


@pytest.fixture(scope="module")
def noisy(spark):
    """Return a dataset with overlapping, imbalanced classes that produces deep trees."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3_000, 2))
    labels = np.digitize(points.sum(axis=1) + rng.normal(size=3_000), [0.5, 2.5])
    return spark.createDataFrame(labelled(labels, points), SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def deep(noisy):
    return fit(noisy, Forest(10))


@pytest.mark.parametrize("depth, min_leaf", [(0, 1), (3, 1), (30, 1), (30, 400)])
def test_tree_matches_exhaustive_split_search(depth, min_leaf):
    rng = np.random.default_rng(6)
    class_weights = np.array([1.0, 2.3, 0.7])
    binned = rng.integers([0, 0, 0, 1], [12, 12, 3, 100], size=(600, 4))
    expected_probs = np.zeros((len(binned), 3))
    expected_gains = np.zeros(2)

    def class_totals(mask):
        return np.bincount(binned[mask, 2], binned[mask, 3], 3) * class_weights

    def impurity(mask):
        return (
            class_totals(mask).sum()
            - (class_totals(mask) ** 2).sum() / class_totals(mask).sum()
        )

    def split_node(mask, level):
        expected_probs[mask], candidates = class_totals(mask) / class_totals(
            mask
        ).sum(), [(1e-9, 0, ())]
        for feature, threshold in np.ndindex(2, 11):
            children = mask & (binned[:, feature] <= threshold), mask & (
                binned[:, feature] > threshold
            )
            if (
                level < depth
                and min(binned[child, 3].sum() for child in children) >= min_leaf
            ):
                candidates.append(
                    (impurity(mask) - sum(map(impurity, children)), feature, children)
                )
        gain, feature, children = max(candidates, key=lambda candidate: candidate[0])
        expected_gains[feature] += gain
        for child in children:
            split_node(child, level + 1)

    split_node(np.ones(len(binned), dtype=bool), 0)
    tree, actual_gains = grow_tree(binned, class_weights[:, None], depth, min_leaf, rng)
    assert forest_model._predict_mean_probabilities(
        [tree], binned[:, :2].astype(np.uint8)
    ) == pytest.approx(expected_probs)
    assert actual_gains.sum() == pytest.approx(expected_gains.sum(), abs=1e-5)


def test_deep_forest_trees_use_under_three_bytes_per_training_row(deep):
    (forest,) = deep.members
    assert len(set(forest.trees)) == 10 and max(map(len, forest.trees)) < 3 * 3_000
    assert sum(forest.importances()) == pytest.approx(1)


def test_deep_forest_is_saved_as_one_row_per_tree(spark, deep, noisy, tmp_path):
    deep.save(spark, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "member-0" / "trees")).count() == 10
    loaded = Classifier.load(spark, str(tmp_path))
    assert np.array_equal(probabilities(loaded, noisy), probabilities(deep, noisy))


def test_deep_forest_is_independent_of_partitioning(deep, noisy, monkeypatch):
    expected = probabilities(deep, noisy)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(forest_model, "_ROWS_PER_STEP", 100)
    retrained = fit(noisy.repartition(5), Forest(10))
    assert retrained.members[0].trees == deep.members[0].trees
    assert np.array_equal(probabilities(retrained, noisy.repartition(2)), expected)


def test_deep_forest_can_be_copied_and_overwritten(spark, deep, noisy, tmp_path):
    production_dir = str(tmp_path / "production")
    serving_dir = str(tmp_path / "serving")
    small_model = fit(noisy, Forest(3))
    deep.save(spark, production_dir)
    small_model.save(spark, serving_dir)
    copy_ensemble_members(spark, production_dir, serving_dir)
    small_model.save(spark, production_dir)
    assert Classifier.load(spark, serving_dir).members[0].trees == deep.members[0].trees
    assert (
        Classifier.load(spark, production_dir).members[0].trees
        == small_model.members[0].trees
    )


@pytest.mark.parametrize(
    "balanced, expected", [(False, [0.8, 0.2]), (True, [0.5, 0.5])]
)
def test_deep_forest_samples_and_weights_rows_without_mllib(
    spark, monkeypatch, balanced, expected
):
    monkeypatch.delattr(learners, "_GroveClassifier")
    df = spark.createDataFrame(
        [(i, "ab"[i % 5 == 0], 1.0, 2.0) for i in range(5_000)], SCHEMA
    )
    class_probs = probabilities(fit(df, Forest(6, balanced=balanced)), df)[0]
    assert class_probs == pytest.approx(expected, abs=0.02)


def test_packed_subforests_match_mllib_predictions(spark, noisy, monkeypatch, tmp_path):
    monkeypatch.setattr(learners, "TREES_PER_GROVE", 3)
    packed_model = fit(noisy, Forest(5, 7, balanced=True))
    (forest,) = packed_model.members
    mllib_model = MllibModel(forest.name, forest.parts, Binning(forest.edges))
    replace(packed_model, members=[mllib_model]).save(spark, str(tmp_path))
    expected = probabilities(Classifier.load(spark, str(tmp_path)), noisy)
    assert len(forest.trees) == 5 and forest.importances() == mllib_model.importances()
    assert probabilities(packed_model, noisy) == pytest.approx(expected, abs=1e-12)


def test_cross_validated_forest_trains_all_trees_without_mllib(noisy, monkeypatch):
    monkeypatch.delattr(learners, "_GroveClassifier")
    forest = recipes.TREE_VOTE.learners[0]
    assert (forest.trees, forest.depth) == (200, 12)
    assert len(set(fit(noisy, forest).members[0].trees)) == 200


@pytest.mark.parametrize(
    "n_cores, n_trees, n_tasks", [(2, 60, 4), (3, 80, 6), (6, 4, 4)]
)
def test_training_tasks_are_balanced_across_cores(
    noisy, monkeypatch, n_cores, n_trees, n_tasks
):
    partition_counts = []
    original_repartition = type(noisy).repartitionById

    def repartition_spy(df, n_partitions, partition_id_col):
        partition_counts.append(n_partitions)
        return original_repartition(df, n_partitions, partition_id_col)

    monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
    monkeypatch.setattr(type(noisy), "repartitionById", repartition_spy)
    assert len(set(fit(noisy, Forest(n_trees)).members[0].trees)) == n_trees
    assert partition_counts == [n_tasks]


def test_forest_is_broadcast_once_for_saving_and_inference(
    spark, deep, noisy, tmp_path
):
    forest = replace(deep.members[0])
    broadcast_values = []
    original_broadcast = SparkContext.broadcast
    model_dirs = [str(tmp_path / name) for name in ("production", "serving")]

    def broadcast_spy(sc, value):
        broadcast_values.append(value)
        return original_broadcast(sc, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkContext, "broadcast", broadcast_spy)
        patch.delattr(type(spark), "createDataFrame")
        run_concurrently(
            spark, lambda model_dir: forest.save(spark, model_dir), model_dirs
        )
        probabilities(replace(deep, members=[forest]), noisy)
    assert broadcast_values == [forest.trees]
    for model_dir in model_dirs:
        assert forest_model.ForestModel.load(spark, model_dir).trees == forest.trees


def test_deep_tree_partition_cap_preserves_rows_and_predictions(noisy, monkeypatch):
    fit_stats = []
    original_fit = learners.DecisionTreeClassifier.fit

    def fit_spy(estimator, df):
        fit_stats.append((df.rdd.getNumPartitions(), df.count()))
        return original_fit(estimator, df)

    monkeypatch.setattr(learners.DecisionTreeClassifier, "fit", fit_spy)
    monkeypatch.setattr(training_set, "TREE_ROWS_PER_TASK", 300)
    capped_probs = probabilities(fit(noisy, DecisionTreeLearner()), noisy)
    assert fit_stats == [(4, 3_000)]
    monkeypatch.setattr(learners, "MOST_DEEP_TREE_TASKS", 10)
    assert np.array_equal(
        probabilities(fit(noisy, DecisionTreeLearner()), noisy), capped_probs
    )
    assert fit_stats[1] == (10, 3_000)
