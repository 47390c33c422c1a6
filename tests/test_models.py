"""Tests for the learners and classifier persistence."""

import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from scorelake.errors import EmptyResultError, MissingInputError
from scorelake.ml import boosting, learners, training_set
from scorelake.ml.binning import N_BINS
from scorelake.ml.boosting import BoostedTreesEstimator
from scorelake.ml.classifier import Classifier
from scorelake.ml.labels import LabelEncoder
from scorelake.ml.learners import Forest, LogisticLearner, DecisionTreeLearner
from scorelake.ml.recipes import TrainingRecipe
from scorelake.ml.scaler import Scaler
from scorelake.plans import experiments
from tests.support import (
    assert_same_rows,
    read_complete_samples,
    collect_dicts,
    collect_tuples,
)

SCHEMA = "sample_id bigint, loan_status string, x double, y double"
FAST_LEARNERS = (
    LogisticLearner(50),
    Forest(8, 4),
    DecisionTreeLearner(3),
    BoostedTreesEstimator(15, 0.3, 3, 0.8, 0.8),
)


def fit(df, *learners, weights=None):
    return (
        TrainingRecipe("test", learners, weights, features=("x", "y"))
        .fit(df)
        .classifier
    )


def probabilities(classifier, df):
    predictions_df = classifier.predict(df).select("sample_id", "probabilities")
    return np.array([row[1] for row in sorted(collect_tuples(predictions_df))])


def labelled(class_indices, points):
    return [
        (i, "abc"[class_idx], *points[i].tolist())
        for i, class_idx in enumerate(class_indices)
    ]


def softmax(margins):
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


@pytest.fixture(scope="module")
def rings(spark):
    """Return three classes arranged in concentric rings, which are not linearly separable."""
    points = np.random.default_rng(1).uniform(-1, 1, size=(6_000, 2))
    class_indices = np.digitize(np.linalg.norm(points, axis=1), [0.4, 0.8])
    rows = labelled(class_indices, points)
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def vote(rings):
    return fit(rings, *FAST_LEARNERS, weights=(1, 3, 1, 2))


@pytest.fixture(scope="module")
def saved_vote(spark, vote, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    vote.save(spark, str(model_dir))
    return model_dir


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_logistic_regression_matches_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = read_complete_samples(data_dir)
    raw = np.array([sample[2:] for sample in samples])
    z_scores = (raw - raw.mean(axis=0)) / np.where(
        np.ptp(raw, axis=0), raw.std(axis=0), 1
    )
    x = np.column_stack([z_scores, np.ones(len(raw))])
    statuses = [sample[1] for sample in samples]
    labels, class_indices, class_sizes = np.unique(
        statuses, return_inverse=True, return_counts=True
    )
    weights = len(x) / (len(labels) * class_sizes[class_indices])
    identity = np.eye(len(labels))
    penalty = np.diag(np.tile([1.0, 1.0, 1.0, 1.0, 0.0], len(labels)))

    theta = np.zeros(len(penalty))
    for _ in range(60):
        p = softmax(x @ theta.reshape(len(labels), -1).T)
        gradient = (
            ((p - identity[class_indices]).T * weights) @ x
        ).ravel() + penalty @ theta
        softmax_jacobian = p[:, :, None] * (identity - p[:, None, :])
        hessian = np.einsum(
            "n,nab,ni,nj->aibj", weights, softmax_jacobian, x, x
        ).reshape(penalty.shape)
        theta -= 0.5 * np.linalg.pinv(hessian + penalty, rcond=1e-10) @ gradient

    actual = sorted(
        collect_tuples(experiments.fit_logistic_regression(spark, data_dir))
    )
    assert np.abs(np.array([row[4] for row in actual]) - p).max() < 1e-3
    assert all(
        row[2] == max(row[4]) and row[3] == labels[np.argmax(row[4])] for row in actual
    )


def test_boosted_trees_match_exhaustive_split_search(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(0, 8, size=(3_000, 2)).astype(float)
    class_indices = (
        (points.sum(axis=1) + rng.normal(size=3_000) * 2).astype(int) // 5 % 3
    )

    def fit_predict_tree(node_mask, gradients, hessians, depth):
        def score_node(mask):
            return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

        left_masks = (
            points[:, axis] <= threshold for axis in range(2) for threshold in range(7)
        )
        splits = [(node_mask & left, node_mask & ~left) for left in left_masks]
        splits = [
            split
            for split in splits
            if min(hessians[mask].sum() for mask in split) >= 1
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if depth and sum(map(score_node, best_split)) > score_node(node_mask):
            return sum(
                fit_predict_tree(mask, gradients, hessians, depth - 1)
                for mask in best_split
            )
        return node_mask * -gradients[node_mask].sum() / (hessians[node_mask].sum() + 1)

    root_mask = np.ones(len(points), dtype=bool)
    margins = np.zeros((len(points), 3))
    for _ in range(8):
        for class_idx, p in enumerate(softmax(margins).T):
            margins[:, class_idx] += 0.3 * fit_predict_tree(
                root_mask, p - (class_indices == class_idx), 2 * p * (1 - p), 3
            )
    df = spark.createDataFrame(labelled(class_indices, points), SCHEMA)
    assert probabilities(
        fit(df, BoostedTreesEstimator(8, 0.3, 3)), df
    ) == pytest.approx(softmax(margins))


@pytest.mark.parametrize("overlap", [False, True])
def test_leaf_values_are_newton_steps_on_cumulative_margins(rings, overlap):
    learning_rate, depth = 0.3, 3
    learner = BoostedTreesEstimator(
        2 * boosting.CHECKPOINT_INTERVAL + 5, learning_rate, depth, overlap=overlap
    )
    classifier = fit(rings, learner)
    model = classifier.members[0]
    rows = sorted(collect_tuples(classifier.scaler.transform(rings)))
    values = np.array([row[2:] for row in rows]).T
    bins = np.column_stack(
        [np.digitize(x, edges) for x, edges in zip(values, model.edges)]
    )
    one_hot = np.array([[row[1] == label for label in "abc"] for row in rows])

    margins = np.zeros(one_hot.shape)
    for features, thresholds, leaf_values in zip(*model.trees):
        p = softmax(margins)
        for class_idx in range(3):
            node = np.zeros(len(rows), dtype=int)
            for _ in range(depth):
                feature_bins = bins[range(len(rows)), features[class_idx, node]]
                node = 2 * node + 1 + (feature_bins > thresholds[class_idx, node])
            leaf = node - (2**depth - 1)
            gradient = np.bincount(
                leaf, p[:, class_idx] - one_hot[:, class_idx], 2**depth
            )
            hessian = np.bincount(
                leaf, 2 * p[:, class_idx] * (1 - p[:, class_idx]), 2**depth
            )
            assert leaf_values[class_idx] == pytest.approx(
                -learning_rate * gradient / (hessian + 1), abs=1e-9
            )
            margins[:, class_idx] += leaf_values[class_idx, leaf]
    assert probabilities(classifier, rings) == pytest.approx(softmax(margins))


def test_boosting_recovers_from_cache_eviction(spark, rings, monkeypatch):
    learner = BoostedTreesEstimator(boosting.CHECKPOINT_INTERVAL + 5, 0.3, 2, 0.8)
    original_split = BoostedTreesEstimator._split
    expected = probabilities(fit(rings, learner), rings)

    def unpersist_then_split(*args):
        for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            rdd.unpersist(True)
        original_split(*args)

    monkeypatch.setattr(BoostedTreesEstimator, "_split", unpersist_then_split)
    assert probabilities(fit(rings, learner), rings) == pytest.approx(expected)


def test_models_are_independent_of_parallelism(rings, monkeypatch):
    monkeypatch.setattr(boosting, "LEAST_CELLS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "DIRECT_REDUCE_PARTITIONS", 2)
    monkeypatch.setattr(training_set, "TREE_ROWS_PER_TASK", 2_000)
    monkeypatch.setattr(learners, "TREES_PER_GROVE", 3)
    results = []
    for n_cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        ensemble = fit(
            rings.repartition(n_cores),
            Forest(8, 6),
            DecisionTreeLearner(6),
            BoostedTreesEstimator(3, 0.3, 2, 0.5),
        )
        results.append(probabilities(ensemble, rings))
    assert results[0] == pytest.approx(results[1], abs=1e-9)


def test_tree_hyperparameters_are_independent_of_table_size(spark):
    df = spark.range(90_000).selectExpr(
        "id AS sample_id",
        "string(id % 2) AS loan_status",
        *(f"double(hash(id, '{name}')) AS {name}" for name in "wxyz"),
    )
    recipe = TrainingRecipe(
        "large", [DecisionTreeLearner(1), Forest(2, 1)], features=tuple("wxyz")
    )
    for member in recipe.fit(df).classifier.members:
        (model,) = member.parts
        assert (model.getMinInstancesPerNode(), model.getMaxBins()) == (1, N_BINS)


def test_subsample_counts_follow_binomial_distribution():
    keys = np.random.default_rng(4).integers(-(2**63), 2**63 - 1, size=40_000)
    for size in (1, 10, 1_000):
        first, second = (
            boosting.drawn_counts(keys, np.full(40_000, size), 0.8, n) for n in (0, 1)
        )
        assert (first.mean(), first.var()) == pytest.approx(
            (0.8 * size, 0.16 * size), rel=0.03
        )
        assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


@pytest.mark.parametrize(
    "learner",
    [
        BoostedTreesEstimator(30, 0.3, 4),
        BoostedTreesEstimator(60, 0.3, 4, 0.8, 0.8),
        Forest(12, 10),
        DecisionTreeLearner(10),
    ],
    ids=["boosted", "boosted on samples", "forest", "tree"],
)
def test_trees_learn_nonlinear_decision_boundaries(rings, learner):
    classifier = fit(rings.where("sample_id < 5000"), learner)
    test_rows = collect_dicts(classifier.predict(rings.where("sample_id >= 5000")))
    assert (
        np.mean([row["predicted_label"] == row["loan_status"] for row in test_rows])
        > 0.9
    )


def test_forest_predicts_class_proportions_for_duplicate_points(spark, rings):
    duplicates = [(10_000 + i, "ab"[i % 10 < 3], 0.0, 0.0) for i in range(3_000)]
    df = rings.union(spark.createDataFrame(duplicates, SCHEMA))
    duplicate_probs = probabilities(fit(df, Forest(12, 12)), df)[-1]
    assert duplicate_probs == pytest.approx([0.7, 0.3, 0], abs=0.03)


def test_ensemble_probabilities_are_weighted_mean_of_members(vote, rings):
    member_probs = [
        probabilities(vote.only(learner.name), rings) for learner in FAST_LEARNERS
    ]
    ensemble_probs = probabilities(vote, rings)
    assert ensemble_probs == pytest.approx(
        np.average(member_probs, axis=0, weights=(1, 3, 1, 2))
    )
    assert ensemble_probs.sum(axis=1) == pytest.approx(1)


def test_training_is_reproducible_after_repartitioning(vote, rings):
    retrained = fit(rings.repartition(3), *FAST_LEARNERS, weights=(1, 3, 1, 2))
    assert probabilities(retrained, rings) == pytest.approx(
        probabilities(vote, rings), abs=1e-6
    )


def test_sampling_respects_row_limits_and_cells_count_all_rows(rings):
    full_sets = [
        training_set.TrainingSet.build(df, ["sample_id"], "loan_status", ["x", "y"])
        for df in (rings, rings.repartition(5))
    ]
    capped_sets = [
        replace(full_set, edge_sample_rows=500, max_tree_rows=1_000)
        for full_set in full_sets
    ]
    assert (
        capped_sets[0].binning() == capped_sets[1].binning() != full_sets[0].binning()
    )
    assert capped_sets[0].tree_rows().count() == pytest.approx(1_000, rel=0.1)
    total_rows = sum(
        cell["n_rows"] for cell in collect_dicts(capped_sets[0].cells().rows)
    )
    assert total_rows == full_sets[0].tree_rows().count() == rings.count()


def test_save_load_round_trip_preserves_predictions(spark, vote, saved_vote, rings):
    loaded = Classifier.load(spark, str(saved_vote))
    assert_same_rows(
        collect_tuples(loaded.predict(rings)), collect_tuples(vote.predict(rings))
    )


@pytest.mark.parametrize(
    "absent, message",
    [
        ("model.json", "saved model"),
        ("scaler.json", "scaler"),
        ("label_codes.json", "label codes"),
    ],
)
def test_load_error_names_missing_artifact(
    spark, saved_vote, tmp_path, absent, message
):
    incomplete_dir = shutil.copytree(
        saved_vote, tmp_path / "model", ignore=shutil.ignore_patterns(absent)
    )
    with pytest.raises(MissingInputError, match=message):
        Classifier.load(spark, str(incomplete_dir))


def test_load_rejects_partially_overwritten_model(
    spark, vote, saved_vote, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is gone")

    model_dir = str(shutil.copytree(saved_vote, tmp_path / "model"))
    monkeypatch.setattr(LabelEncoder, "save", raise_storage_error)
    with pytest.raises(OSError):
        vote.save(spark, model_dir)
    with pytest.raises(MissingInputError, match="completely"):
        Classifier.load(spark, model_dir)


def test_predict_handles_null_and_extreme_features(spark, vote):
    rows = [(1, None, None, 0.0), (2, None, 1.7e308, -1.7e308)]
    null_row, extreme_row = collect_dicts(
        vote.predict(spark.createDataFrame(rows, SCHEMA))
    )
    assert [
        null_row[name] for name in ("probabilities", "predicted_label", "confidence")
    ] == [None] * 3
    assert sum(extreme_row["probabilities"]) == pytest.approx(1)


def test_constant_features_with_binary_labels_predict_majority_class(spark):
    df = spark.createDataFrame([(i, "ab"[i < 10], 1.0, 2.0) for i in range(40)], SCHEMA)
    predictions = collect_dicts(fit(df, *FAST_LEARNERS).predict(df))
    assert {row["predicted_label"] for row in predictions} == {"a"}


def test_single_class_is_always_predicted(spark, tmp_path):
    df = spark.createDataFrame([(1, "only", 1.0, 2.0), (2, "only", 3.0, 4.0)], SCHEMA)
    fit(df, *FAST_LEARNERS).save(spark, str(tmp_path))
    predictions_df = Classifier.load(spark, str(tmp_path)).predict(df)
    assert (
        collect_tuples(predictions_df.select("predicted_label", "probabilities"))
        == [("only", [1.0])] * 2
    )


def test_training_on_empty_input_raises(rings):
    with pytest.raises(EmptyResultError):
        fit(rings.limit(0), DecisionTreeLearner(2))


def test_label_encoder_rejects_unknown_labels(spark):
    encoder = LabelEncoder.of({"b": 5, "B": 1, "a": 9})
    known_df = spark.createDataFrame([("a",), ("B",), (None,)], "label string")
    assert collect_tuples(known_df.select(encoder.encode(F.col("label")))) == [
        (1,),
        (0,),
        (None,),
    ]
    with pytest.raises(Exception, match="no class code for label c"):
        spark.range(1).select(encoder.encode(F.lit("c"))).collect()


def test_scaler_uses_population_stddev(spark):
    rows = [(1.0, 0.1, None), (3.0, 0.1, None), (None, 0.1, None)]
    df = spark.createDataFrame(rows, "varying double, constant double, empty double")
    scaled_df = Scaler.fit(df, df.columns).transform(df)
    assert collect_tuples(scaled_df) == [
        (-1.0, 0.0, None),
        (1.0, 0.0, None),
        (None, 0.0, None),
    ]
