"""Tests for the nearest neighbour search, checked against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.domain import FEATURES
from scorelake.operators import joins, neighbours
from scorelake.operators.kdtree import KdTree
from scorelake.plans import preparation
from scorelake.runtime import materialize
from tests.support import (
    assert_same_rows,
    read_complete_samples,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)


def brute_force_nearest_neighbours(samples):
    """Yield (id, label, neighbour id, distance) per (id, label, *features); break ties by lowest id."""
    for label in {sample[1] for sample in samples}:
        class_samples = sorted(sample for sample in samples if sample[1] == label)
        points = np.array([sample[2:] for sample in class_samples])
        for i, sample in enumerate(class_samples):
            distances = np.linalg.norm(points - points[i], axis=1)
            distances[i] = np.inf
            nearest_idx = np.flatnonzero(distances <= distances.min() + 1e-9)[0]
            neighbour = (
                (class_samples[nearest_idx][0], float(distances.min()))
                if class_samples[1:]
                else (None, None)
            )
            yield sample[0], label, *neighbour


def generate_edge_case_samples():
    rng = np.random.default_rng(3)
    gaussian_points = rng.normal(size=(900, 3)) * [100, 1, 0.01]
    points_by_label = {
        "cloud with outliers": np.vstack(
            [gaussian_points, [[1e9, 0, 0], [0, -1e6, 5]]]
        ),
        "lattice of ties": rng.integers(0, 9, size=(600, 3)) / 10,
        "a third are copies": np.vstack([rng.random((400, 3)), np.full((200, 3), 0.5)]),
        "closer than the tolerance": rng.integers(0, 12, size=(300, 3)) * 3.3e-10,
        "line": np.outer(1.05 ** np.arange(300), [1, 0, 0]),
        "only copies": np.zeros((3, 3)) * [[1], [-1], [1]],
        "pair": np.eye(3)[:2],
        "alone": np.ones((1, 3)),
    }
    rows = [
        (label, *point.tolist())
        for label, points in points_by_label.items()
        for point in points
    ]
    return [
        (2**62 + int(key), *row) for key, row in zip(rng.permutation(len(rows)), rows)
    ]


def search(spark, samples, **options):
    df = spark.createDataFrame(
        samples, "key bigint, kind string, x double, y double, z double"
    )
    return neighbours.find_nearest(df, "key", "kind", ["x", "y", "z"], **options)


@pytest.mark.parametrize("task_points", [300, 100_000])
def test_search_is_exact_regardless_of_spatial_partitioning(
    spark, monkeypatch, task_points
):
    monkeypatch.setattr(neighbours, "LEAST_TASK_POINTS", task_points)
    monkeypatch.setattr(neighbours, "MOST_TASK_POINTS", task_points)
    samples = generate_edge_case_samples()
    actual = collect_dicts(search(spark, samples))
    assert_same_rows(
        [
            (row["key"], row["kind"], row["neighbour_id"], row["distance"])
            for row in actual
        ],
        list(brute_force_nearest_neighbours(samples)),
    )
    features_by_id = {sample[0]: list(sample[2:]) for sample in samples}
    assert all(
        row["neighbour_features"] == features_by_id.get(row["neighbour_id"])
        for row in actual
    )


def test_duplicate_points_resolve_to_lowest_id_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    samples = [
        sample for sample in generate_edge_case_samples() if "copies" in sample[1]
    ]
    result_df = search(spark, samples).select("key", "kind", "neighbour_id", "distance")
    assert_same_rows(
        collect_tuples(result_df), list(brute_force_nearest_neighbours(samples))
    )


def test_search_handles_edge_case_keys_and_features(spark):
    expected = [
        ((1, "row twice", 0.0), (1, 0.0)),
        ((2, "row twice", 3.0), (1, 3.0)),
        ((3, "key twice", 0.0), (4, 1.0)),
        ((3, "key twice", 5.0), (4, 4.0)),
        ((4, "key twice", 1.0), (3, 1.0)),
        ((5, "copy without key", 0.0), (5, 0.0)),
        ((6, "infinite", np.inf), (None, None)),
        ((7, "infinite", 0.0), (None, None)),
        ((8, "", -0.0), (None, None)),
    ]
    dropped_duplicates = [(1, "row twice", 0.0), (None, "copy without key", 0.0)]
    samples = [sample for sample, _ in expected] + dropped_duplicates
    result_df = search(spark, [(*sample, 0.0, 0.0) for sample in samples])
    rows = sorted(
        collect_tuples(result_df.select("key", "kind", "x", "neighbour_id", "distance"))
    )
    assert rows == [(*sample, *neighbour) for sample, neighbour in expected]
    assert not np.signbit([row[2] for row in rows]).any()


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(search(spark, [])) == []


@pytest.fixture
def stored_steps(spark, monkeypatch):
    """Return the executed plan and rows of each step materialized by a multi-cell search."""
    steps = []

    def materialize_and_record(df):
        materialized_df = materialize(df)
        steps.append(
            (
                get_physical_plan(df).split("== Initial Plan ==")[0],
                collect_dicts(materialized_df),
            )
        )
        return materialized_df

    monkeypatch.setattr(neighbours, "materialize", materialize_and_record)
    monkeypatch.setattr(neighbours, "MOST_TASK_POINTS", neighbours.LEAST_TASK_POINTS)
    points = np.random.default_rng(7).random((4_000, 3))
    search(spark, [(key, "cloud", *point.tolist()) for key, point in enumerate(points)])
    return steps


def test_search_avoids_redundant_shuffles(stored_steps):
    plans = [plan for plan, _ in stored_steps]
    assert [plan.count("- Exchange hashpartitioning") for plan in plans] == [1, 2, 1]
    dedup_plan, search_plan, _ = plans
    assert "WindowGroupLimit" in dedup_plan.split("- Exchange")[1]
    assert "ReusedExchange" in search_plan


def test_most_points_are_resolved_within_their_own_cell(stored_steps):
    points, candidates, cross_cell_matches = (rows for _, rows in stored_steps)
    candidate_counts = Counter(row["id"] for row in candidates)
    resolved_ids = [row["id"] for row in candidates if row["is_settled"]]
    assert all(candidate_counts[key] == 1 for key in resolved_ids)
    assert sorted(resolved_ids + [row["id"] for row in cross_cell_matches]) == list(
        range(len(points))
    )
    assert 0 < len(cross_cell_matches) < len(points) / 2


def test_slack_bounds_approximation_error(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_TASK_POINTS", 300)
    samples = generate_edge_case_samples()
    min_distances = {
        key: distance for key, _, _, distance in brute_force_nearest_neighbours(samples)
    }
    actual = dict(
        collect_tuples(search(spark, samples, slack=1.5).select("key", "distance"))
    )
    assert actual.keys() == min_distances.keys()
    for key, distance in min_distances.items():
        assert (
            actual[key] is None
            if distance is None
            else actual[key] <= 1.5 * distance + 1e-9
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_nearest_in_class_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_tuples(preparation.nearest_in_class(spark, data_dir))
    assert_same_rows(
        actual, list(brute_force_nearest_neighbours(read_complete_samples(data_dir)))
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_neighbours_are_valid_and_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = read_complete_samples(data_dir)
    raw = np.array([sample[2:] for sample in samples])
    z_scores = (raw - raw.mean(axis=0)) / np.where(
        np.ptp(raw, axis=0), raw.std(axis=0), 1
    )
    assert z_scores.shape[1] == len(FEATURES)
    points_by_key = {sample[:2]: point for sample, point in zip(samples, z_scores)}
    min_distances = {
        row[0]: row[3]
        for row in brute_force_nearest_neighbours(
            [(*k, *point) for k, point in points_by_key.items()]
        )
    }

    actual = collect_tuples(preparation.nearest_in_class_approx(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(min_distances)
    for key, label, neighbour_id, distance in actual:
        if min_distances[key] is None:
            assert (neighbour_id, distance) == (None, None)
            continue
        true_distance = np.linalg.norm(
            points_by_key[key, label] - points_by_key[neighbour_id, label]
        )
        assert neighbour_id != key and distance == pytest.approx(
            true_distance, abs=2e-9
        )
        assert distance <= 1.2 * min_distances[key] + 1e-9


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(-9, 9), st.floats(-1e6, 1e6)), min_size=1, max_size=60
    ),
    st.floats(0, 20),
)
def test_kdtree_returns_every_cell_with_a_point_within_radius(distinct_points, radius):
    points = np.array(sorted(distinct_points))
    tree = KdTree.grow(points, cell_size=3)
    cell_ids = tree.cell_of(points)
    assert np.bincount(cell_ids).max() <= 3
    candidate_cells = tree.cells_within(points, np.full(len(points), radius))
    candidate_pairs = {(row, cell) for cell, rows in candidate_cells for row in rows}
    within_radius = np.linalg.norm(points[:, None] - points, axis=2) <= radius
    assert {
        (row, cell_ids[other]) for row, other in np.argwhere(within_radius)
    } <= candidate_pairs


@pytest.mark.parametrize("task_points", [100, 10**6])
def test_k_nearest_matches_brute_force(spark, monkeypatch, task_points):
    monkeypatch.setattr(neighbours, "LEAST_TASK_POINTS", task_points)
    points = np.random.default_rng(5).integers(0, 40, size=(900, 2)).astype(float)
    points[100:400] = points[7]
    labels = ["alone", "pair", "pair", *["many"] * 897]
    rows = [(i, label, *points[i].tolist()) for i, label in enumerate(labels)]
    df = spark.createDataFrame(rows, "id bigint, label string, x double, y double")
    actual = collect_dicts(neighbours.find_k_nearest(df, "id", "label", ["x", "y"], 3))
    assert sorted(row["id"] for row in actual) == list(range(900))
    for row in actual:
        distances = np.linalg.norm(points - points[row["id"]], axis=1)
        candidate_ids = [
            i for i in range(900) if labels[i] == row["label"] and i != row["id"]
        ]
        assert [tuple(neighbour.values()) for neighbour in row["neighbours"]] == [
            (distances[i], i, points[i].tolist())
            for i in sorted(candidate_ids, key=distances.__getitem__)[:3]
        ]
