"""Tests for splits, folds and class balancing: exact sizes, uniform sampling and determinism."""

import logging
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorelake.errors import TooManyValuesError
from scorelake.operators import balancing, classes, quantiles, splitting
from scorelake.plans import exploration, preparation
from tests.support import (
    assert_same_rows,
    read_complete_samples,
    collect_dicts,
    stored_records,
    collect_tuples,
)

RANDOM_QUERIES = [
    preparation.random_split,
    preparation.stratified_split,
    preparation.random_oversample,
    preparation.smote_oversample,
    exploration.random_scenario,
]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reshuffled_dir(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reshuffled")
    samples_df = spark.read.parquet(f"{small_dir}/labelled_fields.parquet").repartition(
        5
    )
    samples_df.sortWithinPartitions("ph_level").write.parquet(
        f"{output_dir}/labelled_fields.parquet"
    )
    return str(output_dir)


def read_sample_labels(data_dir):
    samples = stored_records(data_dir, "labelled_fields")
    return {
        s["sample_id"]: s["loan_status"]
        for s in samples
        if s["loan_status"] is not None
    }


@pytest.mark.parametrize("query", RANDOM_QUERIES, ids=lambda query: query.__name__)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, small_dir, reshuffled_dir, query
):
    assert_same_rows(
        collect_tuples(query(spark, reshuffled_dir)),
        collect_tuples(query(spark, small_dir)),
    )


@settings(database=None)
@given(st.dictionaries(st.text(max_size=2), st.integers(1, 10**13), max_size=6))
def test_allocation_sums_to_test_size_and_is_proportional_within_one_row(class_sizes):
    test_counts = splitting.allocate_test_counts(class_sizes)
    n_rows = sum(class_sizes.values())
    n_test = -(-n_rows // 5)
    assert sum(test_counts.values()) == n_test
    assert all(
        abs(test_counts[label] * n_rows - n_test * size) < n_rows
        for label, size in class_sizes.items()
    )


def test_allocation_breaks_remainder_ties_by_label_order():
    assert splitting.allocate_test_counts({"b": 3, "a": 3, "C": 3}) == {
        "C": 1,
        "a": 1,
        "b": 0,
    }
    assert splitting.allocate_test_counts({"a": 15}, test_share=0.2) == {"a": 3}


def test_random_split_holds_out_exactly_20_percent(spark, data_dir):
    rows = collect_tuples(preparation.random_split(spark, data_dir))
    labels = read_sample_labels(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(labels.items())
    assert (
        {row[3] for row in rows}
        == {sum(row[2] for row in rows)}
        == {math.ceil(len(labels) / 5)}
    )


def test_stratified_split_matches_per_class_allocation(spark, data_dir):
    rows = collect_tuples(preparation.stratified_split(spark, data_dir))
    labels = read_sample_labels(data_dir)
    test_counts = splitting.allocate_test_counts(Counter(labels.values()))
    assert sorted(row[:2] for row in rows) == sorted(labels.items())
    assert Counter(label for _, label, is_test, _ in rows if is_test) == Counter(
        test_counts
    )
    assert all(n_test == test_counts[label] for _, label, _, n_test in rows)


def test_large_split_has_exact_size_and_is_uniform_over_ids(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 100)
    test_df = splitting.split_random(spark.range(20_001), "id").test
    ids = np.array([key for (key,) in collect_tuples(test_df)])
    assert len(ids) == 4_001
    assert np.abs(np.histogram(ids, bins=10)[0] - 400).max() < 80
    reseeded_test_df = splitting.split_random(spark.range(20_001), "id", seed=1).test
    assert set(ids) != {key for (key,) in collect_tuples(reseeded_test_df)}


def test_split_logs_sizes_and_singleton_classes(spark, awkward_dir, caplog):
    caplog.set_level(logging.INFO, "scorelake")
    preparation.stratified_split(spark, awkward_dir)
    assert "11 training and 3 test rows" in caplog.text
    assert "'PREMIUM_ELIGIBLE' has a single sample" in caplog.text


def test_folds_are_balanced_overall_and_per_class(spark):
    labels = ["a"] * 13 + ["b"] * 7 + ["c"] * 2 + ["d"]
    df = spark.createDataFrame(list(enumerate(labels)), "key bigint, label string")
    rows = collect_tuples(splitting.assign_folds(df, "key", "label"))
    for label_subset in ("abcd", "a", "b", "c", "d"):
        fold_sizes = [
            sum(row[1] in label_subset and row[2] == fold for row in rows)
            for fold in range(1, 6)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1
        assert sum(fold_sizes) == sum(label in label_subset for label in labels)


def test_rejects_high_cardinality_label_column(spark, monkeypatch):
    monkeypatch.setattr(classes, "MAX_CLASSES", 5)
    with pytest.raises(TooManyValuesError):
        classes.get_class_sizes(spark.range(6).select(F.col("id").cast("string")), "id")


def test_oversampling_duplicates_rows_up_to_majority_class_size(spark, data_dir):
    samples = read_complete_samples(data_dir)
    rows = collect_tuples(preparation.random_oversample(spark, data_dir))
    majority_size = max(Counter(sample[1] for sample in samples).values())
    assert set(Counter(row[0] for row in rows).values()) == {majority_size}
    assert (
        sorted((key, label, *x) for label, is_copy, key, *x in rows if not is_copy)
        == samples
    )
    assert {(key, label, *x) for label, _, key, *x in rows} == set(samples)


def test_oversampling_is_uniform_and_identical_with_and_without_broadcast(
    spark, monkeypatch
):
    label_col = (
        F.when(F.col("id") < 10, "rare")
        .when(F.col("id") < 60, "small")
        .otherwise("large")
    )
    df = spark.range(5_070).select("id", label_col.alias("label"))
    rows = collect_tuples(balancing.oversample_randomly(df, "id", "label", []))
    copy_counts = Counter(
        key for key, label, draw_no in rows if label == "rare" and draw_no is not None
    )
    assert len(copy_counts) == 10 and all(
        abs(count - 500) < 100 for count in copy_counts.values()
    )
    monkeypatch.setattr(balancing, "BROADCAST_ROWS", 20)
    assert_same_rows(
        collect_tuples(balancing.oversample_randomly(df, "id", "label", [])), rows
    )


def test_smote_interpolates_between_sample_and_nearest_neighbour(spark, data_dir):
    samples = read_complete_samples(data_dir)
    points_by_key = {(key, label): np.array(point) for key, label, *point in samples}
    class_sizes = Counter(label for _, label in points_by_key)
    points_by_label = {
        label: np.array([s[2:] for s in samples if s[1] == label])
        for label in class_sizes
    }
    rows = collect_tuples(preparation.smote_oversample(spark, data_dir))
    assert Counter(row[0] for row in rows) == dict.fromkeys(
        class_sizes, max(class_sizes.values())
    )

    originals = [row for row in rows if not row[1]]
    assert sorted((row[2], row[0], *row[5:]) for row in originals) == samples
    assert {row[3:5] for row in originals} == {(None, None)}
    for label, _, key, neighbour_id, gap, *features in (row for row in rows if row[1]):
        start = points_by_key[key, label]
        end = points_by_key[neighbour_id, label]
        nearest_distance = np.sort(
            np.linalg.norm(points_by_label[label] - start, axis=1)
        )[:2][-1]
        assert (neighbour_id == key) == (class_sizes[label] == 1)
        assert np.linalg.norm(end - start) == pytest.approx(nearest_distance, abs=1e-9)
        assert 0 <= gap < 1 and features == pytest.approx(start + gap * (end - start))


def test_smote_gaps_are_uniformly_distributed(spark, medium_dir):
    synthetic_df = preparation.smote_oversample(spark, medium_dir).where("is_synthetic")
    gaps = collect_tuples(synthetic_df.select("gap"))
    bin_fractions = np.histogram(gaps, bins=10, range=(0, 1))[0] / len(gaps)
    assert np.abs(bin_fractions - 0.1).max() < 0.02


@pytest.mark.parametrize("balance", [balancing.oversample_randomly, balancing.smote])
def test_balanced_classes_are_not_oversampled(spark, balance, caplog):
    caplog.set_level(logging.INFO, "scorelake")
    rows = [(1, "a", 0.5), (2, "b", 1.5)]
    df = spark.createDataFrame(rows, "key long, label string, x double")
    balanced_df = balance(df, "key", "label", ["x"]).select(*df.columns)
    assert_same_rows(collect_tuples(balanced_df), collect_tuples(df))
    assert "before balancing {'a': 1, 'b': 1}" in caplog.text


def test_smote_samples_uniformly_from_k_nearest_neighbours(spark):
    minority_rows = [
        (1, "rare", 0.0),
        (2, "rare", 1.0),
        (3, "rare", 3.0),
        (4, "rare", 9.0),
        (5, "one", 7.0),
    ]
    rows = [*minority_rows, *((i, "common", 5.0) for i in range(10, 2_014))]
    df = spark.createDataFrame(rows, "id bigint, label string, x double")
    synthetic_rows = collect_dicts(
        balancing.smote(df, "id", "label", ["x"], k=2).where("draw_no IS NOT NULL")
    )
    pair_counts = Counter(
        (row["id"], row["neighbour_id"], row["distance"]) for row in synthetic_rows
    )
    assert pair_counts.pop((5, 5, 0)) == 2_003
    pairs_for_ids_1_and_2 = {(1, 2, 1), (1, 3, 3), (2, 1, 1), (2, 3, 2)}
    assert set(pair_counts) == pairs_for_ids_1_and_2 | {
        (3, 2, 2),
        (3, 1, 3),
        (4, 3, 6),
        (4, 2, 8),
    }
    assert all(190 < count < 310 for count in pair_counts.values())
