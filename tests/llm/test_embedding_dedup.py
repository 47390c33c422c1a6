"""Tests for p-stable LSH deduplication, checked against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm.embedding_dedup import LshTables, find_near_duplicate_vectors
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_components import expected_component_ids
from tests.support import collect_tuples


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**10])
def test_recall_at_threshold_holds_across_corpus_sizes(n_vectors):
    rng = np.random.default_rng(1)
    left = l2_normalize(rng.normal(size=(2_000, 64)))
    orthogonal = rng.normal(size=(2_000, 64))
    orthogonal = l2_normalize(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = 0.95 * left + math.sqrt(1 - 0.95**2) * orthogonal
    tables = LshTables.tuned(n_vectors, 0.95, 0.995)
    assert (tables.buckets(left) == tables.buckets(right)).any(axis=1).mean() > 0.985
    assert (tables.buckets(left) == tables.buckets(orthogonal)).mean() < 0.02


def test_link_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centroids = np.repeat(
        rng.normal(size=(140, 32)), [150, *[4] * 39, *[1] * 100], axis=0
    )
    vectors = (centroids + 0.22 * rng.normal(size=centroids.shape)) * rng.random(
        (406, 1)
    )
    vectors = np.concatenate([vectors, vectors[::9]])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = expected_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = create_vectors_df(spark, enumerate(vectors))
    actual = sorted(
        collect_tuples(
            find_near_duplicate_vectors(vectors_df, recall=0.999_999, slice_rows=20)
        )
    )
    assert actual == [
        (i, adjacency[i].sum(), root, root == i) for i, root in component_ids.items()
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 10),
        (1, [3.0, 4.0]),
        (2, [3e200, 4e200]),
        (2, [3e200, 4e200]),
    ]
    rows += [
        (3, [3e-200, 4e-200]),
        (4, [-3.0, -4.0]),
        (5, [3.0, 4.0, 0.0]),
        (None, [3.0, 4.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, rows), "vector", "kept", "point"
    )
    expected = [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (3, 3, 1, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (4, 5, None, *range(10, 24))]
    assert Counter(collect_tuples(find_near_duplicate_vectors(vectors_df))) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_vectors_df(spark, [])).count() == 0
