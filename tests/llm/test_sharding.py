"""Test shard assignment using a Feistel permutation."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorelake.llm.sharding import assign_shards, feistel_permutation, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples


def compute_permutation(spark, n, seed=0):
    positions_df = spark.range(n).select(feistel_permutation(F.col("id"), n, seed))
    return [position for (position,) in collect_tuples(positions_df)]


@pytest.mark.parametrize("n", [1, 2, 5, 16, 17, 1_025])
def test_permutation_is_bijective(spark, n):
    assert sorted(compute_permutation(spark, n)) == list(range(n))


def test_large_indices_map_to_distinct_values_in_range(spark):
    n = 10**13 + 7
    values = collect_tuples(
        spark.range(n - 2_000, n).select(feistel_permutation(F.col("id"), n, 0))
    )
    assert len(set(values)) == 2_000 and all(0 <= value < n for (value,) in values)


def test_different_seeds_produce_uncorrelated_permutations(spark):
    first = compute_permutation(spark, 2_000, 1)
    second = compute_permutation(spark, 2_000, 2)
    assert sum(a == b for a, b in zip(first, second)) < 10
    assert 900 < sum(a < b for a, b in zip(first, first[1:])) < 1_100


def test_assignment_depends_on_row_number_not_partitioning(spark):
    ids = range(-300, 900, 3)
    positions = compute_permutation(spark, 400)
    expected = [
        (doc_id, position % 7, position // 7)
        for doc_id, position in zip(ids, positions)
    ]
    for n_partitions in (1, 5):
        assigned_df = assign_shards(documents(spark, zip(ids), n_partitions), 7)
        assert (
            sorted(collect_tuples(assigned_df.select("doc_id", "shard", "slot")))
            == expected
        )


def test_edge_case_rows_get_unique_positions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(5, "again")] * 30,
        (None, None),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "SHARD", "_number", "a.b")
    assigned = collect_dicts(assign_shards(docs, 4))
    assert sorted(row["slot"] * 4 + row["shard"] for row in assigned) == list(
        range(len(rows))
    )
    assert Counter((row["doc_id"], row["text"]) for row in assigned) == Counter(rows)
    assert {(row["_number"], row["a.b"]) for row in assigned} == {("_number", "a.b")}
    assert assign_shards(documents(spark, []), 4).count() == 0


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, zip(range(90))), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))
