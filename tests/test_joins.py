"""Tests that the join operators match a plain join and distribute skewed keys across tasks."""

import pytest
from pyspark.sql import functions as F

from scorelake.operators import joins
from scorelake.operators.joins import (
    SkewJoin,
    equi_join,
    lookup_join,
    suffix_shared_columns,
)
from tests.support import assert_same_rows, collect_tuples


def create_keyed_df(spark, value_col, key_counts):
    rows = [(key, i // 2) for key, count in key_counts.items() for i in range(count)]
    return spark.createDataFrame(rows, f"key string, {value_col} int")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, monkeypatch, how, null_safe):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    a_df = create_keyed_df(
        spark, "a", {"all": 12, "first": 40, "cold": 1, "alone": 30, None: 25}
    )
    b_df = create_keyed_df(
        spark, "b", {"all": 9, "first": 1, "cold": 2, "other": 3, None: 2}
    )
    c_df = create_keyed_df(spark, "c", {"all": 7, "first": 2, "cold": 1, None: 1})
    ab_df = equi_join(a_df, b_df, ["key"], how, null_safe)
    expected_df = equi_join(ab_df, c_df, ["key"], how, null_safe)
    actual_df = SkewJoin.measure([a_df, b_df, c_df], ["key"], how, null_safe).rows()
    assert actual_df.columns == expected_df.columns
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_hot_key_is_distributed_across_partitions(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    fact_df = spark.range(300_000).select(key, F.col("id").alias("fact"))
    lookup_df = spark.range(300_000).select(F.col("id").alias("key"))
    joined_df = SkewJoin.measure([fact_df, lookup_df], ["key"]).rows()
    partition_sizes = [
        count
        for _, count in collect_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 100_000


def test_detects_all_hot_keys_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_width", lambda _: 5_000)
    df = spark.range(15_000).selectExpr("id % 1500 AS key")
    assert len(SkewJoin.measure([df, df], ["key"]).heaviest) == 1_500


@pytest.mark.parametrize("limit, is_broadcast", [(2**20, True), (10, False)])
def test_lookup_is_broadcast_only_below_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    fact_df = create_keyed_df(spark, "a", {"x": 4, "y": 1, None: 2})
    lookup_df = create_keyed_df(spark, "b", {"x": 1, "z": 1})
    joined_df = lookup_join(fact_df, lookup_df, ["key"], "left")
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(fact_df.join(lookup_df, "key", "left")),
    )
    assert (
        "strategy=broadcast" in joined_df._jdf.queryExecution().toString()
    ) == is_broadcast


def test_null_keys_match_only_in_null_safe_join(spark):
    left = create_keyed_df(spark, "a", {None: 1})
    right = create_keyed_df(spark, "b", {None: 1})
    assert SkewJoin.measure([left, right], ["key"]).is_empty
    assert collect_tuples(equi_join(left, right, ["key"], null_safe=True)) == [
        (None, 0, 0)
    ]


def test_shared_non_key_columns_are_suffixed(spark):
    left, right = suffix_shared_columns(
        create_keyed_df(spark, "v", {}), create_keyed_df(spark, "v", {}), ["key"]
    )
    assert (left.columns, right.columns) == (["key", "v_x"], ["key", "v_y"])
