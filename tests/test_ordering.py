"""Tests for quantiles, running totals and row positions, checked against in-memory sorting."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.operators import joins, quantiles, ranking
from scorelake.operators.quantiles import compute_exact_quantiles, find_values_at_ranks
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    collect_tuples,
)

PROBABILITIES = {
    "least": 0.0,
    "p05": 0.05,
    "third": 1 / 3,
    "median": 0.5,
    "greatest": 1.0,
}


def generate_edge_case_distributions():
    rng = np.random.default_rng(7)
    return {
        "smooth": rng.normal(size=2_000),
        "a third tied": np.where(rng.random(900) < 1 / 3, 0.25, rng.random(900)),
        "far outliers": np.append(rng.random(500), [-1e300, 1e200]),
        "neighbouring doubles": 1 + np.arange(300) * np.finfo(float).eps,
        "signed zeros": np.array([0.0, -0.0, 0.0, -1.0, 1.0]),
        "constant": np.full(100, 3.0),
        "single": np.array([5.0]),
        None: np.array([1.0, 2.0, 4.0, 10.0]),
    }


@pytest.mark.parametrize(
    "regime", ["sorted at once", "narrowed", "narrowed without broadcast"]
)
def test_quantiles_are_exact(spark, monkeypatch, regime):
    if regime != "sorted at once":
        monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 3)
        monkeypatch.setattr(quantiles, "CELLS_PER_SPAN", 32)
    if regime == "narrowed without broadcast":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    groups = generate_edge_case_distributions()
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("smooth", None), ("empty", None)], "g string, x double"
    )
    expected = [
        (
            name,
            "x",
            len(values),
            *np.quantile(values, list(PROBABILITIES.values())).tolist(),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(
        collect_tuples(compute_exact_quantiles(df, ["x"], PROBABILITIES, ["g"])),
        expected,
    )


@pytest.mark.parametrize("sortable", [5, 1_000])
def test_frequency_weighted_quantiles_match_repeated_rows(spark, monkeypatch, sortable):
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", sortable)
    value_counts = [(float(i % 40), 1 + i**2 % 13) for i in range(60)]
    values = [value for value, count in value_counts for _ in range(count)]
    df = spark.createDataFrame(value_counts, "x double, n bigint")
    expected = (
        "x",
        len(values),
        *np.quantile(values, list(PROBABILITIES.values())).tolist(),
    )
    result_df = compute_exact_quantiles(df, ["x"], PROBABILITIES, frequency="n")
    assert_same_rows(collect_tuples(result_df), [expected])


@pytest.mark.parametrize(
    "values, data_type",
    [
        ([-math.inf, *map(float, range(50)), math.inf], "double"),
        ([2**63 - 1 - i for i in range(12)] + [-(2**63)], "bigint"),
    ],
)
def test_rank_search_terminates_on_extreme_values(
    spark, monkeypatch, values, data_type
):
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 8)
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    result_df = find_values_at_ranks(
        df, ["x"], {"seventh": F.lit(6), "beyond": F.lit(len(values))}
    )
    assert collect_tuples(result_df) == [("x", len(values), sorted(values)[6], None)]


def test_running_totals_carry_across_partition_boundaries(spark):
    rows = [(("big", None, "big")[i % 3], i, i % 7) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, no int, amount int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = ranking.with_running_totals(
            df, ["g"], [F.desc("no")], {"sum": F.col("amount")}
        )
        actual = collect_tuples(totals_df)
    expected = []
    for group in ("big", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_totals = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    assert_same_rows(actual, expected)


def test_random_positions_are_a_permutation_independent_of_partitioning(spark):
    df = spark.range(500).withColumn("g", F.col("id") % 2)
    rows = collect_tuples(ranking.with_random_positions(df, "id", ["g"], "test", 1))
    assert sorted(row[1:] for row in rows) == [
        (g, i) for g in (0, 1) for i in range(250)
    ]
    assert abs(np.corrcoef(np.array(rows).T)[0, 2]) < 0.15
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        repartitioned_df = ranking.with_random_positions(
            df.repartition(3), "id", ["g"], "test", 1
        )
        assert_same_rows(collect_tuples(repartitioned_df), rows)


def test_out_of_range_positions_are_ignored(spark):
    df = spark.createDataFrame([(30,), (10,)], "key bigint")
    positions = [F.lit(0), F.lit(1), F.lit(2), F.col("n_values") - 1]
    assert sorted(
        collect_tuples(ranking.get_rows_at_positions(df, "key", positions))
    ) == [(10, 0), (30, 1)]


def test_random_row_can_be_any_row_and_is_independent_of_partitioning(spark):
    df = spark.range(4)
    sampled_rows = [
        ranking.sample_random_row(df, "id", seed).first() for seed in range(24)
    ]
    assert {tuple(row) for row in sampled_rows} == {(4, key) for key in range(4)}
    assert (
        ranking.sample_random_row(df.repartition(3), "id", 0).first() == sampled_rows[0]
    )
    assert ranking.sample_random_row(df.limit(0), "id", 0).isEmpty()


def test_surrogate_keys_are_unique_and_preserve_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "COPIES_PER_RUN", 4)
    rows = [(1.0, None)] * 11 + [(None, 1.0)] * 4 + [(None, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    keyed_rows = collect_tuples(ranking.with_surrogate_key(df, "key"))
    assert Counter(row[1:] for row in keyed_rows) == Counter(rows)
    assert len({row[0] for row in keyed_rows}) == len(rows)
    assert_same_rows(
        collect_tuples(ranking.with_surrogate_key(df.repartition(5), "key")), keyed_rows
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 2)
    top_df = ranking.get_top_n_per_group(df, ["g"], [F.desc("id")], 2)
    assert sorted(collect_tuples(top_df)) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "Partial" in get_physical_plan(top_df)
