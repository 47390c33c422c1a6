"""Tests that approximate queries stay within their error bounds."""

import math

import numpy as np
import pytest

from scorelake.domain import FEATURES
from scorelake.operators import curves
from scorelake.plans import exploration, holdout, holdout_sql, preparation
from tests.support import (
    is_missing,
    collect_dicts,
    run_sql,
    stored_records,
    collect_tuples,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_near_rank(estimate, values, p):
    ordered, n = sorted(values), len(values)
    low = max(math.floor((p - 0.01) * n), 1)
    high = min(math.ceil((p + 0.01) * n), n)
    return ordered[low - 1] <= estimate <= ordered[high - 1]


def test_column_profile_has_exact_counts_and_estimates_within_tolerance(
    spark, data_dir
):
    entries = stored_records(data_dir, "prediction_log")
    profile = collect_dicts(exploration.column_profile_approx(spark, data_dir))
    assert len(profile) == 7
    for row in profile:
        values = [
            e[row["column_name"]]
            for e in entries
            if not is_missing(e[row["column_name"]])
        ]
        assert (row["n_values"], row["n_missing"]) == (
            len(values),
            len(entries) - len(values),
        )
        assert abs(row["n_distinct"] - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            is_numeric = row["column_name"] in FEATURES
            assert (
                is_near_rank(row[name], values, p) if is_numeric else row[name] is None
            )


def test_missing_values_are_imputed_with_single_approximate_median(spark, data_dir):
    before = {
        sample["sample_id"]: sample
        for sample in stored_records(data_dir, "labelled_fields")
    }
    imputed = collect_dicts(preparation.median_fill_approx(spark, data_dir))
    after = {row["sample_id"]: row for row in imputed}
    assert after.keys() == before.keys()
    for name in FEATURES:
        present = {
            key: row[name] for key, row in before.items() if not is_missing(row[name])
        }
        assert all(after[key][name] == value for key, value in present.items())
        (estimate,) = {row[name] for key, row in after.items() if key not in present}
        assert is_near_rank(estimate, present.values(), 0.5)
    for key, sample in before.items():
        assert after[key]["n_filled"] == sum(
            is_missing(sample[name]) for name in FEATURES
        )


def assert_bounds_contain(bounds, exact):
    assert sorted(row[:3] for row in bounds) == sorted(row[:3] for row in exact)
    for (*_, estimate, lower, upper), (*_, value) in zip(sorted(bounds), sorted(exact)):
        assert 0 <= lower <= estimate <= upper <= 1
        assert lower - 1e-9 <= value <= upper + 1e-9
        assert upper - lower <= 0.01 + 1e-9


def test_bounds_contain_exact_average_precision_of_stored_models(spark, data_dir):
    bounds = collect_tuples(holdout.average_precision_approx(spark, data_dir))
    assert_bounds_contain(bounds, run_sql(data_dir, holdout_sql.AVERAGE_PRECISION)[1])


def test_bounds_stay_tight_for_skewed_score_distributions(spark):
    rng = np.random.default_rng(5)
    signal = rng.random(3_000)
    is_positive = (rng.random(3_000) < signal**2).tolist()
    models = {
        "one bin": zip((0.5 + signal * 1e-7).tolist(), is_positive),
        "piled at the ends": zip(
            (1 / (1 + np.exp(30 - 60 * signal))).tolist(), is_positive
        ),
        "all equal": zip([0.3] * 3_000, is_positive),
        "no positives": zip(signal.tolist(), [False] * 3_000),
    }
    rows = [(name, *row) for name, scored in models.items() for row in scored]
    df = spark.createDataFrame(rows, "model string, score double, is_positive boolean")
    bounds = collect_tuples(curves.estimate_average_precision(df, ["model"]))
    assert_bounds_contain(
        bounds, collect_tuples(curves.average_precision(df, ["model"]))
    )
