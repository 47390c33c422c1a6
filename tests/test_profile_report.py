"""Tests for the data profiling report, checked against pandas."""

import json
import math

import pandas as pd
import pytest

from scorelake.plans.profile_report import full_profile_report, build_profile_report
from tests.support import collect_dicts


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    samples = pd.read_parquet(f"{data_dir}/labelled_fields.parquet").drop(
        columns="sample_id"
    )
    return samples, collect_dicts(full_profile_report(spark, data_dir))


def filter_report(report, section, metric):
    return [
        row for row in report if (row["section"], row["metric"]) == (section, metric)
    ]


def test_overview_counts_rows_nulls_and_duplicates(case):
    samples, report = case
    assert {
        row["metric"]: row["value"] for row in report if row["section"] == "overview"
    } == {
        "n_rows": len(samples),
        "n_columns": samples.shape[1],
        "n_missing_cells": samples.isna().sum().sum(),
        "n_duplicate_rows": samples.duplicated().sum(),
    }


def test_associations_match_pandas(case):
    samples, report = case
    numeric_pdf = samples.select_dtypes("number")
    corr_matrices = {
        "pearson_r": numeric_pdf.corr(),
        "spearman_rho": numeric_pdf.dropna().rank().corr(),
    }
    for metric, matrix in corr_matrices.items():
        expected = {pair: r for pair, r in matrix.stack().items() if pair[0] < pair[1]}
        metric_rows = filter_report(report, "associations", metric)
        actual = {
            (row["column_a"], row["column_b"]): row["value"] for row in metric_rows
        }
        assert actual == pytest.approx(expected)

    eta_rows = filter_report(report, "associations", "eta")
    assert len(eta_rows) == (numeric_pdf.nunique() > 1).sum()
    for row in eta_rows:
        non_null_pdf = samples[["loan_status", row["column_b"]]].dropna()
        explained_variance = (
            non_null_pdf.groupby("loan_status")[row["column_b"]].transform("mean").var()
        )
        assert row["value"] == pytest.approx(
            math.sqrt(explained_variance / non_null_pdf[row["column_b"]].var())
        )


def test_missing_patterns_cover_every_row(case):
    samples, report = case
    patterns = samples.isna().apply(
        lambda is_null: ", ".join(is_null.index[is_null]) or "nothing", axis=1
    )
    actual = {
        row["detail"]: row["value"]
        for row in filter_report(report, "missing_patterns", "n_rows")
    }
    assert actual == patterns.value_counts().to_dict()


def test_interaction_grids_count_all_non_null_pairs(case):
    samples, report = case
    cells = pd.DataFrame(filter_report(report, "interactions", "n_rows"))
    totals = cells.groupby(["column_a", "column_b"])["value"].sum()
    assert len(totals) == 10
    assert all(
        total == len(samples[list(pair)].dropna()) for pair, total in totals.items()
    )


def test_alerts_flag_columns_that_breach_thresholds(case):
    samples, report = case

    def get_flagged_columns(metric):
        return {row["column_a"] for row in filter_report(report, "alerts", metric)}

    assert get_flagged_columns("missing") == set(
        samples.columns[samples.isna().mean() > 0.01]
    )
    assert get_flagged_columns("constant") == set(
        samples.columns[samples.nunique() == 1]
    )
    assert get_flagged_columns("high_cardinality") == (
        {"field_id"} if len(samples) > 50 else set()
    )


def test_reports_all_duplicate_groups(spark):
    rows = [(float(i), 0.5, "a") for i in range(13) for _ in range(i + 1)]
    keyed_rows = [(key, *row) for key, row in enumerate(rows)]
    df = spark.createDataFrame(keyed_rows, "id long, x double, y double, label string")
    duplicate_groups = filter_report(
        collect_dicts(build_profile_report(df, "id", "label")), "duplicates", "n_rows"
    )
    actual = {json.loads(row["detail"])["x"]: row["value"] for row in duplicate_groups}
    assert actual == {i: i + 1 for i in range(1, 13)}


def test_skewness_and_kurtosis_match_standardised_moments(case):
    samples, report = case
    non_constant_pdf = samples.select_dtypes("number").loc[
        :, lambda pdf: pdf.nunique() > 1
    ]
    z = (non_constant_pdf - non_constant_pdf.mean()) / non_constant_pdf.std(ddof=0)
    for metric, expected in {
        "skewness": (z**3).mean(),
        "kurtosis": (z**4).mean() - 3,
    }.items():
        actual = {
            row["column_a"]: row["value"] for row in report if row["metric"] == metric
        }
        assert actual == pytest.approx(expected.to_dict())
