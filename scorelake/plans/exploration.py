"""Exploratory reports on the labelled portfolio and data quality reports on the field tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import FEATURES, LABEL, SAMPLE_KEY, SEED, YIELD
from scorelake.functions.numbers import double
from scorelake.operators import profiling
from scorelake.operators.columns import (
    get_columns_except,
    get_measurement_columns,
    union_tables,
)
from scorelake.operators.imputation import compute_column_means
from scorelake.operators.ranking import sample_random_row, get_rows_at_positions
from scorelake.runtime import run_concurrently
from scorelake.sources.tables import read_prediction_log, read_samples, read_table

PREVIEW_ROWS = 5
NON_FEATURE_COLUMNS = (SAMPLE_KEY, "field_id", YIELD, LABEL)


def loan_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and frequency rank of each loan status."""
    counts = profiling.value_counts(read_samples(spark, data_dir), LABEL)
    return counts.withColumnsRenamed({"n_rows": "n_samples", "share": "status_share"})


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles for every measurement column."""

    def describe_table(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return profiling.describe_columns(df, get_measurement_columns(df))

    table_names = ("labelled_fields", "field_info")
    return union_tables(
        dict(zip(table_names, run_concurrently(spark, describe_table, table_names)))
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type category and missing value count of every column in the field tables."""
    table_names = ("field_yields", "field_info", "labelled_fields")
    return union_tables(
        {
            name: profiling.count_missing_values(read_table(spark, data_dir, name))
            for name in table_names
        }
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the labelled samples' columns: exact counts, mode, range and tail quantiles."""
    samples = read_samples(spark, data_dir)
    return profiling.profile_columns(samples, get_columns_except(samples, [SAMPLE_KEY]))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the prediction log in one pass, with approximate distinct counts and quartiles."""
    columns = ["field_id", "target_label", "confidence", *FEATURES]
    return profiling.profile_columns_approx(
        read_prediction_log(spark, data_dir), columns
    )


def portfolio_kpi_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as a single row.

    Includes the sample count, the feature names and count, the mean of the first feature, the
    maximum feature value (for the chart range) and the number of logged predictions.
    """
    samples = read_samples(spark, data_dir)
    features = get_columns_except(samples, NON_FEATURE_COLUMNS)
    n_logged = read_prediction_log(spark, data_dir).agg(F.count("*")).scalar()
    return samples.agg(
        F.count("*").alias("n_samples"),
        F.lit(features).alias("feature_names"),
        F.lit(len(features)).alias("n_features"),
        F.avg(features[0]).alias("lead_mean"),
        F.array_max(F.array(*map(F.max, features))).alias("feature_max"),
    ).withColumn("n_logged", n_logged)


def samples_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five, the middle and the last sample by sample ID."""
    n_samples = F.col("n_values")
    positions = [
        *map(F.lit, range(PREVIEW_ROWS)),
        F.floor(n_samples / 2),
        n_samples - 1,
    ]
    selected_df = get_rows_at_positions(
        read_samples(spark, data_dir), SAMPLE_KEY, positions
    )
    return selected_df.select("row_position", SAMPLE_KEY, "field_id", LABEL)


def random_scenario(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return one random sample to use as the starting point of a what-if scenario."""
    samples = read_samples(spark, data_dir)
    return sample_random_row(samples.select(SAMPLE_KEY, *FEATURES), SAMPLE_KEY, seed)


def compare_with_portfolio(
    scenarios: DataFrame, key_col: str, portfolio: DataFrame
) -> DataFrame:
    """Return one row per scenario and feature with the portfolio mean and the difference to it."""
    comparisons = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("scenario_value"),
            double(mean).alias("portfolio_mean"),
            (F.col(name) - double(mean)).alias("difference"),
        )
        for name, mean in compute_column_means(portfolio, FEATURES).items()
    )
    return scenarios.select(key_col, F.inline(F.array(*comparisons)))


def scenario_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the features of every logged prediction with the labelled portfolio's means."""
    prediction_log = read_prediction_log(spark, data_dir)
    return compare_with_portfolio(
        prediction_log, "entry_id", read_samples(spark, data_dir)
    )
