"""Credit score distribution and feature correlation reports for the labelled portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import LABEL, NITROGEN, PH, RAIN, SCORE, SCORE_WEIGHTS, YIELD
from scorelake.operators import distributions, profiling
from scorelake.operators.imputation import compute_column_means, fill_nulls
from scorelake.operators.scoring import with_weighted_score
from scorelake.plans.features import ENGINEERED_COLUMNS, with_engineered_features
from scorelake.runtime import materialize
from scorelake.sources.tables import read_samples

# Soil pH bin edges, from strongly acidic to alkaline.
PH_BAND_EDGES = (0, 5, 6, 7, 8, 14)


def credit_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and quartiles of non-null scores."""
    return profiling.describe_columns(
        _read_scored_samples(spark, data_dir), [SCORE]
    ).drop("column_name")


def credit_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of credit scores with 30 equal-width bins."""
    return distributions.compute_histogram(
        _count_by_score(spark, data_dir), SCORE, frequency="count"
    )


def credit_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of the credit scores, evaluated at 200 points."""
    density = distributions.estimate_kernel_density(
        _count_by_score(spark, data_dir), SCORE, frequency="count"
    )
    return density.withColumnRenamed("at", "score_at")


def score_box_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the credit score for each stored loan status."""
    score_counts = _count_by_score(spark, data_dir, LABEL).where(
        F.col(LABEL).isNotNull()
    )
    stats = distributions.compute_box_plot_statistics(
        score_counts, SCORE, [LABEL], frequency="count"
    )
    return stats.withColumnRenamed("n_values", "n_samples")


def score_by_ph_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean credit score for each of the five soil pH bands."""
    samples = _read_imputed_scored_samples(spark, data_dir)
    band_means = distributions.compute_binned_means(samples, PH, PH_BAND_EDGES, SCORE)
    return band_means.withColumnsRenamed({"band": "ph_band", "mean": "mean_score"})


def score_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson correlations among the credit score and the raw and engineered features."""
    samples = with_engineered_features(_read_imputed_scored_samples(spark, data_dir))
    return profiling.compute_pearson_correlations(
        samples, [SCORE, YIELD, RAIN, PH, NITROGEN, *ENGINEERED_COLUMNS]
    )


def feature_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise 2D histograms of yield, precipitation, pH and score by loan status."""
    samples = _read_scored_samples(spark, data_dir)
    return distributions.compute_pairwise_histograms(
        samples, [YIELD, RAIN, PH, SCORE], [LABEL]
    )


def _read_scored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled samples and add the credit score, which is null if an input is missing."""
    return with_weighted_score(read_samples(spark, data_dir), SCORE_WEIGHTS, SCORE)


def _read_imputed_scored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored samples and impute null credit scores with the mean score."""
    samples = _read_scored_samples(spark, data_dir)
    return fill_nulls(samples, compute_column_means(samples, [SCORE]))


def _count_by_score(
    spark: SparkSession, data_dir: str, *group_columns: str
) -> DataFrame:
    """Return the equivalent of `_read_imputed_scored_samples` as a ``count`` per score and group.

    Scores are rounded, so their cardinality is low.
    """
    counts = materialize(
        _read_scored_samples(spark, data_dir).groupBy(*group_columns, SCORE).count()
    )
    return fill_nulls(counts, compute_column_means(counts, [SCORE], frequency="count"))
