"""Training data preparation: cleaning, encoding, train/test splitting and class balancing."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import FEATURES, LABEL, RAIN, SAMPLE_KEY
from scorelake.functions.numbers import count_non_null
from scorelake.ml.labels import LabelEncoder
from scorelake.ml.scaler import Scaler
from scorelake.operators import imputation
from scorelake.operators.balancing import oversample_randomly, smote
from scorelake.operators.classes import (
    compute_class_weights,
    get_class_sizes,
    lookup_by_class,
)
from scorelake.operators.columns import get_measurement_columns
from scorelake.operators.neighbours import find_nearest
from scorelake.operators.splitting import split_random, split_stratified
from scorelake.runtime import create_scratch_dir
from scorelake.sources.tables import read_prediction_log, read_samples, read_table

log = logging.getLogger(__name__)

Z_SCORE_COLUMNS = ("z_precipitation", "z_ph", "z_nitrogen", "z_organic")
NEIGHBOUR_APPROX_FACTOR = 1.2


def is_complete() -> Column:
    """Return a predicate that is true when all four features and the label are non-null."""
    return count_non_null([*FEATURES, LABEL]) == len(FEATURES) + 1


def clean_samples(samples: DataFrame) -> DataFrame:
    """Impute missing precipitation with the exact median and drop samples still incomplete.

    The ``rain_filled`` column flags the imputed samples.
    """
    medians = imputation.compute_exact_medians(samples, [RAIN])
    imputed = imputation.fill_nulls(
        samples.withColumn("rain_filled", F.col(RAIN).isNull()), medians
    )
    n_dropped = imputed.where(~is_complete()).count()
    log.info(
        "filled missing rain with the median %s; dropped %d rows",
        medians[RAIN],
        n_dropped,
    )
    return imputed.where(is_complete())


def impute_samples(samples: DataFrame) -> DataFrame:
    """Impute every feature with its exact median, so only unlabelled samples are dropped."""
    medians = imputation.compute_exact_medians(samples, FEATURES)
    log.info("filled missing features with the medians %s", medians)
    return imputation.fill_nulls(samples, medians).where(is_complete())


def fill_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measurements in the wide field table with their column means."""
    fields = read_table(spark, data_dir, "field_info")
    measurement_columns = get_measurement_columns(fields)
    means = imputation.compute_column_means(fields, measurement_columns)
    measurements = fields.select("field_id", "site_id", *measurement_columns)
    return imputation.fill_nulls(measurements, means, count_as="n_filled")


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, labelled samples used to train the production model."""
    cleaned = clean_samples(read_samples(spark, data_dir))
    return cleaned.select(SAMPLE_KEY, *FEATURES, LABEL, "rain_filled")


def median_fill_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features in all samples with single-pass approximate medians."""
    samples = read_samples(spark, data_dir).select(SAMPLE_KEY, *FEATURES)
    medians = imputation.compute_approx_medians(samples, FEATURES)
    return imputation.fill_nulls(samples, medians, count_as="n_filled")


def label_codes_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class code, decoded label and class weight for each labelled sample.

    The label encoder is saved and reloaded before use.
    """
    labelled = read_samples(spark, data_dir).where(F.col(LABEL).isNotNull())
    class_sizes = get_class_sizes(labelled, LABEL)
    model_dir = create_scratch_dir(spark, "model")
    LabelEncoder.of(class_sizes).save(spark, model_dir)
    encoder = LabelEncoder.load(spark, model_dir)
    return labelled.withColumn("class_code", encoder.encode(F.col(LABEL))).select(
        SAMPLE_KEY,
        "class_code",
        encoder.decode(F.col("class_code")).alias("decoded_label"),
        lookup_by_class(LABEL, compute_class_weights(class_sizes), "double").alias(
            "class_weight"
        ),
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged features to z-scores using a saved scaler fitted on the labelled samples."""
    model_dir = create_scratch_dir(spark, "model")
    Scaler.fit(read_samples(spark, data_dir), FEATURES).save(spark, model_dir)
    entries = Scaler.load(spark, model_dir).transform(
        read_prediction_log(spark, data_dir)
    )
    vector = F.when(
        count_non_null(Z_SCORE_COLUMNS) == len(Z_SCORE_COLUMNS),
        F.array(*Z_SCORE_COLUMNS),
    )
    z_scores = entries.select("entry_id", *FEATURES).toDF("entry_id", *Z_SCORE_COLUMNS)
    return z_scores.withColumn("feature_vector", vector)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign exactly 20% of the labelled samples, rounded up, to the test set."""
    split = split_random(
        read_samples(spark, data_dir).where(F.col(LABEL).isNotNull()), SAMPLE_KEY
    )
    n_test = F.lit(split.n_test).cast("bigint")
    return split.rows.select(SAMPLE_KEY, LABEL, "is_test", n_test.alias("n_test"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 20% of the labelled samples to the test set, stratified by loan status."""
    split = split_stratified(read_samples(spark, data_dir), SAMPLE_KEY, LABEL)
    quota = lookup_by_class(LABEL, split.quotas, "bigint")
    return split.rows.select(SAMPLE_KEY, LABEL, "is_test", quota.alias("label_quota"))


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly oversample the complete samples so every class matches the majority class size."""
    balanced = oversample_randomly(
        _read_complete_samples(spark, data_dir), SAMPLE_KEY, LABEL, FEATURES
    )
    is_copy = F.col("draw_no").isNotNull()
    return balanced.select(LABEL, is_copy.alias("is_copy"), SAMPLE_KEY, *FEATURES)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply SMOTE to the complete samples so every class matches the majority class size."""
    balanced = smote(
        _read_complete_samples(spark, data_dir), SAMPLE_KEY, LABEL, FEATURES
    )
    is_synthetic = F.col("draw_no").isNotNull().alias("is_synthetic")
    return balanced.select(
        LABEL, is_synthetic, SAMPLE_KEY, "neighbour_id", "gap", *FEATURES
    )


def nearest_in_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each complete sample's exact nearest neighbour in its class, using unscaled features."""
    neighbours = find_nearest(
        _read_complete_samples(spark, data_dir), SAMPLE_KEY, LABEL, FEATURES
    )
    return neighbours.select(SAMPLE_KEY, LABEL, "neighbour_id", "distance")


def nearest_in_class_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each complete sample's approximate nearest neighbour in its class, using z-scores.

    The returned neighbour is at most 1.2 times as far away as the exact nearest neighbour.
    """
    samples = _read_complete_samples(spark, data_dir)
    z_scores = Scaler.fit(samples, FEATURES).transform(samples)
    neighbours = find_nearest(
        z_scores, SAMPLE_KEY, LABEL, FEATURES, NEIGHBOUR_APPROX_FACTOR
    )
    return neighbours.select(SAMPLE_KEY, LABEL, "neighbour_id", "distance")


def _read_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_samples(spark, data_dir).where(is_complete())
