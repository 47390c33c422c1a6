"""The gold layer: a credit score from 0 to 100 and a loan status for every silver row."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorelake import domain
from scorelake.domain import (
    FEATURES,
    LABEL,
    NITROGEN,
    ORGANIC_MATTER,
    PH,
    RAIN,
    SCORE,
    YIELD,
)
from scorelake.functions.numbers import double, label_by_threshold, row_mean
from scorelake.operators.columns import (
    collect_column_statistics,
    get_columns_containing,
    get_columns_of_type,
)
from scorelake.operators.imputation import fill_nulls
from scorelake.operators.scoring import weighted_score, with_weighted_score
from scorelake.plans.silver import FIELD_KEY, BronzeTables, build_silver
from scorelake.plans.weather import (
    MONTHLY_RAIN_MARKER,
    blend_rain,
    get_latest_mean_rain,
)
from scorelake.runtime import create_scratch_dir
from scorelake.sources.tables import (
    read_parquet,
    read_samples,
    replace_parquet,
    table_path,
)

log = logging.getLogger(__name__)

# Maps each soil feature to its silver source column and the scale factor to divide it by.
SOIL_SOURCES = {
    PH: ("soil_phh2o_5_15cm_mean", 10),
    NITROGEN: ("soil_nitrogen_5_15cm_mean", 1),
    ORGANIC_MATTER: ("soil_ocd_5_15cm_mean", 10),
}


def loan_status(score: Column) -> Column:
    """Map a credit score to a loan status. A null score maps to high risk."""
    return label_by_threshold(score, domain.STATUS_THRESHOLDS, domain.HIGH_RISK)


def score_fields(silver_df: DataFrame, recent_rain: float) -> DataFrame:
    """Compute the features, credit score and loan status for each silver row.

    Missing soil values are imputed with the column mean; missing rain or yield gives a null score.
    Mean imputation cannot change a column's maximum, so means and maxima are computed in a single
    pass. No rows are shuffled.
    """
    required_cols = [*(source for source, _ in SOIL_SOURCES.values()), "yield"]
    missing_cols = [name for name in required_cols if name not in silver_df.columns]
    if missing_cols:
        log.warning(
            "silver has no %s; taken as missing in every row", ", ".join(missing_cols)
        )
    numeric_df = silver_df.drop(*get_columns_of_type(silver_df, StringType))
    historical_rain = row_mean(get_columns_containing(numeric_df, MONTHLY_RAIN_MARKER))
    features_df = silver_df.withColumns(
        dict.fromkeys(missing_cols, double(None))
    ).select(
        FIELD_KEY,
        blend_rain(historical_rain, F.lit(recent_rain)).alias(RAIN),
        *(
            (F.col(source) / factor).alias(name)
            for name, (source, factor) in SOIL_SOURCES.items()
        ),
        F.col("yield").alias(YIELD),
    )
    stats = collect_column_statistics(
        features_df, [*FEATURES, YIELD], lambda x: F.array(F.avg(x), F.max(x))
    )
    soil_means = {
        name: mean for name, (mean, _) in stats.items() if name in SOIL_SOURCES
    }
    maxima = {name: maximum for name, (_, maximum) in stats.items()}
    return (
        fill_nulls(features_df, soil_means)
        .withColumn(SCORE, weighted_score(domain.SCORE_WEIGHTS, maxima))
        .withColumn(LABEL, loan_status(F.col(SCORE)))
    )


def build_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    responses_path: str | None = None,
) -> DataFrame:
    """Overwrite and return the gold table, using fallback rainfall without weather responses."""
    silver_df = read_parquet(spark, silver_dir, "silver table")
    responses_df = (
        read_parquet(spark, responses_path, "weather responses")
        if responses_path
        else None
    )
    gold_df = replace_parquet(
        score_fields(silver_df, get_latest_mean_rain(responses_df)), gold_dir
    )
    log.info(
        "gold written; mean credit score %s",
        gold_df.agg(F.round(F.avg(SCORE), 2)).first()[0],
    )
    return gold_df


def rebuild_gold(spark: SparkSession, data_dir: str) -> str:
    """Build silver and gold from the bronze tables in a scratch directory; return the gold path."""
    lake_dir = create_scratch_dir(spark, "lake")
    build_silver(spark, BronzeTables.in_folder(data_dir), f"{lake_dir}/silver")
    build_gold(
        spark,
        f"{lake_dir}/silver",
        f"{lake_dir}/gold",
        table_path(data_dir, "climate_responses"),
    )
    return f"{lake_dir}/gold"


def gold_credit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, credit score and loan status of every field in the bronze tables."""
    return read_parquet(spark, rebuild_gold(spark, data_dir))


def rescore_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the labelled samples using their own column maxima and flag status changes."""
    samples = read_samples(spark, data_dir)
    new_status = loan_status(F.col(SCORE))
    return with_weighted_score(samples, domain.SCORE_WEIGHTS, SCORE).select(
        domain.SAMPLE_KEY,
        SCORE,
        new_status.alias("new_status"),
        (~new_status.eqNullSafe(F.col(LABEL))).alias("changed"),
    )
