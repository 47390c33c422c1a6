"""Feature engineering and export of the scoring service's input schema."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorelake.domain import (
    LABEL,
    NITROGEN,
    ORGANIC_MATTER,
    PH,
    RAIN,
    SAMPLE_KEY,
    YIELD,
)
from scorelake.operators.columns import get_columns_except, get_columns_of_type
from scorelake.operators.imputation import compute_exact_medians, fill_nulls
from scorelake.runtime import create_scratch_dir
from scorelake.sources import storage
from scorelake.sources.csv_tables import read_csv, replace_csv
from scorelake.sources.tables import read_samples

# The soil pH that the lender considers optimal.
IDEAL_PH = 5.5
ENGINEERED_COLUMNS = ("rain_efficiency", "soil_fertility_idx", "ph_deviation")

RAW_EXPORT = "raw"
SCHEMA_FILE = "feature_schema.json"


def with_engineered_features(
    samples: DataFrame, ideal_ph: float = IDEAL_PH
) -> DataFrame:
    """Impute rainfall with its median, then add rain efficiency, soil fertility and pH deviation.

    ``rain_efficiency`` leaks the target: it uses the yield, from which the label is derived. It
    helps explain scores but must not be used in a model that predicts before the harvest.
    """
    return fill_nulls(samples, compute_exact_medians(samples, [RAIN])).withColumns(
        {
            "rain_efficiency": F.try_divide(YIELD, F.col(RAIN) + 1),
            "soil_fertility_idx": F.col(NITROGEN) * F.col(ORGANIC_MATTER),
            "ph_deviation": F.abs(F.col(PH) - ideal_ph),
        }
    )


def build_feature_schema(samples: DataFrame, target: str = LABEL) -> dict[str, Any]:
    """Return a schema naming the target and classing other columns as categorical or numerical."""
    feature_names = get_columns_except(samples, [target])
    string_cols = get_columns_of_type(samples, StringType)
    return {
        "target": target,
        "feature_names": feature_names,
        "n_features": len(feature_names),
        "categorical_features": [name for name in feature_names if name in string_cols],
        "numerical_features": [
            name for name in feature_names if name not in string_cols
        ],
    }


def export_feature_schema(
    samples: DataFrame, export_dir: str, model_dir: str
) -> DataFrame:
    """Export the samples as CSV, read them back and write their feature schema as JSON.

    Returns the feature schema as a single row, with the exported row count in ``n_rows``.
    """
    spark = samples.sparkSession
    csv_dir = f"{export_dir}/{RAW_EXPORT}"
    replace_csv(samples, csv_dir)
    exported_df = read_csv(spark, csv_dir, samples.schema)
    feature_schema = build_feature_schema(exported_df)
    storage.write_json(spark, f"{model_dir}/{SCHEMA_FILE}", feature_schema)
    schema_cols = {
        name: (
            F.lit(value).cast("array<string>")
            if isinstance(value, list)
            else F.lit(value)
        )
        for name, value in feature_schema.items()
    }
    return (
        exported_df.agg(F.count("*").alias("n_rows"))
        .withColumns(schema_cols)
        .select(*schema_cols, "n_rows")
    )


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rain efficiency, soil fertility and deviation from the ideal pH for every sample."""
    samples = with_engineered_features(read_samples(spark, data_dir))
    return samples.select(SAMPLE_KEY, RAIN, *ENGINEERED_COLUMNS)


def feature_schema_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled samples and their feature schema for the scoring service."""
    samples = read_samples(spark, data_dir)
    output_dir = create_scratch_dir(spark, "export")
    return export_feature_schema(samples, f"{output_dir}/data", f"{output_dir}/model")
