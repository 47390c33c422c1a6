"""Read and write Parquet tables in the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators.columns import nans_to_nulls
from scorelake.sources import storage

SAMPLES_TABLE = "labelled_fields"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession,
    path: str,
    description: str = "table",
    merge_schemas: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory, converting NaN to null.

    Set ``merge_schemas`` for directories whose files were written with different columns.
    """
    storage.require_exists(spark, path, description)
    return nans_to_nulls(spark.read.option("mergeSchema", merge_schemas).parquet(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, converting NaN to null."""
    return read_parquet(spark, table_path(data_dir, name), f"table {name}")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled fields from previous seasons, with their features and loan status."""
    return read_table(spark, data_dir, SAMPLES_TABLE)


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged verdicts, with their inputs and confidence as originally entered."""
    return read_table(spark, data_dir, "prediction_log")


def replace_parquet(rows: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    """Overwrite a Snappy-compressed Parquet table and return a DataFrame that reads it back."""
    storage.require_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path, compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
