"""Append-only tables that track training and prediction runs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def append_runs(runs_df: DataFrame, runs_dir: str) -> None:
    """Append records to a run table, creating the table if needed."""
    runs_df.write.mode("append").parquet(runs_dir)


def append_training_run(
    spark: SparkSession,
    runs_dir: str,
    run_name: str,
    parameters: Mapping[str, Any],
    metrics: Mapping[str, float],
) -> None:
    """Append a training run record with the current timestamp."""
    run_df = spark.range(1, numPartitions=1).select(
        F.lit(run_name).alias("run_name"),
        F.current_timestamp().alias("recorded_at"),
        _build_map_column(parameters, "string").alias("parameters"),
        _build_map_column(metrics, "double").alias("metrics"),
    )
    append_runs(run_df, runs_dir)


def _build_map_column(entries: Mapping[str, Any], value_type: str) -> Column:
    values = F.array(*(F.lit(value).cast(value_type) for value in entries.values()))
    return F.map_from_arrays(F.lit(list(entries)), values)
