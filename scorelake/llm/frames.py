"""Helpers for materialising intermediate DataFrames, broadcasting models and lookup joins."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.arrays import ROW_OVERHEAD
from scorelake.operators.columns import column
from scorelake.runtime import create_scratch_dir

Value = TypeVar("Value")

MEGABYTE = 2**20
# Spark tracks every map/reduce task pair in a shuffle, so the task count is capped. Above the cap,
# each task processes several blocks sequentially.
MAX_TASKS = 2**15
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class BoundedBroadcast(Generic[Value]):
    """A broadcast variable for a value of bounded size.

    Class definitions are serialised with the value, as executors may not have this package.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Value:
        return pickle.loads(self._pickled.value)

    def destroy(self) -> None:
        self._pickled.destroy()


def materialize(df: DataFrame, label: str, max_records_per_file: int = 0) -> DataFrame:
    """Write ``df`` to shared scratch storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the Parquet output supports column pruning and has size statistics. The
    upstream shuffle files are no longer needed, so shuffle cleanup is enabled for the write.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    options = {
        "parquet.block.size": 16 * MEGABYTE,
        "maxRecordsPerFile": max_records_per_file,
    }
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column(text_col), F.lit(""))


def total_bytes(df: DataFrame, text_col: str = "text") -> int:
    """Return the total size of the text column in bytes, including a fixed overhead per row."""
    return (
        df.agg(F.sum(F.octet_length(text_or_empty(text_col)) + ROW_OVERHEAD)).first()[0]
        or 0
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def enrich_rows(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` to ``df`` and add derived columns, avoiding name collisions.

    ``join_keys`` maps the unique key columns of ``lookup_df`` to expressions over ``df``; the join
    is null-safe. ``build_columns`` receives the matching lookup row as a struct, or null if there
    is no match. The columns it returns replace existing columns of the same name.
    """
    struct_name = unique_column_name(df, "finding")
    lookup_struct = F.col(struct_name)
    join_conditions = [
        key.eqNullSafe(lookup_struct[field]) for field, key in join_keys.items()
    ]
    joined = df.join(
        lookup_df.select(F.struct("*").alias(struct_name)), join_conditions, "left"
    )
    return joined.withColumns(dict(build_columns(lookup_struct))).drop(struct_name)
