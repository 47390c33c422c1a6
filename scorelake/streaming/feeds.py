"""Parquet streaming sources and helpers for running streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake.operators.columns import get_columns_except, nans_to_nulls
from scorelake.runtime import create_scratch_dir
from scorelake.sources import storage
from scorelake.sources.tables import table_path

REPLAY_BATCHES = 3
CHECKPOINT_FOLDER = "_checkpoint"


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, converting NaN to null."""
    storage.require_exists(spark, source_dir, "feed")
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nans_to_nulls(reader.parquet(source_dir))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, e.g. for a backfill.

    A table with at least ``n_batches`` files is streamed in place. Otherwise, it is first split
    into more files in a scratch directory.
    """
    source_dir = table_path(data_dir, name)
    df = spark.read.schema(schema).parquet(source_dir)
    if len(df.inputFiles()) < n_batches:
        source_dir = f"{create_scratch_dir(spark, 'feed')}/{name}"
        rows_per_file = math.ceil(df.count() / n_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
        df = spark.read.schema(schema).parquet(source_dir)
    return read_parquet_stream(
        spark, source_dir, schema, max(1, len(df.inputFiles()) // n_batches)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, however late duplicates arrive. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an
    aggregation combines them before the shuffle. A key is new if and only if its earliest and
    latest batch timestamps are equal.
    """
    batch_time = F.col("_batch_time")
    payload_aggs = (
        F.first(name).alias(name) for name in get_columns_except(stream_df, [key])
    )
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(*payload_aggs, (F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def start_job(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

    ``write_batch`` must be idempotent. With a ``trigger_interval`` such as ``"5 seconds"``, the
    query runs indefinitely; without one, it stops after processing all available data. The
    checkpoint is stored in ``output_dir`` to keep progress and output together.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{output_dir}/{CHECKPOINT_FOLDER}"
    ).start()
