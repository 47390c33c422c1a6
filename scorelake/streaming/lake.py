"""Streaming ingestion of incoming files and images into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake.plans import bronze
from scorelake.plans.silver import BronzeTables, refine_batch
from scorelake.runtime import create_scratch_dir
from scorelake.sources import landing, schemas
from scorelake.sources.files import FileSet
from scorelake.streaming.feeds import replay_table, start_job
from scorelake.streaming.sinks import (
    append_batch,
    batch_partition,
    read_appended_batches,
)


def start_bronze(
    arrivals: DataFrame, bronze_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each file's records, text or image to bronze, plus a manifest row."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze.load_files(
            FileSet.in_table(batch_df), bronze_dir, batch_partition(batch_id)
        )

    return start_job(arrivals, process_batch, bronze_dir, every)


def start_silver(
    images: DataFrame, tables: BronzeTables, silver_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that joins images with the bronze records as of startup and appends to silver."""
    record_dfs = tables.read_records(images.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(refine_batch(batch_df, *record_dfs), silver_dir, batch_id)

    return start_job(images, process_batch, silver_dir, every)


def summarize_deliveries(manifest_df: DataFrame) -> DataFrame:
    """Aggregate file, record and byte counts and the latest arrival time by delivery and file kind."""
    return manifest_df.groupBy(landing.delivery().alias("delivery"), "kind").agg(
        F.count("*").alias("n_files"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("arrived_at").alias("last_arrival"),
    )


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived deliveries into bronze and return ingestion statistics for each."""
    arrivals = replay_table(spark, data_dir, "landing_files", schemas.LANDING_FILES)
    bronze_dir = create_scratch_dir(spark, "bronze")
    start_bronze(arrivals, bronze_dir).awaitTermination()
    return summarize_deliveries(
        read_appended_batches(spark, f"{bronze_dir}/{bronze.MANIFEST_DIR}")
    )


def silver_refine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bronze images into silver and return its main columns."""
    images = replay_table(spark, data_dir, "field_images", schemas.FIELD_IMAGES)
    silver_dir = create_scratch_dir(spark, "silver")
    start_silver(
        images, BronzeTables.in_folder(data_dir), silver_dir
    ).awaitTermination()
    silver_df = read_appended_batches(spark, silver_dir)
    return silver_df.select(
        "field_id", "pixel_mean", "harvest_year", "yield", "site_id"
    )
