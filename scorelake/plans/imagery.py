"""Reports on the satellite images in the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.images import band_composite, pixel_count
from scorelake.sources import schemas
from scorelake.sources.batches import read_valid_batches
from scorelake.sources.tables import read_table


def summarise_image_batches(spark: SparkSession, batches_dir: str) -> DataFrame:
    """Return image and pixel counts per batch. Corrupt files are reported and skipped."""
    images = read_valid_batches(spark, batches_dir, schemas.FIELD_IMAGES)
    return images.groupBy("batch_id").agg(
        F.count("*").alias("n_images"),
        F.count_distinct("image_id").alias("n_ids"),
        F.count_if(F.col("pixels").isNull()).alias("n_without_pixels"),
        F.sum(pixel_count(F.col("pixels"))).alias("n_values"),
    )


def image_band_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each image across its bands to produce a 2D composite."""
    return read_table(spark, data_dir, "field_images").select(
        "image_id",
        "batch_id",
        F.array_size("pixels").alias("n_bands"),
        band_composite(F.col("pixels")).alias("composite"),
    )
