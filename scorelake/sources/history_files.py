"""Reader for the loan desks' history files: headerless text with a variable number of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.sources import storage


def read_history_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all lines under a directory, with ``log_file`` and a per-file increasing ``line_id``.

    Large files are read in blocks by multiple tasks. A block of n bytes has at most n + 1 lines,
    so numbering from twice the block offset avoids ID collisions without reading other blocks.
    """
    storage.require_exists(spark, directory, "history files")
    lines_df = spark.read.text(directory, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    block_window = Window.partitionBy("log_file", "block_start").orderBy("read_order")
    line_id = 2 * F.col("block_start") + F.row_number().over(block_window)
    return lines_df.select(line_id.alias("line_id"), "log_file", "line_text")
