"""Layout of the landing directory, where suppliers upload one subdirectory per delivery."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scorelake.runtime import create_scratch_dir
from scorelake.sources.files import FileSet
from scorelake.sources.tables import read_table

# Names agreed with the suppliers; they are case-sensitive.
HARVEST_TABLE = "Train"
MEASUREMENT_TABLE = "fields_w_additional_info"
IMAGE_FOLDER = "image_arrays_train"


def is_table_file() -> Column:
    """Check whether ``file_path`` is a CSV file at the top level of a delivery."""
    return F.col("file_path").rlike(r"\A[^/]+/[^/]*\.csv\z")


def is_text_file() -> Column:
    """Check whether ``file_path`` is a text file at the top level of a delivery."""
    return F.col("file_path").rlike(r"\A[^/]+/[^/]*\.txt\z")


def is_array_file() -> Column:
    """Check whether ``file_path`` is an NPY file directly under a delivery's image directory."""
    return F.col("file_path").rlike(rf"\A[^/]+/{IMAGE_FOLDER}/[^/]*\.npy\z")


def table_name() -> Column:
    """Return a CSV file's table name (the file name without extension), or null for other files."""
    return F.when(is_table_file(), F.regexp_extract("file_path", r"/([^/]*)\.csv\z", 1))


def delivery() -> Column:
    """Return the delivery name, which is the first segment of ``file_path``."""
    return F.substring_index("file_path", "/", 1)


def restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the ``landing_files`` archive table to a scratch directory and return its path."""
    landing_dir = create_scratch_dir(spark, "landing")
    FileSet.in_table(read_table(spark, data_dir, "landing_files")).copy_to(landing_dir)
    return landing_dir
