"""Bronze layer ingestion: store raw supplier deliveries as tables without transformation."""

from __future__ import annotations

import logging
import operator
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.runtime import collect_at_most, run_concurrently, create_scratch_dir
from scorelake.sources import landing, storage
from scorelake.sources.delivered_arrays import read_images
from scorelake.sources.delivered_csv import read_headers, read_records
from scorelake.sources.files import FileSet, format_file_errors
from scorelake.sources.tables import read_parquet, replace_parquet

log = logging.getLogger(__name__)

TABULAR_DIR = "tabular"
METADATA_DIR = "metadata"
IMAGES_DIR = f"images/{landing.IMAGE_FOLDER}"
REJECTED = "rejected"
MANIFEST_DIR = "manifest"

SOURCE_FILE_COL = "_source_file"
IMAGES_PER_BATCH = 250
MAX_COLUMNS = 100_000


def ingest_bronze(spark: SparkSession, landing_dir: str, bronze_dir: str) -> DataFrame:
    """Load a landing directory into bronze as a full refresh.

    Tables that are no longer delivered are truncated. Text files that are no longer delivered
    are dropped from the manifest, and therefore from `read_text_files`. Their stale copies are
    only logged in a warning, because the library never deletes files from another run. Returns
    the manifest described in `load_files`.
    """
    files = FileSet.in_folder(spark, landing_dir)
    if storage.exists(spark, f"{bronze_dir}/{MANIFEST_DIR}/_SUCCESS"):
        _clear_stale_targets(
            read_parquet(spark, f"{bronze_dir}/{MANIFEST_DIR}"), files, bronze_dir
        )
    return load_files(files, bronze_dir)


def read_text_files(spark: SparkSession, bronze_dir: str) -> FileSet:
    """Return the text files listed in the bronze manifest."""
    text_files_df = read_parquet(
        spark, f"{bronze_dir}/{MANIFEST_DIR}", "manifest"
    ).where(landing.is_text_file())
    root = storage.qualify_path(spark, f"{bronze_dir}/{METADATA_DIR}")
    return FileSet(text_files_df.select("file_path", "n_bytes"), root)


def load_files(
    files: FileSet, bronze_dir: str, partition: str | None = None
) -> DataFrame:
    """Write CSV files as string-typed tables, copy text files, and write arrays as image batches.

    Returns the persisted manifest, which lists each file with its ``kind`` (table, text, image,
    rejected or ignored), its ``target`` and the ``n_records`` in that target after the load.
    If ``partition`` is given, only that subdirectory of each table is overwritten.
    """
    spark = files.index.sparkSession

    def get_output_path(target: str) -> str:
        return "/".join(filter(None, (bronze_dir, target, partition)))

    array_files = files.where(landing.is_array_file())
    write_tasks = [
        partial(
            _write_images,
            array_files,
            get_output_path(IMAGES_DIR),
            get_output_path(REJECTED),
        )
    ]
    for table_name, columns in _get_table_columns(
        files.where(landing.is_table_file())
    ).items():
        table_files = files.where(landing.table_name() == table_name)
        write_tasks.append(
            partial(
                _write_table,
                table_files,
                columns,
                get_output_path(get_table_folder(table_name)),
            )
        )
    written_df = reduce(
        lambda a, b: a.union(b), run_concurrently(spark, operator.call, write_tasks)
    )
    files.where(landing.is_text_file()).copy_to(f"{bronze_dir}/{METADATA_DIR}")
    return replace_parquet(
        _build_manifest(files, written_df), get_output_path(MANIFEST_DIR)
    )


def get_table_folder(table_name: str) -> str:
    """Return a table's path within bronze, escaped to prevent hidden paths and path traversal."""
    escaped_name = re.sub(
        r"^_|[^\w-]", lambda match: f"+{ord(match[0]):x}+", table_name
    )
    return f"{TABULAR_DIR}/{escaped_name or '+'}"


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived deliveries into bronze and return the ingestion result for each file."""
    landing_dir = landing.restore_landing_folder(spark, data_dir)
    manifest_df = ingest_bronze(spark, landing_dir, create_scratch_dir(spark, "bronze"))
    return manifest_df.select("file_path", "kind", "target", "n_records")


def _clear_stale_targets(
    previous_manifest_df: DataFrame, files: FileSet, bronze_dir: str
) -> None:
    """Truncate tables and warn about text files that were loaded before but are not in ``files``."""
    spark = previous_manifest_df.sparkSession
    previous_tables_df = previous_manifest_df.where(landing.is_table_file()).select(
        landing.table_name()
    )
    current_tables_df = read_headers(files.where(landing.is_table_file())).select(
        landing.table_name()
    )
    for (table_name,) in collect_at_most(
        previous_tables_df.subtract(current_tables_df), MAX_COLUMNS, "tables"
    ):
        path = f"{bronze_dir}/{get_table_folder(table_name)}"
        if storage.exists(spark, f"{path}/_SUCCESS"):
            log.warning(
                "nothing was delivered for the table %s, which is now empty", table_name
            )
            replace_parquet(
                spark.createDataFrame([], spark.read.parquet(path).schema), path
            )
    stale_files_df = previous_manifest_df.where(landing.is_text_file()).join(
        files.index, "file_path", "anti"
    )
    for message in format_file_errors(
        stale_files_df.withColumn("problem", F.lit("no longer delivered"))
    ):
        log.warning(
            "old copies in %s are no part of bronze any more, %s", METADATA_DIR, message
        )


def _get_table_columns(files: FileSet) -> Mapping[str, list[str]]:
    """Map each table to the union of the columns in its files."""
    columns_df = (
        read_headers(files)
        .groupBy(landing.table_name().alias("table_name"), "column_name")
        .agg(F.avg("position").alias("position"))
        .select("table_name", "position", "column_name")
    )
    columns = defaultdict(list)
    for table_name, _, col_name in sorted(
        collect_at_most(columns_df, MAX_COLUMNS, "delivered columns")
    ):
        columns[table_name].append(col_name)
    return columns


def _write_table(files: FileSet, columns: Sequence[str], path: str) -> DataFrame:
    cell_exprs = (f"cells[{i}]" for i in range(len(columns)))
    # Add "_" to empty or underscore-prefixed names to avoid collisions with bronze metadata columns.
    col_names = (f"_{name}" if name[:1] in ("", "_") else name for name in columns)
    table_df = (
        read_records(files, columns)
        .selectExpr(*cell_exprs, "file_path")
        .toDF(*col_names, SOURCE_FILE_COL)
    )
    return replace_parquet(table_df, path).select(SOURCE_FILE_COL)


def _write_images(files: FileSet, path: str, rejected_path: str) -> DataFrame:
    valid_df = read_images(files).where(F.col("problem").isNull())
    images_df = valid_df.select(
        "image_id", "pixels", F.col("file_path").alias(SOURCE_FILE_COL)
    )
    written_df = replace_parquet(images_df, path, IMAGES_PER_BATCH).select(
        SOURCE_FILE_COL
    )

    # Re-reading the few failed files is cheaper than caching every image for a second pass.
    failed_files = files.without(written_df.toDF("file_path"))
    rejected_df = replace_parquet(
        read_images(failed_files).select("file_path", "problem"), rejected_path
    )
    for message in format_file_errors(rejected_df):
        log.warning("set unreadable arrays aside, %s", message)
    return written_df


def _build_manifest(files: FileSet, written_df: DataFrame) -> DataFrame:
    counts_df = written_df.groupBy(F.col(SOURCE_FILE_COL).alias("file_path")).count()
    kind = (
        F.when(landing.is_table_file(), "table")
        .when(landing.is_text_file(), "text")
        .when(~landing.is_array_file(), "ignored")
        .when(F.col("count").isNull(), "rejected")
        .otherwise("image")
    )
    target = (
        F.when(
            F.col("kind") == "table",
            F.concat(F.lit(f"{TABULAR_DIR}/"), landing.table_name()),
        )
        .when(F.col("kind") == "text", F.concat(F.lit(f"{METADATA_DIR}/"), "file_path"))
        .when(F.col("kind") == "image", IMAGES_DIR)
    )
    n_records = F.coalesce("count", (F.col("kind") == "text").cast("bigint"))
    return (
        files.index.drop("file_bytes")
        .join(counts_df, "file_path", "left")
        .withColumn("kind", kind)
        .withColumns({"target": target, "n_records": n_records})
        .drop("count")
    )
