"""Validation and typed reads of delivered files, directly from the landing directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.numbers import DECIMAL_PATTERN, parse_integer, parse_number
from scorelake.runtime import materialize, create_scratch_dir
from scorelake.sources import landing
from scorelake.sources.delivered_arrays import read_images
from scorelake.sources.delivered_csv import read_headers, read_records
from scorelake.sources.files import FileSet, format_file_errors
from scorelake.sources.tables import replace_parquet

log = logging.getLogger(__name__)

# Strings that suppliers use for missing values, in addition to empty cells.
NULL_MARKERS = ("NA", "NaN")
HARVEST_NUMERIC_TYPES = {"harvest_year": "int", "quality": "int", "yield": "double"}


def infer_csv_schemas(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Infer the column types of each delivered table and return them with supporting cell counts.

    A column with any non-numeric value is ``string``. It is ``bigint`` if all cells are integers
    and none is missing, and ``double`` otherwise.
    """
    files = FileSet.in_folder(spark, landing_dir).where(landing.is_table_file())
    cell = F.col("cell")
    count_exprs = {
        "n_cells": F.count("*"),
        "n_missing": F.count_if(_is_missing(cell)),
        "n_numbers": F.count_if(cell.rlike(DECIMAL_PATTERN)),
        "n_integers": F.count(parse_integer(cell, "bigint")),
    }
    file_stats_df = (
        read_records(files)
        .select("file_path", F.posexplode("cells").alias("position", "cell"))
        .groupBy("file_path", "position")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    n_texts = F.col("n_cells") - F.col("n_missing") - F.col("n_numbers")
    inferred_type = (
        F.when(n_texts > 0, "string")
        .when(
            (F.col("n_cells") > 0) & (F.col("n_integers") == F.col("n_cells")), "bigint"
        )
        .otherwise("double")
    )
    return (
        read_headers(files)
        .join(file_stats_df, ["file_path", "position"], "left")
        .fillna(0, list(count_exprs))
        .groupBy(landing.table_name().alias("table_name"), "column_name")
        .agg(
            F.count("*").alias("n_files"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .select(
            "table_name",
            "column_name",
            inferred_type.alias("inferred_type"),
            "n_files",
            "n_numbers",
            n_texts.alias("n_texts"),
            "n_missing",
        )
    )


def parse_typed_records(
    files: FileSet, id_col: str, numeric_types: Mapping[str, str]
) -> DataFrame:
    """Parse and validate CSV records against a schema of one ID column plus numeric columns.

    ``problem`` holds the first failed check out of ``cell_count``, ``no_id`` and ``bad_number``,
    or null for a valid record.
    """
    record_id = F.col("cells")[0]
    cells = {name: F.col("cells")[i] for i, name in enumerate(numeric_types, start=1)}
    malformed_flags = F.array(
        *(~_is_missing(cell) & F.col(name).isNull() for name, cell in cells.items())
    )
    error_code = (
        F.when(F.col("is_ragged"), "cell_count")
        .when(record_id.isNull(), "no_id")
        .when(F.array_contains(malformed_flags, True), "bad_number")
    )
    return (
        read_records(files, [id_col, *numeric_types])
        .withColumns(
            {
                name: parse_number(cell, numeric_types[name])
                for name, cell in cells.items()
            }
        )
        .select(
            "file_path",
            record_id.alias(id_col),
            *numeric_types,
            error_code.alias("problem"),
        )
    )


def load_harvests(
    spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write valid harvest records to a table, quarantine invalid ones, and return both."""
    files = FileSet.in_folder(spark, landing_dir).where(
        landing.table_name() == landing.HARVEST_TABLE
    )
    records_df = materialize(
        parse_typed_records(files, "field_id", HARVEST_NUMERIC_TYPES)
    )
    is_valid = F.col("problem").isNull()
    valid_df = replace_parquet(records_df.where(is_valid).drop("problem"), table_dir)
    quarantined_df = replace_parquet(records_df.where(~is_valid), quarantine_dir)
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def decode_images(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Decode all delivered arrays into a table, log failures and return the valid images."""
    files = FileSet.in_folder(spark, landing_dir).where(landing.is_array_file())
    decoded_df = replace_parquet(read_images(files), output_dir)
    for message in format_file_errors(decoded_df.where(F.col("problem").isNotNull())):
        log.warning("could not decode %s", message)
    return decoded_df.where(F.col("problem").isNull()).drop("problem")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every CSV table in the archived deliveries."""
    return infer_csv_schemas(spark, landing.restore_landing_folder(spark, data_dir))


def yield_csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed harvest records from the archived deliveries, with any validation errors."""
    landing_dir = landing.restore_landing_folder(spark, data_dir)
    output_dir = create_scratch_dir(spark, "harvests")
    return load_harvests(
        spark, landing_dir, f"{output_dir}/table", f"{output_dir}/quarantine"
    )


def image_array_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, shape and pixels of every readable image in the archived deliveries."""
    landing_dir = landing.restore_landing_folder(spark, data_dir)
    return decode_images(
        spark, landing_dir, f"{create_scratch_dir(spark, 'images')}/decoded"
    )


def _is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*NULL_MARKERS)
