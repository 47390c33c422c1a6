"""Readers and writers for CSV exports and logs, configured for lossless round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorelake.operators.columns import nans_to_nulls
from scorelake.sources import storage

# Spark's defaults would trim values, escape quotes with backslashes, and drop microseconds and
# any NUL character adjacent to a quote.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
ROWS_PER_FILE = 1_000_000


def replace_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files, each with a header."""
    storage.require_safe_to_overwrite(rows.sparkSession, folder)
    _write(rows, folder, "overwrite")


def append_csv(rows: DataFrame, folder: str) -> None:
    """Append rows to a CSV log as new files, creating it if needed; existing files are kept."""
    _write(rows, folder, "append")


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or malformed record.

    Empty strings and NaN are read as null.
    """
    storage.require_exists(spark, folder, "CSV table")
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return nans_to_nulls(
        reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
    )


def count_csv_records(
    spark: SparkSession, folder: str, schema: StructType | str
) -> int:
    """Return the number of records excluding headers, or 0 if ``folder`` does not exist."""
    return (
        read_csv(spark, folder, schema).count() if storage.exists(spark, folder) else 0
    )


def _write(rows: DataFrame, folder: str, mode: str) -> None:
    writer = rows.write.mode(mode).options(
        maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS
    )
    writer.csv(folder, quoteAll=True)
