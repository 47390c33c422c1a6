"""Reader for a directory of Parquet batch files that skips corrupt files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorelake.runtime import materialize
from scorelake.sources.files import ColumnBatch, FileSet, FileOpener, format_file_errors

log = logging.getLogger(__name__)

ROWS_PER_CHUNK = 250


def read_valid_batches(
    spark: SparkSession, input_dir: str, schema: str, suffix: str = ".parquet"
) -> DataFrame:
    """Read all rows from the readable files under ``input_dir`` whose names end in ``suffix``.

    Spark's built-in reader ignores names starting with ``_`` or ``.``, does not report corrupt
    files, and keeps the rows read before the corruption. To avoid this, every file is validated
    first. Corrupt files are logged and skipped entirely, and all remaining files are read.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    files = FileSet.in_folder(spark, input_dir).where(
        F.col("file_path").endswith(suffix)
    )
    corrupt_files = materialize(
        files.read(partial(_detect_corruption, arrow_schema), "problem string")
    )
    for error_summary in format_file_errors(corrupt_files):
        log.warning("skipping damaged batches, %s", error_summary)
    return (
        files.without(corrupt_files)
        .read(partial(_read_batch, arrow_schema), schema)
        .drop("file_path")
    )


def _read_batch(
    schema: pa.Schema, _: Mapping[str, Any], open_file: FileOpener
) -> Iterator[ColumnBatch]:
    """Read a file's bytes eagerly and decode them lazily, one chunk at a time."""
    with open_file() as stream:
        return _decode(stream.read(), schema)


def _decode(content: bytes, schema: pa.Schema) -> Iterator[ColumnBatch]:
    for chunk in pq.ParquetFile(pa.BufferReader(content)).iter_batches(ROWS_PER_CHUNK):
        cols_by_name = {
            name.lower(): values
            for name, values in zip(chunk.schema.names, chunk.columns)
        }
        null_col = pa.nulls(len(chunk))
        yield {
            f.name: cols_by_name.get(f.name.lower(), null_col).cast(f.type)
            for f in schema
        }


def _detect_corruption(
    schema: pa.Schema, file: Mapping[str, Any], open_file: FileOpener
) -> Iterator[ColumnBatch]:
    # Read outside the try block, so a storage error fails the task and is not taken for corruption.
    chunks = _read_batch(schema, file, open_file)
    try:
        for _ in chunks:
            pass
    except (pa.ArrowException, OSError) as error:
        yield {"problem": [str(error)]}
