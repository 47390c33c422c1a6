"""Distributed listing, reading and copying of raw files.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, and
rejects files larger than 2 GB. Ingestion must account for every file, so this module builds an
index of paths and lets each task open its files directly.
"""

from __future__ import annotations

import io
import posixpath
import re
import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorelake.operators.joins import lookup_join
from scorelake.runtime import materialize, task_count
from scorelake.sources import storage

FileOpener = Callable[[], BinaryIO]
ColumnBatch = Mapping[str, Sequence[Any] | pa.Array]
FileReader = Callable[[Mapping[str, Any], FileOpener], Iterable[ColumnBatch]]

# Target input size per task, and the estimated cost of opening a file, expressed in bytes read.
TASK_BYTES = 256 * 2**20
FILE_OPEN_COST_BYTES = 128 * 2**10
BATCH_BYTES = 16 * 2**20
NAMES_PER_BATCH = 50_000
NAMES_PER_WARNING = 20
_ENTRY_SCHEMA = "file_path string, n_bytes bigint, is_folder boolean"


@dataclass(frozen=True)
class FileSet:
    """A set of files, with one ``index`` row (relative ``file_path``, ``n_bytes``) per file.

    Contents are stored under the ``root`` directory or, without one, in the ``file_bytes`` column.
    ``largest`` is the size in bytes of the largest file under the root.
    """

    index: DataFrame
    root: str | None = None
    largest: int = 0

    @classmethod
    def in_folder(cls, spark: SparkSession, directory: str) -> FileSet:
        """Index all files under a directory, listing its subdirectories in parallel."""
        storage.require_exists(spark, directory, "folder")
        root = storage.qualify_path(spark, directory)
        n_partitions = spark.sparkContext.defaultParallelism
        root_df = spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path", "true AS is_folder"
        )
        top_level_df = root_df.mapInArrow(
            partial(_list_folders, root, False), _ENTRY_SCHEMA
        )
        entries_df = top_level_df.repartition(n_partitions).mapInArrow(
            partial(_list_folders, root, True), _ENTRY_SCHEMA
        )
        index_df = materialize(entries_df.where(~F.col("is_folder")).drop("is_folder"))
        max_size, total_cost = index_df.agg(
            F.max("n_bytes"), F.sum(F.col("n_bytes") + FILE_OPEN_COST_BYTES)
        ).first()
        n_tasks = task_count(
            spark, total_cost or 0, least=TASK_BYTES // 32, most=TASK_BYTES
        )
        return cls(index_df.repartition(n_tasks), root, max_size or 0)

    @classmethod
    def in_table(cls, df: DataFrame) -> FileSet:
        """Create a file set from a DataFrame with ``file_path`` and ``file_bytes`` columns."""
        return cls(
            df.withColumn("n_bytes", F.octet_length("file_bytes").cast("bigint"))
        )

    def where(self, condition: Column) -> FileSet:
        return replace(self, index=self.index.where(condition))

    def without(self, paths_df: DataFrame) -> FileSet:
        """Return the files whose ``file_path`` is not in ``paths_df``."""
        remaining_df = self.index.select("file_path").join(
            paths_df, "file_path", "anti"
        )
        return replace(self, index=lookup_join(self.index, remaining_df, ["file_path"]))

    def read(self, reader: FileReader, schema: str) -> DataFrame:
        """Apply ``reader`` to each file and return ``file_path`` plus the columns in ``schema``.

        The reader receives the file's index row and a function that opens the file, and yields
        batches of equal-length columns.
        """
        output_schema = StructType.fromDDL(f"file_path string, {schema}")
        read_partition = partial(
            _read_files, self.root, reader, to_arrow_schema(output_schema)
        )
        return self.index.mapInArrow(read_partition, output_schema)

    def copy_to(self, directory: str) -> int:
        """Copy files byte for byte to ``directory``, keeping relative paths; return the count."""
        target = storage.qualify_path(self.index.sparkSession, directory)
        return self.read(partial(_copy_file, target), "copied boolean").count()


def format_file_errors(errors_df: DataFrame) -> Iterator[str]:
    """Format all ``file_path`` and ``problem`` rows as messages short enough to log as warnings."""
    rows = (
        errors_df.select("file_path", "problem").orderBy("file_path").toLocalIterator()
    )
    while batch := list(islice(rows, NAMES_PER_WARNING)):
        yield f"{len(batch)} file(s): " + "; ".join(
            f"{path} ({error})" for path, error in batch
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _list_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand directory entries into their contents and pass file entries through unchanged."""
    filesystem, base_path = _resolve_filesystem(root)
    for batch in batches:
        for row_idx, entry in enumerate(batch.to_pylist()):
            if not entry["is_folder"]:
                yield batch.slice(row_idx, 1)
                continue
            directory = posixpath.join(base_path, entry["file_path"])
            file_infos = filesystem.get_file_info(
                fs.FileSelector(directory, recursive=recursive)
            )
            entries = {
                "file_path": [
                    info.path.removeprefix(base_path).lstrip("/") for info in file_infos
                ],
                "n_bytes": [info.size or 0 for info in file_infos],
                "is_folder": [not info.is_file for info in file_infos],
            }
            yield from (
                pa.table(entries).to_batches(NAMES_PER_BATCH) if file_infos else ()
            )


def _read_files(
    root: str | None,
    reader: FileReader,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(root) if root else (None, None)

    def open_file(file: Mapping[str, Any]) -> BinaryIO:
        if filesystem is None:
            return io.BytesIO(file["file_bytes"])
        return io.BufferedReader(
            filesystem.open_input_file(f"{base_path}/{file['file_path']}"), 2**18
        )

    pending, pending_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for chunk in reader(file, partial(open_file, file)):
            paths = [file["file_path"]] * len(next(iter(chunk.values())))
            pending.append(
                pa.RecordBatch.from_pydict({"file_path": paths, **chunk}, schema)
            )
            pending_bytes += pending[-1].get_total_buffer_size()
            if pending_bytes >= BATCH_BYTES:
                yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
                pending, pending_bytes = [], 0
    yield from pa.Table.from_batches(pending, schema).combine_chunks().to_batches()


def _copy_file(
    target: str, file: Mapping[str, Any], open_file: FileOpener
) -> Iterator[ColumnBatch]:
    if ".." in file["file_path"].split("/"):
        raise ValueError(f"{file['file_path']} would be written outside {target}")
    filesystem, base_path = _resolve_filesystem(target)
    path = f"{base_path}/{file['file_path']}"
    filesystem.create_dir(posixpath.dirname(path))
    with open_file() as source, filesystem.open_output_stream(
        path, compression=None
    ) as sink:
        shutil.copyfileobj(source, sink)
    yield {"copied": [True]}
