"""Reader for delivered CSV files whose headers may differ from file to file.

Spark's CSV source applies one column order to all files and cannot split multiline CSV files.
This reader resolves columns from each file's own header and splits large files at record
boundaries for parallel reads. Arrow parses the records; only ragged ones fall back to Python.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.runtime import shuffle_width
from scorelake.sources.files import ColumnBatch, FileSet, FileOpener

SPLIT_BYTES = 32 * 2**20
CELLS_PER_CHUNK = 100_000

_CELL = rb'(?:"(?:[^"]++|"")*+"|[^",\r\n])[^,\r\n]*+'
_COMPLETE_CELLS = re.compile(rb"(?:" + _CELL + rb"|[,\r\n])*+")


def read_headers(files: FileSet) -> DataFrame:
    """Read one row per file and lowercase ``column_name``, with its first 0-based ``position``."""
    return files.read(_read_header, "column_name string, position int")


def read_records(
    files: FileSet, columns: Sequence[str] | None = None, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read one row per CSV record, skipping headers and empty lines.

    ``cells`` is ordered by the lowercase ``columns``, defaulting to the file's header. Empty and
    missing cells are null. ``is_ragged`` flags records whose cell count differs from the header's.
    """
    splits = _compute_file_splits(files, piece_bytes)
    return splits.read(
        partial(_read_split, columns), "cells array<string>, is_ragged boolean"
    )


def _compute_file_splits(files: FileSet, piece_bytes: int) -> FileSet:
    """Add record-aligned ``start`` and ``end`` byte offsets, with multiple splits per large file.

    Whether a line starts a record depends on all preceding quotes. Each byte range is therefore
    scanned for both initial states (outside and inside a quoted cell), and the few scan results
    per file are then folded in offset order to resolve the actual boundaries.
    """
    unsplit_df = files.index.withColumns(
        {"start": F.lit(0).cast("bigint"), "end": F.col("n_bytes")}
    )
    if files.largest <= piece_bytes:
        return replace(files, index=unsplit_df)

    def merge_scan(acc: Column, scan: Column) -> Column:
        state_idx = acc["in_quotes"].cast("int")
        return F.struct(
            scan["ends_in_quotes"][state_idx].alias("in_quotes"),
            F.array_append(acc["starts"], scan["first_record"][state_idx]).alias(
                "starts"
            ),
        )

    n_partitions = shuffle_width(files.index.sparkSession)
    is_large = F.col("n_bytes") > piece_bytes
    offsets = F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(piece_bytes)))
    ranges_df = (
        files.index.where(is_large)
        .withColumn("start", offsets)
        .repartition(n_partitions)
    )
    scans_df = replace(files, index=ranges_df).read(
        partial(_scan_range, piece_bytes),
        "n_bytes bigint, start bigint, first_record array<bigint>, ends_in_quotes array<boolean>",
    )
    sorted_scans = F.sort_array(
        F.collect_list(F.struct("start", "first_record", "ends_in_quotes"))
    )
    initial_state = F.expr(
        "named_struct('in_quotes', false, 'starts', array()::array<bigint>)"
    )
    starts = F.array_compact(
        F.aggregate(sorted_scans, initial_state, merge_scan)["starts"]
    )
    splits_df = (
        scans_df.groupBy("file_path", "n_bytes")
        .agg(starts.alias("starts"))
        .select("*", F.posexplode("starts").alias("no", "start"))
        .withColumn("end", F.coalesce(F.get("starts", F.col("no") + 1), "n_bytes"))
        .drop("starts", "no")
    )
    return replace(
        files,
        index=unsplit_df.where(~is_large).unionByName(
            splits_df.repartition(n_partitions)
        ),
    )


def _iter_records(stream: BinaryIO, encoding: str = "utf-8-sig") -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    text = io.TextIOWrapper(stream, encoding=encoding, errors="replace", newline="")
    return filter(None, csv.reader(text))


def _get_column_positions(header: Sequence[str]) -> dict[str, int]:
    """Map each lowercase column name to the index of its first occurrence."""
    return {name.lower(): i for i, name in reversed(list(enumerate(header)))}


def _read_header(
    _file: Mapping[str, Any], open_file: FileOpener
) -> Iterator[ColumnBatch]:
    with open_file() as stream:
        positions = _get_column_positions(next(_iter_records(stream), []))
    yield {"column_name": list(positions), "position": list(positions.values())}


def _read_split(
    columns: Sequence[str] | None, piece: Mapping[str, Any], open_file: FileOpener
) -> Iterator[ColumnBatch]:
    with open_file() as stream:
        stream.seek(piece["start"])
        content = stream.read(piece["end"] - piece["start"])
        stream.seek(0)
        header = next(_iter_records(stream), [])
    if not header:
        return
    if not content.isascii():
        content = content.decode(
            "utf-8" if piece["start"] else "utf-8-sig", "replace"
        ).encode()
    positions = (
        range(len(header))
        if columns is None
        else list(map(_get_column_positions(header).get, columns))
    )
    valid_rows, ragged_rows = _parse(content, len(header))
    chunk_size = CELLS_PER_CHUNK // max(len(positions), 1) + 1
    for chunk in valid_rows.slice(0 if piece["start"] else 1).to_batches(chunk_size):
        yield {
            "cells": _build_cell_lists(chunk, positions),
            "is_ragged": pa.repeat(False, len(chunk)),
        }

    def align_record(record: list[str]) -> list[str | None]:
        n_cells = len(record)
        return [
            (record[i] or None) if i is not None and i < n_cells else None
            for i in positions
        ]

    for start in range(0, len(ragged_rows), chunk_size):
        records = [
            next(csv.reader([text])) for text in ragged_rows[start : start + chunk_size]
        ]
        yield {
            "cells": list(map(align_record, records)),
            "is_ragged": [True] * len(records),
        }


def _parse(content: bytes, n_cells: int) -> tuple[pa.Table, list[str]]:
    """Return a table of the records with ``n_cells`` cells, and the raw text of ragged records."""
    column_names = list(map(str, range(n_cells)))
    ragged_rows = []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows.append(row.text)
        return "skip"

    # Prepend a newline so that Arrow accepts an empty split and does not strip a BOM from a cell.
    valid_rows = arrow_csv.read_csv(
        pa.BufferReader(b"\n" + content),
        arrow_csv.ReadOptions(
            column_names=column_names, use_threads=False, block_size=len(content) + 2
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        ),
    )
    if ragged_rows and not _COMPLETE_CELLS.fullmatch(
        last_row := ragged_rows[-1].encode()
    ):
        # The file ends in an unclosed quote, so the trailing newline is part of the cell.
        ragged_rows[-1] = content[content.rindex(last_row) :].decode()
    return valid_rows, ragged_rows


def _build_cell_lists(
    records: pa.RecordBatch, positions: Sequence[int | None]
) -> pa.Array:
    """Build one list per record from the cells at ``positions``, with null for missing columns."""
    null_column = pa.nulls(len(records), pa.string())
    n_records = len(records)
    column_starts = n_records * np.array(
        [0 if i is None else i + 1 for i in positions], dtype=np.int64
    )
    indices = np.add.outer(np.arange(n_records), column_starts).ravel()
    offsets = np.arange(n_records + 1, dtype=np.int32) * len(positions)
    cells = pa.concat_arrays([null_column, *records.columns]).take(indices)
    return pa.ListArray.from_arrays(offsets, cells)


def _scan_range(
    length: int, file: Mapping[str, Any], open_file: FileOpener
) -> Iterator[ColumnBatch]:
    """Scan the lines starting in a byte range for the first record offset and final quote state.

    Both are computed for each initial state: outside quotes (index 0) and inside (index 1).
    """
    in_quotes = [False, True]
    first_record = [None, None]
    with open_file() as stream:
        if file["start"]:
            stream.seek(file["start"] - 1)
            stream.readline()
        offset = stream.tell()
        while offset < file["start"] + length and (line := stream.readline()):
            text = line if offset else line.removeprefix(codecs.BOM_UTF8)
            for state_idx, has_open_quote in enumerate(in_quotes):
                if first_record[state_idx] is None and not has_open_quote:
                    first_record[state_idx] = offset
                if b'"' in text:
                    in_quotes[state_idx] = not _COMPLETE_CELLS.fullmatch(
                        b'"' * has_open_quote + text
                    )
            offset += len(line)
    yield {
        "n_bytes": [file["n_bytes"]],
        "start": [file["start"]],
        "first_record": [first_record],
        "ends_in_quotes": [in_quotes],
    }
