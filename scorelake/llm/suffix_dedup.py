"""Exact substring deduplication with suffix arrays: remove text found in an earlier document.

A *window* is a substring of the minimum length that counts as a duplicate. A single suffix array
over the whole corpus would be built by one task, so windows are partitioned into shards in a way
that co-locates equal windows and keeps adjacent ones contiguous:

1. A window's *minimizer* is the smallest hash of its shorter substrings, so equal windows have
   equal minimizers. A minimizer's *group* (``home``) is the corpus region where it first occurs.
2. Consecutive windows in the same group form a *passage*. A window whose minimizer occurs only once
   cannot be a duplicate and is filtered out.
3. The distinct passages of several groups form a shard, whose suffixes are ordered by induced
   sorting. This makes equal windows adjacent, which gives the earliest document for each.
4. From each occurrence of a passage, the windows that appear in an earlier document are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.frames import (
    MEGABYTE,
    enrich_rows,
    materialize,
    text_or_empty,
    unique_column_name,
)
from scorelake.llm.induced_sorting import iter_sorted_suffixes
from scorelake.llm.spill import SpooledArray, allocate
from scorelake.llm.tallies import (
    BLOCK_BYTES,
    BlockKeys,
    GlobalKeyCounts,
    map_with_global_counts,
)
from scorelake.operators.columns import column
from scorelake.runtime import task_count

MAX_GROUP_BYTES = 256
_WINDOWS_PER_STEP = 2**16
_ROW_KEY = ("doc_id", "text_hash")
_PASSAGE_KEY = ("home", "digest")
_PASSAGE_SCHEMA = "doc_id long, text_hash long, start long, home long, content binary"
_EARLIEST_DOC_SCHEMA = (
    "home long, digest long, offset long, n_windows long, earliest long"
)
_PASSAGE_METADATA_DTYPE = np.dtype(
    [(name, np.int64) for name in (*_PASSAGE_KEY, "first", "last", "length")]
)
# This byte never occurs in valid UTF-8. It only keeps runs short; windows spanning it are unused.
_SEPARATOR = 0xFF


@dataclass(frozen=True)
class SuffixDedupConfig:
    """Deduplication settings. Only ``min_bytes``, the minimum duplicate length, affects the result.

    A shard holds about ``shard_bytes`` of passages, and each of its queues and arrays spills to
    disk above ``memory_bytes``. A group larger than ``crowded_bytes`` is treated as skewed and
    redistributed as individual windows.
    """

    min_bytes: int = 50
    shard_bytes: int = 4 * MEGABYTE
    memory_bytes: int = 16 * MEGABYTE
    crowded_bytes: int = 64 * MEGABYTE
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= 4096:
            raise ValueError("min_bytes must lie between 1 and 4096")


class _MinimizerRuns(NamedTuple):
    """Runs of consecutive windows sharing a minimizer, as offsets into a block's concatenated text."""

    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def remove_duplicate_substrings(
    docs_df: DataFrame,
    config: SuffixDedupConfig = SuffixDedupConfig(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``spans`` (the merged byte ranges that were removed) and ``kept`` (the remaining bytes).

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs in a document with
    a smaller ID. Substrings are matched against the original input and never span documents. A
    removal may split a multi-byte character, so ``kept`` is binary. Null text is treated as empty.
    Rows that share an ID are not deduplicated against each other, and rows with a null ID are
    excluded from matching. All rows are preserved, and existing ``spans`` or ``kept`` columns are
    overwritten.
    """
    row_key = dict(
        zip(_ROW_KEY, (column(id_col).cast("long"), F.xxhash64(column(text_col))))
    )
    texts_df = (
        docs_df.select(*row_key.values(), column(text_col))
        .toDF(*_ROW_KEY, "text")
        .dropna()
    )
    passages_df = materialize(
        _with_digest(_find_candidate_passages(texts_df, config)), "passages"
    )
    n_bytes, largest_group_bytes = (
        _compute_group_sizes(passages_df)
        .agg(F.sum("n_bytes"), F.max("n_bytes"))
        .first()
    )
    if n_bytes and largest_group_bytes > config.crowded_bytes:
        passages_df = materialize(
            _with_digest(_split_skewed_groups(passages_df, config)), "windows"
        )
        n_bytes = _compute_group_sizes(passages_df).agg(F.sum("n_bytes")).first()[0]
    earliest_df = materialize(
        _find_earliest_documents(passages_df, n_bytes or 0, config), "earliest"
    )

    start = F.col("start") + F.col("offset")
    stop = start + F.col("n_windows") + (config.min_bytes - 1)
    duplicates_df = (
        passages_df.join(earliest_df, list(_PASSAGE_KEY))
        .where("earliest < doc_id")
        .groupBy(*_ROW_KEY)
        .agg(
            F.collect_set(F.struct(start.alias("start"), stop.alias("stop"))).alias(
                "ranges"
            )
        )
    )
    result_col = unique_column_name(docs_df, "cut")

    def remove_duplicates(match: Column) -> dict[str, Column]:
        return {
            result_col: _remove_byte_ranges(
                text_or_empty(text_col).cast("binary"), match["ranges"]
            )
        }

    output_cols = {field: F.col(result_col)[field] for field in ("spans", "kept")}
    return (
        enrich_rows(docs_df, duplicates_df, row_key, remove_duplicates)
        .withColumns(output_cols)
        .drop(result_col)
    )


def _find_candidate_passages(
    texts_df: DataFrame, config: SuffixDedupConfig
) -> DataFrame:
    def extract_keys(block: pa.Table) -> BlockKeys:
        runs = _find_minimizer_runs(*arrays.unpack(block["text"]), config.min_bytes)
        return BlockKeys(
            runs.anchors, (runs.starts // MAX_GROUP_BYTES).astype(np.uint16)
        )

    def process_block(block: pa.Table, key_counts: GlobalKeyCounts) -> pa.Table:
        return _extract_passages(block, key_counts, config.min_bytes)

    return map_with_global_counts(
        texts_df, extract_keys, process_block, _PASSAGE_SCHEMA, config.block_bytes
    )


def _compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the smallest n-gram hash in each window, with n about 5/8 of the window size."""
    ngram_size = window_size - 3 * window_size // 8
    width = min(ngram_size, 8)
    hashes = arrays.sliding_uint64(data)[: len(data) + 1 - width] << np.uint64(
        64 - 8 * width
    )
    hashes = arrays.mix64(hashes)
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = (
            hashes[:-step] * (arrays.GOLDEN_RATIO_64 + np.uint64(2 * width))
            + hashes[step:]
        )
        width += step
    while width < window_size:
        step = min(width + 1 - ngram_size, window_size - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> _MinimizerRuns:
    n_windows = max(len(data) + 1 - window_size, 0)
    text_stops = np.maximum(offsets[1:] + 1 - window_size, offsets[:-1])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[text_stops] = True
    minimizers = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _WINDOWS_PER_STEP):
        overlap_start = max(chunk_start - 1, 0)
        chunk_stop = min(chunk_start + _WINDOWS_PER_STEP, n_windows)
        values = _compute_minimizers(
            data[overlap_start : chunk_stop + window_size - 1], window_size
        )
        is_start[overlap_start + 1 : chunk_stop] |= values[1:] != values[:-1]
        minimizers.append(
            values[
                chunk_start
                - overlap_start
                + np.flatnonzero(is_start[chunk_start:chunk_stop])
            ]
        )
    starts = np.flatnonzero(is_start[:n_windows])
    within_doc = starts < np.repeat(
        text_stops, np.diff(np.searchsorted(starts, offsets))
    )
    stops = np.append(starts, n_windows)[1:]
    return _MinimizerRuns(
        arrays.mix64(np.concatenate(minimizers)[within_doc]),
        starts[within_doc],
        stops[within_doc],
    )


def _extract_passages(
    block: pa.Table, key_counts: GlobalKeyCounts, window_size: int
) -> pa.Table:
    data, offsets = arrays.unpack(block["text"])
    runs = _find_minimizer_runs(data, offsets, window_size)
    group_ids = key_counts.first_places(runs.anchors)
    starts, stops, group_ids = (
        values[group_ids >= 0] for values in (runs.starts, runs.stops, group_ids)
    )
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    n_skipped = starts - arrays.lengths_to_offsets(stops - starts)[:-1]
    merged_offsets = arrays.run_offsets(group_ids, row_indices, n_skipped)
    stops = stops[merged_offsets[1:] - 1]
    starts, group_ids, row_indices = (
        values[merged_offsets[:-1]] for values in (starts, group_ids, row_indices)
    )

    # Split long passages into chunks. Only highly repetitive text stays in one group for this long.
    max_windows = 2 * MAX_GROUP_BYTES
    n_chunks = -((starts - stops) // max_windows)
    passage_indices = arrays.row_indices(n_chunks)
    starts, row_indices = (
        starts[passage_indices] + max_windows * arrays.ranges(0, n_chunks),
        row_indices[passage_indices],
    )
    ends = np.minimum(starts + max_windows, stops[passage_indices]) + window_size - 1
    content = data.tobytes()
    chunks = [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return pa.table(
        {
            **{name: block[name].take(row_indices) for name in _ROW_KEY},
            "start": starts - offsets[row_indices],
            "home": group_ids[passage_indices],
            "content": pa.array(chunks, pa.binary()),
        }
    )


def _with_digest(passages_df: DataFrame) -> DataFrame:
    return passages_df.withColumns(
        {"digest": F.xxhash64("content"), "length": F.length("content")}
    )


def _compute_group_sizes(passages_df: DataFrame) -> DataFrame:
    distinct_df = passages_df.select(*_PASSAGE_KEY, "length").distinct()
    return distinct_df.groupBy("home").agg(F.sum("length").alias("n_bytes"))


def _split_skewed_groups(
    passages_df: DataFrame, config: SuffixDedupConfig
) -> DataFrame:
    """Explode skewed groups into one passage per window, regrouped by content hash."""
    skewed_df = materialize(
        _compute_group_sizes(passages_df).where(
            F.col("n_bytes") > config.crowded_bytes
        ),
        "homes",
    )
    is_skewed = F.col("n_bytes").isNotNull()
    length = F.when(is_skewed, config.min_bytes).otherwise(F.col("length"))
    return (
        passages_df.join(skewed_df, "home", "left")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - length)))
        .withColumn("content", F.col("content").substr(F.col("offset") + 1, length))
        .withColumn("start", F.col("start") + F.col("offset"))
        .withColumn(
            "home", F.when(is_skewed, F.crc32("content")).otherwise(F.col("home"))
        )
        .drop("n_bytes", "offset")
    )


def _find_earliest_documents(
    passages_df: DataFrame, n_bytes: int, config: SuffixDedupConfig
) -> DataFrame:
    """For each distinct passage, return the runs of duplicate windows and their earliest document."""
    distinct_df = passages_df.groupBy(*_PASSAGE_KEY, "length", "content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(batches, config)

    min_shard_bytes = config.shard_bytes // 16 + 1
    n_shards = task_count(
        passages_df.sparkSession, n_bytes, min_shard_bytes, config.shard_bytes
    )
    return distinct_df.repartition(n_shards, "home").mapInArrow(
        search_partition, _EARLIEST_DOC_SCHEMA
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], config: SuffixDedupConfig
) -> Iterator[pa.RecordBatch]:
    text, metadata = _spool_shard(batches, config.memory_bytes)
    window_ranks = allocate(
        len(text), np.min_scalar_type(len(text)), config.memory_bytes
    )
    n_distinct = 0
    for positions, lcp_lengths in iter_sorted_suffixes(
        text, config.min_bytes, config.memory_bytes
    ):
        ranks = n_distinct + np.cumsum(lcp_lengths < config.min_bytes)
        window_ranks[positions], n_distinct = ranks - 1, ranks[-1]

    earliest_by_rank = allocate(n_distinct, np.int64, config.memory_bytes)
    earliest_by_rank[:] = np.iinfo(np.int64).max
    for passages, row_indices, _, positions in _windows(metadata, config.min_bytes):
        np.minimum.at(
            earliest_by_rank,
            window_ranks[positions].astype(np.int64),
            passages["first"][row_indices],
        )
    for passages, row_indices, offsets, positions in _windows(
        metadata, config.min_bytes
    ):
        earliest_ids = earliest_by_rank[window_ranks[positions]]
        runs = arrays.run_offsets(row_indices, earliest_ids)
        row_indices, offsets, earliest_ids = (
            values[runs[:-1]] for values in (row_indices, offsets, earliest_ids)
        )
        columns = {name: passages[name][row_indices] for name in _PASSAGE_KEY}
        columns |= {
            "offset": offsets,
            "n_windows": np.diff(runs),
            "earliest": earliest_ids,
        }
        yield pa.record_batch(columns).filter(
            earliest_ids < passages["last"][row_indices]
        )


def _spool_shard(
    batches: Iterator[pa.RecordBatch], memory_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated passages, each followed by a separator, and their metadata."""
    text = SpooledArray(np.uint8, memory_bytes)
    metadata = SpooledArray(_PASSAGE_METADATA_DTYPE, memory_bytes)
    for batch in batches:
        data, offsets = arrays.unpack(batch["content"])
        text.append(np.insert(data, offsets[1:], _SEPARATOR))
        metadata.append(
            np.rec.fromarrays(
                [batch[name].to_numpy() for name in _PASSAGE_METADATA_DTYPE.names],
                _PASSAGE_METADATA_DTYPE,
            )
        )
    return text.finish(), metadata.finish()


def _windows(
    metadata: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield passage batches with each window's passage index, passage offset and shard position."""
    position, batch_size = 0, _WINDOWS_PER_STEP // 64
    for batch_start in range(0, len(metadata), batch_size):
        passages = metadata[batch_start : batch_start + batch_size]
        starts = position + arrays.lengths_to_offsets(passages["length"] + 1)
        n_windows = passages["length"] + 1 - window_size
        position = starts[-1]
        row_indices = arrays.row_indices(n_windows)
        offsets = arrays.ranges(0, n_windows)
        yield passages, row_indices, offsets, starts[row_indices] + offsets


def _remove_byte_ranges(content: Column, ranges: Column) -> Column:
    """Return the merged, sorted byte ranges as ``spans`` and the remaining bytes as ``kept``."""
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

    def remove_ranges(
        data: bytes, byte_ranges: list[tuple[int, int]]
    ) -> tuple[list, bytes]:
        spans, kept_chunks, position = [], [], 0
        for start, stop in sorted(byte_ranges):
            if spans and start <= position:
                start = spans.pop()[0]
            kept_chunks.append(data[position:start])
            position = max(position, stop)
            spans.append((start, position))
        return spans, b"".join([*kept_chunks, data[position:]])

    @F.arrow_udf("spans array<struct<start: long, stop: long>>, kept binary")
    def remove_ranges_udf(contents: pa.Array, range_lists: pa.Array) -> pa.Array:
        flat_ranges = list(
            zip(
                *(
                    field.to_numpy().tolist()
                    for field in range_lists.flatten().flatten()
                )
            )
        )
        offsets = arrays.lengths_to_offsets(
            range_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        rows = (
            remove_ranges(value.as_py(), flat_ranges[start:stop])
            for value, start, stop in zip(contents, offsets, offsets[1:])
        )
        return pa.array(rows, pa.struct({"spans": spans_type, "kept": pa.binary()}))

    return remove_ranges_udf(content, ranges)
