"""NumPy and Arrow utilities for code that runs on executors.

A *ragged* array is a flat array of values plus the ``offsets`` at which its rows start; the last
offset is the total number of values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Bytes added to each row's text size, so that long runs of empty texts are also split into blocks.
ROW_OVERHEAD = 64
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array; empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group rows into consecutive slices of about ``target_size``, never splitting a row."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or binary value; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about ``target_bytes`` bytes of ``text`` each.

    Block boundaries depend only on the rows and their order, not on the input batching.
    """
    pending, pending_block_id, bytes_seen = [], 0, 0
    for batch in batches:
        offsets = bytes_seen + lengths_to_offsets(
            byte_lengths(batch["text"]) + ROW_OVERHEAD
        )
        block_ids = offsets[:-1] // target_bytes
        bytes_seen = offsets[-1]
        bounds = run_offsets(block_ids)
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if pending and block_ids[start] != pending_block_id:
                yield pa.Table.from_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            pending_block_id = block_ids[start]
    if pending:
        yield pa.Table.from_batches(pending)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory to the OS, so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize a ragged array to one binary value per row, which Spark treats as opaque bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary or string array into values and offsets; the inverse of `pack`."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.chunk(0) if packed.num_chunks == 1 else packed.combine_chunks()
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    packed = packed.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(packed) + 1, 8 * packed.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return mix64(
            (windows[positions] << excess_bits)
            + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * ranges(1, n_extra_chunks)
    extra_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += row_sums(extra_hashes, lengths_to_offsets(n_extra_chunks))
    return hashes


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of bytes in ``word_mask``, returning a ragged array with one row per text."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(word_mask & ~continues_word[1:])
    return hash_spans(data, starts, inclusive_ends + 1 - starts), np.searchsorted(
        starts, offsets
    )


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts and the new offsets."""
    sorted_values = values.copy()
    bounds = offsets.tolist()
    for start, stop in zip(bounds[:-1], bounds[1:]):
        sorted_values[start:stop].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    run_bounds = np.flatnonzero(is_first)
    return (
        sorted_values[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, offsets),
    )
