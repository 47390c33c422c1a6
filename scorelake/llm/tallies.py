"""Count hashed keys across the corpus and join the counts back to the documents containing them.

A corpus has about as many shingles or minimizers as words, too many for one row each. Instead,
documents are partitioned into blocks, and each block sends one packed row of distinct keys to each
hash bucket. Buckets sum the counts and respond only for repeated keys. This pre-aggregation means
that even a hot key reaches its bucket only once per block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import pack, row_indices, run_offsets, unpack
from scorelake.llm.frames import MAX_TASKS, MEGABYTE, total_bytes
from scorelake.runtime import shuffle_width

BLOCK_BYTES = 6 * MEGABYTE
MAX_COUNT = np.iinfo(np.uint16).max
_MESSAGE_SCHEMA = "block int, bucket int, keys binary, counts binary, places binary"
_HALF_KEY_BITS = np.uint64(32)


class BlockKeys(NamedTuple):
    """A block's keys as uniformly distributed 64-bit hashes, with optional 16-bit positions."""

    keys: np.ndarray
    places: np.ndarray | None = None


class GlobalKeyCounts:
    """Corpus-wide counts and first positions for the keys of one block.

    Keys within a bucket are compared on 32 bits, so about one key in 4,000 collides with another.
    Counts can therefore be overestimated but never underestimated, and are the same in every block.
    """

    def __init__(self, responses: pa.Table, n_buckets: int):
        keys, offsets = unpack(responses["keys"], np.uint32)
        buckets = np.repeat(
            responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        self._n_buckets = n_buckets
        self._repeated = pd.Index(buckets << _HALF_KEY_BITS | keys)
        self._counts = np.append(
            unpack(responses["counts"], np.uint16)[0], np.uint16(1)
        )
        self._places = np.append(
            unpack(responses["places"], np.uint32)[0].astype(np.int64), -1
        )

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each key, capped at ``MAX_COUNT``."""
        return self._counts[self._find(keys)]

    def first_places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's first block and position as one integer, or -1 if it occurs once."""
        return self._places[self._find(keys)]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        return self._repeated.get_indexer(_prefix_with_bucket(keys, self._n_buckets))


def map_with_global_counts(
    texts_df: DataFrame,
    extract_keys: Callable[[pa.Table], BlockKeys],
    process_block: Callable[[pa.Table, GlobalKeyCounts], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``process_block`` to each block of ``doc_id`` and ``text``, with its global key counts.

    The texts are shuffled once, and both passes over the blocks reuse that shuffle.
    """
    n_bytes = total_bytes(texts_df)
    min_blocks = min(shuffle_width(texts_df.sparkSession), 8 * n_bytes // block_bytes)
    n_blocks = max(n_bytes // block_bytes + 1, min_blocks)

    def partition_and_group(df: DataFrame, id_col: str):
        return df.repartitionById(min(n_blocks, MAX_TASKS), id_col).groupBy(id_col)

    def request_counts(block: pa.Table) -> pa.Table:
        return _build_count_requests(
            block["block"][0].as_py(), extract_keys(block), n_blocks
        )

    def process_with_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        return process_block(block, GlobalKeyCounts(responses, n_blocks))

    # Salt with the input partition ID: it spreads duplicate rows and is stable across task retries.
    row_hash = F.xxhash64("doc_id", "text", F.spark_partition_id())
    block_id = F.pmod(row_hash, F.lit(n_blocks)).cast("int")
    blocks = partition_and_group(texts_df.withColumn("block", block_id), "block")
    responses_df = partition_and_group(
        blocks.applyInArrow(request_counts, _MESSAGE_SCHEMA), "bucket"
    ).applyInArrow(_build_count_responses, _MESSAGE_SCHEMA)
    return blocks.cogroup(partition_and_group(responses_df, "block")).applyInArrow(
        process_with_counts, schema
    )


def _prefix_with_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket ID."""
    buckets = (keys >> _HALF_KEY_BITS) * np.uint64(n_buckets) >> _HALF_KEY_BITS
    return buckets << _HALF_KEY_BITS | keys.astype(np.uint32)


def _build_count_requests(
    block_id: int, block_keys: BlockKeys, n_buckets: int
) -> pa.Table:
    keys = _prefix_with_bucket(block_keys.keys, n_buckets)
    positions = None
    if block_keys.places is None:
        keys.sort()
        runs = run_offsets(keys)
    else:
        order = np.argsort(keys)
        keys = keys[order]
        runs = run_offsets(keys)
        positions = np.minimum.reduceat(block_keys.places[order], runs[:-1])
    keys = keys[runs[:-1]]
    message_offsets = run_offsets(keys >> _HALF_KEY_BITS)
    buckets = keys[message_offsets[:-1]] >> _HALF_KEY_BITS
    blocks = np.full(len(buckets), block_id)
    return _pack_messages(
        blocks, buckets, message_offsets, keys, np.diff(runs), positions
    )


def _build_count_responses(asks: pa.Table) -> pa.Table:
    keys, offsets = unpack(asks["keys"], np.uint32)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << _HALF_KEY_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    runs = run_offsets(indexed_keys >> _HALF_KEY_BITS)
    key_ids = np.empty(len(keys), np.int32)
    key_ids[order] = row_indices(np.diff(runs))
    counts = unpack(asks["counts"], np.uint16)[0]
    totals = np.add.reduceat(counts[order], runs[:-1], dtype=np.int64)
    repeated_indices = np.flatnonzero((totals > 1)[key_ids])
    key_ids = key_ids[repeated_indices]
    blocks = asks["block"].to_numpy()
    positions = unpack(asks["places"], np.uint16)[0]
    first_positions = None
    if len(positions):
        global_positions = (
            np.repeat(blocks.astype(np.uint32) << np.uint32(16), np.diff(offsets))
            | positions
        )
        first_positions = np.minimum.reduceat(global_positions[order], runs[:-1])[
            key_ids
        ]
    message_offsets = np.searchsorted(repeated_indices, offsets)
    buckets = asks["bucket"].to_numpy()
    return _pack_messages(
        blocks,
        buckets,
        message_offsets,
        keys[repeated_indices],
        totals[key_ids],
        first_positions,
    )


def _pack_messages(
    blocks: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    places: np.ndarray | None,
) -> pa.Table:
    null_positions = pa.nulls(len(blocks), pa.binary())
    return pa.table(
        {
            "block": blocks.astype(np.int32),
            "bucket": buckets.astype(np.int32),
            "keys": pack(keys.astype(np.uint32), offsets),
            "counts": pack(np.minimum(counts, MAX_COUNT).astype(np.uint16), offsets),
            "places": null_positions if places is None else pack(places, offsets),
        }
    )
