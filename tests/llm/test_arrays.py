"""Tests for the array helpers, checked against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm import arrays

RAGGED_LISTS = st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6)


def flatten_rows(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    return values, arrays.lengths_to_offsets(
        np.array([len(row) for row in rows], np.int64)
    )


def unflatten_rows(values, offsets):
    return [values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@given(RAGGED_LISTS)
@settings(deadline=None)
def test_ragged_arrays_round_trip_through_packing_and_slicing(rows):
    packed = arrays.pack(*flatten_rows(rows))
    assert unflatten_rows(*arrays.unpack(packed, np.int64)) == rows
    chunked = pa.chunked_array([packed[1:], packed])
    assert unflatten_rows(*arrays.unpack(chunked, np.int64)) == rows[1:] + rows


@given(RAGGED_LISTS)
@settings(deadline=None)
def test_sums_and_distinct_values_per_row(rows):
    assert arrays.row_sums(*flatten_rows(rows)).tolist() == [sum(row) for row in rows]
    values, counts, offsets = arrays.distinct_per_row(*flatten_rows(rows))
    assert unflatten_rows(values, offsets) == [sorted(set(row)) for row in rows]
    assert unflatten_rows(counts, offsets) == [
        list(map(row.count, sorted(set(row)))) for row in rows
    ]


@given(st.lists(st.text("aaaaaaaab\x00 ", max_size=40), max_size=8))
@settings(deadline=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    data, offsets = arrays.unpack(pa.array(texts, pa.string()))
    hashes, word_offsets = arrays.hash_words(data, offsets, data != ord(" "))
    words = [word for text in texts for word in text.split()]
    assert np.diff(word_offsets).tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_text_blocks_are_independent_of_batch_size():
    table = pa.table({"text": ["x" * (7 * i % 300) for i in range(100)]})
    block_sizes = [
        [
            len(block)
            for block in arrays.iter_text_blocks(table.to_batches(batch_size), 1_000)
        ]
        for batch_size in (1, 7, 100)
    ]
    assert (
        block_sizes[0] == block_sizes[1] == block_sizes[2]
        and sum(block_sizes[0]) == 100
        and len(block_sizes[0]) > 10
    )
