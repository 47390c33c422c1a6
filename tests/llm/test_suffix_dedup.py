"""Test induced suffix sorting and substring deduplication against brute-force references."""

import os
import re
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm.induced_sorting import iter_sorted_suffixes
from scorelake.llm.spill import SpillQueue
from scorelake.llm.suffix_dedup import SuffixDedupConfig, remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts

REPETITIONS = st.tuples(st.text("ab\x00", min_size=1, max_size=9), st.integers(1, 30))
TEXTS = st.lists(REPETITIONS, max_size=8)


def expected_span_removals(rows, window):
    """Yield the document ID, removed spans and retained bytes for each row."""
    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    min_doc_id_by_window = {}
    for doc_id, content in sorted(item for item in contents if item[0] is not None):
        for start in range(len(content) + 1 - window):
            min_doc_id_by_window.setdefault(content[start : start + window], doc_id)
    for doc_id, content in contents:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) + 1 - window if doc_id is not None else 0):
            if min_doc_id_by_window[content[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )


@given(TEXTS, st.sampled_from([1, 7, 50]), st.sampled_from([200, 10**6]))
@settings(deadline=None, max_examples=150)
def test_suffix_order_and_lcp_match_naive_sort(parts, max_lcp, memory_bytes):
    text = "".join(part * n_repeats for part, n_repeats in parts).encode()
    batches = iter_sorted_suffixes(np.frombuffer(text, np.uint8), max_lcp, memory_bytes)
    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    prefixes = [b"", *(text[start : start + max_lcp] for start in order)]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert [entry for batch in batches for entry in zip(*batch)] == list(
        zip(order, lcp_lengths)
    )


def test_text_exceeding_memory_budget_is_sorted_out_of_core():
    text = (generate_text(Random(1), 100_000) * 2).encode()
    order, offset = np.zeros(len(text), np.int32), 0
    tracemalloc.start()
    for positions, _ in iter_sorted_suffixes(np.frombuffer(text, np.uint8), 20, 2**18):
        order[offset : offset + len(positions)] = positions
        offset += len(positions)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < order.nbytes and np.array_equal(
        np.sort(order), np.arange(len(text))
    )
    prefixes = [text[start : start + 30] for start in order.tolist()]
    assert prefixes == sorted(prefixes, reverse=True)


def test_queue_preserves_order_across_spills():
    queue = SpillQueue(memory_bytes=40)
    for start in range(0, 30, 3):
        queue.push(start % 2, np.arange(start, start + 3), in_front=start == 24)
    drained = np.concatenate(list(queue.drain(0, 4))).tolist()
    assert drained == [24, 25, 26, 0, 1, 2, 6, 7, 8, 12, 13, 14, 18, 19, 20]


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixDedupConfig(),
        SuffixDedupConfig(
            shard_bytes=200_000,
            memory_bytes=60_000,
            crowded_bytes=900,
            block_bytes=30_000,
        ),
        SuffixDedupConfig(min_bytes=9, block_bytes=50_000),
    ],
)
def test_removed_spans_match_sliding_window_reference(spark, dedup):
    rng = Random(6)
    passage = generate_text(rng, 80, "fr")
    long_text = generate_text(rng, 14_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[60_000:70_000],
        "a" * 50,
        "a" * 49,
    ]
    texts += [apply_random_edits(rng, passage, rng.randint(0, 6)) for _ in range(60)]
    for size in range(45, 56):
        texts += [
            f"<{long_text[100 * size : 101 * size]}>",
            long_text[300 * size : 301 * size],
        ]
    texts += [generate_text(rng, 20, "de") * 3, passage[:30], passage[30:60]]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [
        rows[40],
        (None, passage),
        (-500, "z" * 70),
        (-500, "z" * 80),
        (2**63 - 1, long_text[:99]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "start", "home", "_cut"
    )
    actual = Counter(
        (
            row["doc_id"],
            tuple((span["start"], span["stop"]) for span in row["spans"]),
            row["kept"],
        )
        for row in collect_dicts(remove_duplicate_substrings(docs, dedup))
        if (row["start"], row["_cut"]) == ("start", "_cut")
    )
    assert actual == Counter(expected_span_removals(rows, dedup.min_bytes))


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, ""), (3, generate_text(Random(1), 50))]]
)
def test_texts_without_duplicate_substrings_are_unchanged(spark, rows):
    actual = collect_dicts(remove_duplicate_substrings(documents(spark, rows)))
    assert sorted((row["doc_id"], row["kept"].decode()) for row in actual) == rows
