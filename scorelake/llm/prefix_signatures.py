"""Shingle sets and prefix filtering with token-combination signatures (Wang et al., SIGMOD 2016).

Each shingle is a token. With tokens sorted by ascending corpus frequency, similar sets must have
overlapping prefixes, because each can lack only a bounded number of the other's tokens. Rare tokens
are selective enough to be signatures on their own. Frequent tokens are not, so they are combined
into pairs or triples, and the prefix is extended until it again covers one more token than the
allowed number of mismatches. This guarantees that any two similar sets share a signature.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorelake.llm import arrays

# Document frequency limits: tokens up to the first limit are used individually, tokens up to the
# second in pairs, and the rest in triples.
CLASS_LIMITS = (32, 1024)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a ragged array."""
    data, text_offsets = arrays.unpack(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_hashes, offsets = arrays.hash_words(data, text_offsets, in_word)
    n_words = np.diff(offsets)
    # Zero-pad each text so that a text with fewer than `width` words still yields one shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += padded[shift : shift - width]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = arrays.ranges(offsets[:-1] + width * np.arange(len(n_words)), n_shingles)
    tokens, _, offsets = arrays.distinct_per_row(
        arrays.mix64(hashes[starts]), arrays.lengths_to_offsets(n_shingles)
    )
    return tokens, offsets


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens a set of each size must share with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def arities(frequencies: np.ndarray, class_limits: tuple[int, int]) -> np.ndarray:
    """Return the number of tokens per signature for each document frequency."""
    return np.searchsorted(class_limits, frequencies).astype(np.uint8) + np.uint8(1)


def prefix_signatures(sets: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Generate ``signature``, ``doc_id``, ``size`` and ``reach`` rows from each set's shared tokens.

    ``tokens`` must be in frequency order and aligned with ``arities``. Tokens unique to a document
    are omitted, but they sort first and still count toward the prefix length. ``reach`` is an upper
    bound on the overlap with any set for which this is the first shared signature.
    """
    tokens, offsets = arrays.unpack(sets["tokens"], np.uint64)
    set_indices, bands = _size_bands(sets["size"].to_numpy(), threshold)
    sizes = sets["size"].to_numpy()[set_indices]
    lengths = np.diff(offsets)[set_indices]
    positions = arrays.ranges(offsets[set_indices], lengths)
    rows = arrays.row_indices(lengths)
    tokens = tokens[positions]
    arity = arrays.unpack(sets["arities"])[0][positions].astype(np.int64)

    # Combine tokens only within a frequency class and hash partition to limit the combination count.
    n_partitions = _part_counts(bands, threshold)[rows]
    arity[n_partitions == 0] = 1
    partition = (tokens >> np.uint64(1)).astype(np.int64) % np.maximum(n_partitions, 1)
    group = np.where(arity == 1, 0, 4 * partition + arity)
    order = np.lexsort((group, rows))
    sorted_pos = np.empty_like(order)
    n_preceding = np.empty_like(order)
    sorted_pos[order] = np.arange(len(order))
    group_sizes = np.diff(arrays.run_offsets(rows[order], group[order]))
    n_preceding[order] = arrays.ranges(0, group_sizes)

    ends_signature = n_preceding >= arity - 1
    coverage = arrays.lengths_to_offsets(ends_signature)
    reach = (lengths + coverage[arrays.lengths_to_offsets(lengths)[:-1]])[
        rows
    ] - coverage[:-1]
    end_pos = np.flatnonzero(
        ends_signature & (reach >= min_overlap(sizes, threshold)[rows])
    )
    indices, sums = _combination_sums(
        tokens[order], sorted_pos[end_pos], n_preceding[end_pos], arity[end_pos]
    )
    end_pos = end_pos[indices]
    return pa.record_batch(
        {
            "signature": sums.view(np.int64) + bands[rows[end_pos]],
            "doc_id": sets["doc_id"].take(set_indices[rows[end_pos]]),
            "size": sizes[rows[end_pos]],
            "reach": reach[end_pos],
        }
    )


def _size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each set index with every log2 size band that can hold it or a smaller similar set."""
    max_band, min_band = (
        np.frexp(n)[1] - 1 for n in (sizes, min_overlap(sizes, threshold))
    )
    return arrays.row_indices(max_band + 1 - min_band), arrays.ranges(
        min_band, max_band + 1 - min_band
    )


def _part_counts(bands: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the number of hash partitions for each band, about one per prefix token.

    The count is capped so that the required prefix never exceeds the whole set: each partition can
    hold three tokens that do not complete a signature, one from a pair and two from a triple.
    """
    overlap = min_overlap(1 << bands, threshold)
    return np.minimum((1 << bands) - overlap + 1, (overlap - 1) // 3)


def _combination_sums(
    tokens: np.ndarray,
    positions: np.ndarray,
    n_preceding: np.ndarray,
    arity: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the token at each position with every choice of ``arity - 1`` of its ``n_preceding`` tokens.

    Returns each combination's index into ``positions`` and its sum.
    """
    single_idx = np.flatnonzero(arity == 1)
    multi_idx = np.flatnonzero(arity > 1)
    if not len(multi_idx):
        return single_idx, tokens[positions]
    parent_idx = np.repeat(multi_idx, n_preceding[multi_idx])
    lags = arrays.ranges(1, n_preceding[multi_idx])
    child_idx, partial_sums = _combination_sums(
        tokens,
        positions[parent_idx] - lags,
        n_preceding[parent_idx] - lags,
        arity[parent_idx] - 1,
    )
    indices = np.concatenate([single_idx, parent_idx[child_idx]])
    return indices, tokens[positions[indices]] + np.pad(
        partial_sums, (len(single_idx), 0)
    )
