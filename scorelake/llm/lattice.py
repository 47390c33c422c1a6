"""Subword lattices that sum over all segmentations of a word using the forward algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from scorelake.llm import arrays

# Longer words are split into segments of this many bytes. Pieces never cross a segment boundary.
MAX_SEGMENT_BYTES = 1024


class Vocabulary:
    """Subword pieces as UTF-8 bytes. The first 256 are single bytes, so any word can be segmented."""

    def __init__(self, text_pieces: Iterable[str]):
        byte_pieces = [bytes([value]) for value in range(256)]
        self.pieces = list(
            dict.fromkeys([*byte_pieces, *(piece.encode() for piece in text_pieces)])
        )
        self.lengths = np.array([len(piece) for piece in self.pieces])
        piece_to_id = {piece: i for i, piece in enumerate(self.pieces)}

        def find_longest_suffix(text: bytes) -> int:
            suffixes = (text[start:] for start in range(len(text)))
            return next(
                (piece_to_id[suffix] for suffix in suffixes if suffix in piece_to_id),
                -1,
            )

        self.next_shorter = np.array(
            [find_longest_suffix(piece[1:]) for piece in self.pieces]
        )
        # Double-array trie over the reversed pieces. A node's children occupy one contiguous range
        # of a shared table, indexed by the node's base plus the child's byte.
        suffixes = (
            piece[start:] for piece in self.pieces for start in range(len(piece))
        )
        nodes = {
            suffix: i
            for i, suffix in enumerate(dict.fromkeys([*byte_pieces, *suffixes]))
        }
        self._longest = np.array(
            [find_longest_suffix(suffix) for suffix in nodes], np.int32
        )
        self._parents = np.array(
            [nodes.get(suffix[1:], -1) for suffix in nodes], np.int32
        )
        parents = self._parents[256:]
        first_bytes = np.array([suffix[0] for suffix in nodes])[256:]
        min_bytes = np.full(len(nodes), 255)
        max_bytes = np.zeros(len(nodes), int)
        np.minimum.at(min_bytes, parents, first_bytes)
        np.maximum.at(max_bytes, parents, first_bytes)
        child_offsets = 256 + arrays.lengths_to_offsets(
            np.maximum(max_bytes + 1 - min_bytes, 0)
        )
        self._bases = (child_offsets[:-1] - min_bytes).astype(np.int32)
        self._children = np.zeros(child_offsets[-1] + 256, np.int32)
        self._children[self._bases[parents] + first_bytes] = np.arange(256, len(nodes))

    def __len__(self) -> int:
        return len(self.pieces)

    def longest_endings(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte position."""
        deepest_nodes = data.astype(np.int32)
        ends = np.arange(len(data))
        nodes = deepest_nodes
        depth = 1
        while len(ends):
            children = self._children[self._bases[nodes] + data[ends - depth]]
            active = np.flatnonzero(
                (self._parents[children] == nodes) & (ends >= depth)
            )
            ends = ends[active]
            nodes = children[active]
            depth = depth + 1
            deepest_nodes[ends] = nodes
        return self._longest[deepest_nodes]


class Lattice:
    """Segmentation lattice for a batch of words, processed in lockstep one byte at a time.

    A state is a word and the number of its bytes consumed. States are ordered by step, then by
    descending word length, so the words still active at each step always come first.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = arrays.unpack(words)
        n_segments = -(-np.diff(offsets) // MAX_SEGMENT_BYTES)
        word_ids = arrays.row_indices(n_segments)
        starts = offsets[word_ids] + MAX_SEGMENT_BYTES * arrays.ranges(0, n_segments)
        lengths = np.diff(starts, append=len(data))
        order = np.argsort(-lengths, kind="stable")
        self._vocabulary = vocabulary
        self._n_words = len(words)
        self._word_nos = word_ids[order]
        self._starts = starts[order]
        self._widths = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        self._first_states = arrays.lengths_to_offsets(self._widths)
        self._final_states = self._first_states[lengths[order]] + np.arange(len(order))
        self._longest = vocabulary.longest_endings(data)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of ``log_probs``."""
        totals = np.zeros((self._n_words, log_probs.shape[1]))
        np.add.at(totals, self._word_nos, self._forward(log_probs)[self._final_states])
        return totals

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word frequency."""
        log_alpha = self._forward(log_probs[:, None])[:, 0]
        state_counts = np.zeros(len(log_alpha))
        piece_counts = np.zeros(len(log_probs))
        state_counts[self._final_states] = frequencies[self._word_nos]
        for step in range(len(self._widths) - 1, 0, -1):
            for words, pieces, sources in self._arcs(step):
                targets = self._first_states[step] + words
                arc_probs = np.exp(
                    log_alpha[sources] + log_probs[pieces] - log_alpha[targets]
                )
                arc_counts = state_counts[targets] * arc_probs
                state_counts[sources] += arc_counts
                np.add.at(piece_counts, pieces, arc_counts)
        return piece_counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((self._first_states[-1], log_probs.shape[1]))
        for step in range(1, len(self._widths)):
            step_scores = log_alpha[
                self._first_states[step] : self._first_states[step + 1]
            ]
            for arc_idx, (words, pieces, sources) in enumerate(self._arcs(step)):
                arc_scores = log_alpha.take(sources, axis=0) + log_probs.take(
                    pieces, axis=0
                )
                if arc_idx:
                    step_scores[words] = _log_add(
                        step_scores.take(words, axis=0), arc_scores
                    )
                else:
                    step_scores[:] = arc_scores
        return log_alpha

    def _arcs(self, step: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield words, pieces and source states of a step's incoming arcs, longest piece first."""
        lengths = self._vocabulary.lengths
        next_shorter = self._vocabulary.next_shorter
        words = np.arange(self._widths[step])
        pieces = self._longest[self._starts[: len(words)] + (step - 1)]
        while (too_long := lengths[pieces] > step).any():
            pieces = np.where(too_long, next_shorter[pieces], pieces)
        while len(words):
            yield words, pieces, self._first_states[step - lengths[pieces]] + words
            pieces = next_shorter[pieces]
            remaining = np.flatnonzero(pieces >= 0)
            words = words[remaining]
            pieces = pieces[remaining]


def _log_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using only functions that NumPy vectorizes."""
    return np.maximum(left, right) + np.log1p(np.exp(-np.abs(left - right)))
