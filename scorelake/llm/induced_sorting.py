"""External-memory induced suffix sorting using disk-backed priority queues.

This follows SA-IS (Nong et al., 2009) in its external form (Bingmann et al., 2013). A suffix is
*S-type* if it is smaller than the next one and *L-type* otherwise. An *LMS* (leftmost S-type)
suffix, called a valley in method names, is an S-type suffix preceded by an L-type one. Given the
sorted LMS suffixes, an ascending pass induces the order of the L-type suffixes and a descending
pass that of the S-type ones. The LMS suffixes are sorted by naming the LMS substrings and
recursively sorting the reduced text of those names.

A pass never materializes the suffix array. It pops tuples of position and longest common prefix
(LCP) length from queues keyed by first symbol, and pushes each tuple's predecessor, in batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scorelake.llm import arrays
from scorelake.llm.spill import SpillQueue, SpooledArray, allocate

# A tuple packs the LCP with the previous suffix into these low bits and the position above them.
_PREFIX_BITS = 16
_UNKNOWN_LCP = 2**_PREFIX_BITS - 1
_MAX_BATCH = 2**16
# Sort order among suffixes with the same first symbol: those induced from an earlier priority,
# then those induced from the same priority, then the seeds of the pass.
_FROM_EARLIER, _FROM_SAME, _SEED = range(3)


def iter_sorted_suffixes(
    text: np.ndarray, max_prefix: int, memory_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of suffix positions of a byte text, in descending lexicographic order.

    Each position comes with its LCP with the previous suffix, capped at ``max_prefix``. No single
    queue or array uses more than about ``memory_bytes`` of memory.
    """
    if not 0 < max_prefix < _UNKNOWN_LCP:
        raise ValueError(f"max_prefix must lie between 0 and {_UNKNOWN_LCP}")
    if len(text):
        for positions, lcps, _ in _RecursionLevel(text, None, memory_bytes).sort(
            max_prefix
        ):
            yield positions, lcps


class _RecursionLevel:
    """One level of the SA-IS recursion: bytes at the top level, LMS substring names below it.

    Each byte value has its own priority. There are too many names for that, so ``bounds``
    partitions them: odd priorities hold a single name, even ones a range known to fit in memory.
    """

    def __init__(self, text: np.ndarray, bounds: np.ndarray | None, memory_bytes: int):
        self.text = text
        self.bounds = bounds
        self.memory_bytes = memory_bytes
        self.n_priorities = 256 if bounds is None else len(bounds) + 1
        self.batch_size = min(_MAX_BATCH, max(memory_bytes // 16, 2))

    def sort(
        self, max_prefix: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return batches of positions, LCPs and S-type flags, in descending suffix order."""
        lms_positions = self._find_valleys()
        return self._induce(
            (lms_positions[ids] for ids in self._sort_valleys(lms_positions)),
            max_prefix,
        )

    def _batches(self, length: int) -> Iterator[slice]:
        starts = range(0, length, self.batch_size)
        return (slice(start, min(start + self.batch_size, length)) for start in starts)

    def _find_valleys(self) -> np.ndarray:
        lms_positions = SpooledArray(_index_type(len(self.text)), self.memory_bytes)
        run_ends = np.empty(0, np.int64)
        is_l_type = np.empty(0, bool)
        for batch in self._batches(len(self.text) - 1):
            symbols = self.text[batch]
            next_symbols = self.text[batch.start + 1 : batch.stop + 1]
            mismatches = np.flatnonzero(symbols != next_symbols)
            run_ends = np.concatenate([run_ends[-1:], batch.start + mismatches])
            is_l_type = np.concatenate(
                [is_l_type[-1:], (symbols > next_symbols)[mismatches]]
            )
            lms_positions.append(
                run_ends[np.flatnonzero(is_l_type[:-1] > is_l_type[1:])] + 1
            )
        return lms_positions.finish()

    def _sort_valleys(self, lms_positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of indices into ``lms_positions``, in descending suffix order."""
        if not len(lms_positions):
            return
        names, bounds, n_names = self._name_stretches(lms_positions)
        if n_names < len(lms_positions):
            yield from (
                ids
                for ids, _, _ in _RecursionLevel(
                    names, bounds, self.memory_bytes
                ).sort()
            )
            return
        ids_by_name = allocate(len(names), names.dtype, self.memory_bytes)
        for batch in self._batches(len(names)):
            ids_by_name[names[batch]] = np.arange(batch.start, batch.stop)
        yield from (ids_by_name[::-1][batch] for batch in self._batches(len(names)))

    def _name_stretches(
        self, lms_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return order-preserving LMS substring names, their partition bounds and distinct count.

        Inducing from unsorted LMS suffixes sorts exactly these substrings.
        """
        text, n_lms = self.text, len(lms_positions)
        id_lookup = allocate(len(text) // 2 + 1, lms_positions.dtype, self.memory_bytes)
        for batch in self._batches(n_lms):
            id_lookup[lms_positions[batch] >> 1] = np.arange(batch.start, batch.stop)
        names = allocate(n_lms, lms_positions.dtype, self.memory_bytes)
        stride = min(
            max(n_lms // 64, self.batch_size // 4, 1), max(self.memory_bytes // 64, 2)
        )
        splitters, n_remaining, n_names = [], n_lms, 0
        ids, last_name = np.array([n_lms - 1]), n_lms
        for positions, _, is_s_type in self._induce(
            lms_positions[batch] for batch in self._batches(n_lms)
        ):
            is_lms = (
                is_s_type & (text[positions - 1] > text[positions]) & (positions > 0)
            )
            if not is_lms.any():
                continue
            ids = np.concatenate(
                [ids[-1:], id_lookup[positions[np.flatnonzero(is_lms)] >> 1]]
            )
            is_new = self._differ(lms_positions, ids)
            ranks = np.arange(n_remaining - 1, n_remaining - len(ids), -1)
            batch_names = np.minimum.accumulate(np.where(is_new, ranks, last_name))
            names[ids[1:]] = batch_names
            splitters.append(batch_names[ranks[0] % stride :: stride].copy())
            last_name = batch_names[-1]
            n_remaining = ranks[-1]
            n_names = n_names + np.count_nonzero(is_new)
        pivots = np.unique(np.concatenate(splitters))
        return (
            names,
            np.column_stack([pivots, pivots + 1]).ravel().astype(names.dtype),
            n_names,
        )

    def _differ(self, lms_positions: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Flag LMS substrings that differ from the previous one. The text's last is always unique."""
        starts = lms_positions[ids]
        lengths = lms_positions.take(ids + 1, mode="clip") - starts
        differs = (lengths[1:] != lengths[:-1]) | (lengths[1:] == 0)
        rows, offset = np.flatnonzero(~differs), 0
        while len(rows):
            is_equal = (
                self.text[starts[rows] + offset] == self.text[starts[rows + 1] + offset]
            )
            differs[rows[~is_equal]] = True
            rows = rows[is_equal & (lengths[rows] > offset)]
            offset = offset + 1
        return differs

    def _induce(
        self, lms_batches: Iterable[np.ndarray], max_prefix: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Induce the order of all suffixes from that of the LMS suffixes. Both are descending."""
        seeds = SpillQueue(self.memory_bytes)
        l_type_queue = SpillQueue(self.memory_bytes)
        for positions in lms_batches:
            self._push(seeds, positions[::-1].astype(np.int64), in_front=True)
        capped_lcp = (
            _CappedLcp(self.text, max_prefix, self.memory_bytes) if max_prefix else None
        )
        for priority, positions, lcps, is_induced in self._sweep(
            seeds, True, capped_lcp
        ):
            if is_induced.any():
                # Shift the LCPs by one: in reverse order, each suffix takes the next row's LCP.
                tuples = positions << _PREFIX_BITS | np.append(
                    lcps[1:], np.uint16(_UNKNOWN_LCP)
                )
                l_type_queue.push(priority, tuples[is_induced][::-1], in_front=True)
        return (batch[1:] for batch in self._sweep(l_type_queue, False, capped_lcp))

    def _sweep(
        self, seeds: SpillQueue, ascending: bool, capped_lcp: _CappedLcp | None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Pop seeds and induced suffixes in order, pushing predecessors due later in this pass."""
        queue = SpillQueue(self.memory_bytes)
        if ascending:
            self._push(queue, np.array([len(self.text) - 1]))
        prev_position = len(self.text)
        for priority in range(self.n_priorities)[:: 1 if ascending else -1]:
            is_range = self.bounds is not None and priority % 2 == 0
            pop = self._pop_range if is_range else self._pop_symbol
            for tuples, is_induced, rows in pop(queue, seeds, priority, ascending):
                positions = tuples >> _PREFIX_BITS
                lcps = tuples.astype(np.uint16)
                if capped_lcp:
                    capped_lcp.complete(positions, lcps, prev_position)
                yield priority, positions, lcps, is_induced
                self._push(
                    queue, positions[rows] - 1, capped_lcp and (capped_lcp, lcps, rows)
                )
                prev_position = positions[-1]

    def _inducing(
        self, positions: np.ndarray, is_induced: bool, ascending: bool
    ) -> np.ndarray:
        """Return the indices of the rows whose predecessor must be induced in this pass."""
        comparators = (
            (np.greater, np.greater_equal) if ascending else (np.less, np.less_equal)
        )
        should_induce = comparators[is_induced](
            self.text[positions - 1], self.text[positions]
        )
        return np.flatnonzero(should_induce & (positions > 0))

    def _pop_symbol(
        self, queue: SpillQueue, seeds: SpillQueue, priority: int, ascending: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield one symbol's tuples, induced flags and inducing rows. FIFO order is sort order."""
        for source, is_induced in ((queue, True), (seeds, False)):
            for tuples in source.drain(priority, self.batch_size):
                rows = self._inducing(tuples >> _PREFIX_BITS, is_induced, ascending)
                yield tuples, np.full(len(tuples), is_induced), rows

    def _pop_range(
        self, queue: SpillQueue, seeds: SpillQueue, priority: int, ascending: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Like ``_pop_symbol`` for a name range, in one batch with all suffixes induced within it."""
        low = self.bounds[priority - 1] if priority else 0
        high = self.bounds[priority] if priority < len(self.bounds) else len(self.text)
        frontiers = [
            (tuples >> _PREFIX_BITS, kind)
            for source, kind in ((queue, _FROM_EARLIER), (seeds, _SEED))
            for tuples in source.drain(priority, len(self.text))
        ]
        if not frontiers:
            return
        parents, outgoing_rows, n_rows = [], [], 0
        for positions, kind in frontiers:
            rows = self._inducing(positions, kind != _SEED, ascending)
            prev_symbols = self.text[positions[rows] - 1]
            in_range = (low <= prev_symbols) & (prev_symbols < high)
            parents.append(n_rows + rows[in_range])
            outgoing_rows.append(n_rows + rows[~in_range])
            n_rows += len(positions)
            if in_range.any():
                frontiers.append((positions[rows[in_range]] - 1, _FROM_SAME))
        positions = np.concatenate([frontier for frontier, _ in frontiers])
        kinds = np.repeat(
            [kind for _, kind in frontiers],
            [len(frontier) for frontier, _ in frontiers],
        )
        symbols = self.text[positions].astype(np.int64)
        keys = 4 * (symbols - low if ascending else high - symbols) + kinds
        order = _argsort_with_parent_tiebreak(keys, np.concatenate(parents))
        is_outgoing = np.zeros(n_rows, bool)
        is_outgoing[np.concatenate(outgoing_rows)] = True
        yield positions[order] << _PREFIX_BITS, kinds[order] != _SEED, np.flatnonzero(
            is_outgoing[order]
        )

    def _push(
        self,
        queue: SpillQueue,
        positions: np.ndarray,
        lcp_context: tuple[_CappedLcp, np.ndarray, np.ndarray] | None = None,
        in_front: bool = False,
    ) -> None:
        """Enqueue suffixes by first symbol, deriving their LCPs from ``lcp_context`` if given."""
        if not len(positions):
            return
        priorities = self.text[positions]
        if self.bounds is not None:
            buckets = np.searchsorted(self.bounds, priorities, side="right")
            priorities = buckets.astype(np.min_scalar_type(self.n_priorities))
        order = np.argsort(priorities, kind="stable")
        priorities = priorities[order]
        run_offsets = arrays.run_offsets(priorities)
        lcps = _UNKNOWN_LCP
        if lcp_context:
            capped_lcp, source_lcps, rows = lcp_context
            lcps = capped_lcp.induced(source_lcps, rows[order], run_offsets[:-1])
        tuples = positions[order] << _PREFIX_BITS | lcps
        bounds = run_offsets.tolist()
        for priority, start, stop in zip(
            priorities[run_offsets[:-1]].tolist(), bounds, bounds[1:]
        ):
            queue.push(priority, tuples[start:stop], in_front)


class _CappedLcp:
    """Computes capped LCPs by induction within a batch and direct comparison at its boundaries."""

    def __init__(self, text: np.ndarray, cap: int, memory_bytes: int):
        padded = allocate(len(text) + cap, np.uint8, memory_bytes)
        padded[: len(text)] = text
        self._windows = sliding_window_view(padded, cap)
        self._length = len(text)
        self._cap = cap

    def complete(
        self, positions: np.ndarray, lcps: np.ndarray, prev_position: int
    ) -> None:
        """Fill in the unknown LCPs of a batch that follows the suffix at ``prev_position``."""
        rows = np.flatnonzero(lcps == _UNKNOWN_LCP)
        current = positions[rows]
        previous = np.where(rows > 0, positions[rows - 1], prev_position)
        differs = self._windows[current] != self._windows[previous]
        first_mismatch = differs.argmax(axis=1)
        lengths = np.where(
            (first_mismatch > 0) | differs[:, 0], first_mismatch, self._cap
        )
        lcps[rows] = np.minimum(lengths, self._length - np.maximum(current, previous))

    def induced(
        self, lcps: np.ndarray, rows: np.ndarray, run_starts: np.ndarray
    ) -> np.ndarray:
        """Return LCPs of predecessors with the same first symbol: 1 + the minimum between rows."""
        range_minima = np.minimum.reduceat(np.append(lcps, np.uint16(0)), rows + 1)
        lengths = np.empty(len(rows), np.uint16)
        lengths[1:] = np.minimum(range_minima[:-1] + 1, self._cap)
        lengths[run_starts] = _UNKNOWN_LCP
        return lengths


def _index_type(length: int) -> type:
    return np.int32 if length < 2**31 - 1 else np.int64


def _argsort_with_parent_tiebreak(keys: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Stably argsort by key, except that the last ``len(parents)`` rows break ties by parent rank."""
    n_rows = len(keys)
    index_bits = n_rows.bit_length()
    order = np.sort(keys << index_bits | np.arange(n_rows)) & (2**index_bits - 1)
    ranks = np.empty(n_rows, np.int64)
    ranks[order] = np.arange(n_rows)
    children = np.arange(n_rows - len(parents), n_rows)
    slots = np.sort(ranks[children])
    while True:
        sorted_children = children[
            np.argsort(keys[children] << index_bits | ranks[parents])
        ]
        if np.array_equal(order[slots], sorted_children):
            return order
        order[slots], ranks[sorted_children] = sorted_children, slots
