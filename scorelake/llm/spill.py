"""Arrays and priority queues that spill to disk when they exceed their memory budget.

Spill files are anonymous temporary files in Spark's local directories, deleted when their owner is
garbage collected. They are not needed after the task, so executor loss only costs a task retry.
"""

from __future__ import annotations

import os
import tempfile
import weakref
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
from numpy.typing import DTypeLike


class _SpillFile:
    """An append-only temporary file holding values of a single dtype."""

    def __init__(self, dtype: DTypeLike):
        local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        self._file = tempfile.TemporaryFile(
            dir=local_dirs[os.getpid() % len(local_dirs)] or None
        )
        weakref.finalize(self, self._file.close)
        self._dtype, self._length = np.dtype(dtype), 0

    def append(self, values: np.ndarray) -> range:
        self._file.seek(self._length * self._dtype.itemsize)
        self._file.write(np.ascontiguousarray(values, self._dtype).view(np.uint8))
        self._length += len(values)
        return range(self._length - len(values), self._length)

    def read(self, indices: range) -> np.ndarray:
        self._file.seek(indices.start * self._dtype.itemsize)
        return np.frombuffer(
            self._file.read(len(indices) * self._dtype.itemsize), self._dtype
        )

    def mapped(self, length: int | None = None) -> np.ndarray:
        self._file.flush()
        return np.asarray(
            np.memmap(self._file, self._dtype, "r+", shape=length or self._length)
        )


def allocate(length: int, dtype: DTypeLike, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped if it is larger than ``memory_bytes``."""
    if length * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(length, dtype)
    return _SpillFile(dtype).mapped(length)


class SpooledArray:
    """Builds an array of unknown length, spilling to disk once it exceeds ``memory_bytes``."""

    def __init__(self, dtype: DTypeLike, memory_bytes: int):
        self._dtype, self._room = dtype, memory_bytes
        self._parts = [np.empty(0, dtype)]
        self._file = None

    def append(self, values: np.ndarray) -> None:
        self._parts.append(values.astype(self._dtype))
        self._room -= self._parts[-1].nbytes
        if self._room < 0:
            self._file = self._file or _SpillFile(self._dtype)
            self._file.append(np.concatenate(self._parts))
            self._parts = []

    def finish(self) -> np.ndarray:
        parts, self._parts = self._parts, []
        return self._file.mapped() if self._file else np.concatenate(parts)


class SpillQueue:
    """A batch-oriented priority queue of tuples packed into 64 bits, with small integer priorities.

    Tuples with the same priority keep their order. They are stored as runs. When the in-memory
    runs exceed ``memory_bytes``, all of them are spilled to disk and read back only when dequeued.
    """

    def __init__(self, memory_bytes: int):
        self._memory_bytes = memory_bytes
        self._held_bytes = 0
        self._lines: defaultdict[int, deque[int]] = defaultdict(deque)
        self._held: dict[int, np.ndarray] = {}
        self._spilled: dict[int, range] = {}
        self._n_runs, self._file = 0, None

    def push(self, priority: int, tuples: np.ndarray, in_front: bool = False) -> None:
        """Append a run to the queue for ``priority``, or prepend it if ``in_front`` is set."""
        self._n_runs += 1
        queue = self._lines[priority]
        (queue.appendleft if in_front else queue.append)(self._n_runs)
        self._held[self._n_runs] = tuples.copy()
        self._held_bytes += tuples.nbytes
        if self._held_bytes > self._memory_bytes:
            self._file = self._file or _SpillFile(np.int64)
            self._spilled |= {
                run_id: self._file.append(run) for run_id, run in self._held.items()
            }
            self._held, self._held_bytes = {}, 0

    def drain(self, priority: int, batch_size: int) -> Iterator[np.ndarray]:
        """Dequeue all tuples of a priority in batches, including any pushed during iteration."""
        queue = self._lines[priority]
        while queue:
            runs, size = [], 0
            while queue and size < batch_size:
                runs.append(self._take(queue.popleft()))
                size += len(runs[-1])
            yield np.concatenate(runs)

    def _take(self, run_id: int) -> np.ndarray:
        if run_id in self._spilled:
            return self._file.read(self._spilled.pop(run_id))
        self._held_bytes -= self._held[run_id].nbytes
        return self._held.pop(run_id)
