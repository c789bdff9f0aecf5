"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files, so they are removed however the task ends, and no other
task or retry depends on them.
"""

import math
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_MERGE_FAN_IN = 8


@dataclass(frozen=True)
class Workspace:
    """Spill settings: arrays larger than ``memory_bytes`` are backed by files in ``folder``.

    Spilling is disabled if ``folder`` is None. Data is processed ``block`` elements at a time.
    """

    folder: str | None
    memory_bytes: int = 32 << 20
    block: int = 1 << 15

    def fits(self, n_bytes: int) -> bool:
        """Return whether an array of this size stays in memory."""
        return self.folder is None or n_bytes <= self.memory_bytes

    def zeros(self, length: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if self.fits(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def collect(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate one or more arrays, spilling to disk if needed."""
        buffer = SpillableArray(self)
        for chunk in chunks:
            buffer.append(chunk)
        return buffer.finish()

    def slices(self, length: int) -> Iterator[slice]:
        """Return slices that split an array of this length into blocks."""
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


class SpillableArray:
    """An append-only array that spills to a temporary file once it exceeds the memory budget."""

    def __init__(self, workspace: Workspace):
        self.n_bytes = 0
        self._workspace = workspace
        self._parts: list[np.ndarray] = []
        self._file = None

    def append(self, chunk: np.ndarray) -> None:
        """Append rows, which must have the same dtype and width as the earlier ones."""
        self.n_bytes += chunk.nbytes
        self._parts.append(chunk)
        if not self._workspace.fits(self.n_bytes):
            self._file = self._file or tempfile.TemporaryFile(
                dir=self._workspace.folder
            )
            self._file.writelines(buffered.tobytes() for buffered in self._parts)
            self._parts = [chunk[:0].copy()]

    def finish(self) -> np.ndarray:
        """Return all rows as one array. This instance cannot be used afterwards."""
        rows, self._parts = np.concatenate(self._parts), []
        if self._file is None:
            return rows
        with self._file:
            self._file.flush()
            return np.asarray(np.memmap(self._file, rows.dtype, "r+")).reshape(
                -1, *rows.shape[1:]
            )


class ExternalPriorityQueue:
    """A min-priority queue of integer rows, keyed on the first column, with FIFO tie-breaking.

    Implemented as a sequence heap (Sanders, 2000) with bulk operations. A small sorted head buffer
    holds the lowest rows. The rest are stored in sorted runs, which are merged in tiers, written
    once and read sequentially.
    """

    def __init__(self, workspace: Workspace, sorted_rows: np.ndarray):
        self._workspace = workspace
        self._head = sorted_rows[:0]
        self._runs = [sorted_rows]
        self._tiers = [math.inf]
        self._arrivals: list[np.ndarray] = []
        self._n_arrivals = 0

    def push(self, sorted_rows: np.ndarray) -> None:
        """Insert a batch of rows that is already sorted by key."""
        n_head_rows = (
            sorted_rows[:, 0].searchsorted(self._head[-1, 0]) if len(self._head) else 0
        )
        if n_head_rows:
            self._head = _concat_and_sort([self._head, sorted_rows[:n_head_rows]])
        if n_head_rows < len(sorted_rows):
            self._arrivals.append(sorted_rows[n_head_rows:])
            self._n_arrivals += len(sorted_rows) - n_head_rows
        if self._n_arrivals >= self._workspace.block:
            self._seal_arrivals()

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` of the lowest rows. The result is empty only if the queue is."""
        if not len(self._head):
            self._seal_arrivals()
            self._head = _pop_lowest_rows(
                self._runs, min(3 * count, self._workspace.block)
            )
        return self._head[:count]

    def pop(self, count: int) -> np.ndarray:
        """Remove and return the rows that ``peek`` would return."""
        rows = self.peek(count)
        self._head = self._head[count:]
        return rows

    def _seal_arrivals(self) -> None:
        if not self._arrivals:
            return
        run, tier = _concat_and_sort(self._arrivals), 0
        self._arrivals, self._n_arrivals = [], 0
        n_older_runs = _MERGE_FAN_IN - 1
        while self._tiers[-n_older_runs:] == [tier] * n_older_runs:
            run = self._workspace.collect(
                self._merged([*self._runs[-n_older_runs:], run])
            )
            del self._runs[-n_older_runs:], self._tiers[-n_older_runs:]
            tier += 1
        self._runs.append(run)
        self._tiers.append(tier)

    def _merged(self, runs: list[np.ndarray]) -> Iterator[np.ndarray]:
        while len(rows := _pop_lowest_rows(runs, self._workspace.block)):
            yield rows


def _concat_and_sort(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate the chunks and stable-sort the rows by their first column."""
    rows = np.concatenate(chunks)
    return rows.take(rows[:, 0].argsort(kind="stable"), axis=0)


def _pop_lowest_rows(runs: list[np.ndarray], count: int) -> np.ndarray:
    """Remove and return roughly the ``count`` lowest rows of sorted runs, given oldest first."""
    stride = count // 64 + 1
    sampled_keys = np.sort(np.concatenate([run[:count:stride, 0] for run in runs]))
    if not len(sampled_keys):
        return runs[0]
    boundary_keys = [run[count, 0] for run in runs if len(run) > count]
    cutoff = min([sampled_keys[: count // stride][-1], *boundary_keys])
    popped, side = [], "right"
    for index, run in enumerate(runs):
        end = run[:count, 0].searchsorted(cutoff, side)
        popped.append(run[:end])
        runs[index] = run[end:]
        # Preserve FIFO order: if this run retains a row with the cutoff key, newer runs must too.
        if end < len(run) and run[end, 0] == cutoff:
            side = "left"
    return _concat_and_sort(popped)
