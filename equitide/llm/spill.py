"""Task-local arrays and a priority queue that spill to disk when a memory budget is exceeded."""

from __future__ import annotations

import math
import mmap
import tempfile
import weakref
from bisect import bisect_left

import numpy as np

MAX_BLOCK = 6_144
BLOCKS_PER_RUN = 6
MAX_RUNS = 32
SAMPLES = 32


class Workspace:
    """Allocates arrays in memory up to ``memory_bytes`` in total, then spills to ``spill_folder``.

    Spill files are unnamed, memory-mapped, and removed when their arrays are freed or the task is
    killed. Without a folder, everything stays in memory. ``block`` is the number of items to process
    at once, sized to fit the CPU cache.
    """

    def __init__(self, spill_folder: str | None, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.block = min(max(memory_bytes >> 9, SAMPLES), MAX_BLOCK)
        self.spilled_bytes = 0
        self._folder = spill_folder
        self._free_bytes = memory_bytes

    def zeros(self, shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
        nbytes = math.prod(np.atleast_1d(shape).tolist()) * np.dtype(dtype).itemsize
        if nbytes <= self._free_bytes or self._folder is None:
            array = np.zeros(shape, dtype)
            self._free_bytes -= nbytes
            weakref.finalize(array, self._release, nbytes)
            return array
        self.spilled_bytes += nbytes
        with tempfile.TemporaryFile(dir=self._folder) as file:
            file.truncate(nbytes)
            return np.frombuffer(mmap.mmap(file.fileno(), nbytes), dtype).reshape(shape)

    def _release(self, nbytes: int) -> None:
        self._free_bytes += nbytes

    def blocks(self, count: int) -> list[slice]:
        """Return block-sized slices covering ``count`` items."""
        return [
            slice(i, min(i + self.block, count)) for i in range(0, count, self.block)
        ]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 32-bit keys using a much faster sort of packed values."""
    packed = keys.astype(np.int64) << 32
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def _merge_by_priority(parts: list[np.ndarray]) -> np.ndarray:
    if len(parts) == 1:
        return parts[0]
    rows = np.concatenate(parts)
    return rows.take(stable_argsort(rows[:, 0]), axis=0)


class SpillQueue:
    """A min-priority queue of int32 rows, keyed on the first column with ties in FIFO order.

    Rows are pushed and popped in batches. Only the front and insertion buffers must be in memory.
    The rest is stored in the workspace as sorted runs, which are written and read sequentially.
    """

    def __init__(self, workspace: Workspace, width: int):
        self._space, self._width = workspace, width
        self._front = np.zeros((0, width), np.int32)
        # Invariant: every row with a priority value below this limit is in the front buffer.
        self._limit = -1
        self._arrivals: list[np.ndarray] = []
        self._arrived = 0
        self._runs: list[np.ndarray] = []

    def push(self, rows: np.ndarray) -> None:
        """Add rows, which must already be sorted by priority."""
        num_front = _count_below(rows, self._limit, len(rows))
        if num_front:
            priorities = self._front[:, 0]
            positions = priorities.searchsorted(
                rows[:num_front, 0], "right"
            ) + np.arange(num_front)
            is_existing = np.ones(len(priorities) + num_front, bool)
            is_existing[positions] = False
            row_dtype = f"V{4 * self._width}"
            front = np.empty(len(is_existing), row_dtype)
            front[positions] = rows[:num_front].view(row_dtype)[:, 0]
            front[is_existing] = self._front.view(row_dtype)[:, 0]
            self._front = front.view(np.int32).reshape(-1, self._width)
            if len(front) > BLOCKS_PER_RUN * self._space.block:
                # Insert as the first run: front rows are older than equal-priority rows elsewhere.
                self._add_run(0, self._front)
                self._front, self._limit = self._front[:0], -1
        if num_front < len(rows):
            self._arrivals.append(rows[num_front:])
            self._arrived += len(rows) - num_front
            if self._arrived >= BLOCKS_PER_RUN * self._space.block:
                self._write_run()

    def front(self) -> np.ndarray:
        """Peek at the next batch of rows, in order. It is empty only if the queue is empty."""
        if not len(self._front):
            self._write_run()
            if self._runs:
                self._front, self._limit = self._take_lowest(self._runs)
        return self._front

    def pop(self, count: int) -> None:
        """Remove the first ``count`` rows from the front buffer."""
        self._front = self._front[count:]

    def _write_run(self) -> None:
        if self._arrivals:
            self._add_run(len(self._runs), _merge_by_priority(self._arrivals))
            self._arrivals, self._arrived = [], 0

    def _add_run(self, index: int, rows: np.ndarray) -> None:
        self._runs.insert(index, self._space.zeros(rows.shape, np.int32))
        self._runs[index][:] = rows
        if len(self._runs) > MAX_RUNS:
            self._merge_short_runs()

    def _merge_short_runs(self) -> None:
        """Merge half of the runs, choosing consecutive ones so that ties stay in FIFO order."""
        fan_in = MAX_RUNS // 2
        merged_sizes = np.convolve(
            [len(run) for run in self._runs], np.ones(fan_in, int), "valid"
        )
        merge_slice = slice(merged_sizes.argmin(), merged_sizes.argmin() + fan_in)
        runs, offset = self._runs[merge_slice], 0
        merged = self._space.zeros((merged_sizes.min(), self._width), np.int32)
        while runs:
            rows, _ = self._take_lowest(runs)
            merged[offset : offset + len(rows)] = rows
            offset += len(rows)
        self._runs[merge_slice] = [merged]

    def _take_lowest(self, runs: list[np.ndarray]) -> tuple[np.ndarray, int]:
        """Pop about one block of rows; return them with a lower bound on remaining priorities."""
        block_size = self._space.block
        stride = block_size // SAMPLES
        samples = np.sort(
            np.concatenate([run[stride - 1 : block_size : stride, 0] for run in runs])
        )
        limit = int(samples[SAMPLES - 1]) if len(samples) >= SAMPLES else 1 << 31
        parts, tie_capacity = [], block_size
        for i, run in enumerate(runs):
            num_rows = _count_below(run, limit, block_size)
            if tie_capacity:
                num_ties = _count_below(run[num_rows:], limit + 1, tie_capacity)
                num_rows = num_rows + num_ties
                tie_capacity = tie_capacity - num_ties
            if num_rows:
                parts.append(run[:num_rows])
                runs[i] = run[num_rows:]
        runs[:] = [run for run in runs if len(run)]
        return _merge_by_priority(parts), limit


def _count_below(run: np.ndarray, priority: int, max_count: int) -> int:
    return bisect_left(memoryview(run[:max_count, 0]), priority)
