"""Arrays and a priority queue that spill to a task's local disk when they exceed its memory.

Spill files are anonymous and are deleted with their last reference, so a retried task starts clean.
"""

import os
import struct
import sys
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np

# A spilled run's header holds the file offset of the next run (0 if none) and its own length.
_LINK, _HEADER = "q", "qq"


def blocks(length: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def allocate(length: int, dtype: type, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped if it is larger than ``memory_bytes``."""
    if length * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(length, dtype)
    with tempfile.TemporaryFile() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillFile:
    """An array of unknown length that is written to a file sequentially, then memory-mapped."""

    def __init__(self, dtype: type):
        self._dtype = dtype
        self._file = tempfile.TemporaryFile()

    def append(self, values: np.ndarray) -> None:
        self._file.write(np.ascontiguousarray(values, self._dtype).tobytes())

    def finish(self) -> np.ndarray:
        with self._file as file:
            file.flush()
            if not file.tell():
                return np.empty(0, self._dtype)
            return np.asarray(np.memmap(file, self._dtype, "r"))


class SpillQueue:
    """A bucket priority queue of 64-bit items, FIFO within each priority.

    New items are buffered in memory. When they exceed ``memory_bytes``, each priority's items spill
    to disk as one run in a linked list. Only each list's head and tail offsets stay in memory.
    """

    def __init__(self, memory_bytes: int):
        self._memory_bytes = memory_bytes
        self._used = 0
        self._file = None
        self._newest: dict[int, deque[bytes]] = defaultdict(deque)
        self._first_run: dict[int, int] = {}
        self._last_run: dict[int, int] = {}

    def __enter__(self) -> "SpillQueue":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def push(self, priority: int, items: np.ndarray) -> None:
        self._newest[priority].append(items.tobytes())
        self._used += sys.getsizeof(self._newest[priority][-1])
        if self._used > self._memory_bytes:
            self._spill()

    def _spill(self) -> None:
        file = self._file = self._file or tempfile.TemporaryFile()
        for priority, runs in self._newest.items():
            run = b"".join(runs)
            offset = file.seek(0, os.SEEK_END)
            file.write(struct.pack(_HEADER, 0, len(run)) + run)
            if self._first_run.setdefault(priority, offset) != offset:
                file.seek(self._last_run[priority])
                file.write(struct.pack(_LINK, offset))
            self._last_run[priority] = offset
        self._newest.clear()
        self._used = 0

    def _oldest_run(self, priority: int) -> bytes | None:
        if priority in self._first_run:
            self._file.seek(self._first_run.pop(priority))
            next_offset, size = struct.unpack(
                _HEADER, self._file.read(struct.calcsize(_HEADER))
            )
            if next_offset:
                self._first_run[priority] = next_offset
            return self._file.read(size)
        if runs := self._newest.get(priority):
            self._used -= sys.getsizeof(runs[0])
            return runs.popleft()
        return None

    def pop(self, priority: int, enough: float = np.inf) -> np.ndarray:
        """Dequeue this priority's oldest runs until they total ``enough`` items or none remain."""
        buffer = bytearray()
        while (
            len(buffer) < 8 * enough and (run := self._oldest_run(priority)) is not None
        ):
            buffer += run
        return np.frombuffer(buffer, np.int64)
