"""A text buffer and a priority queue that spill to disk when a task exceeds its memory budget."""

import weakref
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from cohortloom.llm.arrays import sizes_to_offsets
from cohortloom.llm.task_files import TaskFolder

_FAN_OUT = 256


class SpillBuffer:
    """Buffers byte chunks in memory, spilling them all to one new file whenever they exceed ``memory`` bytes.

    A spill file is deleted once its chunks are no longer referenced. ``block`` is the number of records processed per
    batch, sized to a small fraction of the memory budget.
    """

    def __init__(self, folder: TaskFolder, memory: int):
        self._folder, self._memory = folder, memory
        self._held: weakref.WeakSet[Chunk] = weakref.WeakSet()
        self.block = max(memory >> 10, 4)
        self.held_bytes = self.files_written = 0

    def keep(self, data: memoryview, append_to: "Chunk | None" = None) -> "Chunk":
        """Store ``data`` in a new chunk, or add it to ``append_to``, which must be in memory. Return the chunk."""
        chunk = append_to or Chunk(self)
        if not append_to:
            self._held.add(chunk)
        chunk.extend(data)
        if self.held_bytes > self._memory:
            self._write_out()
        return chunk

    def _write_out(self) -> None:
        file = _SpillFile(self._folder)
        with file.stream:
            for chunk in self._held:
                chunk.move_to(file)
        self._held.clear()
        self.files_written += 1


class _SpillFile:
    def __init__(self, folder: TaskFolder):
        self._folder = folder
        self._name, cleanup = folder.scratch_file()
        self.stream: pa.NativeFile = folder.create(self._name)
        weakref.finalize(self, cleanup)

    def read(self, start: int, size: int) -> bytes:
        with self._folder.open(self._name) as source:
            return source.read_at(size, start)


class Chunk:
    """A byte sequence stored either in memory or in a spill ``file``."""

    __slots__ = ("__weakref__", "_data", "_offset", "_spill", "file", "size")

    def __init__(self, spill: SpillBuffer):
        self._spill = spill
        self._data = bytearray()
        self._offset = 0
        self.file = None
        self.size = 0

    def __del__(self) -> None:
        self._spill.held_bytes -= len(self._data)

    def extend(self, data: memoryview) -> None:
        self._data += data
        self.size += data.nbytes
        self._spill.held_bytes += data.nbytes

    def read(self, start: int, stop: int) -> bytes | memoryview:
        return (
            self.file.read(self._offset + start, stop - start)
            if self.file
            else memoryview(self._data)[start:stop]
        )

    def move_to(self, file: _SpillFile) -> None:
        self.file, self._offset = file, file.stream.tell()
        self._spill.held_bytes -= file.stream.write(self._data)
        self._data = b""


class Text:
    """A chunked sequence of unsigned integer symbols. Chunk ``i`` covers ``[starts[i], starts[i + 1])``."""

    def __init__(self, spill: SpillBuffer, symbol_dtype: np.dtype):
        self.spill = spill
        self.symbol = np.dtype(symbol_dtype)
        self.starts = [0]
        self._chunks: list[Chunk] = []

    def __len__(self) -> int:
        return self.starts[-1]

    def append(self, symbols: np.ndarray) -> None:
        for start in range(0, len(symbols), self.spill.block):
            block = symbols[start : start + self.spill.block].astype(self.symbol)
            last_chunk = self._chunks[-1] if self._chunks else None
            if (
                last_chunk
                and not last_chunk.file
                and len(self) - self.starts[-2] + len(block) <= self.spill.block
            ):
                self.spill.keep(block.data, last_chunk)
                self.starts[-1] += len(block)
            else:
                self._chunks.append(self.spill.keep(block.data))
                self.starts.append(len(self) + len(block))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the symbols in ``[start, stop)``, zero-padding any positions outside the text."""
        itemsize = self.symbol.itemsize
        position = max(start, 0)
        end = min(stop, len(self))
        parts = [bytes((position - start) * itemsize)]
        while position < end:
            index = bisect_right(self.starts, position) - 1
            chunk_start = self.starts[index]
            read_end = min(end, self.starts[index + 1])
            parts.append(
                self._chunks[index].read(
                    (position - chunk_start) * itemsize,
                    (read_end - chunk_start) * itemsize,
                )
            )
            position = read_end
        return np.frombuffer(
            b"".join(parts).ljust((stop - start) * itemsize, b"\0"), self.symbol
        )


class PriorityQueue:
    """A batched queue of records with non-negative integer priorities, FIFO within each priority.

    Implemented as a radix heap: only priority groups that have been accessed get a list per priority. Other records
    are deferred to a coarser queue, so a spill writes a few large chunks regardless of the number of priorities.
    """

    def __init__(self, spill: SpillBuffer, record: np.dtype):
        self._spill = spill
        self._record = record
        self._batch_bytes = spill.block * record.itemsize
        self._lists: dict[int, deque[Chunk]] = defaultdict(deque)
        self._open_groups = {0}
        self._deferred = np.dtype(
            [("priority", np.int64), ("record", f"V{record.itemsize}")]
        )
        self._coarser: PriorityQueue | None = None

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        if int(priorities.max(initial=0)) >= _FAN_OUT:
            in_open_group = np.isin(priorities // _FAN_OUT, list(self._open_groups))
            self._defer(priorities[~in_open_group], records.compress(~in_open_group))
            priorities = priorities[in_open_group]
            records = records.compress(in_open_group)
        counts = np.bincount(priorities)
        order = np.argsort(
            priorities.astype(np.min_scalar_type(len(counts))), kind="stable"
        )
        data = records.take(order).view(np.uint8).data
        distinct_priorities = np.flatnonzero(counts)
        offsets = (
            sizes_to_offsets(counts[distinct_priorities]) * self._record.itemsize
        ).tolist()
        for priority, start, stop in zip(
            distinct_priorities.tolist(), offsets, offsets[1:]
        ):
            self._add(self._lists[priority], data[start:stop])

    def append(self, priority: int, records: np.ndarray) -> None:
        if len(records):
            self._add(self._opened(priority), records.view(np.uint8).data)

    def drain(self, priority: int, backwards: bool = False) -> Iterator[np.ndarray]:
        """Remove and yield the records with ``priority`` in batches, including any pushed during iteration."""
        chunks = self._opened(priority)
        while chunks:
            batch_chunks = []
            remaining_bytes = self._batch_bytes
            while chunks and remaining_bytes > 0:
                batch_chunks.append(chunks.pop() if backwards else chunks.popleft())
                remaining_bytes -= batch_chunks[-1].size
            records = self._load(reversed(batch_chunks) if backwards else batch_chunks)
            batch_chunks.clear()
            yield records.take(np.arange(len(records))[::-1]) if backwards else records
        del self._lists[priority]

    def pop_all(self, priority: int) -> np.ndarray:
        """Remove and return all records with ``priority``. Use only when they are known to fit in about one block."""
        self._opened(priority)
        return self._load(self._lists.pop(priority))

    def _add(self, chunks: deque[Chunk], data: memoryview) -> None:
        if (
            chunks
            and not chunks[-1].file
            and chunks[-1].size + len(data) < self._batch_bytes // 32
        ):
            self._spill.keep(data, chunks[-1])
        else:
            chunks.append(self._spill.keep(data))

    def _defer(self, priorities: np.ndarray, records: np.ndarray) -> None:
        deferred = np.empty(len(records), self._deferred)
        deferred["priority"], deferred["record"] = priorities, records.view(
            self._deferred["record"]
        )
        self._coarser = self._coarser or PriorityQueue(self._spill, self._deferred)
        self._coarser.push(priorities // _FAN_OUT, deferred)

    def _opened(self, priority: int) -> deque[Chunk]:
        if (group := priority // _FAN_OUT) not in self._open_groups:
            self._open_groups.add(group)
            for deferred in self._coarser.drain(group) if self._coarser else ():
                self.push(
                    deferred["priority"], deferred["record"].copy().view(self._record)
                )
        return self._lists[priority]

    def _load(self, chunks: Iterable[Chunk]) -> np.ndarray:
        return np.frombuffer(
            bytearray().join([chunk.read(0, chunk.size) for chunk in chunks]),
            self._record,
        )
