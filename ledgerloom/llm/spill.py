"""Task-local arrays, append-only arrays and a priority queue that spill to disk when large."""

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Workspace:
    """Allocates arrays in memory up to ``array_bytes``, and memory-mapped in ``folder`` above that.

    The backing files are anonymous, so they are deleted when the array is freed or the task's
    process exits. Processing such arrays ``block`` elements at a time keeps memory use bounded.
    Without a folder, all arrays stay in memory.
    """

    folder: str | None
    array_bytes: int = 32 << 20
    block: int = 1 << 14

    def array(self, length: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array."""
        if self.folder is None or length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(length, dtype)
        os.makedirs(self.folder, exist_ok=True)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> Iterator[slice]:
        """Return consecutive block-sized slices that cover an array of the given length."""
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


class AppendOnlyArray:
    """A dynamically resized array that supports only appends."""

    def __init__(self, workspace: Workspace, dtype):
        self._workspace = workspace
        self._room = np.zeros(0, dtype)
        self.length = 0

    def append(self, values: np.ndarray) -> None:
        """Append values, growing the buffer if needed."""
        end = self.length + len(values)
        if end > len(self._room):
            new_buffer = self._workspace.array(2 * end, self._room.dtype)
            new_buffer[: self.length] = self.written()
            self._room = new_buffer
        self._room[self.length : end] = values
        self.length = end

    def written(self) -> np.ndarray:
        """Return a view of all values appended so far."""
        return self._room[: self.length]


class PagedQueue:
    """A monotone priority queue with FIFO order among equal keys.

    Each item is an int64 with the payload in its low ``shift`` bits and the key above them. The key
    is twice a symbol, plus one if the item is late, meaning it sorts after that symbol's early
    items. A page covers ``2 ** page_bits`` symbols and has an early and a late bucket, each an
    append-only region of one workspace array. Only the current page is held in memory, or only one
    block of it if ``is_single_symbol`` marks the page as holding a single symbol.
    """

    def __init__(
        self,
        workspace: Workspace,
        capacities: np.ndarray,
        is_single_symbol: np.ndarray,
        page_bits: int,
        shift: int,
    ):
        bucket_sizes = np.repeat(capacities, 2)
        self._items = workspace.array(int(bucket_sizes.sum()), np.int64)
        self._tails = np.cumsum(bucket_sizes) - bucket_sizes
        self._heads = self._tails.tolist()
        self._lane_type = np.min_scalar_type(len(bucket_sizes) - 1)
        self._key_type = np.min_scalar_type((2 << page_bits) - 1)
        self._single = is_single_symbol
        self._page_bits = page_bits
        self._shift = shift
        self._block, self._page, self._front = workspace.block, 0, self._items[:0]

    def push(self, items: np.ndarray) -> None:
        """Enqueue items. No key may be smaller than that of an item already dropped."""
        keys = items >> self._shift
        buckets = (keys >> self._page_bits & ~1) | (keys & 1)
        order = buckets.astype(self._lane_type).argsort(kind="stable")
        counts = np.bincount(buckets, minlength=len(self._tails))
        self._tails += counts
        positions = (self._tails - counts.cumsum()).take(
            buckets.take(order)
        ) + np.arange(len(items))
        self._items[positions] = items.take(order)

    def peek(self) -> np.ndarray:
        """Return a sorted batch from the front of the queue, empty only if the queue is empty."""
        while self._page < len(self._single):
            early_bucket = 2 * self._page
            late_bucket = 2 * self._page + 1
            if self._single[self._page]:
                for bucket in (early_bucket, late_bucket):
                    if not len(self._front):
                        self._front = self._take(bucket, self._block)
            else:
                merged = np.concatenate(
                    [self._front, self._take(early_bucket), self._take(late_bucket)]
                )
                if len(merged) > len(self._front):
                    keys = merged >> self._shift & (2 << self._page_bits) - 1
                    self._front = merged.take(
                        keys.astype(self._key_type).argsort(kind="stable")
                    )
            if len(self._front):
                break
            self._page += 1
        return self._front

    def drop(self, count: int) -> None:
        """Remove the first ``count`` items of the batch last returned by ``peek``."""
        self._front = self._front[count:]

    def _take(self, bucket: int, limit: int | None = None) -> np.ndarray:
        items = self._items[self._heads[bucket] : self._tails[bucket]][:limit]
        self._heads[bucket] += len(items)
        return items
