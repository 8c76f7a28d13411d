"""Shared NumPy and Arrow helpers that run inside executor tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def to_buffer_and_offsets(values: pa.BinaryArray) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and zero-based offsets of a binary array that has no nulls."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_buffer_and_offsets(
    data: memoryview | np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Build a binary array from a buffer and offsets. Inverse of ``to_buffer_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slices_by_size(texts: pa.Array, size_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size_bytes`` to limit memory usage, never splitting a text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // size_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    yield from map(slice, boundaries, boundaries[1:])
    # Arrow's memory pool would otherwise retain this memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterator[pa.RecordBatch], size_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``size_bytes`` of ``text`` each."""
    return (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["text"], size_bytes)
    )
