"""Helpers for converting between Arrow batches and flat NumPy buffers inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, end)`` ranges that each total at most ``max_size``, excluding their first row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[1:] // max_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def split_batches(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split batches so each holds about ``target_bytes`` of ``column``, which must not contain nulls."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch.column(column)).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, which count elements rather than bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of ``data`` with one ``dtype`` integer starting at each byte offset."""
    return np.ndarray(
        max(0, len(data) - np.dtype(dtype).itemsize + 1), dtype, data, strides=(1,)
    )
