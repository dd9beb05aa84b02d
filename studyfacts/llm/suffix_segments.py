"""Minimizer-based suffix selection for the sparse suffix array, and serialization for the shuffle.

Every window of a text has an anchor (its minimizer): the position whose next ``PREFIX_BYTES`` bytes have the
smallest hash, with ties going to the leftmost. The anchor depends only on the window's content, so identical
windows have the same anchor. Consecutive windows usually share an anchor and together form a segment. Only the
suffix at each anchor is sorted, along with its segment's bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from studyfacts.llm.buffers import (
    flatten_bytes,
    sliding_int_view,
    lengths_to_offsets,
    chunk_ranges,
)

PREFIX_BYTES = 16
# A suffix's prefix, salted with a hash of its location so that identical suffixes can be split across buckets.
SORT_KEY_DTYPE = np.dtype(f"S{PREFIX_BYTES + 8}")
# A segment's document key, its start offset in the text, and its byte counts before and from the anchor.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("before", "u1"),
        ("after", "u1"),
    ]
)

# Odd multipliers for hashing.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_CACHE_BLOCK_SIZE = 2**16


class Segments:
    """A batch of segments, with source locations in ``places`` and bytes at offsets ``starts`` in ``data``."""

    def __init__(
        self, places: np.ndarray, data: np.ndarray, starts: np.ndarray, window: int
    ):
        self.places = places
        self._starts = starts
        self._window = window
        self._columns = np.arange(2 * window - PREFIX_BYTES, dtype=np.int16)
        padding = np.zeros(len(self._columns), np.uint8)
        self._rows_at = sliding_window_view(
            np.concatenate([padding, data, padding]), len(padding)
        )

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, window: int) -> Segments:
        """Extract segments from a batch with ``doc_id``, ``variant`` and binary ``text`` columns."""
        data, offsets = flatten_bytes(batch["text"])
        segment_chunks = []
        for start, end in chunk_ranges(np.diff(offsets), _CACHE_BLOCK_SIZE):
            base_offset = offsets[start]
            segment_chunks.append(
                base_offset
                + _find_segments(
                    data[base_offset : offsets[end]],
                    offsets[start : end + 1] - base_offset,
                    window,
                )
            )
        starts, anchors, ends = np.concatenate(segment_chunks, axis=1)
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        key_columns = (
            batch[name].to_numpy()[row_indices] for name in ("doc_id", "variant")
        )
        places = np.rec.fromarrays(
            [
                *key_columns,
                starts - offsets[row_indices],
                anchors - starts,
                ends - anchors,
            ],
            dtype=LOCATION_DTYPE,
        )
        return cls(np.asarray(places), data, starts, window)

    @classmethod
    def of_parcels(cls, blocks: pa.Table | pa.RecordBatch, window: int) -> Segments:
        """Deserialize segments from shuffle blocks with the ``places`` and ``content`` produced by ``pack``."""

        def decompress_column(column: str) -> list[np.ndarray]:
            decompress = zstandard.ZstdDecompressor().decompress
            return [
                np.frombuffer(decompress(compressed), np.uint8)
                for compressed in blocks[column].to_pylist()
            ]

        byte_planes = np.hstack(
            [
                buffer.reshape(LOCATION_DTYPE.itemsize, -1)
                for buffer in decompress_column("places")
            ]
        )
        places = np.frombuffer(byte_planes.T.tobytes(), LOCATION_DTYPE)
        return cls(
            places,
            np.concatenate(decompress_column("content")),
            lengths_to_offsets(_segment_lengths(places))[:-1],
            window,
        )

    def pack(
        self, indices: np.ndarray, compressor: zstandard.ZstdCompressor
    ) -> tuple[bytes, bytes]:
        """Serialize the segments at ``indices`` as compressed locations (split into byte planes) and compressed content."""
        places = self.places.take(indices)
        content = self._rows(self._starts[indices])[
            self._columns < _segment_lengths(places)[:, None]
        ]
        byte_planes = places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
        return compressor.compress(byte_planes.tobytes()), compressor.compress(content)

    def sort_keys(self) -> np.ndarray:
        prefixes = self._rows(self._starts + self.places["before"], PREFIX_BYTES)
        salts = (
            self.places["doc_id"].astype(np.uint64) * _HASH_MULTIPLIERS[0]
            + self.places["start"].astype(np.uint64)
        ) * _HASH_MULTIPLIERS[1]
        return (
            np.hstack([prefixes, salts.astype(">u8").view(np.uint8).reshape(-1, 8)])
            .view(SORT_KEY_DTYPE)
            .ravel()
        )

    def aligned(self) -> np.ndarray:
        """Return one zero-padded row of bytes per segment, with the anchor in column ``window - PREFIX_BYTES``."""
        left_padding = (
            self._window - PREFIX_BYTES - self.places["before"].astype(np.int16)
        )
        rows = self._rows(self._starts - left_padding)
        rows *= self._columns >= left_padding[:, None]
        rows *= self._columns < (left_padding + _segment_lengths(self.places))[:, None]
        return rows

    def _rows(self, starts: np.ndarray, width: int | None = None) -> np.ndarray:
        return self._rows_at[starts + len(self._columns), :width]


def _segment_lengths(places: np.ndarray) -> np.ndarray:
    return places["before"].astype(np.int16) + places["after"]


def _find_segments(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the start, anchor and end positions of the segments of the texts at ``offsets`` in ``data``."""
    words = sliding_int_view(data, "<u8")
    hashes = (words[:-8] * _HASH_MULTIPLIERS[0] + words[8:]) * _HASH_MULTIPLIERS[1]
    # Pack the position into the low 32 bits, so that a sliding minimum also gives the position of the smallest hash.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    num_candidates = window - PREFIX_BYTES + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[:-1], offsets[1:] - window + 1)
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    ends = boundaries[1:] + window - 1
    is_within_text = ends <= offsets[np.searchsorted(offsets, starts, side="right")]
    starts = starts[is_within_text]
    ends = ends[is_within_text]
    return np.stack([starts, minimizers[starts].astype(np.uint32), ends])
