"""Multikey quicksort (Bentley and Sedgewick, 1997) for the suffixes of one bucket."""

from __future__ import annotations

import numpy as np

from studyfacts.llm.buffers import lengths_to_offsets, ranges


def to_sort_keys(*matrices: np.ndarray) -> np.ndarray:
    """Concatenate byte matrices column-wise and pack each row into 64-bit words that preserve lexicographic order."""
    width = sum(matrix.shape[1] for matrix in matrices)
    padding = np.zeros((len(matrices[0]), -width % 8), np.uint8)
    return np.hstack([*matrices, padding]).view(">u8").astype(np.uint64)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` lexicographically.

    Each range is three-way partitioned around a pivot on a single word. The less-than and greater-than partitions
    stay on that word and the equal partition advances to the next, so a common prefix is read only once. Instead
    of recursing, each iteration partitions all active ranges at once.
    """
    num_rows, width = keys.shape
    words = keys.ravel()
    order = np.empty(num_rows, np.int64)
    rng = np.random.default_rng(0)
    # For each row in an active range, the flat index of its current word. Rows are grouped by range.
    cursors = np.arange(num_rows) * width
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while True:
        is_active = (sizes > 1) & (depths < width)
        row_mask = np.repeat(is_active, sizes)
        finished = cursors.compress(~row_mask) - np.repeat(
            depths[~is_active], sizes[~is_active]
        )
        order[ranges(starts[~is_active], sizes[~is_active])] = finished // width
        cursors = cursors.compress(row_mask)
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(cursors):
            return order

        offsets, current_words = lengths_to_offsets(sizes)[:-1], words[cursors]
        a, b, c = current_words[
            offsets + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(np.clip(a, np.minimum(b, c), np.maximum(b, c)), sizes)
        is_less, is_greater = current_words < pivots, current_words > pivots
        num_less, num_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64)
            for mask in (is_less, is_greater)
        )

        equal_cursors = cursors.compress(is_less == is_greater) + 1
        cursors = np.concatenate(
            [cursors.compress(is_less), equal_cursors, cursors.compress(is_greater)]
        )
        starts = np.concatenate(
            [starts, starts + num_less, starts + sizes - num_greater]
        )
        sizes = np.concatenate([num_less, sizes - num_less - num_greater, num_greater])
        depths = np.concatenate([depths, depths + 1, depths])


def max_common_prefix_lengths(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each sorted byte row with any other row."""
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), sorted_rows.shape[1]
    )
    return np.maximum(np.append(lcp, 0), np.append(0, lcp))
