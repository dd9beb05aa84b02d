"""Canonical, length-limited Huffman coding of token ids, vectorized over batches of documents."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from studyfacts.llm.buffers import sliding_int_view, lengths_to_offsets, ranges

# A code must fit in a four-byte read, whatever its bit offset within the first byte.
MAX_CODE_LENGTH = 25

_LENGTH_BITS = 5


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. Ids that never occur get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(f"can't code {len(used_ids)} ids in at most {max_bits} bits")
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = items = counts[used_ids]
    leaf_masks = [np.ones(len(used_ids), bool)]
    for _ in range(max_bits - 1):
        items = np.concatenate([leaves, items[0:-1:2] + items[1::2]])
        sort_order = np.argsort(items, kind="stable")
        items = items[sort_order]
        leaf_masks.append(sort_order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return np.maximum(lengths, counts > 0)


class EncodedDocuments(NamedTuple):
    """Concatenated encoded documents, each byte-aligned and split into blocks with a fixed number of ids.

    A block's checkpoint is its bit offset from the start of its document.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray
    block_offsets: np.ndarray


class HuffmanCode:
    """Canonical Huffman code for the given ``lengths``. Codes are assigned in ascending order of length, then id."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = lengths
        self.block_tokens = block_tokens
        self._bits = max(1, int(lengths.max(initial=0)))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Decode table entries per code: the number of maximum-length bit patterns that have it as a prefix.
        self._shares = 1 << (self._bits - lengths[self._ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ids] = lengths_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)

    def block_offsets(self, n_tokens: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(-(-n_tokens // self.block_tokens))

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedDocuments:
        n_tokens = np.diff(offsets)
        cumulative_bits = lengths_to_offsets(self.lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(cumulative_bits[offsets]) + 7) // 8)
        bit_positions = cumulative_bits[:-1] + np.repeat(
            8 * byte_offsets[:-1] - cumulative_bits[offsets[:-1]], n_tokens
        )

        # Each code fits in the 64 bits starting at its 32-bit word. Codes don't overlap, so addition acts as bitwise OR.
        wide_words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            wide_words,
            bit_positions >> 5,
            self._left_aligned[ids] >> (bit_positions & 31).view(np.uint64),
        )
        words = (wide_words >> 32).astype(np.uint32)
        words[1:] |= wide_words[:-1].astype(np.uint32)

        block_offsets = self.block_offsets(n_tokens)
        doc_indices, first_token = self._blocks(block_offsets)
        checkpoints = (
            bit_positions[offsets[doc_indices] + first_token]
            - 8 * byte_offsets[doc_indices]
        )
        data = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return EncodedDocuments(
            data, byte_offsets, checkpoints.astype("<i8"), block_offsets
        )

    def decode(self, encoded: EncodedDocuments, n_tokens: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids. All blocks are decoded in lockstep from their checkpoints, one id per step."""
        doc_indices, first_token = self._blocks(encoded.block_offsets)
        block_sizes = np.minimum(n_tokens[doc_indices] - first_token, self.block_tokens)
        bit_positions = 8 * encoded.byte_offsets[doc_indices] + encoded.checkpoints
        lookahead = sliding_int_view(
            np.concatenate([encoded.data, np.zeros(4, np.uint8)]), ">u4"
        ).astype(np.uint32)
        entries = np.empty((block_sizes.max(initial=0), len(block_sizes)), np.uint32)
        for step_entries in entries:
            next_bits = lookahead.take(bit_positions >> 3, mode="clip") << (
                bit_positions & 7
            ).astype(np.uint32)
            self._table.take(
                next_bits >> (32 - self._bits), out=step_entries, mode="clip"
            )
            bit_positions += step_entries & (2**_LENGTH_BITS - 1)
        return entries.T[np.arange(len(entries)) < block_sizes[:, None]] >> _LENGTH_BITS

    def _blocks(self, block_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's document index and the offset of its first token within that document."""
        blocks_per_doc = np.diff(block_offsets)
        return (
            np.repeat(np.arange(len(blocks_per_doc)), blocks_per_doc),
            ranges(0, blocks_per_doc) * self.block_tokens,
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Decode table mapping each maximum-length bit pattern to the packed id and length of the code that prefixes it."""
        return np.repeat(
            (self._ids << _LENGTH_BITS | self.lengths[self._ids]).astype(np.uint32),
            self._shares,
        )
