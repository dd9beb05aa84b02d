"""Task-local phrase counting: encode texts as suffixes of word ids and group them with multikey quicksort."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from studyfacts.llm.buffers import to_binary_array, lengths_to_offsets

# Id of the empty word, used to pad suffixes that reach the end of their segment.
END = 0

# Phrases never span these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_SPACE, _BREAK = b" \n"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(SEGMENT_DELIMITERS),
)
# 2^64 divided by the golden ratio, the standard multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``ids`` index into ``spellings``, whose entries each end with a space."""

    ids: np.ndarray
    spellings: pa.Array


def split_on_spaces(data: np.ndarray) -> EncodedWords:
    """Split a buffer of space-terminated words and dictionary-encode them, keeping empty words."""
    data = np.append(np.uint8(_SPACE), data)
    encoded = to_binary_array(
        data, np.append(0, np.flatnonzero(data == _SPACE) + 1)
    ).dictionary_encode()
    return EncodedWords(encoded.indices.to_numpy()[1:], encoded.dictionary)


def tokenize_words(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Tokenize texts, returning the lowercased words and the segment id of each word."""
    data = np.frombuffer(
        b"\n".join([*texts.to_pylist(), b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    is_delimiter = data == _BREAK
    is_segment_end = is_delimiter[is_delimiter | (data == _SPACE)]
    ids, vocabulary = split_on_spaces(np.where(is_delimiter, np.uint8(_SPACE), data))
    is_word = ids != END
    return (
        EncodedWords(ids[is_word], vocabulary),
        (np.cumsum(is_segment_end, dtype=np.int32) - is_segment_end)[is_word],
    )


def iter_suffixes(
    ids: np.ndarray, segment_ids: np.ndarray, depth: int, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield batches of suffixes, one row of ``depth`` ids per word, padded with ``END`` past the end of the segment."""
    ids, segment_ids = np.append(ids, np.full(depth, END, ids.dtype)), np.append(
        segment_ids, np.full(depth, -1, segment_ids.dtype)
    )
    for start in range(0, len(ids) - depth, batch_size):
        end = min(start + batch_size, len(ids) - depth)
        slices = (slice(start + offset, end + offset) for offset in range(depth))
        yield np.stack(
            [
                np.where(
                    segment_ids[shifted] == segment_ids[start:end], ids[shifted], END
                )
                for shifted in slices
            ],
            axis=1,
        )


def count_distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and their occurrence counts."""
    table = pa.table({str(index): column for index, column in enumerate(rows.T)})
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    distinct = np.stack(
        [counts[name].to_numpy() for name in table.column_names], axis=1
    )
    return distinct, counts["count_all"].to_numpy()


def hash_words(vocabulary: pa.Array, lang: str) -> np.ndarray:
    """Hash each word with a per-language seed. The hashes are deterministic across tasks."""
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.array(
        [xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary.to_pylist()],
        np.uint64,
    )


def iter_prefix_hashes(
    suffixes: np.ndarray, word_hashes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the hashes of every suffix's one-word prefix, then its two-word prefix, and so on."""
    prefix_hashes = np.zeros(len(suffixes), np.uint64)
    for column in suffixes.T:
        prefix_hashes = (
            prefix_hashes ^ prefix_hashes >> np.uint64(29)
        ) * _HASH_MULTIPLIER + word_hashes[column]
        yield prefix_hashes.view(np.int64)


class PhraseCounts(NamedTuple):
    """The ``count`` of each phrase, identified as the first ``length`` words of the suffix at index ``pointer``."""

    pointer: np.ndarray
    length: np.ndarray
    count: np.ndarray


def count_prefixes(
    suffixes: np.ndarray,
    weights: np.ndarray,
    shared_lengths: np.ndarray,
    sizes: np.ndarray,
    min_count: int,
) -> PhraseCounts:
    """Count the prefixes of ``suffixes`` whose ``weights`` sum to at least ``min_count`` within a partition.

    ``sizes`` gives the lengths of the initial, contiguous partitions. Uses multikey quicksort (Bentley and Sedgewick,
    1997), vectorized over all active partitions. Each is split three ways on the word at its current depth. The part
    equal to the pivot is a phrase, whose count is its total weight, and advances to the next word. Parts with a total
    weight below ``min_count`` cannot contain a frequent phrase and are pruned.

    ``shared_lengths`` gives the number of leading words that each suffix shares with suffixes in other tasks. These
    prefixes are counted regardless of local frequency, since their partial counts are summed later.
    """
    pointers, sizes = np.arange(len(suffixes)), sizes[sizes > 0]
    depths, rng = np.zeros(len(sizes), np.int64), np.random.default_rng(0)
    results = [np.empty((3, 0), np.int64)]
    while len(sizes):
        starts = lengths_to_offsets(sizes)[:-1]
        keys = suffixes.ravel().take(
            pointers * suffixes.shape[1] + np.repeat(depths, sizes)
        )
        pivots = np.sort(
            keys[starts + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1]
        row_pivots = np.repeat(pivots, sizes)
        masks = keys < row_pivots, keys == row_pivots, keys > row_pivots

        pointers = np.concatenate([pointers.compress(mask) for mask in masks])
        is_equal = np.repeat([False, True, False], len(sizes))
        sizes = np.concatenate(
            [np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks]
        )
        is_nonempty = sizes > 0
        sizes, is_equal, depths, pivots = (
            values[is_nonempty]
            for values in (sizes, is_equal, *np.tile([depths, pivots], 3))
        )

        starts = lengths_to_offsets(sizes)[:-1]
        totals = np.add.reduceat(weights.take(pointers), starts, dtype=np.int64)
        is_shared = np.maximum.reduceat(shared_lengths.take(pointers), starts) > depths
        is_candidate = ((totals >= min_count) | is_shared) & ~(
            is_equal & (pivots == END)
        )
        depths = depths + is_equal
        results.append(
            np.stack([pointers[starts], depths, totals])[:, is_candidate & is_equal]
        )

        is_active = is_candidate & (depths < suffixes.shape[1])
        pointers, sizes, depths = (
            pointers.compress(np.repeat(is_active, sizes)),
            sizes[is_active],
            depths[is_active],
        )
    return PhraseCounts(*np.concatenate(results, axis=1))
