"""Vectorized NumPy and Arrow kernels that process record batches inside Spark tasks.

Tokenization happens here because Arrow processes a whole batch at once, about ten times as fast
as row-by-row regular expressions and array functions.

This module is serialized to the executors with each task, so it imports nothing else from the package.
"""

from __future__ import annotations

import hashlib
import json
import re
import secrets
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

NUM_FEATURES = 2**20

# Number of text bytes or features processed at once. Intermediate arrays are about 30 times as large.
_SLICE_SIZE = 2**19
_SUMS_PER_BATCH = 2**16


def _split_batches(
    batches: Batches, column: str, size_fn: Callable = pc.binary_length
) -> Batches:
    """Split batches so the total size of ``column`` in each is at most ``_SLICE_SIZE``, excluding its first row."""
    for batch in batches:
        ends = np.cumsum(size_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // _SLICE_SIZE, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            # Copy the rows: a zero-copy slice would still expose the buffers of the whole batch.
            yield batch.take(np.arange(start, end))


def _words(texts: pa.Array, signs: str = "") -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize into lowercase runs of ASCII letters, digits and ``signs``. Return the row indices and tokens."""
    token_chars = string.ascii_letters + string.digits + signs
    translation_table = bytes(
        ord(chr(byte).lower() if chr(byte) in token_chars else " ")
        for byte in range(256)
    )
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(translation_table)),
    ]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )
    words = pc.ascii_trim(tokens.flatten(), ".")
    non_empty = pc.not_equal(words, "")
    return (
        pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
        words.filter(non_empty).dictionary_encode(),
    )


def _deduplicate_per_row(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = np.sort(rows << 32 | codes)
    return np.divmod(packed_keys[np.diff(packed_keys, prepend=-1) > 0], 2**32)


def _hash_words(words: pa.Array) -> np.ndarray:
    digests = (
        hashlib.blake2b(word.encode(), digest_size=8) for word in words.to_pylist()
    )
    return np.frombuffer(b"".join(digest.digest() for digest in digests), "<u8")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and their sorted, distinct feature indices.

    Feature 0 is the bias term. The rest are hashed unigrams (words, numbers, comparison operators) and bigrams.
    """
    for symbol, replacement in {"<": " < ", "≤": " < ", ">": " > ", "≥": " > "}.items():
        texts = pc.replace_substring(texts, symbol, replacement)
    rows, words = _words(texts, signs="<>._")
    hashes = _hash_words(words.dictionary)[words.indices.to_numpy()]
    bigram_starts = np.flatnonzero(rows[:-1] == rows[1:])
    terms = np.concatenate(
        [hashes, hashes[bigram_starts] >> 1 ^ hashes[bigram_starts + 1]]
    )
    features = np.append(
        1 + (terms % (NUM_FEATURES - 1)).astype(np.int64),
        np.zeros(len(texts), np.int64),
    )
    return _deduplicate_per_row(
        np.concatenate([rows, rows[bigram_starts], np.arange(len(texts))]), features
    )


def with_features(batches: Batches) -> Batches:
    """Replace the ``text`` column with a ``features`` column of hashed feature indices."""
    for batch in _split_batches(batches, "text"):
        rows, features = _extract_features(batch["text"])
        lists = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(batch) + 1)), features.astype(np.int32)
        )
        yield batch.drop_columns("text").append_column("features", lists)


def _sum_per_feature(batches: Batches, values_fn: Callable, width: int) -> Batches:
    """Sum the ``width`` per-row values from ``values_fn(batch, rows, features)`` by feature within a task."""
    sums = np.zeros((width, NUM_FEATURES))
    is_used = np.zeros(NUM_FEATURES, bool)
    for batch in _split_batches(batches, "features", pc.list_value_length):
        rows = batch["features"].value_parent_indices().to_numpy()
        features = batch["features"].flatten().to_numpy()
        for total, values in zip(sums, values_fn(batch, rows, features)):
            np.add.at(total, features, values.astype(np.float64)[rows])
        is_used[features] = True
    used_features = np.flatnonzero(is_used).astype(np.int32)
    for start in range(0, len(used_features), _SUMS_PER_BATCH):
        chunk = used_features[start : start + _SUMS_PER_BATCH]
        sum_columns = {f"amount_{i}": total[chunk] for i, total in enumerate(sums)}
        yield pa.record_batch({"feature": chunk, **sum_columns})


def _masked_weights(batch: pa.RecordBatch, mask: pa.Array) -> np.ndarray:
    return pc.if_else(mask.fill_null(False), batch["weight"], 0).to_numpy()


def _to_dense_weights(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    dense = np.zeros(NUM_FEATURES)
    dense[features] = weights
    return dense


def _compute_margins(
    rows: np.ndarray, features: np.ndarray, dense_weights: np.ndarray
) -> np.ndarray:
    """Sum each row's feature weights. Summing in feature order gives identical texts bitwise-identical results."""
    return np.bincount(rows, dense_weights[features])


def feature_counts(batches: Batches, targets: Sequence[str]) -> Batches:
    """Compute weighted counts per feature: labelled rows for each target, then positive rows for each target."""

    def compute_weights(
        batch: pa.RecordBatch, rows: np.ndarray, features: np.ndarray
    ) -> list[np.ndarray]:
        masks = [
            *(batch[name].is_valid() for name in targets),
            *(batch[name] for name in targets),
        ]
        return [_masked_weights(batch, mask) for mask in masks]

    return _sum_per_feature(batches, compute_weights, 2 * len(targets))


def gram_products(
    batches: Batches, targets: Sequence[str], features: np.ndarray, vectors: np.ndarray
) -> Batches:
    """Compute a task's partial ``X'WXv`` for each target, using its labelled rows and column ``v`` of ``vectors``."""
    dense_vectors = [_to_dense_weights(features, vector) for vector in vectors.T]

    def compute_products(
        batch: pa.RecordBatch, rows: np.ndarray, batch_features: np.ndarray
    ) -> list[np.ndarray]:
        return [
            _masked_weights(batch, batch[name].is_valid())
            * _compute_margins(rows, batch_features, vector)
            for name, vector in zip(targets, dense_vectors)
        ]

    return _sum_per_feature(batches, compute_products, len(targets))


def linear_scores(
    batches: Batches, features: np.ndarray, weights: Mapping[str, np.ndarray]
) -> Batches:
    """Replace ``text`` with one score column per entry in ``weights``, holding the sum of the row's feature weights."""
    dense_weights = {
        name: _to_dense_weights(features, weight) for name, weight in weights.items()
    }
    for batch in _split_batches(batches, "text"):
        rows, batch_features = _extract_features(batch["text"])
        scored = batch.drop_columns("text")
        for name, weight in dense_weights.items():
            scored = scored.append_column(
                name,
                pa.array(_compute_margins(rows, batch_features, weight), pa.float64()),
            )
        yield scored


def word_sketches(batches: Batches, orderings: int) -> Batches:
    """Replace ``text`` with the 64-bit hashes of its distinct ``words`` and their MinHash ``signatures``.

    Each signature packs five bits from each of twelve MinHash values. Rows with no words are dropped.
    """
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(orderings, 12), dtype=np.uint64
    ) | np.uint64(1)
    for batch in _split_batches(batches, "text"):
        rows, words = _words(batch["text"])
        rows, codes = _deduplicate_per_row(rows, words.indices.to_numpy())
        if not len(rows):
            continue
        hashes = _hash_words(words.dictionary)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))

        signatures = np.zeros((orderings, len(starts)), np.int64)
        for (signature_idx, _), multiplier in np.ndenumerate(multipliers):
            permuted_hashes = (hashes * multiplier >> np.uint64(32)).astype(np.uint32)
            min_hashes = np.minimum.reduceat(permuted_hashes.take(codes), starts)
            signatures[signature_idx] = signatures[signature_idx] << 5 | min_hashes & 31

        word_lists = pa.ListArray.from_arrays(
            np.append(starts, len(rows)), hashes.view(np.int64)[codes]
        )
        yield (
            batch.drop_columns("text")
            .take(rows[starts])
            .append_column("words", word_lists)
            .append_column(
                "signatures", pa.array(list(signatures.T), pa.list_(pa.int64()))
            )
        )


def without_repeated_names(texts: pa.Array) -> pa.Array:
    """Deduplicate object keys in JSON strings, keeping the last value. Number literals are preserved exactly."""
    # Round-trip numbers as strings, prefixed with a random sentinel that won't collide with the input.
    sentinel = secrets.token_hex(16)

    def deduplicate_keys(text: str) -> str:
        document = json.loads(
            text, parse_int=sentinel.__add__, parse_float=sentinel.__add__
        )
        return re.sub(f'"{sentinel}([^"]*)"', r"\1", json.dumps(document))

    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [
            text and deduplicate_keys(text.decode(errors="replace"))
            for text in raw_texts
        ],
        texts.type,
    )


def save_files(batches: Batches, folder_uri: str) -> Batches:
    """Atomically write each row's ``content`` to the relative path ``name`` under ``folder_uri``."""
    file_system, base_dir = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            parent_dir = f"{base_dir}/{name}".rpartition("/")[0]
            temp_path = f"{parent_dir}/.{secrets.token_hex(16)}"
            file_system.create_dir(parent_dir)
            with file_system.open_output_stream(temp_path) as file:
                file.write(content.as_buffer())
            file_system.move(temp_path, f"{base_dir}/{name}")
        yield batch.select(["name"])


def bootstrap_interval(
    outcomes: pa.Table, resamples: int, confidence: float, seed: int
) -> pa.Table:
    """Compute one field's accuracy and its percentile bootstrap confidence interval.

    ``outcomes`` holds the number of ``studies`` for each combination of ``compared`` and ``correct``.
    Resampling studies with replacement is equivalent to one multinomial draw over those combinations.
    """
    outcomes = outcomes.sort_by([("compared", "ascending"), ("correct", "ascending")])
    studies, compared, correct = (
        outcomes[n].to_numpy() for n in ("studies", "compared", "correct")
    )
    total = int(studies.sum())
    metrics = [None] * 3
    if total:
        rng = np.random.default_rng(seed)
        samples = (rng.multinomial(total, studies / total) for _ in range(resamples))
        accuracies = [
            100 * (sample @ correct) / (sample @ compared) for sample in samples
        ]
        quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
        metrics = [
            100 * (studies @ correct) / (studies @ compared),
            *np.quantile(accuracies, quantiles, method="nearest"),
        ]
    metric_names = ("accuracy_pct", "low_pct", "high_pct")
    return pa.table(
        {
            "field": outcomes["field"][:1],
            "studies": [total],
            **{
                name: pa.array([metric], pa.float64())
                for name, metric in zip(metric_names, metrics)
            },
        }
    )
