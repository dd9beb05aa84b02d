"""Sample the documents most similar to a target corpus using importance resampling (Xie et al., 2023).

Each corpus is represented by the frequencies of its word n-grams over a fixed number of hash buckets. A document's
weight is the mean log ratio of the two frequencies over its own n-grams. Adding Gumbel noise and taking the top
scores (Gumbel top-k) gives a weighted sample without replacement.

The texts are scanned twice, to count n-grams and to compute weights, and are never shuffled. Within a task, each
batch of texts is concatenated into one string so that a single regex pass tokenizes the whole batch.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from studyfacts.functions.sql import literal
from studyfacts.llm.buffers import Batches, split_batches
from studyfacts.llm.frames import DOC_ID, TEXT_BYTES, map_texts, stage_to_parquet
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.rows import union_by_name

# Logarithms are stored as fixed-point integers (thousandths) so that sums are exact and order-independent.
SCALE = 1000

# Lowercased text contains no ASCII capitals, so this document delimiter can't collide with the content.
_SENTINEL = b"S"
_WORD_OR_SENTINEL = re.compile(rb"[0-9a-z\x80-\xff]+|" + _SENTINEL)
_SLICE_BYTES = 2**20


class HashedNgrams(NamedTuple):
    """Hashed n-grams of a batch: ``rows`` and ``buckets`` have one entry per n-gram, ``n_words`` one per row."""

    rows: np.ndarray
    buckets: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class NgramFeatures:
    """Space-joined n-grams of ``shortest`` to ``longest`` words, hashed with CRC-32 into ``buckets`` buckets.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest or self.buckets < 1:
            raise ValueError(
                "features need 1 <= shortest <= longest, and at least one bucket"
            )

    def of(self, texts: pa.Array) -> HashedNgrams:
        """Extract hashed n-grams from a batch of non-null texts, given as UTF-8 bytes."""
        joined = _SENTINEL.join([*(text.lower() for text in texts.to_pylist()), b""])
        tokens = pa.array(_WORD_OR_SENTINEL.findall(joined), pa.large_binary())
        is_word = pc.not_equal(tokens, pa.scalar(_SENTINEL, tokens.type))
        words = tokens.filter(is_word)
        text_ends = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False)) - np.arange(
            len(texts)
        )
        word_rows = np.searchsorted(text_ends, np.arange(len(words)), side="right")

        rows, buckets = [], []
        for size in range(self.shortest, self.longest + 1):
            count = max(0, len(words) - size + 1)
            in_same_text = word_rows[:count] == word_rows[size - 1 :]
            columns = (words[offset : offset + count] for offset in range(size))
            ngrams = pc.binary_join_element_wise(*columns, pa.scalar(b" ", words.type))
            rows.append(word_rows[:count][in_same_text])
            buckets.append(self._buckets(ngrams)[in_same_text])
        return HashedNgrams(
            np.concatenate(rows), np.concatenate(buckets), np.diff(text_ends, prepend=0)
        )

    def _buckets(self, ngrams: pa.Array) -> np.ndarray:
        encoded = ngrams.dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_pylist()), np.int64
        )
        return (checksums % self.buckets)[encoded.indices.to_numpy()]


def count_buckets(
    texts: DataFrame, features: NgramFeatures = NgramFeatures()
) -> np.ndarray:
    """Count the n-grams of the ``text`` column per hash bucket. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(features.buckets, np.int64)
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            totals += np.bincount(
                features.of(batch["text"]).buckets, minlength=features.buckets
            )
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": totals[nonempty_buckets]}
        )

    grouped = (
        texts.selectExpr(TEXT_BYTES)
        .mapInArrow(count_partition, "bucket bigint, count bigint")
        .groupBy("bucket")
    )
    buckets, totals = grouped.sum("count").toArrow().columns
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def compute_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log frequency ratio, add-one smoothed, in thousandths rounded down."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    return np.floor(
        SCALE * np.log((target + 1.0) * source_total / ((source + 1.0) * target_total))
    ).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, gains: np.ndarray, features: NgramFeatures = NgramFeatures()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each row.

    ``gains`` holds the log ratio of each bucket. ``weight`` is the mean over the row's features, rounded down, or 0
    if it has none.
    """
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(gains)
    schema = "n_words bigint, n_features bigint, weight bigint"
    texts = docs.selectExpr(DOC_ID, TEXT_BYTES)
    return map_texts(
        texts,
        lambda: partial(_compute_batch_weights, features, broadcast_gains.value),
        schema,
        _SLICE_BYTES,
    )


def _compute_batch_weights(
    features: NgramFeatures, gains: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    rows, buckets, n_words = features.of(texts)
    counts = np.bincount(rows, minlength=len(texts))
    sums = np.bincount(rows, gains[buckets], len(texts)).astype(np.int64)
    return [n_words, counts, sums // np.maximum(counts, 1)]


def draw(weighted_df: DataFrame, percent: int, min_words: int, seed: int) -> DataFrame:
    """Add a Gumbel-perturbed ``score``, and a ``rank`` for the top ``percent`` of rows with at least ``min_words``.

    Scores are integers whose range doesn't grow with the corpus, so their histogram is small. The cutoff score is
    read from the histogram, and only rows at or above it are sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    digest = f"sha2(concat({literal(f'{seed}:')}, coalesce(string(doc_id), '')), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}"
    scored = stage_to_parquet(
        weighted_df.selectExpr(
            "*", f"weight + floor(-{SCALE} * ln(-ln({uniform}))) AS score"
        )
    )

    is_eligible = f"n_words >= {min_words:d}"
    histogram = (
        scored.filter(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    scores, counts = (column.to_numpy() for column in histogram.columns)
    sample_size = percent * int(counts.sum()) // 100
    is_candidate = (
        f"{is_eligible} AND score >= {scores[np.searchsorted(np.cumsum(counts), sample_size)]}"
        if sample_size
        else "false"
    )

    candidates = scored.filter(is_candidate).selectExpr(
        "*", "-score AS lowness", "doc_id IS NULL AS is_nameless"
    )
    sort_columns = ["lowness", "is_nameless", "doc_id", "n_words"]
    ranked = with_exclusive_running_sum(
        candidates, "ahead", "1L", sort_columns
    ).selectExpr(*scored.columns, f"if(ahead < {sample_size}, ahead + 1, NULL) AS rank")
    return union_by_name(ranked, scored.filter(f"NOT ({is_candidate})"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for each row.

    Among rows with at least ``min_words``, the top ``percent`` by score (rounded down) are sampled and ranked from
    1. All other rows have a null rank. Ties are broken by ascending ``doc_id``, nulls last. The noise depends only
    on ``seed`` and ``doc_id``, so the sample is deterministic.

    A null or empty text, in ``docs`` or ``target``, has no features and a weight of 0. A very long text is processed
    whole, in its own batch. Duplicate rows are counted separately and get consecutive ranks. Other columns are
    ignored. Empty input gives an empty result, and an empty target is treated as uniform over the buckets.
    """
    gains = compute_log_ratios(
        count_buckets(docs, features), count_buckets(target, features)
    )
    ranked = draw(
        compute_importance_weights(docs, gains, features), percent, min_words, seed
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
