"""Compute exact counts of the frequent phrases in a corpus, without aggregating rare ones across the cluster.

Each word starts a suffix, truncated to the maximum phrase length. Suffixes are hash-partitioned into buckets by their
leading words, so all occurrences of a phrase land in one bucket, where a quicksort counts them and prunes rare ones.

The partition key is the shortest prefix that avoids skew. A first pass finds hot prefixes that would overload a
bucket, and suffixes starting with one are partitioned by one more word. Hot prefixes therefore get partial counts,
which are summed afterwards. Identical suffixes are pre-aggregated before the shuffle. Hashes only select the bucket:
the words themselves are shuffled and compared, so hash collisions can't affect the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyfacts.functions.sql import to_columns
from studyfacts.llm import phrase_sort
from studyfacts.llm.buffers import (
    Batches,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
    chunk_ranges,
)
from studyfacts.llm.frames import stage_to_parquet

_SHUFFLE_BLOCK_SCHEMA = (
    "bucket int, lang string, words binary, weights binary, shared binary"
)
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.binary(), "count": pa.int64()}
)
# A slice of the corpus reports a prefix as a hot-prefix candidate only if it occurs at least this often there.
_MIN_REPORTED_PREFIX_COUNT = 16


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings. None of them affects the counts.

    bucket_size       Target number of suffixes per bucket. A bucket over twice this size is sorted in chunks.
    most_crowded      Maximum number of hot prefixes, which bounds the broadcast size at 8 bytes each.
    most_partitions   Maximum number of shuffle partitions. With more buckets, a task sorts several sequentially.
    slice_bytes       Bytes of text that a task converts to suffixes at a time.
    """

    bucket_size: int = 2**19
    most_crowded: int = 2**20
    most_partitions: int = 2**17
    slice_bytes: int = 2**22


def count_frequent_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    config: PartitioningConfig = PartitioningConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Count each phrase of up to ``max_words`` words that occurs at least ``min_count`` times in a language.

    Returns two DataFrames: the ``count`` per ``lang`` and ``phrase``, including single words, and the total word
    count ``n`` per ``lang``.
    """
    texts = docs.selectExpr(
        "make_valid_utf8(coalesce(string(lang), 'und')) AS lang",
        "binary(make_valid_utf8(coalesce(text, ''))) AS text",
    )
    partial_prefix_counts = texts.mapInArrow(
        lambda batches: _count_frequent_prefixes(batches, max_words, config),
        "lang string, prefix long, n long",
    )
    prefix_counts = stage_to_parquet(
        partial_prefix_counts.groupBy("lang", "prefix").agg(*to_columns("sum(n) AS n"))
    )
    totals = prefix_counts.filter("prefix IS NULL").drop("prefix")

    (n_words,) = totals.selectExpr("coalesce(sum(n), 0)").first()
    sc = docs.sparkSession.sparkContext
    n_buckets = max(sc.defaultParallelism, math.ceil(n_words / config.bucket_size))
    hot_prefixes = prefix_counts.filter(
        f"prefix IS NOT NULL AND n > {n_words // n_buckets // 8}"
    )
    top_prefixes = (
        hot_prefixes.orderBy(F.desc("n"))
        .limit(config.most_crowded)
        .select("prefix")
        .toArrow()
    )
    broadcast_prefixes = sc.broadcast(top_prefixes["prefix"].to_numpy())

    def count_bucket_phrases(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _count_bucket(blocks, max_words, min_count, 2 * config.bucket_size)

    partial_counts = (
        texts.mapInArrow(
            lambda batches: _build_shuffle_blocks(
                batches, max_words, config, broadcast_prefixes.value, n_buckets
            ),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        .repartitionById(min(n_buckets, config.most_partitions), "bucket")
        .groupBy("bucket")
        .applyInArrow(count_bucket_phrases, "lang string, phrase binary, count bigint")
    )
    counts = partial_counts.groupBy(
        "lang", *to_columns("rtrim(string(phrase)) AS phrase")
    ).agg(*to_columns("sum(count) AS count"))
    return stage_to_parquet(counts.filter(f"count >= {min_count:d}")), totals


def _iter_suffix_chunks(
    batches: Batches, depth: int, config: PartitioningConfig
) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Yield a language, the vocabulary and word hashes of one slice, and a bounded chunk of that slice's suffixes."""
    for batch in batches:
        by_lang = batch.sort_by("lang")
        runs = pc.run_end_encode(by_lang["lang"])
        bounds = [0, *runs.run_ends.to_pylist()]
        for lang, start, end in zip(runs.values.to_pylist(), bounds, bounds[1:]):
            for texts in split_batches(
                [by_lang[start:end]], "text", config.slice_bytes
            ):
                (ids, vocabulary), segments = phrase_sort.tokenize_words(texts["text"])
                hashes = phrase_sort.hash_words(vocabulary, lang)
                for suffixes in phrase_sort.iter_suffixes(
                    ids, segments, depth, max(1, config.slice_bytes // 4)
                ):
                    yield lang, vocabulary, hashes, suffixes


def _count_frequent_prefixes(
    batches: Batches, depth: int, config: PartitioningConfig
) -> Batches:
    """Yield per-chunk counts of each frequent ``prefix`` hash, plus the total suffix count under a null prefix."""
    for lang, _, hashes, suffixes in _iter_suffix_chunks(batches, depth, config):
        prefixes = [pa.nulls(1, pa.int64())]
        counts = [[len(suffixes)]]
        for prefix_hashes in islice(
            phrase_sort.iter_prefix_hashes(suffixes, hashes), depth - 1
        ):
            distinct, occurrences = np.unique(prefix_hashes, return_counts=True)
            prefixes.append(
                pa.array(distinct[occurrences >= _MIN_REPORTED_PREFIX_COUNT])
            )
            counts.append(occurrences[occurrences >= _MIN_REPORTED_PREFIX_COUNT])
        counts = np.concatenate(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(counts)),
                "prefix": pa.concat_arrays(prefixes),
                "n": counts,
            }
        )


def _build_shuffle_blocks(
    batches: Batches,
    depth: int,
    config: PartitioningConfig,
    hot_prefixes: np.ndarray,
    n_buckets: int,
) -> Batches:
    """Pack distinct suffixes, their weights and their hot-prefix lengths into one block per slice and bucket."""
    hot_prefixes = pa.array(hot_prefixes, pa.int64())
    for lang, vocabulary, hashes, suffixes in _iter_suffix_chunks(
        batches, depth, config
    ):
        suffixes, weights = phrase_sort.count_distinct_rows(suffixes)
        prefix_hashes = np.stack(list(phrase_sort.iter_prefix_hashes(suffixes, hashes)))
        is_hot = pc.is_in(prefix_hashes[:-1].ravel(), hot_prefixes).to_numpy(
            zero_copy_only=False
        )
        hot_prefix_lengths = np.logical_and.accumulate(
            is_hot.reshape(depth - 1, len(suffixes))
        ).sum(axis=0)
        bucket_ids = (
            prefix_hashes[hot_prefix_lengths, np.arange(len(suffixes))] % n_buckets
        )

        # Cluster suffixes by first word within each block to improve compression.
        order = np.argsort(bucket_ids << 32 | suffixes[:, 0])
        nonempty_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        data, word_starts = flatten_bytes(vocabulary.take(suffixes[order].ravel()))
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets.astype(np.int32),
                "lang": pa.repeat(lang, len(nonempty_buckets)),
                "words": to_binary_array(data, word_starts[offsets * depth]),
                "weights": to_binary_array(weights[order].astype("<u4"), offsets),
                "shared": to_binary_array(
                    hot_prefix_lengths[order].astype(np.uint8), offsets
                ),
            }
        )


def _count_bucket(
    blocks: Batches, depth: int, min_count: int, max_suffixes: int
) -> Batches:
    """Count a bucket's frequent phrases. With multiple chunks the counts are partial, so pruning is disabled."""
    chunks = _split_into_chunks(blocks, max_suffixes)
    first_chunks = list(islice(chunks, 2))
    chunk_min_count = min_count if len(first_chunks) == 1 else 1
    for chunk in chain(first_chunks, chunks):
        yield _count_chunk(chunk.sort_by("lang"), depth, chunk_min_count)


def _split_into_chunks(blocks: Batches, max_suffixes: int) -> Iterator[pa.Table]:
    buffer, buffer_size = [], 0
    for batch in blocks:
        sizes = pc.binary_length(batch["shared"]).to_numpy()
        for start, end in chunk_ranges(sizes, max_suffixes):
            n_suffixes = sizes[start:end].sum()
            if buffer and buffer_size + n_suffixes > max_suffixes:
                yield pa.Table.from_batches(buffer)
                buffer, buffer_size = [], 0
            buffer.append(batch[start:end])
            buffer_size += n_suffixes
    yield pa.Table.from_batches(buffer)


def _count_chunk(blocks: pa.Table, depth: int, min_count: int) -> pa.RecordBatch:
    words, weights, (hot_prefix_lengths, block_offsets) = (
        flatten_bytes(blocks[name].combine_chunks())
        for name in ("words", "weights", "shared")
    )
    ids, vocabulary = phrase_sort.split_on_spaces(words[0])
    suffixes = ids.reshape(-1, depth)
    lang_runs = pc.run_end_encode(blocks["lang"].combine_chunks())
    lang_ends = block_offsets[lang_runs.run_ends.to_numpy()]

    phrases = phrase_sort.count_prefixes(
        suffixes,
        weights[0].view("<u4"),
        hot_prefix_lengths,
        np.diff(lang_ends, prepend=0),
        min_count,
    )
    data, word_starts = flatten_bytes(
        vocabulary.take(
            suffixes[phrases.pointer][np.arange(depth) < phrases.length[:, None]]
        )
    )
    lang = lang_runs.values.take(
        np.searchsorted(lang_ends, phrases.pointer, side="right")
    )
    return pa.record_batch(
        [
            lang,
            to_binary_array(data, word_starts[lengths_to_offsets(phrases.length)]),
            phrases.count,
        ],
        schema=_COUNTS_SCHEMA,
    )
