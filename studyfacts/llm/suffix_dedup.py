"""Remove substrings that occur in an earlier document, using a distributed suffix array.

1. Splitters sampled from the suffixes range-partition them into buckets of similar size. If there are too many
   buckets, the suffixes are first split into coarse ranges, each processed sequentially with its own splitters.
2. Suffixes are shuffled to buckets by prefix, treating bytes as tokens. The suffix array is sparse, holding about
   one suffix in eighteen, but misses no duplicates: see ``suffix_segments``.
3. Each bucket is sorted with multikey quicksort, and adjacent suffixes are compared.
4. Suffixes with the same prefix as a splitter may have duplicates in other buckets. Their windows are compared
   across bucket boundaries in a separate aggregation.

Comparisons use raw bytes rather than hashes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyfacts.functions.sql import to_columns, literal
from studyfacts.llm.buffers import (
    Batches,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
)
from studyfacts.llm.frames import DOC_ID, TEXT_BYTES, stage_to_parquet
from studyfacts.llm.suffix_segments import PREFIX_BYTES, SORT_KEY_DTYPE, Segments
from studyfacts.llm.suffix_sort import (
    to_sort_keys,
    multikey_quicksort,
    max_common_prefix_lengths,
)
from studyfacts.operators.rows import materialize_for_join, with_group_minimum
from studyfacts.scratch import checkpoint, new_folder
from studyfacts.sources import folders

_DOCUMENT_KEYS = ["doc_id", "variant"]
_SAMPLES_PER_BUCKET = 256
_SNIPPET_WINDOWS = 256
_PACK_BATCH_SIZE = 6 * 2**20
_SPAN_REMOVAL_BATCH_SIZE = 2**22
_SHUFFLE_BLOCK_SCHEMA = "bucket bigint, places binary, content binary"
_MATCH_SCHEMA = "doc_id bigint, variant bigint, start int, end int, bytes binary"


def remove_duplicate_substrings(
    documents_df: DataFrame,
    window: int = 50,
    bucket_suffixes: int = 200_000,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove from each text every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``end`` byte offsets, and the
    ``kept`` bytes, which may be cut inside a multibyte character. Substrings are matched against the original input
    and never span documents; repeats within a single document are kept. Each task sorts about ``bucket_suffixes``
    suffixes, using roughly 600 bytes per suffix. A range has about ``fan_out`` buckets, so that many 24-byte splitters
    are held in memory at a time, plus one per range (with the defaults, one per 8 GB of text).

    Null texts are treated as empty. Very long texts are split into suffixes entirely within the task that reads them.
    Rows with a null id are excluded from matching. Rows with the same id are not deduplicated against each other, and
    each produces an output row. Other columns are ignored, and empty input gives empty output.
    """
    if not PREFIX_BYTES <= window <= 255 or fan_out < 2:
        raise ValueError(
            f"window must be from {PREFIX_BYTES} to 255 bytes, and fan_out at least 2"
        )
    texts_df = _with_variants(documents_df.selectExpr(DOC_ID, TEXT_BYTES))
    eligible_df = texts_df.filter(f"doc_id IS NOT NULL AND length(text) >= {window:d}")
    matches_df = _find_duplicate_spans(eligible_df, window, bucket_suffixes, fan_out)

    boundary_df = with_group_minimum(
        matches_df.filter("bytes IS NOT NULL"),
        ["bytes"],
        "first",
        "doc_id",
        "doc_id, start",
    )
    spans_df = matches_df.filter("bytes IS NULL").unionByName(
        boundary_df.filter("doc_id > first").drop("first")
    )
    spans_by_doc_df = spans_df.groupBy(*_DOCUMENT_KEYS).agg(
        *to_columns("collect_list(shiftleft(bigint(start), 32) + end) AS spans")
    )
    joined_df = texts_df.join(
        spans_by_doc_df.hint("shuffle_hash"), _DOCUMENT_KEYS, "left"
    ).drop("variant")
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return joined_df.mapInArrow(
        lambda batches: map(
            _remove_spans, split_batches(batches, "text", _SPAN_REMOVAL_BATCH_SIZE)
        ),
        schema,
    )


def _with_variants(texts_df: DataFrame) -> DataFrame:
    """Add a ``variant`` column to distinguish texts with a duplicate or null id. It is 0 otherwise, to save space."""
    duplicate_ids_df = texts_df.groupBy("doc_id").count().filter("count > 1")
    marked_df = texts_df.join(materialize_for_join(duplicate_ids_df), "doc_id", "left")
    return marked_df.selectExpr(
        "doc_id",
        "if(count > 1 OR doc_id IS NULL, xxhash64(text), 0) AS variant",
        "text",
    )


def _find_duplicate_spans(
    texts_df: DataFrame, window: int, bucket_suffixes: int, fan_out: int
) -> DataFrame:
    """Run ``_sort_and_compare`` on all buckets and return the result, staged to Parquet."""
    spark = texts_df.sparkSession
    sample_df = _sample_keys(texts_df, window, bucket_suffixes)
    broadcast = spark.sparkContext.broadcast
    num_buckets = 1 + sample_df.count() // min(_SAMPLES_PER_BUCKET, bucket_suffixes)

    def partition_and_compare(source_df: DataFrame, splitters: np.ndarray) -> DataFrame:
        broadcast_splitters = broadcast(splitters)
        partitioned_df = _range_partition_segments(
            source_df, broadcast_splitters, window
        ).repartitionById(len(splitters) + 1, F.expr("int(bucket)"))
        return _sort_and_compare(partitioned_df, broadcast_splitters, window)

    if num_buckets <= fan_out:
        return stage_to_parquet(
            partition_and_compare(
                texts_df, _compute_range_bounds(sample_df, num_buckets)
            )
        )

    range_bounds = _compute_range_bounds(sample_df, -(-num_buckets // fan_out))
    ranges_dir = new_folder(spark)
    matches_dir = new_folder(spark)
    sample_df = stage_to_parquet(sample_df.sort("key"))
    stage_to_parquet(
        _range_partition_segments(texts_df, broadcast(range_bounds), window).hint(
            "rebalance", "bucket"
        ),
        ranges_dir,
        partition_by=["bucket"],
    )
    for range_id in range(len(range_bounds) + 1):
        if folders.exists(spark, partition_dir := f"{ranges_dir}/bucket={range_id}"):
            # Include the range's own bounds as splitters, so that suffixes at those bounds are treated as boundary cases.
            lower = range_bounds[:range_id][-1:]
            upper = range_bounds[range_id:][:1]
            range_sample_df = sample_df.filter(
                F.col("key").between(
                    lower.tobytes(),
                    upper.tobytes() or b"\xff" * SORT_KEY_DTYPE.itemsize,
                )
            )
            splitters = np.concatenate(
                [
                    lower,
                    _compute_range_bounds(
                        range_sample_df, -(-num_buckets // (len(range_bounds) + 1))
                    ),
                    upper,
                ]
            )
            stage_to_parquet(
                partition_and_compare(spark.read.parquet(partition_dir), splitters),
                f"{matches_dir}/{range_id}",
            )
    return spark.read.schema(_MATCH_SCHEMA).parquet(
        matches_dir, recursiveFileLookup=True
    )


def _sample_keys(texts_df: DataFrame, window: int, bucket_suffixes: int) -> DataFrame:
    """Sample random snippets of text and return the sort ``key`` of each of their suffixes."""
    sample_fraction = literal(min(1.0, _SAMPLES_PER_BUCKET / bucket_suffixes))
    num_snippets = f"ceil((length(text) - {window - 1}) / {_SNIPPET_WINDOWS})"
    num_samples = f"int({num_snippets} * {sample_fraction} + pmod(xxhash64(doc_id, variant), 1048576) / 1048576)"
    start = (
        f"int(1 + {_SNIPPET_WINDOWS} * pmod(xxhash64(doc_id, draw), {num_snippets}))"
    )
    snippets_df = texts_df.selectExpr(
        "*", f"posexplode(array_repeat(0, {num_samples})) AS (draw, zero)"
    ).selectExpr(
        *_DOCUMENT_KEYS,
        f"substr(text, {start}, {_SNIPPET_WINDOWS + window - 1}) AS text",
    )

    def extract_sort_keys(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _PACK_BATCH_SIZE):
            keys = Segments.of_texts(batch, window).sort_keys()
            yield pa.record_batch(
                {"key": to_binary_array(keys, np.arange(len(keys) + 1))}
            )

    return checkpoint(snippets_df.mapInArrow(extract_sort_keys, "key binary"))


def _compute_range_bounds(sample_df: DataFrame, num_partitions: int) -> np.ndarray:
    """Return the boundary keys that split the sample into ``num_partitions`` ranges of similar size."""
    min_keys_df = (
        sample_df.repartitionByRange(num_partitions, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.min("key").alias("key"))
    )
    return np.sort(np.array(min_keys_df.toArrow()["key"].to_pylist(), SORT_KEY_DTYPE))[
        1:
    ]


def _range_partition_segments(
    source_df: DataFrame, splitters: Broadcast, window: int
) -> DataFrame:
    """Pack the segments of texts, or of existing shuffle blocks, into shuffle blocks keyed by ``bucket``."""
    column, read_segments = (
        ("text", Segments.of_texts)
        if "text" in source_df.columns
        else ("content", Segments.of_parcels)
    )

    def partition_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, column, _PACK_BATCH_SIZE):
            yield _build_shuffle_blocks(read_segments(batch, window), splitters.value)

    return source_df.mapInArrow(partition_batches, _SHUFFLE_BLOCK_SCHEMA)


def _build_shuffle_blocks(segments: Segments, splitters: np.ndarray) -> pa.RecordBatch:
    bucket_ids = np.searchsorted(splitters, segments.sort_keys(), side="right")
    order = np.argsort(bucket_ids, kind="stable")
    compressor = zstandard.ZstdCompressor()
    bucket_starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    blocks = [
        segments.pack(order[start:end], compressor)
        for start, end in pairwise([*bucket_starts, len(order)])
    ]
    return pa.record_batch(
        [bucket_ids[order[bucket_starts]], *zip(*blocks)],
        ["bucket", "places", "content"],
    )


def _sort_and_compare(
    partitioned_df: DataFrame, splitters: Broadcast, window: int
) -> DataFrame:
    """Return the spans to remove, plus the unresolved boundary windows, which have non-null ``bytes``."""

    def compare_partition(batches: Batches) -> Batches:
        if partition_batches := list(batches):
            bucket_id = partition_batches[0]["bucket"][0].as_py()
            bounds = splitters.value[max(0, bucket_id - 1) : bucket_id + 1].astype(
                f"S{PREFIX_BYTES}"
            )
            yield from _compare_bucket(
                Segments.of_parcels(pa.Table.from_batches(partition_batches), window),
                bounds,
                window,
            )

    return partitioned_df.mapInArrow(compare_partition, _MATCH_SCHEMA)


def _compare_bucket(
    segments: Segments, bounds: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    """Match whole segments first, which covers the interior of every long duplicate, then individual windows."""
    locations = segments.places
    rows = segments.aligned()
    anchor_column = window - PREFIX_BYTES
    extents = np.column_stack([locations["before"], locations["after"]])
    order, is_duplicate = _sort_and_flag_duplicates(
        to_sort_keys(rows[:, anchor_column:], rows[:, :anchor_column], extents),
        locations["doc_id"],
    )
    duplicates = locations.take(order[is_duplicate])
    yield _build_span_batch(
        duplicates,
        duplicates["start"],
        duplicates["start"] + duplicates["before"] + duplicates["after"],
    )

    locations = locations.take(order[~is_duplicate])
    rows = rows[order[~is_duplicate]]
    lcp_lengths = max_common_prefix_lengths(rows[:, anchor_column:])
    is_at_boundary = np.isin(
        rows[:, anchor_column:window].copy().view(bounds.dtype).ravel(), bounds
    )
    candidates = np.flatnonzero((lcp_lengths >= PREFIX_BYTES) | is_at_boundary)
    yield from _compare_windows(
        locations.take(candidates),
        rows[candidates],
        lcp_lengths[candidates],
        is_at_boundary[candidates],
        window,
    )


def _compare_windows(
    locations: np.ndarray,
    rows: np.ndarray,
    lcp_lengths: np.ndarray,
    is_at_boundary: np.ndarray,
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows. Identical windows have the same anchor offset, so each offset is sorted separately.

    Boundary windows are emitted for cross-bucket comparison only if they have no earlier duplicate in this bucket.
    """
    anchor_column = window - PREFIX_BYTES
    doc_ids = locations["doc_id"].copy()
    before = locations["before"].astype(np.int32)
    after = locations["after"].astype(np.int32)
    anchors = locations["start"] + before
    # All windows of a segment overlap at its anchor, so the removed ones merge into a single span.
    starts, ends = anchors.copy(), anchors.copy()
    for offset in range(anchor_column + 1):
        windows = rows[:, anchor_column - offset : anchor_column - offset + window]
        is_unresolved = (before >= offset) & (after >= window - offset)
        candidates = np.flatnonzero(is_unresolved & (lcp_lengths >= window - offset))
        order, is_duplicate = _sort_and_flag_duplicates(
            to_sort_keys(windows[candidates]), doc_ids[candidates]
        )
        duplicates = candidates[order[is_duplicate]]
        starts[duplicates] = anchors[duplicates] - offset
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
        is_unresolved[duplicates] = False
        if len(deferred := np.flatnonzero(is_unresolved & is_at_boundary)):
            yield _build_span_batch(
                locations.take(deferred),
                anchors[deferred] - offset,
                anchors[deferred] - offset + window,
                windows[deferred],
            )
    matched = np.flatnonzero(starts < ends)
    yield _build_span_batch(locations.take(matched), starts[matched], ends[matched])


def _sort_and_flag_duplicates(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the keys and, in that order, a mask of the keys that also occur with a smaller id."""
    order = multikey_quicksort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return (
        order,
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ],
    )


def _build_span_batch(
    locations: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rows: np.ndarray | None = None,
) -> pa.RecordBatch:
    num_spans = len(locations)
    content = (
        pa.nulls(num_spans, pa.binary())
        if rows is None
        else to_binary_array(rows.ravel(), lengths_to_offsets(ends - starts))
    )
    key_columns = {name: locations[name].copy() for name in _DOCUMENT_KEYS}
    return pa.record_batch(
        {
            **key_columns,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "bytes": content,
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans and remove them from each text."""
    data, offsets = flatten_bytes(batch["text"])
    spans = batch["spans"].flatten().to_numpy()
    row_indices = batch["spans"].value_parent_indices().to_numpy()
    # Leave a one-byte gap between texts so that spans from different texts are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = np.sort(padded_offsets[row_indices] + (spans >> 32))
    ends = np.sort(padded_offsets[row_indices] + (spans & 0xFFFFFFFF))
    is_gap = np.ones(len(spans) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    row_indices = row_indices[is_gap[:-1]]
    starts = starts[is_gap[:-1]] - padded_offsets[row_indices]
    ends = ends[is_gap[1:]] - padded_offsets[row_indices]

    boundaries = np.column_stack([starts, ends]) + offsets[row_indices, None]
    run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(
                span_offsets,
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
            ),
            "kept": to_binary_array(
                kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
