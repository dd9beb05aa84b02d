"""Build length-bucketed training batches with minimal padding.

Sequences are padded to the length of their bucket. The optimal bucket lengths are found by dynamic programming
over the sequence-length histogram, which has at most ``max_length`` entries regardless of corpus size. Within a
bucket, sequences are ordered pseudo-randomly and grouped into batches that fit a token budget.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyfacts.llm.buffers import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    split_batches,
)
from studyfacts.llm.frames import DOC_ID, VALID_TEXT, map_texts, stage_to_parquet
from studyfacts.llm.tokenizing import BroadcastTokenizer
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.rows import create_small_dataframe, get_shuffle_partitions
from studyfacts.scratch import checkpoint

# The sort order in which sequences are assigned to batches.
_SORT_COLUMNS = ["bucket_length", "draw", "row_no"]
# Approximate target for tokens per task. Tasks get more if needed to stay within _MAX_TASKS.
_TOKENS_PER_TASK = 2**24
_MAX_TASKS = 2**17


@dataclass(frozen=True)
class BatchShape:
    """Batching settings. ``token_budget`` caps rows times padded length; ``seed`` sets the order within a bucket."""

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.max_length <= self.token_budget and self.buckets > 0):
            raise ValueError(
                "there must be a bucket, and the budget must hold a sequence of max_length"
            )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Choose the bucket lengths from the ascending ``lengths`` that minimize padding. Ties favor shorter lengths."""
    buckets = min(buckets, len(lengths))
    cumulative_counts = lengths_to_offsets(counts)
    # min_cost[k, n]: the minimum token count, including padding, to cover the n shortest lengths with k buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), 2**62)
    min_cost[0, 0] = 0
    best_split = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], best_split[1:, end] = costs.min(axis=1), costs.argmin(axis=1)
    ends = [len(lengths)]
    for bucket in range(buckets, 0, -1):
        ends.append(best_split[bucket, ends[-1]])
    return lengths[np.array(ends[-2::-1], int) - 1]


def plan_batches(
    docs: DataFrame, tokenizer: BroadcastTokenizer, shape: BatchShape = BatchShape()
) -> DataFrame:
    """Return one row per sequence with its assigned ``batch_id`` and ``slot``, both zero-based.

    A sequence is ``n_tokens`` tokens of document ``doc_id`` starting at ``token_start``, and gets ``padding`` up to
    its ``bucket_length``. Long documents are split into several sequences, so every token is assigned exactly once.
    Only the last batch of a bucket may be partial, and no task has to hold a whole bucket.

    A null or empty text encodes to just the end-of-text token. Rows with a null or duplicate id are packed like any
    other. Other columns are ignored, and empty input gives an empty result.
    """

    def count_tokens(texts: pa.Array) -> list:
        return [np.diff(tokenizer.encoder().encode(texts)[1])]

    token_counts = map_texts(
        docs.selectExpr(DOC_ID, VALID_TEXT),
        lambda: count_tokens,
        "doc_tokens bigint",
        2**22,
    )
    sequences = checkpoint(_split_into_sequences(token_counts, shape.max_length))
    columns = (
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket_length",
        "bucket_length - n_tokens AS padding",
    )
    return _assign_batch_slots(_assign_buckets(sequences, shape)).selectExpr(
        *columns, "batch_id", "slot"
    )


def padded_batches(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    shape: BatchShape = BatchShape(),
    pad_id: int = 0,
) -> DataFrame:
    """Build the batches described by ``plan_batches``, with ``input_ids`` as a matrix of one row per slot.

    ``doc_ids``, ``token_starts`` and ``lengths`` describe the matrix rows. Token ids are serialized as bytes and
    staged to Parquet while the slots are computed. Only the sort key of each task's first sequence is collected.
    These keys range-partition the token ids in a single shuffle, and each task groups its sequences into batches.
    """
    schema = StructType.fromDDL(
        "batch_id bigint, bucket_length bigint, doc_ids array<bigint>, lengths array<bigint>, "
        "input_ids array<array<int>>, token_starts array<bigint>"
    )
    arrow_schema = to_arrow_schema(schema)

    def encode(texts: pa.Array) -> list:
        ids, offsets = tokenizer.encoder().encode(texts)
        ids = ids.astype("<u2" if ids.max() < 2**16 else "<u4")
        return [
            np.diff(offsets),
            np.full(len(texts), ids.itemsize),
            to_binary_array(ids, offsets),
        ]

    def build_batches(batches: Batches) -> Batches:
        rows = (
            row
            for batch in split_batches(batches, "ids", 2**21)
            for row in batch.to_pylist()
        )
        for batch_id, length, group in _group_into_batches(rows, batches_per_task):
            doc_ids, starts, lengths, packed_ids = zip(
                *map(itemgetter("doc_id", "token_start", "n_tokens", "ids"), group)
            )
            matrix = np.full((len(packed_ids), length), pad_id, np.int32)
            for row, n_tokens, ids in zip(matrix, lengths, packed_ids):
                row[:n_tokens] = np.frombuffer(ids, f"<u{len(ids) // n_tokens}")
            padded = pa.ListArray.from_arrays(
                np.arange(0, matrix.size + 1, length), matrix.ravel()
            )
            input_ids = pa.ListArray.from_arrays([0, len(padded)], padded)
            values = [[batch_id], [length], [doc_ids], [lengths], input_ids, [starts]]
            yield pa.record_batch(values, schema=arrow_schema)

    encoded_schema = "doc_tokens bigint, id_bytes bigint, ids binary"
    encoded = map_texts(
        docs.selectExpr(DOC_ID, VALID_TEXT), lambda: encode, encoded_schema
    )
    sequence_ids = "substring(ids, int(token_start * id_bytes + 1), int(n_tokens * id_bytes)) AS ids"
    sequences = _split_into_sequences(encoded, shape.max_length).selectExpr(
        "doc_id", "token_start", "n_tokens", sequence_ids, "row_no"
    )
    bucketed = _assign_buckets(stage_to_parquet(sequences), shape)
    batches_per_task, boundaries = _compute_task_boundaries(
        checkpoint(_assign_batch_slots(bucketed.drop("ids")).where("slot = 0")), shape
    )

    def get_task_id(*sort_columns: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, _encode_sort_keys(sort_columns), side="right")
            - 1,
            pa.int32(),
        )

    partitioned = bucketed.withColumn(
        "task", F.arrow_udf(get_task_id, "int")(*_SORT_COLUMNS)
    ).repartitionById(max(1, len(boundaries)), "task")
    return partitioned.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
        build_batches, schema
    )


def describe_batches(batches: DataFrame) -> DataFrame:
    """Explode the output of ``padded_batches`` to one row per sequence, with the columns of ``plan_batches``."""
    widths = "transform(input_ids, ids -> size(ids)) AS widths"
    with_widths = batches.selectExpr("* EXCEPT (input_ids)", widths)
    slots = (
        "posexplode(arrays_zip(doc_ids, token_starts, lengths, widths)) AS (slot, held)"
    )
    return with_widths.selectExpr("batch_id", "bucket_length", slots).selectExpr(
        "held.doc_ids AS doc_id",
        "held.token_starts AS token_start",
        "held.lengths AS n_tokens",
        "bucket_length",
        "held.widths - held.lengths AS padding",
        "batch_id",
        "bigint(slot) AS slot",
    )


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    starts = docs.selectExpr(
        "*", f"explode(sequence(0L, doc_tokens - 1, {max_length:d})) AS token_start"
    )
    n_tokens_expr = f"least(doc_tokens - token_start, {max_length:d}) AS n_tokens"
    return starts.selectExpr(
        "*", n_tokens_expr, "monotonically_increasing_id() AS row_no"
    ).drop("doc_tokens")


def _assign_buckets(staged_sequences: DataFrame, shape: BatchShape) -> DataFrame:
    bucketed = staged_sequences.join(
        F.broadcast(_build_bucket_lookup(staged_sequences, shape)), "n_tokens"
    )
    return bucketed.selectExpr(
        "*", f"xxhash64({shape.seed:d}, doc_id, token_start, n_tokens) AS draw"
    )


def _assign_batch_slots(bucketed: DataFrame) -> DataFrame:
    ranked = with_exclusive_running_sum(
        bucketed, "rank", "1", _SORT_COLUMNS[1:], keys=_SORT_COLUMNS[:1]
    )
    return ranked.selectExpr(
        "*",
        "first_batch + rank DIV batch_rows AS batch_id",
        "rank % batch_rows AS slot",
    )


def _compute_task_boundaries(
    batch_starts: DataFrame, shape: BatchShape
) -> tuple[int, np.ndarray]:
    """Return the number of batches per task and the sort key of each task's first sequence."""
    n_batches = batch_starts.count()
    target_per_task = min(
        _TOKENS_PER_TASK // shape.token_budget,
        n_batches // get_shuffle_partitions(batch_starts),
    )
    batches_per_task = 1 + max(target_per_task, n_batches // _MAX_TASKS)
    task_starts = (
        batch_starts.where(f"batch_id % {batches_per_task} = 0")
        .select(*_SORT_COLUMNS)
        .toArrow()
    )
    return batches_per_task, np.sort(_encode_sort_keys(task_starts.columns))


def _encode_sort_keys(columns: Sequence[pa.Array]) -> np.ndarray:
    """Encode signed integer columns as a single array of order-preserving byte strings."""
    sign_flipped = np.column_stack(
        [column.to_numpy() for column in columns]
    ) ^ np.int64(-(2**63))
    return sign_flipped.astype(">i8").view(f"S{8 * len(columns)}").ravel()


def _group_into_batches(
    rows: Iterator[dict], batches_per_task: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Yield the id, padded length and sequences of each batch. ``rows`` must be sorted and cover complete tasks."""
    for task, task_rows in groupby(rows, key=itemgetter("task")):
        batch_id = task * batches_per_task
        for (length, batch_size), bucket_rows in groupby(
            task_rows, key=itemgetter("bucket_length", "batch_rows")
        ):
            while batch := list(islice(bucket_rows, batch_size)):
                yield batch_id, length, batch
                batch_id += 1


def _build_bucket_lookup(sequences: DataFrame, shape: BatchShape) -> DataFrame:
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    boundaries = optimal_boundaries(lengths, counts, shape.buckets)
    bucket = np.searchsorted(boundaries, lengths)
    bucket_sizes = np.diff(
        lengths_to_offsets(counts)[np.searchsorted(lengths, boundaries, side="right")],
        prepend=0,
    )
    batch_rows = shape.token_budget // boundaries
    first_batch = lengths_to_offsets(-(-bucket_sizes // batch_rows))
    table = np.column_stack(
        [lengths, boundaries[bucket], batch_rows[bucket], first_batch[bucket]]
    )
    schema = (
        "n_tokens bigint, bucket_length bigint, batch_rows bigint, first_batch bigint"
    )
    return create_small_dataframe(sequences.sparkSession, table.tolist(), schema)
