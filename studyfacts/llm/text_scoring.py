"""Score the likelihood of each text under a context-mixing model of the corpus and a unigram baseline.

Junk and foreign-language text needs many bits per byte, while boilerplate needs very few. Both models are trained
on every training text and keep exact counts of every context and word. The most frequent entries are broadcast and
the rest are joined. Only texts that need a context missing from the broadcast are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns
from studyfacts.llm.buffers import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    split_batches,
)
from studyfacts.llm.context_mixing import (
    BUCKET_BITS,
    Mixer,
    MixingConfig,
    Predictors,
    count_distinct_histories,
    nibble_contexts,
    pack_log_odds,
    truncate_histories,
    encode_histories,
)
from studyfacts.llm.frames import (
    DOC_ID,
    TEXT,
    TextFunction,
    map_texts,
    stage_to_parquet,
)
from studyfacts.llm.word_counts import (
    COMMON_COLUMNS,
    count_words,
    score_common_words,
    tokenize,
)

_TOKENS_PER_SHARD = 2**20
_ADDED_AT_ONCE = 2**20
_SLICE_BYTES = 2**22
# For texts over _LONG_BYTES, prediction and rare-context lookup run in chunks of _PIECE_STRIDES strides.
_LONG_BYTES = 2**18
_PIECE_STRIDES = 128
_HISTORY_COUNT_DTYPE = np.dtype([("history", np.uint64), ("uses", np.uint32)])


def score_texts(
    docs: DataFrame, training_df: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Score every text in ``docs`` with models trained on the texts in ``training_df``.

    Each text is split on ASCII whitespace, lowercased (A to Z only) and terminated with one end token.

    ``score``           log10 probability under the context-mixing model
    ``bits_per_byte``   the equivalent code length per byte, counting the words, a space after each, and the end token
    ``base_score``      log10 probability under a unigram model with add-0.1 smoothing
    ``n_tokens``, ``n_known``, ``train_tokens``   counts of its tokens, those seen in training, and all training tokens

    A null or blank text consists of only the end token. Very long texts are processed in chunks, with the mixer state
    carried between them, so chunking doesn't affect the score. Rows with a null or duplicate id are all scored and all
    counted in training. With no training rows, every byte costs 8 bits and ``base_score`` is 0. Other columns are
    ignored, and empty input produces empty output.
    """
    training_df = training_df.selectExpr(TEXT)
    word_counts = count_words(training_df)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    contexts = count_contexts(
        training_df,
        config,
        shards=max(parallelism, word_counts.tokens // _TOKENS_PER_SHARD),
    )
    frequent_df, rare_df = _split_by_frequency(contexts, config)
    common_words = word_counts.common
    predictors = docs.sparkSession.sparkContext.broadcast(
        _collect_predictors(frequent_df)
    )
    has_rare = rare_df is not None

    def make_scorer() -> TextFunction:
        mixer = Mixer(predictors.value, config)

        def score_batch(texts: pa.Array) -> list:
            tokens = tokenize(texts)
            is_long = pc.binary_length(texts).to_numpy() > _LONG_BYTES
            histories, starts, lengths = encode_histories(
                tokenize(pc.if_else(is_long, "", texts)) if is_long.any() else tokens
            )
            predictions = mixer.predict(histories)
            missing_contexts = pa.array([[]] * len(texts), pa.list_(pa.int64()))
            if has_rare:
                missing_contexts = predictions.missing_contexts(starts, lengths)
            is_ready = missing_contexts.value_lengths().to_numpy() == 0
            bits = np.zeros(len(texts))
            bits[is_ready] = mixer.mix(predictions, starts[is_ready], lengths[is_ready])
            for row in np.flatnonzero(is_long):
                row_histories, _, (lengths[row],) = encode_histories(
                    tokens[row : row + 1]
                )
                is_ready[row] = not has_rare
                if not has_rare:
                    bits[row] = mixer.bits_in_pieces(
                        (chunk, ()) for chunk in _chunk_histories(row_histories, config)
                    )
            deferred_texts = texts.take(pa.array(np.arange(len(texts)), mask=is_ready))
            return [
                bits,
                lengths,
                is_long,
                missing_contexts,
                deferred_texts,
                *score_common_words(tokens, *common_words.value),
            ]

        return score_batch

    schema = "bits double, n_bytes bigint, is_long boolean, wanted array<bigint>, waiting_text string"
    scored_df = map_texts(
        docs.selectExpr(DOC_ID, TEXT),
        make_scorer,
        f"{schema}, {COMMON_COLUMNS}",
        _SLICE_BYTES,
    )
    if has_rare:
        scored_df = _score_deferred_texts(scored_df, rare_df, predictors, config)
    other_columns = "* EXCEPT (doc_id, bits, n_bytes)"
    output_exprs = (
        "doc_id",
        "-log10(2) * bits AS score",
        "bits / n_bytes AS bits_per_byte",
        other_columns,
    )
    return word_counts.finish_scores(
        scored_df.drop("is_long", "wanted", "waiting_text").selectExpr(*output_exprs)
    )


def train_predictors(texts: DataFrame, config: MixingConfig) -> Predictors:
    """Train and collect all predictors for use by a ``Mixer`` outside Spark. The contexts must fit in memory."""
    return _collect_predictors(count_contexts(texts, config))


def count_contexts(
    texts: DataFrame, config: MixingConfig, shards: int = 64
) -> DataFrame:
    """Count every byte of ``text`` and return one row per distinct ``context``, with its ``uses`` and log ``odds``.

    Counts for each context order are pre-aggregated within each task, then merged in ``shards`` shards.
    """

    def count_partition(batches: Batches) -> Batches:
        token_batches = (
            tokenize(batch["text"])
            for batch in split_batches(batches, "text", _SLICE_BYTES)
        )
        batch_counts = (
            count_distinct_histories(
                tokens, max(config.orders), _SLICE_BYTES + _LONG_BYTES
            )
            for tokens in token_batches
        )
        for histories, counts in _compact_counts(chain.from_iterable(batch_counts)):
            for order in sorted(set(config.orders), reverse=True):
                histories, counts = _merge_counts(
                    [(truncate_histories(histories, order), counts)]
                )
                # Shard by the preceding bytes, so both nibbles of a byte go to the same shard.
                shard_ids = (
                    next(nibble_contexts(histories, [order]))[0] >> 40
                ) % shards
                entries = np.empty(len(histories), _HISTORY_COUNT_DTYPE)
                entries["history"], entries["uses"] = histories, counts
                entries = entries.take(
                    np.argsort(
                        shard_ids.astype(np.min_scalar_type(shards)), kind="stable"
                    )
                )
                shard_sizes = np.bincount(shard_ids)
                nonempty_shards = np.flatnonzero(shard_sizes)
                payloads = to_binary_array(
                    entries.view(np.uint8),
                    _HISTORY_COUNT_DTYPE.itemsize
                    * lengths_to_offsets(shard_sizes[nonempty_shards]),
                )
                yield pa.record_batch(
                    {"shard": order * shards + nonempty_shards, "entries": payloads}
                )

    def aggregate_shards(batches: Batches) -> Batches:
        records = (
            record
            for batch in split_batches(batches, "entries", 2**22)
            for record in batch.to_pylist()
        )
        for shard, group in groupby(records, key=lambda record: record["shard"]):
            partial_counts, num_pending = [], 0
            for record in group:
                entries = np.frombuffer(record["entries"], _HISTORY_COUNT_DTYPE)
                partial_counts.append((entries["history"], entries["uses"]))
                num_pending += len(entries)
                if num_pending >= _ADDED_AT_ONCE:
                    partial_counts = [_merge_counts(partial_counts)]
                    num_pending = 0
            histories, history_counts = _merge_counts(partial_counts)
            for contexts, nibbles in nibble_contexts(histories, [shard // shards]):
                contexts, context_indices = np.unique(contexts, return_inverse=True)
                counts = np.zeros((len(contexts), 2**BUCKET_BITS), np.int64)
                np.add.at(counts, (context_indices, nibbles), history_counts)
                log_odds = to_binary_array(
                    pack_log_odds(counts.ravel()),
                    np.arange(len(contexts) + 1) << BUCKET_BITS,
                )
                yield pa.record_batch(
                    {"context": contexts, "uses": counts.sum(axis=1), "odds": log_odds}
                )

    partial_counts_df = texts.select("text").mapInArrow(
        count_partition, "shard bigint, entries binary"
    )
    sharded_df = partial_counts_df.repartition("shard").sortWithinPartitions("shard")
    return stage_to_parquet(
        sharded_df.mapInArrow(
            aggregate_shards, "context bigint, uses bigint, odds binary"
        )
    )


def _compact_counts(
    partial_counts: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge partial counts into fewer batches, flushing when the buffer is full or before its counts overflow."""
    buffer = []
    for partial in partial_counts:
        histories, counts = _merge_counts([*buffer, partial])
        buffer = [(histories, counts)]
        if (
            len(histories) >= _ADDED_AT_ONCE
            or counts.sum() > np.iinfo(_HISTORY_COUNT_DTYPE["uses"]).max // 2
        ):
            yield buffer.pop()
    yield from buffer


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(histories, counts)`` pairs into one pair, summing the counts of duplicate histories."""
    histories, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(histories, kind="stable")
    histories = histories[sort_indices]
    group_starts = np.flatnonzero(np.append(True, histories[1:] != histories[:-1]))
    return histories[group_starts], np.add.reduceat(
        counts[sort_indices], group_starts, dtype=np.int64
    )


def _split_by_frequency(
    contexts: DataFrame, config: MixingConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Split contexts into the most frequent ones that fit in the broadcast and the rest (``None`` if all fit)."""
    remaining_capacity = 2 ** (config.table_bits - BUCKET_BITS)
    for frequency, num_contexts in sorted(
        contexts.groupBy("uses").count().collect(), reverse=True
    ):
        remaining_capacity -= num_contexts
        if remaining_capacity < 0:
            return contexts.filter(f"uses > {frequency}"), contexts.filter(
                f"uses <= {frequency}"
            )
    return contexts, None


def _collect_predictors(contexts: DataFrame) -> Predictors:
    return Predictors(
        *(
            column.combine_chunks()
            for column in contexts.select("context", "odds").toArrow().columns
        )
    )


def _score_deferred_texts(
    partial_df: DataFrame,
    rare_df: DataFrame,
    predictors: Broadcast,
    config: MixingConfig,
) -> DataFrame:
    """Compute ``bits`` for each ``waiting_text``, looking up its ``wanted`` contexts in ``rare_df``."""
    passthrough_columns = partial_df.drop(
        "bits", "is_long", "wanted", "waiting_text"
    ).columns

    def score_partition(batches: Batches) -> Batches:
        mixer = Mixer(predictors.value, config)
        for batch in split_batches(batches, "waiting_text", _SLICE_BYTES):
            bits = mixer.bits(
                *encode_histories(tokenize(batch["waiting_text"])),
                _predictors_from_batch(batch),
            )
            yield batch.select(passthrough_columns).append_column(
                "bits", pa.array(bits)
            )

    staged_df = stage_to_parquet(
        partial_df.selectExpr("*", "monotonically_increasing_id() AS row_no")
    )
    ready_df = staged_df.filter("waiting_text IS NULL").select(
        *passthrough_columns, "bits"
    )
    deferred_df = _join_rare_contexts(staged_df.filter("NOT is_long"), rare_df).filter(
        "waiting_text IS NOT NULL"
    )
    scored_df = ready_df.unionByName(
        deferred_df.select(*passthrough_columns, "waiting_text", "found").mapInArrow(
            score_partition, ready_df.schema
        )
    )
    if (long_df := staged_df.filter("is_long")).isEmpty():
        return scored_df
    long_bits_df = _score_long_texts(long_df, rare_df, predictors, config)
    return scored_df.unionByName(
        long_df.drop("bits")
        .join(long_bits_df, "row_no")
        .select(*passthrough_columns, "bits")
    )


def _join_rare_contexts(rows: DataFrame, rare_df: DataFrame) -> DataFrame:
    """Add a ``found`` column holding, for each ``row_no``, the ``wanted`` contexts that exist in ``rare_df``."""
    lookup_keys_df = rows.selectExpr(
        "row_no", "explode(array_distinct(wanted)) AS context"
    )
    matched_df = lookup_keys_df.join(rare_df.hint("merge"), "context").repartition(
        "row_no"
    )
    found_df = matched_df.groupBy("row_no").agg(
        *to_columns("collect_list(struct(context, odds)) AS found")
    )
    return rows.join(found_df.hint("merge"), "row_no", "left")


def _predictors_from_batch(batch: pa.RecordBatch) -> Predictors:
    contexts, log_odds = batch["found"].flatten().flatten()
    _, unique_indices = np.unique(contexts.to_numpy(), return_index=True)
    return Predictors(contexts.take(unique_indices), log_odds.take(unique_indices))


def _chunk_histories(
    histories: np.ndarray, config: MixingConfig
) -> Iterator[np.ndarray]:
    chunk_size = _PIECE_STRIDES * config.stride
    return (
        histories[start : start + chunk_size]
        for start in range(0, len(histories), chunk_size)
    )


def _score_long_texts(
    rows: DataFrame, rare_df: DataFrame, predictors: Broadcast, config: MixingConfig
) -> DataFrame:
    """Compute ``bits`` per ``row_no``, looking up contexts per chunk, then scoring a text's chunks in order in one task."""

    def split_into_chunks(batches: Batches) -> Batches:
        mixer = Mixer(predictors.value, config)
        for row in split_batches(batches, "waiting_text", 1):
            for chunk_index, chunk in enumerate(
                _chunk_histories(
                    encode_histories(tokenize(row["waiting_text"]))[0], config
                )
            ):
                missing_contexts = mixer.predict(chunk).missing_contexts(
                    np.array([0]), np.array([len(chunk)])
                )
                columns = {
                    "text_no": row["row_no"],
                    "place": [chunk_index],
                    "piece": [chunk.tobytes()],
                    "wanted": missing_contexts,
                }
                yield pa.record_batch(columns)

    def score_chunks(batches: Batches) -> Batches:
        mixer = Mixer(predictors.value, config)
        for text_no, group in groupby(
            split_batches(batches, "piece", 1),
            key=lambda row: row["text_no"][0].as_py(),
        ):
            chunks = (
                (
                    np.frombuffer(row["piece"][0].as_py(), "<u8"),
                    [_predictors_from_batch(row)],
                )
                for row in group
            )
            yield pa.record_batch(
                {"row_no": [text_no], "bits": [mixer.bits_in_pieces(chunks)]}
            )

    schema = "text_no bigint, place bigint, piece binary, wanted array<bigint>"
    chunks_df = rows.select("row_no", "waiting_text").mapInArrow(
        split_into_chunks, schema
    )
    # Keep files small: Spark reads thousands of rows per batch, and a chunk of junk text needs half a megabyte of contexts.
    staged_df = stage_to_parquet(
        chunks_df.selectExpr("*", "monotonically_increasing_id() AS row_no"),
        rows_per_file=16,
    )
    joined_df = _join_rare_contexts(staged_df, rare_df)
    sorted_df = (
        joined_df.drop("row_no", "wanted")
        .repartition("text_no")
        .sortWithinPartitions("text_no", "place")
    )
    return sorted_df.mapInArrow(score_chunks, "row_no bigint, bits double")
