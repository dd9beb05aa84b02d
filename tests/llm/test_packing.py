"""Tests for length bucketing and batch packing. Bucket boundaries are checked against a brute-force search."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from studyfacts.llm import packing, queries
from studyfacts.llm.packing import (
    BatchShape,
    optimal_boundaries,
    padded_batches,
    plan_batches,
)
from tests.llm.support import corpus, sort_by_repr
from tests.support import get_query_plan, rows, collect_sorted_tuples

BATCH_SHAPE = BatchShape(max_length=48, buckets=3, token_budget=200)
HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.sampled_from([1, 2, 9, 10**12]), min_size=1, max_size=9
)


def padding(histogram, boundaries) -> int:
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


def compute_min_padding(histogram, num_buckets: int) -> int:
    *shorter_lengths, max_length = sorted(histogram)
    return min(
        padding(histogram, [*splits, max_length])
        for splits in combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
    )


@pytest.fixture(scope="module")
def sequences(odd, library_ids):
    encoded_docs = [(doc_id, library_ids(text)) for doc_id, text in odd]
    return [
        (doc_id, start, token_ids[start : start + 48])
        for doc_id, token_ids in encoded_docs
        for start in range(0, len(token_ids), 48)
    ]


@settings(max_examples=100, deadline=None, derandomize=True)
@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    boundaries = optimal_boundaries(
        *np.array(sorted(histogram.items())).T, num_buckets
    ).tolist()
    assert len(boundaries) <= num_buckets and padding(
        histogram, boundaries
    ) == compute_min_padding(histogram, num_buckets)


def test_plan_assigns_each_token_once_and_fills_batches(
    spark, odd, tokenizer, sequences, as_on_a_cluster
):
    plan_rows = rows(plan_batches(corpus(spark, odd), tokenizer, BATCH_SHAPE))
    planned_sequences = [
        (row["doc_id"], row["token_start"], row["n_tokens"]) for row in plan_rows
    ]
    assert sort_by_repr(planned_sequences) == sort_by_repr(
        (doc_id, start, len(token_ids)) for doc_id, start, token_ids in sequences
    )
    assert sum(row["padding"] for row in plan_rows) == compute_min_padding(
        Counter(row["n_tokens"] for row in plan_rows), 3
    )

    slots_by_batch = defaultdict(list)
    for row in plan_rows:
        slots_by_batch[row["batch_id"], row["bucket_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_batch.values()
    )
    assert all(
        len(slots) * length <= 200 for (_, length), slots in slots_by_batch.items()
    )
    partial_batch_buckets = [
        length
        for (_, length), slots in slots_by_batch.items()
        if len(slots) < 200 // length
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_batches_match_plan_regardless_of_partitioning(
    spark, odd, tokenizer, sequences
):
    batches = rows(
        padded_batches(corpus(spark, odd, 5), tokenizer, BATCH_SHAPE, pad_id=-1)
    )
    slot_rows = [
        (
            batch["batch_id"],
            slot,
            doc_id,
            token_ids[:length],
            token_ids[length:] == [-1] * (batch["bucket_length"] - length),
        )
        for batch in batches
        for slot, (doc_id, length, token_ids) in enumerate(
            zip(batch["doc_ids"], batch["lengths"], batch["input_ids"])
        )
    ]
    assert sort_by_repr(row[2:] for row in slot_rows) == sort_by_repr(
        (doc_id, token_ids, True) for doc_id, _, token_ids in sequences
    )
    plan_df = plan_batches(corpus(spark, odd, 1), tokenizer, BATCH_SHAPE).select(
        "batch_id", "slot", "doc_id"
    )
    assert collect_sorted_tuples(plan_df) == sort_by_repr(row[:3] for row in slot_rows)


def test_query_and_pack_stage_derive_output_from_padded_batches(
    spark, odd, tokenizer, tmp_path, monkeypatch
):
    docs_df = corpus(spark, odd).select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        packing,
        "padded_batches",
        lambda *args: padded_batches(*args).filter("batch_id > 0"),
    )
    expected_df = plan_batches(docs_df, tokenizer).filter("batch_id > 0")
    for actual_df in (
        queries.batch_plan(spark, str(tmp_path)),
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)),
    ):
        assert (
            actual_df.dtypes == expected_df.dtypes
            and collect_sorted_tuples(actual_df)
            == collect_sorted_tuples(expected_df)
            != []
        )


def test_token_ids_are_shuffled_once_and_joined_only_to_broadcast_lengths(
    spark, odd, tokenizer, as_on_a_cluster
):
    plan = get_query_plan(padded_batches(corpus(spark, odd), tokenizer, BATCH_SHAPE))
    assert (
        plan.count(" Exchange"),
        plan.count("Join"),
        plan.count("BroadcastHashJoin [n_tokens"),
    ) == (1, 1, 1)


def test_empty_corpus_and_invalid_token_budget(spark, tokenizer):
    empty_df = corpus(spark, [])
    assert (
        collect_sorted_tuples(plan_batches(empty_df, tokenizer))
        == collect_sorted_tuples(padded_batches(empty_df, tokenizer))
        == []
    )
    with pytest.raises(ValueError):
        BatchShape(max_length=10, token_budget=9)
