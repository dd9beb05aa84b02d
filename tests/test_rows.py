"""Tests for the per-key, range-chunking and sampling operators."""

from collections import Counter
from random import Random

import pytest

from studyfacts.functions import sql
from studyfacts.operators import chunks, rows, sampling
from studyfacts.operators.rows import create_small_dataframe
from tests.support import get_query_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Return skewed data, with half the rows on one hot key, as both a list and a DataFrame."""
    rng = Random(0)
    values = [
        ("hot" if n % 2 else f"k{rng.randrange(20)}", n, rng.randrange(100))
        for n in range(600)
    ]
    return values, create_small_dataframe(
        spark, rng.sample(values, len(values)), "k string, n int, v int"
    )


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_running_sum_carries_across_chunks(skewed, keys):
    values, df = skewed
    expected = [
        (k, n, v, sum(v2 for k2, n2, v2 in values if n2 < n and (k2 == k or not keys)))
        for k, n, v in values
    ]
    assert collect_sorted_tuples(
        chunks.with_exclusive_running_sum(df, "before", "v", ["n"], keys)
    ) == sorted(expected, key=repr)


def test_range_chunks_split_hot_key(skewed):
    _, df = skewed
    chunk_sizes = Counter(
        chunk
        for *_, chunk in collect_sorted_tuples(
            chunks.assign_range_chunks(df, ["k", "n"])
        )
    )
    assert max(chunk_sizes.values()) < 600 / 4


def test_group_minimum(skewed):
    values, df = skewed
    min_by_key = {k: min(v for k2, _, v in values if k2 == k) for k, _, _ in values}
    result_df = rows.with_group_minimum(df, ["k"], "least", "v", spread_by="n")
    assert collect_sorted_tuples(result_df) == sorted(
        ((*row, min_by_key[row[0]]) for row in values), key=repr
    )


def test_first_and_latest_per_key(skewed):
    values, df = skewed
    assert set(collect_sorted_tuples(rows.latest_per_key(df, ["k"], ["n"]))) == set(
        {row[0]: row for row in values}.values()
    )
    assert set(collect_sorted_tuples(rows.first_per_key(df, ["k"], ["n"]))) == set(
        {row[0]: row for row in values[::-1]}.values()
    )


def test_key_ranges(skewed):
    assert chunks.compute_key_ranges(skewed[1], 250, key="n") == [
        (0, 249),
        (250, 499),
        (500, 599),
    ]


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    target_df = create_small_dataframe(
        spark, [("A", 1), ("B", 1)], "nct_id string, v int"
    )
    source_df = create_small_dataframe(
        spark, [("B", 2), ("C", 2)], "nct_id string, v int"
    )
    merged_df = rows.upsert(target_df, source_df)
    assert (
        collect_sorted_tuples(merged_df)
        == collect_sorted_tuples(rows.upsert(merged_df, source_df))
        == [("A", 1), ("B", 2), ("C", 2)]
    )


@pytest.mark.parametrize(
    "limit, join", [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_filter_by_keys_broadcasts_only_within_row_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(sql, "BROADCAST_ROWS", limit)
    filtered_df = rows.filter_by_keys(spark.range(10), spark.range(3))
    assert collect_sorted_tuples(filtered_df) == [(0,), (1,), (2,)]
    assert join in get_query_plan(filtered_df)


def test_sampling_is_independent_of_order_and_partitioning(skewed):
    _, df = skewed
    for shuffled_df in (df.repartition(5), df.orderBy("v")):
        assert collect_sorted_tuples(
            sampling.hash_sample(shuffled_df, 9, "string(n)")
        ) == collect_sorted_tuples(sampling.hash_sample(df, 9, "string(n)"))
        assert collect_sorted_tuples(
            sampling.random_sample(shuffled_df, 9, 4, "n")
        ) == collect_sorted_tuples(sampling.random_sample(df, 9, 4, "n"))


def test_random_sample_is_uniform_across_partitions(spark):
    population_df = spark.range(0, 400, 1, 4)
    samples = (
        collect_sorted_tuples(sampling.random_sample(population_df, 40, seed, "id"))
        for seed in range(20)
    )
    partition_counts = Counter(n // 100 for sample in samples for (n,) in sample)
    assert sum(partition_counts.values()) == 800
    assert all(150 < count < 250 for count in partition_counts.values())
