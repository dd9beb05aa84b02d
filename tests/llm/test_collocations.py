"""Test phrase counts and collocations against a pure-Python reference implementation. All texts are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyfacts.llm import collocations, phrase_sort, queries
from studyfacts.llm.collocations import mine_collocations
from studyfacts.llm.phrase_counts import PartitioningConfig, count_frequent_phrases
from studyfacts.operators.rows import create_small_dataframe
from tests.llm.support import (
    assert_matches_sql,
    sort_by_repr,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

ROUTING_CONFIGS = {
    "default": PartitioningConfig(),
    "many buckets a task": PartitioningConfig(
        bucket_size=500, most_partitions=5, slice_bytes=20_000
    ),
    "overfull buckets": PartitioningConfig(
        bucket_size=200, most_crowded=0, most_partitions=4, slice_bytes=3000
    ),
}


def make_texts_df(spark, documents):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, documents, "lang string, text string"
        ).repartition(3)
    )


def count_ngrams(documents, max_length):
    counts = Counter()
    for lang, text in documents:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, max_length + 1):
                ngrams = (
                    tuple(words[start : start + n])
                    for start in range(len(words) - n + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def compute_expected_collocations(documents, max_length, min_count, top_k):
    counts = count_ngrams(documents, max_length)
    n_words = Counter()
    max_superphrase_counts = Counter()
    for (lang, words), count in counts.items():
        n_words[lang] += count * (len(words) == 1)
        for n in range(2, len(words) if count >= min_count else 0):
            for start in range(len(words) - n + 1):
                max_superphrase_counts[lang, words[start : start + n]] = max(
                    count, max_superphrase_counts[lang, words[start : start + n]]
                )
    scored = []
    for (lang, words), phrase_count in counts.items():
        if (
            len(words) > 1
            and phrase_count >= min_count
            and 100 * max_superphrase_counts[lang, words] < 80 * phrase_count
        ):
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            left_count, right_count = min(
                split_counts, key=lambda pair: 2_000_000 * phrase_count // sum(pair)
            )
            scored.append(
                (
                    lang,
                    " ".join(words),
                    phrase_count,
                    left_count,
                    right_count,
                    n_words[lang],
                    2_000_000 * phrase_count // (left_count + right_count),
                )
            )
    scored.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
    top_per_lang = (
        [row for row in scored if row[0] == lang][:top_k] for lang in n_words
    )
    return sort_by_repr(
        (row[0], rank, *row[1:])
        for lang_rows in top_per_lang
        for rank, row in enumerate(lang_rows, 1)
    )


@pytest.fixture(scope="module")
def documents(odd):
    rng = Random(4)
    skewed_texts = [
        f"of the {generate_text(rng, 2)}{rng.choice('.,;:!? ')} OF\tTHE {generate_text(rng, 1)}\x0bof the"
        for _ in range(600)
    ]
    edge_case_texts = [
        "z\0 😀 \uffff é É a\u00a0b",
        "la la la la la la",
        "\uffff x. 😀 x",
    ] * 6
    texts = [*(text for _, text in odd), *skewed_texts]
    return [
        (rng.choice(["en", "en", "fr", "", "und", None]), text) for text in texts
    ] + [("xx", t) for t in edge_case_texts]


@pytest.mark.parametrize("routing", ROUTING_CONFIGS.values(), ids=ROUTING_CONFIGS)
def test_counts_are_exact_for_any_suffix_partitioning(spark, documents, routing):
    counts_df, _ = count_frequent_phrases(
        make_texts_df(spark, documents), 4, 3, routing
    )
    expected = (
        (lang, " ".join(words), count)
        for (lang, words), count in count_ngrams(documents, 4).items()
    )
    assert collect_sorted_tuples(counts_df) == sort_by_repr(
        row for row in expected if row[2] >= 3
    )


@pytest.mark.parametrize(
    "longest, min_count, top", [(4, 4, 10_000), (2, 1, 25), (6, 3, 1500)]
)
def test_edge_cases_match_reference_implementation(
    spark, documents, as_on_a_cluster, longest, min_count, top
):
    result_df = mine_collocations(
        make_texts_df(spark, documents), longest, min_count, top=top
    )
    assert collect_sorted_tuples(result_df) == compute_expected_collocations(
        documents, longest, min_count, top
    )


def test_drops_phrase_subsumed_by_longer_phrase_with_80_percent_of_its_count(spark):
    documents = [("en", "New York City")] * 4 + [
        ("en", "new york. city hall! old city hall, old city hall")
    ]
    assert collect_sorted_tuples(
        mine_collocations(make_texts_df(spark, documents), min_count=2)
    ) == [
        ("en", 1, "old city hall", 2, 2, 3, 22, 800_000),
        ("en", 2, "new york city", 4, 5, 7, 22, 666_666),
        ("en", 3, "city hall", 3, 7, 3, 22, 600_000),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left_count = 2**62 + 1
    right_count = 2**62
    count_rows = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    counts_df = create_small_dataframe(
        spark, count_rows, "lang string, phrase string, count bigint"
    )
    scored_df = collocations._score_weakest_split(
        collocations._drop_subsumed_phrases(counts_df, 80), counts_df
    )
    assert collect_sorted_tuples(scored_df) == [
        ("en", "x y", phrase_count, left_count, right_count, 999_999)
    ]


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=3), max_size=80),
    st.integers(1, 6),
)
def test_quicksort_finds_each_frequent_prefix_once(suffixes, min_count):
    rows = np.array(
        [suffix + [phrase_sort.END] * (3 - len(suffix)) for suffix in suffixes],
        np.int32,
    ).reshape(-1, 3)
    weights = np.ones(len(rows), np.uint32)
    sizes = np.array([len(rows)])
    result = phrase_sort.count_prefixes(
        rows, weights, np.zeros(len(rows), np.uint8), sizes, min_count
    )
    expected = Counter(
        tuple(suffix[: i + 1]) for suffix in suffixes for i in range(len(suffix))
    )
    actual = [
        (tuple(rows[row_index, :length].tolist()), count)
        for row_index, length, count in zip(*result)
    ]
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[1] >= min_count
    )


def test_skewed_leading_bigram_is_spread_across_buckets(spark, monkeypatch):
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartitionById
    monkeypatch.setattr(
        dataframe_cls,
        "repartitionById",
        lambda df, *args: captured_dfs.append(df) or original_repartition(df, *args),
    )
    docs_df = spark.range(30_000).selectExpr(
        "'en' AS lang", "concat('of the w', id) AS text"
    )
    counts_df, _ = count_frequent_phrases(
        docs_df, 4, 30, PartitioningConfig(bucket_size=5000)
    )
    assert collect_sorted_tuples(counts_df) == [
        ("en", "of the", 30_000),
        ("en", "of", 30_000),
        ("en", "the", 30_000),
    ]
    bucket_sizes = collect_sorted_tuples(
        captured_dfs[0]
        .selectExpr("bucket", "length(shared) AS size")
        .groupBy("bucket")
        .sum("size")
    )
    assert max(size for _, size in bucket_sizes) < 6000


def test_input_without_words_returns_no_rows(spark):
    for documents in ([], [("en", None), (None, " .,\n")]):
        assert (
            collect_sorted_tuples(mine_collocations(make_texts_df(spark, documents)))
            == []
        )


def test_top_collocations_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.top_collocations(spark, sample_dir),
        queries.TOP_COLLOCATIONS_SQL,
        sample_dir,
    )
