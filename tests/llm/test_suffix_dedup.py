"""Tests for substring deduplication against a brute-force sliding-window lookup."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyfacts.llm.suffix_dedup import remove_duplicate_substrings
from studyfacts.llm.suffix_sort import to_sort_keys, multikey_quicksort
from tests.llm.support import corpus, sort_by_repr, generate_text
from tests.support import collect_sorted_tuples


def dedup_brute_force(documents, window: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(
        (doc for doc in encoded_docs if doc[0] is not None), reverse=True
    ):
        min_doc_id_by_window.update(
            (data[offset : offset + window], doc_id)
            for offset in range(len(data) - window + 1)
        )
    results = []
    for doc_id, data in encoded_docs:
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[offset : offset + window]] < doc_id
            ):
                removed_mask[offset : offset + window] = b"\1" * window
        removed_spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [{"start": span[0], "end": span[-1] + 1} for span in removed_spans],
                kept_bytes,
            )
        )
    return sort_by_repr(results)


def generate_overlapping_documents(seed: int) -> list[tuple]:
    """Generate documents from roughly window-sized substrings of a few source texts with small and large alphabets."""
    rng = Random(seed)
    sources = [
        generate_text(rng, 300),
        "".join(rng.choices("ab", k=900)),
        "\0" * 200,
        "xyz" * 100,
        "é😀" * 60,
    ]

    def sample_substring():
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][
            : rng.randrange(10, 90)
        ] + rng.choice(["", "#", generate_text(rng, 3)])

    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randrange(8))))
        for doc_id in rng.sample(range(999), 150)
    ]


def test_removes_substrings_duplicated_across_documents(spark):
    passage = generate_text(Random(0), 40).replace("é", "e")[:60]
    digits = "0123456789" * 5
    documents = [
        (3, f"<{passage}>"),
        (1, passage),
        (4, passage[:49]),
        (5, f"{passage[:50]}|{passage[10:]}"),
    ]
    documents += [(6, digits * 2), (7, digits[:30]), (8, digits[30:])]
    assert collect_sorted_tuples(
        remove_duplicate_substrings(corpus(spark, documents)).selectExpr(
            "doc_id", "size(removed)", "string(kept)"
        )
    ) == [
        (1, 0, passage),
        (3, 1, "<>"),
        (4, 0, passage[:49]),
        (5, 2, "|"),
        (6, 0, digits * 2),
        (7, 0, digits[:30]),
        (8, 0, digits[30:]),
    ]


@pytest.mark.parametrize(
    "window, bucket_suffixes",
    [(50, 200_000), (50, 300), (16, 3000), (33, 1000), (200, 1000)],
)
def test_matches_reference_across_window_and_bucket_sizes(
    spark, window, bucket_suffixes
):
    documents = generate_overlapping_documents(window + bucket_suffixes)
    assert collect_sorted_tuples(
        remove_duplicate_substrings(corpus(spark, documents), window, bucket_suffixes)
    ) == dedup_brute_force(documents, window)


def test_multilevel_range_partitioning_finds_all_duplicates(spark, as_on_a_cluster):
    documents = generate_overlapping_documents(0)
    deduped_df = remove_duplicate_substrings(
        corpus(spark, documents), bucket_suffixes=300, fan_out=2
    )
    assert collect_sorted_tuples(deduped_df) == dedup_brute_force(documents, 50)


def test_edge_case_rows_and_skewed_substring_match_reference(
    spark, odd, as_on_a_cluster
):
    documents = odd + [(3000 + n, f"{n} " + "a" * 70) for n in range(100)]
    assert collect_sorted_tuples(
        remove_duplicate_substrings(corpus(spark, documents), bucket_suffixes=1000)
    ) == dedup_brute_force(documents, 50)


def test_sample_corpus_matches_reference(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected = dedup_brute_force(
        collect_sorted_tuples(docs_df.select("doc_id", "text")), 50
    )
    assert (
        collect_sorted_tuples(
            remove_duplicate_substrings(docs_df, bucket_suffixes=20_000)
        )
        == expected
    )


def test_empty_corpus_and_documents_shorter_than_window(spark):
    assert collect_sorted_tuples(remove_duplicate_substrings(corpus(spark, []))) == []
    assert collect_sorted_tuples(
        remove_duplicate_substrings(corpus(spark, [(1, None), (2, "a")]))
    ) == [(1, 0, [], b""), (2, 1, [], b"a")]


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 0, 1, 255]), min_size=19, max_size=19),
        max_size=60,
    )
)
def test_multikey_quicksort(strings):
    rows = np.array(strings * 2, np.uint8).reshape(-1, 19)
    order = multikey_quicksort(to_sort_keys(rows))
    assert sorted(order) == list(range(len(rows))) and rows[order].tolist() == sorted(
        strings * 2
    )
