"""Tests for importance resampling against a pure-Python reference implementation. All texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from studyfacts.llm import queries
from studyfacts.llm.importance import NgramFeatures, resample
from tests.llm.support import assert_matches_sql, corpus, sort_by_repr, generate_text
from tests.support import rows, collect_sorted_tuples


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngrams_to_buckets(text, features):
    words = tokenize(text)
    sizes = range(features.shortest, features.longest + 1)
    ngrams = (
        " ".join(words[start : start + size])
        for size in sizes
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]


def compute_expected_scores(documents, target_docs, features, percent, min_words):
    source_counts = Counter(
        bucket
        for _, text in documents
        for bucket in hash_ngrams_to_buckets(text, features)
    )
    target_counts = Counter(
        bucket
        for _, text in target_docs
        for bucket in hash_ngrams_to_buckets(text, features)
    )
    smoothed_totals = (
        source_counts.total() + features.buckets,
        target_counts.total() + features.buckets,
    )
    scored_rows = []
    for doc_id, text in documents:
        ratios = [
            (target_counts[b] + 1)
            * smoothed_totals[0]
            / ((source_counts[b] + 1) * smoothed_totals[1])
            for b in hash_ngrams_to_buckets(text, features)
        ]
        log_weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            1, len(ratios)
        )
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored_rows.append(
            [
                doc_id,
                len(ratios),
                log_weight,
                log_weight + gumbel_noise,
                None,
                len(tokenize(text)),
            ]
        )
    eligible_rows = [row for row in scored_rows if row[5] >= min_words]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[5]))
    for rank, row in enumerate(eligible_rows[: percent * len(eligible_rows) // 100], 1):
        row[4] = rank
    return sort_by_repr(map(tuple, scored_rows))


@pytest.mark.parametrize(
    "features, percent, min_words",
    [
        (NgramFeatures(), 10, 20),
        (NgramFeatures(1, 2, 97), 50, 0),
        (NgramFeatures(2, 4, 1000), 100, 3),
        (NgramFeatures(), 0, 20),
    ],
)
def test_edge_case_rows_match_reference(
    spark, odd, as_on_a_cluster, features, percent, min_words
):
    target_docs = [
        (1, generate_text(Random(1), 300)),
        (2, None),
        (3, ""),
        (3, "日本語のテキスト it's 12,5%"),
    ]
    resampled_df = resample(
        corpus(spark, odd), corpus(spark, target_docs), features, percent, min_words
    )
    assert collect_sorted_tuples(resampled_df) == compute_expected_scores(
        odd, target_docs, features, percent, min_words
    )


def test_ngrams_respect_document_boundaries_with_separator_like_text():
    texts = ["one S two", "", "three", "S", "four\0five\x01six", "..."]
    features = NgramFeatures(2, 3, 2**32)
    actual = features.of(pa.array([text.encode() for text in texts]))
    expected = [
        (row, bucket)
        for row, text in enumerate(texts)
        for bucket in hash_ngrams_to_buckets(text, features)
    ]
    assert sorted(zip(actual.rows.tolist(), actual.buckets.tolist())) == sorted(
        expected
    )
    assert actual.n_words.tolist() == [3, 0, 1, 1, 3, 0]


def test_sample_size_is_exact_with_ties_at_cutoff(spark, as_on_a_cluster):
    duplicates_df = corpus(spark, [(7, "the same row")] * 40)
    ranks = [
        row["rank"] for row in rows(resample(duplicates_df, duplicates_df, min_words=1))
    ]
    assert Counter(ranks) == {1: 1, 2: 1, 3: 1, 4: 1, None: 36}


def test_sample_favors_target_distribution(spark):
    rng = Random(2)
    medical_terms = "dose trial patient insulin glucose placebo cohort serum".split()
    documents = [
        (
            n,
            (
                " ".join(rng.choices(medical_terms, k=40))
                if n % 5 == 0
                else generate_text(rng, 40)
            ),
        )
        for n in range(1000)
    ]
    target_docs = [(n, " ".join(rng.choices(medical_terms, k=400))) for n in range(100)]
    sampled_rows = rows(
        resample(corpus(spark, documents), corpus(spark, target_docs)).filter(
            "rank IS NOT NULL"
        )
    )
    assert (
        len(sampled_rows) == 100
        and sum(row["doc_id"] % 5 == 0 for row in sampled_rows) >= 90
    )


def test_empty_tables(spark):
    documents = [(1, "a few words"), (2, None)]
    assert (
        collect_sorted_tuples(resample(corpus(spark, []), corpus(spark, documents)))
        == []
    )
    assert collect_sorted_tuples(
        resample(corpus(spark, documents), corpus(spark, []))
    ) == compute_expected_scores(documents, [], NgramFeatures(), 10, 20)


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        NgramFeatures(2, 1)
    with pytest.raises(ValueError):
        resample(corpus(spark, []), corpus(spark, []), percent=101)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.targeted_sample(spark, sample_dir),
        queries.TARGETED_SAMPLE_SQL,
        sample_dir,
    )
