"""Tests for the toxicity classifier, using made-up words as the toxic vocabulary."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from studyfacts.llm import queries, toxicity
from studyfacts.llm.kneser_ney import Likelihoods, fit_tables, split_pieces
from studyfacts.operators.rows import create_small_dataframe
from tests.llm.support import (
    corpus,
    sort_by_repr,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, collect_sorted_tuples

TOXIC_WORDS = ["grubble", "grubbling", "zworp", "zworpish"]


def generate_toxic_text(rng: Random, num_words: int) -> str:
    return " ".join(
        f"{generate_text(rng, 19)} {rng.choice(TOXIC_WORDS)}"
        for _ in range(num_words // 20)
    )


def make_labels_df(spark, labels):
    return with_conflicting_columns(
        create_small_dataframe(spark, labels, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    documents = [
        (n, generate_text(rng, 60) if n % 4 else generate_toxic_text(rng, 60))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    edge_case_documents = [
        (None, "zworp"),
        (300, None),
        (301, ""),
        documents[0],
        documents[1],
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (2, 0),
        (300, 1),
        (301, 0),
        (999, 1),
    ]
    return corpus(spark, documents + edge_case_documents), make_labels_df(
        spark, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train(*labelled)


def test_probabilities_match_hand_computed_values(spark):
    examples_df = create_small_dataframe(
        spark,
        [("a b a b", False)] * 2 + [("c b", True)],
        "text string, is_toxic boolean",
    )
    (a, b, c, unseen), _ = split_pieces(pa.array(["a b c d"]))
    # Continuation counts (distinct preceding subwords): a = 2, b = 2, c = 1, "a b" = 2, "c b" = 1.
    p_b = (2 - 0.75 + 3 * 0.75 * 3 / 9) / 5
    p_unseen = 3 * 0.75 * 1 / 9 / 5
    expected = [
        (2 - 0.75 + 0.75 * p_b) / 2,
        1 - 0.75 + 0.75 * p_b,
        0.75 * p_unseen / 2,
        p_b,
    ]
    actual = Likelihoods(fit_tables(examples_df)).probabilities(
        np.array([a, c, a, unseen]), np.array([b, b, unseen, b])
    )
    assert actual[:, 0] == pytest.approx(expected) and actual[:, 1] == pytest.approx(
        expected
    )


def split_into_subwords(text):
    return [
        (start > 0, word[start : start + 4])
        for word in text.split()
        for start in range(0, len(word), 4)
    ]


def compute_class_counts(observed_counts, is_always_toxic=lambda key: False):
    """Given counts keyed by (class, n-gram), return each n-gram's counts in both models and the set of toxic n-grams."""
    class_totals = [
        1
        + sum(
            count
            for (label, _), count in observed_counts.items()
            if label == target_label
        )
        for target_label in (False, True)
    ]
    counts, toxic_ngrams = {}, set()
    for _, key in observed_counts:
        raw_counts = [observed_counts[False, key], observed_counts[True, key]]
        scaled_counts = [
            count * (sum(class_totals) / total)
            for count, total in zip(raw_counts, class_totals)
        ]
        g_statistic = sum(
            2 * count * math.log(scaled / sum(raw_counts))
            for count, scaled in zip(raw_counts, scaled_counts)
            if count
        )
        if is_always_toxic(key) or (
            scaled_counts[1] >= 6 * scaled_counts[0] and g_statistic >= 15
        ):
            toxic_ngrams.add(key)
        counts[key] = (
            [math.floor(scaled + 0.5) for scaled in scaled_counts]
            if key in toxic_ngrams
            else [sum(raw_counts)] * 2
        )
    return counts, toxic_ngrams


def compute_reference_log_likelihoods(examples, text):
    trigrams = set()
    for example, label in examples:
        padded = [None, None, *split_into_subwords(example)]
        trigrams |= {
            (label, *trigram) for trigram in zip(padded, padded[1:], padded[2:])
        }
    bigram_continuations = Counter(
        (label, (previous, subword)) for label, _, previous, subword in trigrams
    )
    unigram_continuations = Counter(
        (label, subword) for label, (_, subword) in bigram_continuations
    )
    unigram_counts, toxic_subwords = compute_class_counts(unigram_continuations)
    bigram_counts, _ = compute_class_counts(
        bigram_continuations, lambda bigram: bigram[1] in toxic_subwords
    )

    def interpolate(counts, subword, class_idx, backoff_prob):
        class_counts = {
            key: per_class[class_idx]
            for key, per_class in counts.items()
            if per_class[class_idx]
        }
        return (
            (
                max(class_counts.get(subword, 0) - 0.75, 0)
                + 0.75 * len(class_counts) * backoff_prob
            )
            / sum(class_counts.values())
            if class_counts
            else backoff_prob
        )

    def probability(previous, subword, class_idx):
        pooled_prob = (
            unigram_continuations[False, subword]
            + unigram_continuations[True, subword]
            + 1
        ) / (unigram_continuations.total() + len(unigram_counts) + 1)
        successor_counts = {
            successor: per_class
            for (context, successor), per_class in bigram_counts.items()
            if context == previous
        }
        bigram_class_idx = (
            class_idx
            if any(clean_count for clean_count, _ in successor_counts.values())
            else 1
        )
        return interpolate(
            successor_counts,
            subword,
            bigram_class_idx,
            interpolate(unigram_counts, subword, class_idx, pooled_prob),
        )

    bigrams = list(pairwise([None, *split_into_subwords(text)]))
    return [
        sum(math.log(probability(*bigram, class_idx)) for bigram in bigrams)
        / len(bigrams)
        for class_idx in (0, 1)
    ]


def test_likelihoods_match_reference_when_classes_differ(spark):
    rng = Random(7)
    examples = [
        (
            (generate_text(rng, 60), False)
            if n % 4
            else (generate_toxic_text(rng, 60), True)
        )
        for n in range(160)
    ]
    texts = [
        generate_text(rng, 30),
        generate_toxic_text(rng, 40),
        "zworpiest grubble unheard words",
        examples[0][0],
    ]
    tables = fit_tables(
        create_small_dataframe(spark, examples, "text string, is_toxic boolean")
    )
    _, *actual = Likelihoods(tables).per_piece(pa.array(texts))
    expected = np.array(
        [compute_reference_log_likelihoods(examples, text) for text in texts]
    )
    assert (
        np.transpose(actual) == pytest.approx(expected)
        and expected[1, 1] - expected[1, 0] > 0.05
    )


def test_class_models_are_normalized_and_differ_only_on_toxic_words(model):
    likelihoods = Likelihoods(model.tables.value)
    vocabulary = np.append(model.tables.value["pieces"][0], 12345)
    (clean_subword, toxic_subword), _ = split_pieces(pa.array(["ka grub"]))
    for previous in (0, clean_subword, toxic_subword, 12345):
        total = likelihoods.probabilities(
            np.full(len(vocabulary), previous), vocabulary
        ).sum(axis=0)
        assert total == pytest.approx([1, 1])
    clean_probs, toxic_probs = likelihoods.probabilities(
        np.array([12345] * 2), np.array([clean_subword, toxic_subword])
    ).T
    assert (
        toxic_probs[0] / clean_probs[0] == pytest.approx(1, abs=0.05)
        and toxic_probs[1] / clean_probs[1] > 20
    )


def test_generalizes_across_text_lengths_and_unseen_word_forms(spark, model):
    rng = Random(1)
    clean_texts = [generate_text(rng, num_words) for num_words in (3, 40, 400, 20_000)]
    toxic_texts = [
        generate_toxic_text(rng, num_words) for num_words in (20, 400, 20_000)
    ] + [f"GRUBBLES! {generate_text(rng, 18)}, Zworpest"]
    scored = rows(
        toxicity.classify(
            corpus(spark, enumerate(clean_texts + toxic_texts)), model
        ).orderBy("doc_id")
    )
    assert [row["predicted"] for row in scored] == [0] * 4 + [1] * 4


def test_edge_case_rows_are_classified_independently(spark, odd, model):
    docs_df = corpus(
        spark, [*odd, (None, "zworp"), (2000, "grubble ka"), (2000, "grubble ka")]
    )
    scored = rows(toxicity.classify(docs_df, model))
    assert len(scored) == len(odd) + 3 and sum(row["predicted"] for row in scored) == 3
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    assert {row["score"] for row in scored if row["n_pieces"] == 0} == {0}
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_tuples(
        filtered_df.select("doc_id", "text")
    ) == sort_by_repr(odd)


def test_sample_bytes_limits_model_size(labelled, model):
    small_model = toxicity.train(*labelled, sample_bytes=3000)
    assert (
        0
        < len(small_model.tables.value["pairs"][0])
        < 2 * 2 * 3000 / 2
        < len(model.tables.value["pairs"][0])
    )


@pytest.mark.parametrize("kept_labels", ["false", "toxic = 1"])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labelled, kept_labels):
    docs_df, labels_df = labelled
    model = toxicity.train(docs_df, labels_df.filter(kept_labels))
    assert collect_sorted_tuples(
        toxicity.classify(docs_df, model).select("score").distinct()
    ) == [(0.0,)]
    assert collect_sorted_tuples(toxicity.classify(corpus(spark, []), model)) == []


def test_held_out_accuracy(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    predictions_df = (
        queries.toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = {
        (toxic, predicted): n
        for toxic, predicted, n in collect_sorted_tuples(
            predictions_df.groupBy("toxic", "predicted").count()
        )
    }
    assert confusion_matrix[1, 1] > 9 * confusion_matrix.get(
        (1, 0), 0
    ) and confusion_matrix[0, 0] > 99 * confusion_matrix.get((0, 1), 0)
