"""Tests for text scoring against word-by-word and bit-by-bit reference implementations."""

import math
from collections import Counter, defaultdict
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from studyfacts.llm import text_scoring, word_counts
from studyfacts.llm.context_mixing import Mixer, MixingConfig, encode_histories
from studyfacts.llm.text_scoring import score_texts, train_predictors
from tests.llm.support import corpus, generate_text
from tests.support import assert_same_rows, rows, collect_sorted_tuples

SMALL_MIXING_CONFIG = MixingConfig(table_bits=18)


def tokens(text) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def iter_bits_with_contexts(text, orders):
    data = b"\n" * 7 + b" ".join(tokens(text)) + b"\n"
    for pos in range(7, len(data)):
        bit_string = f"{data[pos]:08b}"
        yield [
            (
                [(data[pos - order : pos], bit_string[:bit]) for order in orders],
                bit_string[bit],
            )
            for bit in range(8)
        ]


def compute_reference_code_length(text, train_texts, config: MixingConfig) -> float:
    counts = Counter(
        (context, bit)
        for train_text in train_texts
        for byte in iter_bits_with_contexts(train_text, config.orders)
        for contexts, bit in byte
        for context in contexts
    )

    def quantized_log_odds(context, bit):
        return round(
            4
            * math.log(
                (counts[context, bit] + 0.4) / (counts[context, "10"[int(bit)]] + 0.4)
            )
        )

    def sigmoid(logit):
        return 1 / (1 + math.exp(-logit / 4))

    weights = {}
    calibration_counts = Counter()
    total_bits = 0
    byte_contexts = list(iter_bits_with_contexts(text, config.orders))
    for start in range(0, len(byte_contexts), config.stride):
        updates, stride_counts = defaultdict(float), Counter()
        for byte in byte_contexts[start : start + config.stride]:
            inputs = np.array(
                [
                    [quantized_log_odds(context, bit) for context in contexts]
                    for contexts, bit in byte
                ]
            )
            gate = np.count_nonzero(inputs[0])
            initial_weights = np.array(
                [
                    1.5**order * (order < max(gate, 1))
                    for order in range(len(config.orders))
                ]
            )
            for bit_pos, x in enumerate(inputs):
                logit = round(
                    min(
                        48,
                        max(
                            -48,
                            weights.setdefault(
                                (gate, bit_pos), initial_weights / initial_weights.sum()
                            )
                            @ x,
                        ),
                    )
                )
                calibrated_prob = (calibration_counts[logit] + 128 * sigmoid(logit)) / (
                    calibration_counts[logit] + calibration_counts[-logit] + 128
                )
                total_bits -= math.log2(calibrated_prob)
                stride_counts[logit] += 1
                updates[gate, bit_pos] += (
                    config.learning_rate * (1 - sigmoid(logit)) * x / 4
                )
        calibration_counts += stride_counts
        weights.update(
            {
                key: weights[key] + update.clip(-0.1, 0.1)
                for key, update in updates.items()
            }
        )
    return total_bits


@pytest.mark.parametrize(
    "most_common", [2**21, 50, 1], ids=["all broadcast", "some joined", "all joined"]
)
def test_word_counts_are_exact(spark, odd, monkeypatch, most_common):
    monkeypatch.setattr(
        text_scoring,
        "count_words",
        lambda texts: word_counts.count_words(texts, most_common),
    )
    counts = Counter(token for _, text in odd[::2] for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens(text)),
            "n_known": sum(token in counts for token in tokens(text)),
            "train_tokens": counts.total(),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokens(text)
            ),
        }
        for doc_id, text in odd
    ]
    scored = rows(
        score_texts(corpus(spark, odd), corpus(spark, odd[::2]), SMALL_MIXING_CONFIG)
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )
    assert all(-math.inf < row["score"] < 0 < row["bits_per_byte"] for row in scored)


def test_context_mixing_matches_bitwise_reference(spark):
    rng = Random(0)
    config = MixingConfig(orders=(1, 2, 4), table_bits=23, stride=32)
    train_texts = [generate_text(rng, 60) for _ in range(6)]
    texts = [train_texts[0], generate_text(rng, 90), "QWERTY!! " * 20, "ka", ""]
    scored_df = score_texts(
        corpus(spark, enumerate(texts)), corpus(spark, enumerate(train_texts)), config
    )
    for row, text in zip(rows(scored_df.orderBy("doc_id")), texts, strict=True):
        expected_bits = compute_reference_code_length(text, train_texts, config)
        assert row["score"] == pytest.approx(-expected_bits * math.log10(2), rel=0.01)
        assert row["bits_per_byte"] == pytest.approx(
            expected_bits / (len(b" ".join(tokens(text))) + 1), rel=0.01
        )


def test_scores_are_independent_of_broadcast_size(spark, odd, monkeypatch):
    docs_df = corpus(spark, odd)
    train_df = corpus(spark, odd[::2])
    broadcast_scores = rows(score_texts(docs_df, train_df))
    monkeypatch.setattr(text_scoring, "_SLICE_BYTES", 2**12)
    assert_same_rows(
        rows(score_texts(docs_df, train_df, MixingConfig(table_bits=12))),
        broadcast_scores,
    )


@pytest.mark.parametrize("table_bits", [23, 12], ids=["all broadcast", "most joined"])
def test_chunking_long_texts_preserves_scores(spark, odd, monkeypatch, table_bits):
    documents = [*odd, (5000, Random(0).randbytes(20_000).hex(" ", 3))]
    docs_df = corpus(spark, documents)
    train_df = corpus(spark, documents[::-2])
    unchunked_scores = rows(score_texts(docs_df, train_df))
    for name, value in {
        "_LONG_BYTES": 250,
        "_PIECE_STRIDES": 8,
        "_SLICE_BYTES": 2**14,
    }.items():
        monkeypatch.setattr(text_scoring, name, value)
    assert_same_rows(
        rows(score_texts(docs_df, train_df, MixingConfig(table_bits=table_bits))),
        unchunked_scores,
    )


def test_contexts_are_counted_without_collisions(spark):
    texts = [generate_text(Random(0), 400), "\0\0\0 a\0", ""]
    config = MixingConfig(orders=(1, 2, 7), table_bits=12)
    byte_contexts = (
        byte for text in texts for byte in iter_bits_with_contexts(text, config.orders)
    )
    expected_counts = Counter(
        context
        for byte in byte_contexts
        for contexts, _ in byte[::4]
        for context in contexts
    )
    count_rows = rows(
        text_scoring.count_contexts(corpus(spark, enumerate(texts)), config)
    )
    assert (
        len({row["context"] for row in count_rows}) == len(expected_counts) > 2**12 / 16
    )
    assert sorted(row["uses"] for row in count_rows) == sorted(expected_counts.values())


def test_count_compaction_respects_size_and_overflow_limits(monkeypatch):
    def compact(*batches):
        arrays = (
            (
                np.array(list(batch), np.uint64),
                np.array(list(batch.values()), np.uint32),
            )
            for batch in batches
        )
        return [
            dict(zip(histories.tolist(), counts.tolist()))
            for histories, counts in text_scoring._compact_counts(arrays)
        ]

    monkeypatch.setattr(text_scoring, "_ADDED_AT_ONCE", 3)
    assert compact({1: 1}, {1: 2, 5: 1}, {3: 1, 5: 1}, {1: 7}) == [
        {1: 3, 3: 1, 5: 2},
        {1: 7},
    ]
    assert compact(*[{1: 2**30}] * 5) == [{1: 2**31}, {1: 2**31}, {1: 2**30}]
    assert compact() == []


def test_next_byte_probabilities_sum_to_one(spark):
    rng = Random(1)
    table = train_predictors(
        corpus(spark, [(1, generate_text(rng, 3000))]), SMALL_MIXING_CONFIG
    )
    histories, _, _ = encode_histories(
        word_counts.tokenize(pa.array([generate_text(rng, 100)]))
    )
    candidates = np.tile(histories[:300], (256, 1))
    candidates[:, -1] = (
        candidates[:, -1] % 2**56 | np.arange(256, dtype=np.uint64) << 56
    )
    mixer = Mixer(table, SMALL_MIXING_CONFIG)
    (prefix_bits,) = mixer.bits(histories, np.array([0]), np.array([299]))
    candidate_bits = mixer.bits(
        candidates.ravel(), 300 * np.arange(256), np.full(256, 300)
    )
    assert np.exp2(prefix_bits - candidate_bits).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_text_outscores_shuffled_text_regardless_of_partitioning(
    spark, sample_dir
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = [
        text
        for (text,) in collect_sorted_tuples(
            docs_df.filter("doc_id % 10 = 0 AND length(text) > 200").select("text")
        )
    ]
    shuffled = ["".join(Random(0).sample(text, len(text))) for text in held_out]
    train_df = docs_df.filter("doc_id % 10 != 0")
    single_partition_rows, multi_partition_rows = (
        rows(
            score_texts(
                corpus(spark, enumerate(held_out + shuffled), n),
                train_df.repartition(n),
            ).orderBy("doc_id")
        )
        for n in (1, 5)
    )
    bits_per_byte = [row["bits_per_byte"] for row in single_partition_rows]
    assert mean(bits_per_byte[: len(held_out)]) < 2.6 and min(
        bits_per_byte[len(held_out) :]
    ) > max(bits_per_byte[: len(held_out)])
    assert_same_rows(single_partition_rows, multi_partition_rows)


def test_empty_tables(spark):
    empty_df = corpus(spark, [])
    assert (
        collect_sorted_tuples(score_texts(empty_df, empty_df, SMALL_MIXING_CONFIG))
        == []
    )
    (untrained_row,) = rows(
        score_texts(corpus(spark, [(1, "a b")]), empty_df, SMALL_MIXING_CONFIG)
    )
    assert [
        untrained_row[name]
        for name in ("bits_per_byte", "base_score", "n_tokens", "n_known")
    ] == [8, 0, 3, 0]
