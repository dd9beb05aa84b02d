"""Tests for tokenization, Huffman coding and shard files. Some shards are intentionally corrupted."""

import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from studyfacts.llm import token_files, tokenizing
from studyfacts.llm.buffers import lengths_to_offsets
from studyfacts.llm.huffman import EncodedDocuments, HuffmanCode, limited_code_lengths
from studyfacts.llm.token_files import read_token_files, write_token_files
from tests.llm.support import corpus, sort_by_repr
from tests.support import rows, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\u00a0\u1680\u2003\u3000'.,<\0é😀日1"]
EDGE_CASE_FRAGMENTS += ["  ", " a", "'s", " the", "The", "<|endoftext|>"]


@pytest.mark.parametrize(
    "name, cache_bytes",
    [("byte_bpe_50k", 2**26), ("byte_bpe_50k", 0), ("word_bpe_49k", 0)],
)
def test_caching_encoder_matches_reference_tokenizer(monkeypatch, name, cache_bytes):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", cache_bytes)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(
        encoding="utf-8"
    )
    encoder = tokenizing.CachingEncoder(tokenizer_json, 2, np.dtype("<u2"))
    reference = Tokenizer.from_str(tokenizer_json)
    rng = Random(0)
    batches = [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(3000)
        ]
        for _ in range(2)
    ]
    for texts in [[""], [" "], *batches, batches[0]]:
        ids, offsets = encoder.encode(pa.array(["unused", *texts])[1:])
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            [*reference.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([1, 2, 3, 8, 21, 1000, 10**15]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_limited_code_lengths_are_optimal(counts, max_bits):
    def satisfies_kraft_inequality(lengths):
        return sum(2.0**-length for length in lengths) <= 1

    def total_bits(lengths):
        return sum(length * count for length, count in zip(lengths, counts))

    unused_symbol_length, *lengths = limited_code_lengths(
        np.array([0, *counts]), max_bits
    ).tolist()
    assert (
        unused_symbol_length == 0
        and satisfies_kraft_inequality(lengths)
        and max(lengths) <= max_bits
    )
    assert total_bits(lengths) == min(
        map(
            total_bits,
            filter(
                satisfies_kraft_inequality,
                product(range(1, max_bits + 1), repeat=len(counts)),
            ),
        )
    )


def test_huffman_code_is_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_tokens=2)
    encoded = code.encode(np.array([0, 1, 3, 4, 1]), np.array([0, 5]))
    assert "".join(
        f"{byte:08b}" for byte in encoded.data
    ) == "110 0 111 10 0 000000".replace(" ", "")
    assert encoded.checkpoints.tolist() == [0, 4, 9]
    second_block = EncodedDocuments(
        encoded.data, encoded.byte_offsets, encoded.checkpoints[1:2], np.array([0, 1])
    )
    assert code.decode(second_block, np.array([2])).tolist() == [3, 4]


def test_max_length_codes_round_trip():
    lengths = limited_code_lengths(2 ** np.arange(40), 25)
    code = HuffmanCode(lengths, block_tokens=7)
    sizes = np.array([1, 7, 0, 8, 500])
    ids = np.random.default_rng(0).integers(40, size=sizes.sum())
    assert (
        lengths.max() == 25
        and code.decode(code.encode(ids, lengths_to_offsets(sizes)), sizes).tolist()
        == ids.tolist()
    )
    with pytest.raises(ValueError):
        limited_code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize("shard_tokens", [2**23, 700])
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, odd, tokenizer, library_ids, tmp_path, shard_tokens
):
    output_dir = str(tmp_path / "tokens")
    shards = rows(
        write_token_files(
            corpus(spark, odd),
            output_dir,
            tokenizer,
            shard_tokens,
            block_tokens=16,
            max_bits=12,
        )
    )
    stored_rows = rows(read_token_files(spark, output_dir).orderBy("start"))
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    ]
    assert sort_by_repr(actual) == sort_by_repr(
        (doc_id, library_ids(text)) for doc_id, text in odd
    )
    assert [doc_id for doc_id, _ in actual] == sorted(
        doc_id for doc_id, _ in odd if doc_id is not None
    ) + [None] * 3
    assert [row["start"] for row in stored_rows] == lengths_to_offsets(
        [len(ids) for _, ids in actual]
    )[:-1].tolist()
    assert (len(shards) > 3) == (shard_tokens == 700) and sum(
        shard["documents"] for shard in shards
    ) == len(odd)


@pytest.mark.parametrize("documents", [[], [(1, None)]], ids=["no rows", "one id"])
def test_empty_input_and_null_text_round_trip(spark, tokenizer, tmp_path, documents):
    write_token_files(corpus(spark, documents), str(tmp_path / "tokens"), tokenizer)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path / "tokens"))) == [
        (1, 0, 1, b"\2\0\0\0")
    ] * len(documents)


def test_detects_corrupt_shards(spark, tokenizer, tmp_path):
    write_token_files(
        corpus(spark, [(1, "a b c d")]), str(tmp_path / "tokens"), tokenizer
    )
    (shard_path,) = (tmp_path / "tokens").glob("*.huff")
    data = shard_path.read_bytes()
    corruptions = {
        "the ids in": bytes([data[0] ^ 1]) + data[1:],
        "index": data[:99] + b"\7" + data[100:],
        "end": data[:-1],
    }
    for expected_error, corrupt_data in corruptions.items():
        shard_path.write_bytes(corrupt_data)
        with pytest.raises(Exception, match=f"DamagedShard: .*{expected_error}"):
            read_token_files(spark, str(tmp_path / "tokens")).count()


def test_task_retry_writes_each_document_exactly_once(
    spark, tmp_path, tokenizer, monkeypatch
):
    write_shard = token_files._write_shard
    crash_marker = str(tmp_path / "died")

    def crash_on_first_attempt(*args):
        trailer = write_shard(*args)
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            os.mkdir(crash_marker)
            os._exit(1)
        return trailer

    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_files(docs_df, str(tmp_path / "calm"), tokenizer, shard_tokens=3000)
    monkeypatch.setattr(token_files, "_write_shard", crash_on_first_attempt)
    write_token_files(docs_df, str(tmp_path / "retried"), tokenizer, shard_tokens=3000)
    baseline, retried = (
        collect_sorted_tuples(read_token_files(spark, str(tmp_path / name)))
        for name in ("calm", "retried")
    )
    assert os.path.exists(crash_marker) and retried == baseline and len(baseline) == 200
