"""Read and write a corpus as token ids in compact binary shards, sorted by ``doc_id``.

All shards share one canonical Huffman code, built from the corpus-wide token id counts. Each shard is
self-contained and little-endian:

    encoded documents   each starts on a byte boundary
    code lengths        one byte per id, from which the code is rebuilt
    documents           one ``_DOCUMENT_DTYPE`` record each
    checkpoints         the bit offset of each block of ids within its document, 8 bytes each
    trailer             ``_Trailer``, with the section sizes and checksums

Blocks can be decoded independently, which allows random access and decoding many blocks at once.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions.sql import to_columns
from studyfacts.llm.buffers import (
    Batches,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
    chunk_ranges,
)
from studyfacts.llm.files import create_file, list_files, new_output, open_file
from studyfacts.llm.frames import DOC_ID, VALID_TEXT, map_texts, stage_to_parquet
from studyfacts.llm.huffman import EncodedDocuments, HuffmanCode, limited_code_lengths
from studyfacts.llm.tokenizing import BroadcastTokenizer
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.scratch import checkpoint

_MAGIC = b"HUFFIDS1"
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8"), ("n_bytes", "<i8")]
)
_TRAILER_FORMAT = "<6q2I8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAX_DOC_ID = 2**63 - 1
_SLICE_BYTES = 2**20


class _Trailer(NamedTuple):
    first_token: int
    coded_bytes: int
    id_count: int
    documents: int
    blocks: int
    block_tokens: int
    coded_crc: int
    index_crc: int
    magic: bytes = _MAGIC


class DamagedShard(ValueError):
    """Raised when a file is truncated, corrupt or not a shard."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: BroadcastTokenizer,
    shard_tokens: int = 2**23,
    block_tokens: int = 256,
    max_bits: int = 20,
) -> DataFrame:
    """Tokenize all texts, write them to a new ``folder``, and return the shard paths and sizes.

    Texts are tokenized once and Huffman-encoded before the single shuffle that sorts them. A new shard starts roughly
    every ``shard_tokens`` ids; choose a value that yields at most a few hundred thousand shards.

    A null or empty text is written as only the EOS id, and invalid UTF-8 is replaced with U+FFFD. A document is never
    split across shards. Rows with duplicate ids are all written, in a deterministic order, and null ids
    sort last. Other columns are ignored, and empty input produces a folder with no shards.
    """
    with new_output(docs.sparkSession, folder) as output_uri:
        tokenized_df = stage_to_parquet(_tokenise(docs, tokenizer))
        code_lengths = limited_code_lengths(
            _count_token_ids(tokenized_df, tokenizer), max_bits
        )
        first_doc_ids, token_offsets = _plan_shards(tokenized_df, shard_tokens)

        def encode_partition(batches: Batches) -> Batches:
            code = HuffmanCode(code_lengths, block_tokens)
            for batch in split_batches(batches, "ids", _SLICE_BYTES):
                data, offsets = flatten_bytes(batch["ids"])
                encoded = code.encode(
                    data.view(tokenizer.id_type), offsets // tokenizer.id_type.itemsize
                )
                shard_ids = (
                    np.searchsorted(
                        first_doc_ids,
                        batch["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(),
                        side="right",
                    )
                    - 1
                )
                yield pa.record_batch(
                    {
                        "shard": shard_ids.astype(np.int32),
                        "doc_id": batch["doc_id"],
                        "n_tokens": batch["n_tokens"],
                        "coded": to_binary_array(encoded.data, encoded.byte_offsets),
                        "checkpoints": to_binary_array(
                            encoded.checkpoints, encoded.block_offsets
                        ),
                    }
                )

        def write_partition(batches: Batches) -> Batches:
            for shard_id, shard_batches in groupby(
                _split_by_shard(batches), key=lambda batch: batch["shard"][0].as_py()
            ):
                path = f"{output_uri}/tokens-{shard_id:07d}.huff"
                with create_file(path) as stream:
                    trailer = _write_shard(
                        stream,
                        shard_batches,
                        code_lengths,
                        block_tokens,
                        token_offsets[shard_id],
                    )
                    shard_stats = {
                        "path": path,
                        "documents": trailer.documents,
                        "bytes": stream.tell(),
                    }
                yield pa.RecordBatch.from_pylist([shard_stats])

        encoded_df = tokenized_df.mapInArrow(
            encode_partition,
            "shard int, doc_id long, n_tokens long, coded binary, checkpoints binary",
        )
        partitioned_df = encoded_df.repartitionById(max(1, len(first_doc_ids)), "shard")
        sorted_df = partitioned_df.sortWithinPartitions(
            partitioned_df.doc_id.asc_nulls_last(), "n_tokens", "coded"
        )
        return checkpoint(
            sorted_df.mapInArrow(
                write_partition, "path string, documents bigint, bytes bigint"
            )
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    Raises ``DamagedShard`` if a shard is truncated or fails a checksum.
    """

    def read_partition(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as stream:
                yield from _read_shard(stream, path)

    return list_files(spark, folder, "*.huff").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenise(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    def tokenize_batch(texts: pa.Array) -> tuple:
        ids, offsets = tokenizer.encoder().encode(texts)
        return np.diff(offsets), to_binary_array(ids, offsets)

    return map_texts(
        docs.selectExpr(DOC_ID, VALID_TEXT),
        lambda: tokenize_batch,
        "n_tokens bigint, ids binary",
        2**22,
    )


def _count_token_ids(
    tokenized_df: DataFrame, tokenizer: BroadcastTokenizer
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(tokenizer.id_count, np.int64)
        for batch in split_batches(batches, "ids", _SLICE_BYTES):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(tokenizer.id_type),
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        tokenized_df.select("ids")
        .mapInArrow(count_partition, "id bigint, uses bigint")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(tokenizer.id_count, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _plan_shards(
    tokenized_df: DataFrame, shard_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``doc_id`` and the starting token offset of each shard."""
    sizes_df = tokenized_df.groupBy(
        *to_columns(f"coalesce(doc_id, {_MAX_DOC_ID}) AS id")
    ).agg(*to_columns("sum(n_tokens) AS size"))
    offsets_df = with_exclusive_running_sum(sizes_df, "start", "size", ["id"])
    boundaries = (
        offsets_df.groupBy(*to_columns(f"start DIV {shard_tokens:d}"))
        .min("id", "start")
        .toArrow()
    )
    return np.sort(boundaries[1].to_numpy()), np.sort(boundaries[2].to_numpy())


def _split_by_shard(batches: Batches) -> Batches:
    for batch in batches:
        shard_starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1))
        for start, end in pairwise([*shard_starts, len(batch)]):
            yield batch.slice(start, end - start)


def _write_shard(
    stream: BinaryIO,
    parts: Iterable[pa.RecordBatch],
    lengths: np.ndarray,
    block_tokens: int,
    first_token: int,
) -> _Trailer:
    documents = bytearray()
    checkpoints = bytearray()
    crc = 0
    for batch in parts:
        data, offsets = flatten_bytes(batch["coded"])
        stream.write(data)
        crc = zlib.crc32(data, crc)
        columns = [
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
            batch["n_tokens"],
            np.diff(offsets),
        ]
        documents += np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes()
        checkpoints += flatten_bytes(batch["checkpoints"])[0].tobytes()
    index = lengths.tobytes() + documents + checkpoints
    counts = (
        len(lengths),
        len(documents) // _DOCUMENT_DTYPE.itemsize,
        len(checkpoints) // 8,
    )
    trailer = _Trailer(
        first_token, stream.tell(), *counts, block_tokens, crc, zlib.crc32(index)
    )
    stream.write(index + struct.pack(_TRAILER_FORMAT, *trailer))
    return trailer


def _read_index(
    stream: BinaryIO, path: str
) -> tuple[_Trailer, HuffmanCode, np.ndarray, np.ndarray]:
    stream.seek(max(0, stream.seek(0, os.SEEK_END) - _TRAILER_BYTES))
    trailer = _Trailer(
        *struct.unpack(_TRAILER_FORMAT, stream.read().ljust(_TRAILER_BYTES))
    )
    if trailer.magic != _MAGIC:
        raise DamagedShard(f"{path} doesn't end as a shard does")
    stream.seek(trailer.coded_bytes)
    section_sizes = (
        trailer.id_count,
        trailer.documents * _DOCUMENT_DTYPE.itemsize,
        trailer.blocks * 8,
    )
    code_lengths, documents, checkpoints = map(stream.read, section_sizes)
    if zlib.crc32(code_lengths + documents + checkpoints) != trailer.index_crc:
        raise DamagedShard(f"the index of {path} fails its checksum")
    code = HuffmanCode(np.frombuffer(code_lengths, np.uint8), trailer.block_tokens)
    return (
        trailer,
        code,
        np.frombuffer(documents, _DOCUMENT_DTYPE),
        np.frombuffer(checkpoints, "<i8"),
    )


def _read_shard(stream: BinaryIO, path: str) -> Iterator[pa.RecordBatch]:
    trailer, code, documents, checkpoints = _read_index(stream, path)
    token_offsets = trailer.first_token + lengths_to_offsets(documents["n_tokens"])
    block_offsets = code.block_offsets(documents["n_tokens"])
    stream.seek(0)
    crc = 0
    for start, end in chunk_ranges(documents["n_bytes"], _SLICE_BYTES):
        chunk = documents[start:end]
        n_tokens = chunk["n_tokens"].copy()
        byte_offsets = lengths_to_offsets(chunk["n_bytes"])
        data = np.frombuffer(stream.read(byte_offsets[-1]), np.uint8)
        crc = zlib.crc32(data, crc)
        encoded = EncodedDocuments(
            data,
            byte_offsets,
            checkpoints[block_offsets[start] : block_offsets[end]],
            code.block_offsets(n_tokens),
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(chunk["doc_id"].copy(), mask=~chunk["has_id"]),
                "start": token_offsets[start:end],
                "n_tokens": n_tokens,
                "ids": to_binary_array(
                    code.decode(encoded, n_tokens).astype("<u4", copy=False),
                    lengths_to_offsets(n_tokens),
                ),
            }
        )
    if crc != trailer.coded_crc:
        raise DamagedShard(f"the ids in {path} fail their checksum")
