"""Encode batches of texts to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from studyfacts.llm.buffers import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)

EOS_TOKEN_ID = 2

# UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_WORD_TERMINATORS = b'\n!"$%&)*,.:;?'
_WORDS_PER_CALL = 64
_CACHE_BYTES = 2**26


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BroadcastTokenizer:
    """A tokenizer loaded on the driver and broadcast, so executors don't need access to the file."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = EOS_TOKEN_ID
    ):
        definition = Path(path or default_tokenizer()).read_text(encoding="utf-8")
        self.id_count = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> CachingEncoder:
        """Return this worker's encoder, which is cached on its copy of the broadcast and reused across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(
                worker_state["definition"], self._end_id, self.id_type
            )
        return worker_state["encoder"]


class CachingEncoder:
    """Produces the same ids as the library does for whole texts, but encodes each distinct word only once.

    A byte-level tokenizer always starts a new token at a space that precedes a visible character, at
    punctuation that follows a letter, and after a lone line feed, so texts can safely be split there. Other
    tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int, id_dtype: np.dtype):
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._id_type = end_id, id_dtype

        config = json.loads(definition)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._can_cut = _is_plain_byte_level(config)
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(content[0] for content in added_tokens.values()),
            ]
        ] = False
        self._ends_word = np.isin(
            np.arange(256),
            list(set(_WORD_TERMINATORS).difference(*added_tokens.values())),
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(added_tokens.get(token_id, token))
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the EOS id appended to each text, and the text offsets."""
        ids, offsets = (
            self._by_words(texts) if self._can_cut else self._by_library(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _by_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._id_type
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = self._is_word_start(data, offsets)
        is_boundary[offsets] = is_boundary[self._cuts_at_punctuation(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        starts = self._offsets[cache_indices]
        word_indices = words.indices.to_numpy()
        token_counts = (self._offsets[cache_indices + 1] - starts)[word_indices]
        return (
            self._ids[ranges(starts[word_indices], token_counts)],
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)],
        )

    def _is_word_start(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking spaces followed by a visible character in the same value."""
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        mask = np.zeros(len(data) + 1, bool)
        mask[spaces] = self._begins_word[data[spaces + 1]]
        mask[offsets - 1] = False
        return mask

    def _cuts_at_punctuation(self, data: np.ndarray) -> np.ndarray:
        positions = 1 + np.flatnonzero(self._ends_word.take(data[1:-1]))
        prev_bytes = data[positions - 1]
        next_bytes = data[positions + 1]
        follows_letter = (prev_bytes | 0x20) - ord("a") < 26
        is_between_visible = (
            (ord(" ") < prev_bytes)
            & (prev_bytes < 0x7F)
            & self._begins_word[next_bytes]
        )
        is_lone_line_feed = (data[positions] == ord("\n")) & is_between_visible
        return np.concatenate(
            [positions[follows_letter], positions[is_lone_line_feed] + 1]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > _CACHE_BYTES:
            self._forget_words()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache words in concatenated runs for speed, recovering word boundaries from token byte lengths."""
        data, offsets = flatten_bytes(words)
        is_run_start = ~self._is_word_start(data, offsets)[offsets]
        is_run_start[::_WORDS_PER_CALL] = True
        ids, _ = self._by_library(
            to_binary_array(data, offsets[is_run_start]).cast(pa.string())
        )
        word_ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets[1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + word_ends])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, words])

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, self._id_type)
        self._offsets = np.zeros(1, np.int64)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer preserves every input byte and pre-tokenizes with only the standard regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config["normalizer"]
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )
