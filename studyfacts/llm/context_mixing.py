"""Online logistic context mixing (Mahoney, 2005), vectorized over a batch of texts.

Predictors   For each order, every context of preceding bytes has its own bucket of counts, which gives the odds of
             each bit of the next nibble given the earlier bits. Spark aggregates the counts over the whole corpus.
Mixer        Computes a weighted sum of the predictors' log odds. A gate selects the weight set by bit position and
             by the number of predictors that have seen their context. Weights are trained by gradient descent.
Refiner      An adaptive probability map calibrates the mixed odds to the observed accuracy of such predictions.

The mixer and refiner are reset for each text and trained online: each stride of bytes is predicted before it is
used for training. A text's score is therefore a valid probability, independent of the other texts being scored.

Log odds are quantized to ``_STEPS_PER_NAT`` integer steps per nat and expressed in favour of the observed bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from studyfacts.llm.buffers import flatten_bytes, sliding_int_view, lengths_to_offsets

BUCKET_BITS = 4

_HISTORY_BYTES = 7
_STEPS_PER_NAT = 4
_MAX_QUANTIZED_LOGIT = 12 * _STEPS_PER_NAT
_NUM_LOGIT_LEVELS = 2 * _MAX_QUANTIZED_LOGIT + 1
_SIGMOID_TABLE = (
    1
    / (
        1
        + np.exp(
            -np.arange(-_MAX_QUANTIZED_LOGIT, _MAX_QUANTIZED_LOGIT + 1) / _STEPS_PER_NAT
        )
    )
).astype(np.float32)
_PRIOR_COUNT = 0.4
_REFINER_INERTIA = 128
_MAX_STEP_SIZE = 0.1
_TEXTS_PER_BATCH = 96
# The multiplier is odd, so it scatters keys without introducing collisions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MixingConfig:
    """Context ``orders`` (bytes, ascending), broadcast size (``2 ** table_bits`` counts) and online learning settings.

    The broadcast holds the most frequent contexts, at about 6 bytes per count on each worker. The remaining contexts
    are fetched with a join, so ``table_bits`` never affects scores.
    """

    orders: tuple[int, ...] = (1, 2, 3, 5)
    table_bits: int = 23
    stride: int = 128
    learning_rate: float = 0.003

    def __post_init__(self) -> None:
        if not (
            self.orders
            and 1 <= min(self.orders)
            and max(self.orders) <= _HISTORY_BYTES
            and 12 <= self.table_bits <= 30
        ):
            raise ValueError(
                f"orders must be from 1 to {_HISTORY_BYTES}, and table_bits from 12 to 30"
            )


def encode_histories(tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode tokens as model input: each word followed by a space, with a line feed terminating the text.

    Returns one integer per byte, plus each text's start and length in that array. Each integer holds the current byte
    in its most significant position and the seven preceding bytes below it. Texts are left-padded with line feeds.
    """
    value_type = tokens.type.value_type
    prefix, space, suffix, empty = pa.array(
        ["\n" * _HISTORY_BYTES, " ", "\n", ""], value_type
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            prefix, pc.binary_join(tokens, space), suffix, empty
        )
    )
    return (
        sliding_int_view(data, "<u8"),
        offsets[:-1],
        np.diff(offsets) - _HISTORY_BYTES,
    )


def count_distinct_histories(
    tokens: pa.ListArray, order: int, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct histories, truncated to ``order``, and their counts for each chunk of ``chunk_size`` bytes."""
    histories, starts, _ = encode_histories(tokens)
    is_text = np.ones(len(histories), bool)
    is_text[starts[1:, None] - np.arange(1, _HISTORY_BYTES + 1)] = False
    for chunk_start in range(0, len(histories), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        distinct, counts = np.unique(
            truncate_histories(histories[chunk], order)[is_text[chunk]],
            return_counts=True,
        )
        yield distinct, counts.astype(np.uint32)


def truncate_histories(histories: np.ndarray, order: int) -> np.ndarray:
    """Mask each history down to its current byte and the ``order`` preceding bytes."""
    return histories & np.uint64(2**64 - 256 ** (_HISTORY_BYTES - order))


def nibble_contexts(
    histories: np.ndarray, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the contexts and values of the high nibbles, then those of the low nibbles.

    A 64-bit context encodes the preceding bytes, the order and any high nibble in full, so contexts never collide.
    """
    high, low = histories >> 60, histories >> 56 & 15
    for order in orders:
        prefix = histories << 8 >> 64 - 8 * order << 8 | order << 5
        yield (prefix * _HASH_MULTIPLIER).view(np.int64), high.view(np.int64)
        yield ((prefix | 16 | high) * _HASH_MULTIPLIER).view(np.int64), low.view(
            np.int64
        )


def pack_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert complete buckets of counts to the log odds of each nibble's four bits, packed into 32 bits per count."""
    odds = np.empty((len(counts), 4), np.int8)
    for bit in range(3, -1, -1):
        log_counts = np.log(counts + _PRIOR_COUNT).reshape(-1, 2)
        quantized = np.rint(_STEPS_PER_NAT * (log_counts - log_counts[:, ::-1])).clip(
            -_MAX_QUANTIZED_LOGIT, _MAX_QUANTIZED_LOGIT
        )
        odds[:, bit] = np.repeat(quantized.ravel(), 8 >> bit)
        counts = counts[0::2] + counts[1::2]
    return odds.view(np.uint32).ravel()


class Predictors:
    """Lookup table from distinct ``contexts`` to their ``pack_log_odds`` buckets. Unknown contexts get even odds."""

    def __init__(self, contexts: pa.Array, odds: pa.Array):
        self.contexts = pd.Index(contexts.to_numpy())
        buckets = flatten_bytes(odds)[0].view(np.uint32).reshape(-1, 2**BUCKET_BITS)
        self.odds = np.vstack([buckets, np.zeros(2**BUCKET_BITS, np.uint32)])


class Predictions:
    """Log odds from ``tables`` for each byte of ``histories``. Histories are deduplicated before the lookup."""

    def __init__(
        self, histories: np.ndarray, orders: Sequence[int], *tables: Predictors
    ):
        encoded = pa.array(
            truncate_histories(histories, max(orders))
        ).dictionary_encode()
        self._orders = orders
        self._codes = encoded.indices.to_numpy()
        self._distinct = encoded.dictionary.to_numpy()
        odds = np.empty((len(self._distinct), 2 * len(orders)), np.uint32)
        self._is_missing = np.zeros(odds.shape, bool)
        for column, (contexts, values) in enumerate(
            nibble_contexts(self._distinct, orders)
        ):
            missing = np.arange(len(contexts))
            for table in tables:
                rows = table.contexts.get_indexer(contexts[missing])
                odds[missing, column] = table.odds.take(
                    rows << BUCKET_BITS | values[missing]
                )
                missing = missing[rows < 0]
            self._is_missing[missing, column] = True
        self._odds = odds.view(np.uint64)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the packed log odds of all eight bits of the bytes at ``positions``, with one row per order."""
        return self._odds.take(self._codes.take(positions), axis=0).T

    def missing_contexts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return each text's contexts that were not found in any table. The lists may contain duplicates."""
        positions = np.flatnonzero(self._is_missing.any(axis=1)[self._codes])
        text_indices = np.searchsorted(starts, positions, side="right") - 1
        pairs = np.unique(
            (text_indices << 32 | self._codes[positions])[
                positions < (starts + lengths)[text_indices]
            ]
        )
        codes = pairs & 0xFFFFFFFF
        contexts = np.column_stack(
            [keys for keys, _ in nibble_contexts(self._distinct[codes], self._orders)]
        )
        is_missing = self._is_missing[codes]
        offsets = lengths_to_offsets(is_missing.sum(axis=1))[
            np.searchsorted(pairs >> 32, np.arange(len(starts) + 1))
        ]
        return pa.ListArray.from_arrays(offsets, contexts[is_missing])


class Mixer:
    """Scores texts with the predictors in ``table``."""

    def __init__(self, table: Predictors, config: MixingConfig):
        self._table, self._mixing = table, config
        # Initially, each predictor with a known context gets 1.5 times the weight of the next lower order.
        n_inputs = len(config.orders)
        raw_weights = 1.5 ** np.arange(n_inputs)[:, None] * (
            np.arange(n_inputs)[:, None] < np.arange(n_inputs + 1).clip(1)
        )
        self._first_weights = (raw_weights / raw_weights.sum(axis=0)).astype(np.float32)

    def predict(
        self, histories: np.ndarray, *fallback_tables: Predictors
    ) -> Predictions:
        """Look up each byte's contexts in the main table, then in ``fallback_tables`` for any that are missing."""
        return Predictions(
            histories, self._mixing.orders, self._table, *fallback_tables
        )

    def bits(
        self,
        histories: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        *fallback_tables: Predictors,
    ) -> np.ndarray:
        """Return the code length of each text in bits."""
        return self.mix(self.predict(histories, *fallback_tables), starts, lengths)

    def mix(
        self, predictions: Predictions, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each text's code length from its predictions, batching texts of similar length together."""
        sort_order = np.argsort(-lengths)
        bits = np.empty(len(lengths))
        for batch_start in range(0, len(sort_order), _TEXTS_PER_BATCH):
            batch = sort_order[batch_start : batch_start + _TEXTS_PER_BATCH]
            bits[batch] = self._run(
                predictions, starts[batch], lengths[batch], *self._unlearnt(len(batch))
            )
        return bits

    def bits_in_pieces(
        self, chunks: Iterable[tuple[np.ndarray, Sequence[Predictors]]]
    ) -> float:
        """Return the code length of one text from stride-aligned chunks, each paired with its fallback tables."""
        state, bits = self._unlearnt(1), 0.0
        for histories, fallback_tables in chunks:
            bits += self._run(
                self.predict(histories, *fallback_tables),
                np.array([0]),
                np.array([len(histories)]),
                *state,
            )[0]
        return bits

    def _unlearnt(self, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        weights = np.tile(self._first_weights[:, None, :, None], (1, n_texts, 1, 8))
        return weights, np.tile(
            _REFINER_INERTIA * _SIGMOID_TABLE.astype(np.float64), (n_texts, 1)
        )

    def _run(
        self,
        predictions: Predictions,
        starts: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        refiner_counts: np.ndarray,
    ) -> np.ndarray:
        bits = np.zeros(len(starts))
        for offset in range(0, lengths[0], self._mixing.stride):
            n_active = np.count_nonzero(lengths > offset)
            positions = offset + np.arange(self._mixing.stride)
            is_text = positions < lengths[:n_active, None]
            odds = predictions.at(
                (starts[:n_active, None] + positions * is_text).ravel()
            )
            odds = np.multiply(odds, is_text.ravel(), order="C")[:, :, None]
            level_counts = self._mix_and_learn(odds.view(np.int8), weights, n_active)
            level_counts[:, _MAX_QUANTIZED_LOGIT] -= 8 * np.count_nonzero(
                ~is_text, axis=1
            )

            # The negated logit level counts how often the same odds were assigned to the opposite bit.
            calibrated_probs = refiner_counts[:n_active] / (
                refiner_counts[:n_active] + refiner_counts[:n_active, ::-1]
            )
            bits[:n_active] -= (
                level_counts * np.log2(calibrated_probs.astype(np.float32))
            ).sum(axis=1)
            refiner_counts[:n_active] += level_counts
        return bits

    def _mix_and_learn(
        self, odds: np.ndarray, weights: np.ndarray, n_active: int
    ) -> np.ndarray:
        """Mix ``odds[predictor, byte, bit]``, update ``weights`` in place, and return each text's logit histogram."""
        n_inputs, _, n_gates, _ = weights.shape
        text_indices = np.arange(n_active)[:, None]
        gate = (odds[:, :, 0] != 0).sum(axis=0, dtype=np.int8).reshape(n_active, -1)
        gated_weights = weights.reshape(n_inputs, -1, 8).take(
            (text_indices * n_gates + gate).ravel(), axis=1, mode="wrap"
        )
        odds = odds.astype(np.float32)
        gated_weights *= odds
        mixed_logits = np.rint(gated_weights.sum(axis=0)).clip(
            -_MAX_QUANTIZED_LOGIT, _MAX_QUANTIZED_LOGIT
        )
        levels = (
            mixed_logits.astype(np.int64).reshape(n_active, -1) + _MAX_QUANTIZED_LOGIT
        )

        odds *= _SIGMOID_TABLE[::-1].take(levels, mode="wrap").reshape(-1, 8)
        gate_one_hot = (
            gate[:, None, :] == np.arange(n_gates, dtype=np.int8)[:, None]
        ).astype(np.float32)
        gradient = gate_one_hot @ odds.reshape(n_inputs, n_active, -1, 8)
        gradient *= self._mixing.learning_rate / _STEPS_PER_NAT
        weights[:, :n_active] += gradient.clip(-_MAX_STEP_SIZE, _MAX_STEP_SIZE)

        levels += text_indices * _NUM_LOGIT_LEVELS
        return np.bincount(
            levels.ravel(), minlength=n_active * _NUM_LOGIT_LEVELS
        ).reshape(n_active, _NUM_LOGIT_LEVELS)
