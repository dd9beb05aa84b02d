"""Interpolated Kneser-Ney bigram models of ordinary and toxic text, with rare counts pooled across both classes.

Tokens are subword pieces: lowercased words split every four characters, so that inflected forms share a stem.
Both orders use continuation counts (the number of distinct pieces that precede an n-gram), so duplicates and
boilerplate count only once. With discount ``D`` and class ``c``:

    P_c(w | v) = (max(n_c(v, w) - D, 0) + backoff_c(v) * P_c(w)) / n_c(v)
    P_c(w)     = (max(n_c(w) - D, 0) + backoff_c * P(w)) / n_c

``backoff`` is the mass removed by discounting, and ``P(w)`` is estimated from the pooled counts. An n-gram keeps
per-class counts only if it is significantly more frequent in toxic text. All others, especially rare ones, back off
to the pooled count, so that sampling noise in a long text can't outweigh a few toxic terms.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns, literal
from studyfacts.llm.buffers import Batches, lengths_to_offsets, ranges, split_batches
from studyfacts.llm.frames import stage_to_parquet
from studyfacts.operators.rows import join_evenly
from studyfacts.scratch import checkpoint

DISCOUNT = 0.75
PIECE_CHARS = 4
# Thresholds for "significantly more frequent": a minimum frequency ratio, and a G-test at roughly p = 0.0001.
MIN_RATIO = 6.0
MIN_G = 15.0

_CLASSES = ("ordinary", "toxic")
# An odd multiplier for hashing.
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

CountTables = dict[str, tuple[np.ndarray, np.ndarray]]
"""Lookup keys and per-class count columns for each of the ``pieces``, ``contexts`` and ``pairs`` tables."""


def fit_tables(examples: DataFrame) -> CountTables:
    """Build count tables from ``text`` and boolean ``is_toxic``. No table has more rows than the input has pieces."""

    def extract_trigrams(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", 2**20):
            pieces, piece_counts = split_pieces(batch["text"])
            previous = _lag_within_text(pieces, piece_counts)
            is_toxic = np.repeat(
                batch["is_toxic"].to_numpy(zero_copy_only=False), piece_counts
            )
            columns = [
                is_toxic,
                _lag_within_text(previous, piece_counts),
                previous,
                pieces,
            ]
            yield pa.record_batch(columns, ["is_toxic", "earlier", "previous", "piece"])

    trigrams = examples.mapInArrow(
        extract_trigrams,
        "is_toxic boolean, earlier bigint, previous bigint, piece bigint",
    ).distinct()
    class_counts = to_columns(
        "count_if(NOT is_toxic) AS ordinary", "count_if(is_toxic) AS toxic"
    )
    pairs = stage_to_parquet(trigrams.groupBy("previous", "piece").agg(*class_counts))
    pieces = pairs.groupBy("piece").agg(
        *to_columns(*(f"count_if({name} > 0) AS {name}" for name in _CLASSES))
    )
    pieces = _pool_class_counts(checkpoint(pieces), "false")
    marked_pieces = pieces.where("is_marked").selectExpr(
        "piece", "is_marked AS ends_marked"
    )
    pairs = _pool_class_counts(
        join_evenly(pairs, marked_pieces, ["piece"], spread_by="previous"),
        "ends_marked IS NOT NULL",
    )
    contexts = pairs.groupBy("previous").agg(
        *to_columns(
            *(f"sum({name})" for name in _CLASSES),
            *(f"count_if({name} > 0)" for name in _CLASSES),
        )
    )

    def collect_table(
        df: DataFrame, n_key_columns: int
    ) -> tuple[np.ndarray, np.ndarray]:
        columns = [column.to_numpy() for column in df.toArrow().columns]
        return _ngram_key(*columns[:n_key_columns]), np.column_stack(
            columns[n_key_columns:]
        ).astype(np.float32)

    return {
        "pieces": collect_table(pieces.select("piece", *_CLASSES, "shared"), 1),
        "contexts": collect_table(contexts, 1),
        "pairs": collect_table(pairs.select("piece", "previous", *_CLASSES), 2),
    }


class Likelihoods:
    """Indexed lookup tables for scoring with both models. The last row of each array is used for unseen keys."""

    def __init__(self, tables: CountTables):
        self._row_in = {
            name: pd.Index(keys).get_indexer for name, (keys, _) in tables.items()
        }
        counts = np.vstack([tables["pieces"][1], np.zeros(3)])
        class_counts = counts[:, :2]
        pooled_probs = (counts[:, 2:] + 1) / (counts[:, 2] + 1).sum()
        self._unigram = _interpolate(
            class_counts,
            class_counts.sum(axis=0),
            np.count_nonzero(class_counts, axis=0),
            pooled_probs,
        )
        self._context_counts = np.vstack([tables["contexts"][1], np.zeros(4)])
        self._pair_counts = np.vstack([tables["pairs"][1], np.zeros(2, np.float32)])

    def probabilities(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the probability of each piece given the ``previous`` one, under the ordinary and toxic models."""
        context = self._context_counts.take(self._row_in["contexts"](previous), axis=0)
        counts = self._pair_counts.take(
            self._row_in["pairs"](_ngram_key(pieces, previous)), axis=0
        )
        unigram_probs = self._unigram.take(self._row_in["pieces"](pieces), axis=0)
        # For contexts seen only in toxic text, both models use the toxic counts. Otherwise an unseen suffix of a
        # known insult would be penalized by the toxic model alone, and count as evidence of ordinary text.
        fallback_rows = np.flatnonzero(context[:, 0] == 0)
        counts[fallback_rows, 0], context[fallback_rows, 0::2] = (
            counts[fallback_rows, 1],
            context[fallback_rows, 1::2],
        )
        return _interpolate(counts, context[:, :2], context[:, 2:], unigram_probs)

    def per_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's piece count and mean log-likelihood under the ordinary and toxic models (0 if empty)."""
        pieces, piece_counts = split_pieces(texts)
        log_probs = np.log(
            self.probabilities(_lag_within_text(pieces, piece_counts), pieces)
        )
        text_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        return piece_counts, *(
            np.bincount(text_indices, column, len(piece_counts)) / piece_counts.clip(1)
            for column in log_probs.T
        )


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of piece hashes and the piece count per text. Word-initial pieces hash differently."""
    lowercased = [text.lower() for text in texts.to_pylist()]
    code_points = np.frombuffer(
        (" ".join(lowercased) + " " * PIECE_CHARS).encode("utf-32-le"), "<i4"
    )
    boundaries = np.flatnonzero(
        np.diff(np.strings.isalnum(code_points.view("<U1")), prepend=False)
    )
    word_starts = boundaries[0::2]
    word_ends = boundaries[1::2]
    pieces_per_word = -((word_starts - word_ends) // PIECE_CHARS)
    index_in_word = ranges(0, pieces_per_word)
    starts = np.repeat(word_starts, pieces_per_word) + PIECE_CHARS * index_in_word
    ends = np.repeat(word_ends, pieces_per_word)
    pieces = 1 + index_in_word.clip(max=1)
    for offset in range(PIECE_CHARS):
        pieces = pieces * _HASH_MULTIPLIER + code_points[starts + offset] * (
            starts + offset < ends
        )
    return pieces, np.diff(
        np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in lowercased])
        )
    )


def _lag_within_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Lag the values by one within each text, filling the first position with 0."""
    lagged = np.roll(values, 1)
    lagged[lengths_to_offsets(lengths)[:-1][lengths > 0]] = 0
    return lagged


def _ngram_key(piece: np.ndarray, previous: np.ndarray | int = 0) -> np.ndarray:
    mixed = previous * _HASH_MULTIPLIER
    return piece + (mixed ^ mixed >> 32 & 0xFFFFFFFF) * _HASH_MULTIPLIER


def _interpolate(
    count: np.ndarray, total: np.ndarray, n_types: np.ndarray, lower_order: np.ndarray
) -> np.ndarray:
    """Discount each of a context's ``n_types`` continuations and redistribute that mass by ``lower_order``."""
    is_unseen = total == 0
    return (
        np.maximum(count - DISCOUNT, 0) + (DISCOUNT * n_types + is_unseen) * lower_order
    ) / (total + is_unseen)


def _pool_class_counts(counts: DataFrame, force_marked_expr: str) -> DataFrame:
    """Replace class counts with the pooled ``shared`` count or, where ``is_marked``, scale them to the pooled total."""
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) + 1" for name in _CLASSES)
    ).first()
    scales = {
        name: literal(sum(totals) / total) for name, total in zip(_CLASSES, totals)
    }
    scaled = {name: f"{name} * {scale}" for name, scale in scales.items()}
    g_statistic = " + ".join(
        f"2 * coalesce({name} * ln({scaled[name]} / shared), 0)" for name in _CLASSES
    )
    is_marked = f"{force_marked_expr} OR {scaled['toxic']} >= {MIN_RATIO} * {scaled['ordinary']} AND {g_statistic} >= {MIN_G}"
    flagged = counts.selectExpr("*", "ordinary + toxic AS shared").selectExpr(
        "*", f"{is_marked} AS is_marked"
    )
    adjusted_counts = to_columns(
        *(f"int(if(is_marked, round({scaled[name]}), shared))" for name in _CLASSES)
    )
    return flagged.withColumns(dict(zip(_CLASSES, adjusted_counts)))
