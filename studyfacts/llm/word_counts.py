"""A smoothed unigram language model built from exact word counts, with no limit on vocabulary size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns, literal
from studyfacts.llm.buffers import Batches, lengths_to_offsets, split_batches
from studyfacts.llm.frames import stage_to_parquet

SMOOTHING = 0.1
COMMON_COLUMNS = (
    "n_tokens bigint, n_common bigint, common_gain double, other_words array<string>"
)

_MAX_COMMON_WORD_LENGTH = 32


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, lowercase ASCII letters, and append '' as an end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.binary_join_element_wise(
        trimmed, *pa.array(["", " "], trimmed.type)
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


@dataclass(frozen=True)
class WordCounts:
    """The ``counts`` table (``word``, ``uses``), its totals, and a broadcast lookup of the ``common`` words.

    Common words would be hot keys in a join, so they are looked up map-side. The remaining words are joined to
    the table. A word's gain is the log10 ratio of its probability to that of an out-of-vocabulary word.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    common: Broadcast

    def finish_scores(self, partial_scores_df: DataFrame) -> DataFrame:
        """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` from the ``COMMON_COLUMNS``."""
        staged_df = stage_to_parquet(
            partial_scores_df.selectExpr("*", "monotonically_increasing_id() AS row_no")
        )
        matched_df = staged_df.selectExpr(
            "row_no", "explode(other_words) AS word"
        ).join(self.counts.hint("shuffle_hash"), "word")
        # Sum as decimals so the result does not depend on row order.
        gain_expr = f"sum(CAST(log10(1 + uses / {literal(SMOOTHING)}) AS decimal(18, 14))) AS other_gain"
        other_gains_df = matched_df.groupBy("row_no").agg(
            *to_columns("count(*) AS n_other", gain_expr)
        )
        oov_log_prob = literal(
            float(np.log10(SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1))))
        )
        return (
            staged_df.join(other_gains_df, "row_no", "left")
            .selectExpr(
                "*",
                "n_common + coalesce(n_other, 0) AS n_known",
                f"bigint({self.tokens}) AS train_tokens",
                f"n_tokens * {oov_log_prob} + common_gain + coalesce(double(other_gain), 0) AS base_score",
            )
            .drop(
                "row_no",
                "n_common",
                "common_gain",
                "other_words",
                "n_other",
                "other_gain",
            )
        )


def count_words(texts_df: DataFrame, max_common_words: int = 2**21) -> WordCounts:
    """Count the tokens in the ``text`` column.

    A short word is common if its relative frequency exceeds ``1 / max_common_words``. There are therefore
    fewer than ``max_common_words`` common words, which bounds the broadcast size.
    """

    def count_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", 2**24):
            yield pa.record_batch(
                tokenize(batch["text"]).flatten().value_counts().flatten(),
                ["word", "uses"],
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "word string, uses bigint"
    )
    counts_df = stage_to_parquet(
        partial_counts_df.groupBy("word").agg(*to_columns("sum(uses) AS uses"))
    )
    num_tokens, vocab_size = counts_df.selectExpr(
        "coalesce(sum(uses), 0)", "count(*)"
    ).first()
    common_words = counts_df.filter(
        f"uses > {num_tokens // max_common_words} AND octet_length(word) <= {_MAX_COMMON_WORD_LENGTH}"
    ).toArrow()
    lookup = common_words["word"].combine_chunks(), np.log10(
        1 + common_words["uses"].to_numpy() / SMOOTHING
    )
    return WordCounts(
        counts_df,
        num_tokens,
        vocab_size,
        texts_df.sparkSession.sparkContext.broadcast(lookup),
    )


def score_common_words(
    tokens: pa.ListArray, words: pa.Array, gains: np.ndarray
) -> list:
    """Compute the ``COMMON_COLUMNS`` for each text from the broadcast ``words`` and ``gains``."""
    flat_tokens = tokens.flatten()
    offsets = tokens.offsets.to_numpy()
    word_indices = pc.index_in(flat_tokens, value_set=words).fill_null(-1).to_numpy()
    other_offsets = lengths_to_offsets(word_indices < 0)[offsets]
    return [
        np.diff(offsets).astype(np.int64),
        np.diff(offsets - other_offsets),
        np.add.reduceat(np.append(gains, 0)[word_indices], offsets[:-1]),
        pa.ListArray.from_arrays(other_offsets, flat_tokens.filter(word_indices < 0)),
    ]
