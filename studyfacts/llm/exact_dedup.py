"""Skew-aware exact deduplication that keeps the most frequent texts out of the shuffle.

A Misra-Gries sketch finds candidate heavy-hitter digests, which are then counted exactly. The best rank of each
confirmed heavy hitter is broadcast, so its duplicates are resolved map-side. All other digests have small groups
and go through a regular shuffle. Only built-in Spark functions are used.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. Each group
keeps the row with the most code points, with ties broken by the smallest ``doc_id`` (nulls last).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyfacts.functions.sql import to_columns
from studyfacts.llm.frames import DOC_ID, WHOLE_ROW, stage_to_parquet
from studyfacts.operators.rows import first_per_key
from studyfacts.scratch import checkpoint

SKETCH_COUNTERS = 10_000

# The code points of space, tab, line feed, vertical tab, form feed and carriage return.
_WHITESPACE_CODES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_TEXT_WITHOUT_WHITESPACE = reduce(
    lambda expr, code: f"replace({expr}, chr({code}))",
    _WHITESPACE_CODES,
    "coalesce(text, '')",
)
_DIGEST_EXPR = f"sha2({_TEXT_WITHOUT_WHITESPACE}, 256) AS text_sha256"
_RANK_EXPR = f"struct(-length(coalesce(text, '')) AS shortness, doc_id IS NULL AS is_nameless, {DOC_ID}) AS rank"
_COUNTERS_PER_SUMMARY = 100


def find_heavy_hitter_candidates(
    df: DataFrame, column: str, counters: int
) -> DataFrame:
    """Return at most ``counters`` values of ``column``, including all that occur in over ``8 / counters`` of the rows.

    Spark's frequent-items sketch is a mergeable Misra-Gries summary (Anderson et al., 2017): when all of a task's
    counters are in use, each is decremented and those that reach zero are evicted. Only the sketches are shuffled.
    Values and counters are hash-partitioned across several sketches so that merging runs in parallel.
    """
    n_sketches = max(1, counters // _COUNTERS_PER_SUMMARY)
    counters_per_sketch = counters // n_sketches
    grouped = df.groupBy(*to_columns(f"pmod(xxhash64({column}), {n_sketches})"))
    sketches = grouped.agg(
        *to_columns(
            f"approx_top_k({column}, {counters_per_sketch}, {counters_per_sketch}) AS summary"
        )
    )
    return sketches.selectExpr(f"explode(summary.item) AS {column}")


def aggregate_heavy_hitters(ranked: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``group_size`` and ``best`` rank of duplicated candidates in over ``1 / counters`` of the rows."""
    candidates = F.broadcast(
        find_heavy_hitter_candidates(ranked, "text_sha256", counters)
    )
    groups = ranked.join(candidates, "text_sha256", "left_semi").groupBy("text_sha256")
    group_stats = groups.agg(*to_columns("count(*) AS group_size", "min(rank) AS best"))
    return checkpoint(
        group_stats.filter(f"group_size > {max(1, ranked.count() // counters)}")
    )


def mark_copies(docs: DataFrame, counters: int = SKETCH_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the group's ``text_sha256`` for each row.

    Exactly one row per group is kept, even if the top-ranked row is duplicated. ``counters`` bounds the broadcast
    size and never affects the result. Very long texts are not split; each is hashed in the task that reads it. Other
    columns are ignored, and empty input gives empty output.
    """
    # Break ties between identical rows by their position in the staged table, which is stable across task retries.
    tiebreaker_expr = (
        "xxhash64(_metadata.file_name) AS file, _metadata.row_index AS line"
    )
    ranked = stage_to_parquet(docs.selectExpr(_DIGEST_EXPR, _RANK_EXPR)).selectExpr(
        "text_sha256", f"struct(rank.*, {tiebreaker_expr}) AS rank"
    )
    joined = ranked.join(
        F.broadcast(aggregate_heavy_hitters(ranked, counters)), "text_sha256", "left"
    )
    over_digest = "OVER (PARTITION BY text_sha256)"
    unskewed_rows = joined.filter("best IS NULL").selectExpr(
        "text_sha256",
        "rank",
        f"count(*) {over_digest} AS group_size",
        f"min(rank) {over_digest} AS best",
    )
    return unskewed_rows.unionByName(joined.filter("best IS NOT NULL")).selectExpr(
        "rank.doc_id AS doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "rank = best AS kept",
        "text_sha256",
    )


def drop_copies(docs: DataFrame, counters: int = SKETCH_COUNTERS) -> DataFrame:
    """Keep one row per group of duplicate texts, preserving all columns regardless of their names.

    Lower-ranked rows of heavy hitters are filtered out before the only shuffle of text. Identical rows collapse to one.
    """
    heavy_hitters = aggregate_heavy_hitters(
        stage_to_parquet(docs.selectExpr(_DIGEST_EXPR, _RANK_EXPR)), counters
    )
    rows = docs.selectExpr(WHOLE_ROW, _DIGEST_EXPR, _RANK_EXPR)
    candidates = rows.join(F.broadcast(heavy_hitters), "text_sha256", "left").filter(
        "best IS NULL OR rank = best"
    )
    return first_per_key(
        candidates, ["text_sha256"], ["rank", "xxhash64(whole_row.text)"]
    ).select("whole_row.*")
