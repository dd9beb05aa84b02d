"""Split ``criteria_text`` into sections by header, and run data quality checks on the result.

Each header matches at its first occurrence, ignoring ASCII case, even mid-sentence. Sections include their
header and are trimmed of outer spaces only. Text before the first header belongs to neither section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts.functions.numbers import rounded_quotient
from studyfacts.functions.sql import to_columns
from studyfacts.functions.text import slice_bytes, byte_offset, normalize_lines, lines
from studyfacts.operators.rows import (
    with_columns_evaluated_once,
    with_pct_of_total,
    top_k,
)
from studyfacts.preset import HEADERS
from studyfacts.spec import SectionHeaders

IS_CLEAN_SPLIT = "split_method = 'BOTH_HEADERS'"

# Counts of rows whose sections are inconsistent with their routing flag. Both must be zero.
ROUTING_ERROR_AGGS = (
    "count_if(inclusion_text IS NOT NULL AND needs_llm_split) AS split_but_flagged",
    "count_if(inclusion_text IS NULL AND NOT needs_llm_split) AS unsplit_but_unflagged",
)


def split_lenient(
    df: DataFrame, headers: SectionHeaders = HEADERS, keep_missing: bool = False
) -> DataFrame:
    """Add ``criteria_chars``, each section whose header is found, and the header layout as ``split_method``.

    Rows with null ``criteria_text`` are dropped unless ``keep_missing`` is set.
    """
    offsets_df = with_columns_evaluated_once(
        df if keep_missing else df.filter("criteria_text IS NOT NULL"),
        inclusion_at=byte_offset("criteria_text", headers.inclusion),
        exclusion_at=byte_offset("criteria_text", headers.exclusion),
    )
    text_end = "octet_length(criteria_text)"
    inclusion_end = f"if(inclusion_at < exclusion_at, exclusion_at, {text_end})"
    return offsets_df.selectExpr(
        *df.columns,
        "bigint(length(criteria_text)) AS criteria_chars",
        f"trim({slice_bytes('criteria_text', 'inclusion_at', inclusion_end)}) AS inclusion_text",
        f"trim({slice_bytes('criteria_text', 'exclusion_at', text_end)}) AS exclusion_text",
        """CASE
            WHEN inclusion_at < exclusion_at THEN 'BOTH_HEADERS'
            WHEN inclusion_at >= exclusion_at THEN 'EXCLUSION_FIRST'
            WHEN inclusion_at IS NOT NULL THEN 'INCLUSION_ONLY'
            WHEN exclusion_at IS NOT NULL THEN 'EXCLUSION_ONLY'
            ELSE 'NO_HEADERS'
        END AS split_method""",
    )


def split_strict(
    df: DataFrame, headers: SectionHeaders = HEADERS, keep_missing: bool = False
) -> DataFrame:
    """Like ``split_lenient``, but split only texts that have both headers in order.

    Any other layout is marked ``IRREGULAR``, with null sections and ``needs_llm_split`` set, so that the
    model receives the full text rather than a section that may have been split incorrectly.
    """
    return split_lenient(df, headers, keep_missing).selectExpr(
        *df.columns,
        "criteria_chars",
        f"if({IS_CLEAN_SPLIT}, inclusion_text, NULL) AS inclusion_text",
        f"if({IS_CLEAN_SPLIT}, exclusion_text, NULL) AS exclusion_text",
        f"if({IS_CLEAN_SPLIT}, split_method, 'IRREGULAR') AS split_method",
        f"NOT {IS_CLEAN_SPLIT} AS needs_llm_split",
    )


def clean_rows(criteria_df: DataFrame) -> DataFrame:
    """Return the rows that have both headers in order."""
    return criteria_df.filter(IS_CLEAN_SPLIT)


def filter_irregular_rows(criteria_df: DataFrame) -> DataFrame:
    """Return the rows with missing or out-of-order headers."""
    return criteria_df.filter(f"NOT {IS_CLEAN_SPLIT}")


def split_profile(criteria_df: DataFrame) -> DataFrame:
    """Compute the study count, percentage of total and mean section lengths per ``split_method``."""

    def mean_length(section_col: str) -> str:
        return rounded_quotient(f"sum(length({section_col}))", f"count({section_col})")

    method_stats_df = criteria_df.groupBy("split_method").agg(
        *to_columns(
            "count(*) AS studies",
            f"{mean_length('inclusion_text')} AS avg_incl_chars",
            f"{mean_length('exclusion_text')} AS avg_excl_chars",
        )
    )
    return with_pct_of_total(method_stats_df, "studies").selectExpr(
        "split_method", "studies", "pct", "avg_incl_chars", "avg_excl_chars"
    )


def routing_profile(criteria_df: DataFrame) -> DataFrame:
    """Compute the study count, percentage of total and routing errors per split method and routing flag."""
    group_cols = ["split_method", "needs_llm_split"]
    counts_df = criteria_df.groupBy(*group_cols).agg(
        *to_columns("count(*) AS studies", *ROUTING_ERROR_AGGS)
    )
    return with_pct_of_total(counts_df, "studies").selectExpr(
        *group_cols, "studies", "pct", "split_but_flagged", "unsplit_but_unflagged"
    )


def count_routing_errors(criteria_df: DataFrame) -> DataFrame:
    """Return a single row with both routing error counts."""
    return criteria_df.selectExpr(*ROUTING_ERROR_AGGS)


def measure_text_loss(criteria_df: DataFrame, threshold_pct: int = 20) -> DataFrame:
    """Count the clean splits that lose more than ``threshold_pct`` of their text, and the total characters lost."""
    losses_df = clean_rows(criteria_df).selectExpr(
        "criteria_chars",
        "criteria_chars - length(inclusion_text) - length(exclusion_text) AS lost",
    )
    return losses_df.selectExpr(
        "count(*) AS clean_rows",
        f"count_if(100 * lost > {threshold_pct:d} * criteria_chars)"
        f" AS rows_losing_over_{threshold_pct:d}pct",
        "coalesce(sum(lost), 0) AS lost_chars",
    )


def find_common_clauses(criteria_df: DataFrame, section_col: str, k: int) -> DataFrame:
    """Return the top ``k`` normalized lines of ``section_col`` by study count, excluding the header line."""
    body_lines = f"filter({lines(section_col)}, (line, place) -> place > 0)"
    counts_df = (
        criteria_df.selectExpr(
            f"explode(array_distinct({normalize_lines(body_lines)})) AS clause"
        )
        .groupBy("clause")
        .agg(*to_columns("count(*) AS studies"))
    )
    return top_k(counts_df, ["-studies", "clause"], k).selectExpr(
        "place", "clause", "studies"
    )
