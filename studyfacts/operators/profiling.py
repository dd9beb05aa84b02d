"""Profile JSON documents and text columns before building downstream transformations on them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from studyfacts.functions import variants
from studyfacts.functions.numbers import percent, rounded_quotient
from studyfacts.functions.sql import to_columns, literal
from studyfacts.functions.text import contains_any
from studyfacts.operators.costs import CHARS_PER_TOKEN
from studyfacts.operators.documents import (
    explode_keys,
    explode_values,
    flatten_payload,
    parsed,
    extract_study_fields,
)
from studyfacts.operators.rows import (
    with_columns_evaluated_once,
    aggregate_by_field,
    top_k_per_key,
)
from studyfacts.operators.sections import split_strict
from studyfacts.preset import HEADERS, KEY, MODULES_PATH
from studyfacts.spec import Field, SectionHeaders


def key_coverage(df: DataFrame, path: str, column: str = "payload") -> DataFrame:
    """Count the ``documents`` containing each JSON key under ``path``, and their ``pct`` of all rows."""
    return (
        explode_keys(df.selectExpr(column), path, column)
        .groupBy("key")
        .agg(*to_columns("count(*) AS documents"))
        .withColumn("total", df.selectExpr("count(*)").scalar())
        .selectExpr("key", "documents", f"{percent('documents', 'total')} AS pct")
    )


def path_coverage(
    df: DataFrame, fields: Iterable[Field], column: str = "payload"
) -> DataFrame:
    """Count the rows where each field's path is present, JSON null (a subset of present) or missing."""
    variant_fields = [replace(field, type="variant") for field in fields]
    agg_exprs = {
        field.name: {
            "total": "count(*)",
            "present": f"count({field.name})",
            "json_null": f"count_if(is_variant_null({field.name}))",
        }
        for field in variant_fields
    }
    coverage = aggregate_by_field(
        flatten_payload(df.selectExpr(column), variant_fields, column), agg_exprs
    )
    return coverage.selectExpr("*", "total - present AS missing")


def profile_json_structure(
    df: DataFrame, key: str = KEY, column: str = "payload"
) -> DataFrame:
    """Return ``occurrences``, ``documents`` and an ``example`` key per ``path`` (at any depth) and ``json_type``.

    Array elements share the path ``[]``. For duplicate member names, the last is used. A null or invalid JSON
    document counts as one value of type ``unreadable``. Counts are partially aggregated before the shuffle.
    """
    typed_paths = f"if({column} IS NULL, array('unreadable $'), sort_array({variants.list_typed_paths(column)}))"
    # Flag the first of each run of equal entries in the sorted array, to count each document once per entry.
    entries = "transform(seen, (entry, at) -> struct(entry, at = 0 OR entry != seen[at - 1] AS is_first))"
    counts = (
        with_columns_evaluated_once(
            parsed(df.select(key, column), column), seen=typed_paths
        )
        .selectExpr(key, f"inline({entries}) AS (entry, is_first)")
        .groupBy("entry")
        .agg(
            *to_columns(
                "count(*) AS occurrences",
                "count_if(is_first) AS documents",
                f"min({key}) AS example",
            )
        )
    )
    return counts.selectExpr(
        "substr(entry, instr(entry, ' ') + 1) AS path",
        "substring_index(entry, ' ', 1) AS json_type",
        "* EXCEPT (entry)",
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``count`` of each value in ``column``, including null."""
    return df.groupBy(column).count()


def element_counts(df: DataFrame, path: str, column: str = "payload") -> DataFrame:
    """Return the ``count`` of each ``value`` in the arrays at ``path``."""
    return value_counts(explode_values(df.selectExpr(column), path, column), "value")


def _with_text_length(df: DataFrame, text_col: str) -> DataFrame:
    return df.filter(f"{text_col} IS NOT NULL").selectExpr(
        "*", f"bigint(length({text_col})) AS chars"
    )


def length_profile(df: DataFrame, text_col: str) -> DataFrame:
    """Compute exact length statistics for the non-null texts from a histogram of their lengths."""
    return value_counts(_with_text_length(df, text_col), "chars").selectExpr(
        "coalesce(sum(count), 0) AS texts",
        "min(chars) AS min_chars",
        f"{rounded_quotient('sum(chars * count)', 'sum(count)')} AS avg_chars",
        "percentile(chars, 0.5, count) AS median_chars",
        "percentile(chars, 0.95, count) AS p95_chars",
        "max(chars) AS max_chars",
        f"{rounded_quotient('sum(chars * count)', CHARS_PER_TOKEN)} AS est_total_input_tokens",
    )


def approx_length_quantiles(
    df: DataFrame,
    text_col: str,
    by: str,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate length quantiles per value of ``by``, plus overall rollup rows where ``by`` is null.

    The rank error of a quantile is at most about ``texts / accuracy``.
    """
    fractions = literal([p / 100 for p in percentiles])
    quantiles = f"percentile_approx(chars, {fractions}, {accuracy:d}) AS quantiles"
    return (
        _with_text_length(df, text_col)
        .rollup(by)
        .agg(*to_columns("count(*) AS texts", quantiles))
        .selectExpr(by, "texts", "posexplode(quantiles) AS (place, chars)")
        .selectExpr(
            by, f"{literal(list(percentiles))}[place] AS percent", "texts", "chars"
        )
    )


def length_extremes(
    df: DataFrame, text_col: str, k: int = 3, key: str = KEY
) -> DataFrame:
    """Return the ``k`` longest and ``k`` shortest non-null texts, breaking ties by the smaller key.

    The top keys are selected by length alone, and only their texts are then read again.
    """
    candidates = _with_text_length(df, text_col).selectExpr(
        "*", "explode(array('longest', 'shortest')) AS side"
    )

    def top_k_by_length(texts: DataFrame) -> DataFrame:
        return top_k_per_key(
            texts, ["side"], ["if(side = 'longest', -chars, chars)", key], k
        )

    top_keys = [
        row[key] for row in top_k_by_length(candidates).selectExpr(key).collect()
    ]
    return top_k_by_length(
        candidates.filter(candidates[key].isin(top_keys))
    ).selectExpr("side", "place", key, "chars", text_col)


def pattern_profile(
    df: DataFrame, text_col: str, headers: SectionHeaders = HEADERS
) -> DataFrame:
    """Count non-null texts with each header, both, neither (not even a header's first word), and bullet characters."""
    first_words = [headers.inclusion.split()[0], headers.exclusion.split()[0]]
    header_flags = df.filter(f"{text_col} IS NOT NULL").selectExpr(
        text_col,
        f"{contains_any(text_col, headers.inclusion)} AS inclusion",
        f"{contains_any(text_col, headers.exclusion)} AS exclusion",
    )
    return header_flags.selectExpr(
        "count(*) AS texts",
        "count_if(inclusion) AS has_inclusion_header",
        "count_if(exclusion) AS has_exclusion_header",
        "count_if(inclusion AND exclusion) AS has_both",
        f"count_if(NOT (inclusion OR exclusion OR {contains_any(text_col, *first_words)})) AS has_neither",
        f"count_if(contains({text_col}, '*')) AS uses_asterisk_bullets",
        f"count_if(contains({text_col}, '-')) AS uses_dash_bullets",
    )


def batch_profile(raw: DataFrame) -> DataFrame:
    """Count each batch's studies lacking criteria, a clean section split or a phase, and list its first-seen modules."""
    studies = extract_study_fields(
        raw.selectExpr("source_batch", "payload"), "phases", "criteria_text"
    )
    counts = (
        split_strict(studies, keep_missing=True)
        .groupBy("source_batch")
        .agg(
            *to_columns(
                "count(*) AS studies",
                "count_if(criteria_text IS NULL) AS no_criteria",
                "count_if(criteria_text IS NOT NULL AND needs_llm_split) AS irregular",
                "count_if(phases IS NULL OR size(phases) = 0) AS no_phase",
            )
        )
    )
    new_modules = (
        explode_keys(raw.selectExpr("source_batch", "payload"), MODULES_PATH)
        .groupBy("key")
        .agg(*to_columns("min(source_batch) AS source_batch"))
        .groupBy("source_batch")
        .agg(*to_columns("sort_array(collect_list(key)) AS modules"))
    )
    return counts.join(new_modules, "source_batch", "left").selectExpr(
        *counts.columns, "coalesce(modules, array()) AS new_modules"
    )
