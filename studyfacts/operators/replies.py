"""Parse and validate the replies in the model service's call log, and measure answer drift.

A *series* is all calls of one run for one study. Rows with the same ``call_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts.functions import answers, sql
from studyfacts.functions.json_text import is_json, parse_variant
from studyfacts.functions.sql import to_columns, literal
from studyfacts.functions.variants import as_integer
from studyfacts.operators.chunks import repartition_by_chunk, assign_range_chunks
from studyfacts.operators.extraction import with_typed_facts
from studyfacts.operators.rows import (
    with_columns_evaluated_once,
    first_per_key,
    join_evenly,
    aggregate_by_field,
)
from studyfacts.preset import FACTS, KEY
from studyfacts.scratch import checkpoint
from studyfacts.spec import FactSpec

SERIES_KEYS = ["run_name", KEY]
CALL_ORDER = ["called_at", "call_id"]

_ANSWER_EXPR = "try_variant_get(envelope, '$.structured_output[0].raw_message')"
# A variant can't hold JSON with duplicate keys, so for those replies parse only the required fields.
_ANSWER_AND_USAGE_EXPR = """to_variant_object(struct(
    array(from_json(
        get(from_json(reply, 'structured_output array<string>').structured_output, 0), 'raw_message variant'
    )) AS structured_output,
    from_json(reply, 'usage struct<prompt_tokens: variant, completion_tokens: variant>').usage
))"""


def filter_by_runs(log_df: DataFrame, *run_names: str) -> DataFrame:
    """Filter the call log to the given runs."""
    return log_df.filter(f"run_name IN ({', '.join(map(literal, run_names))})")


def parse_replies(log_df: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Add the parsed reply as ``envelope``, a ``valid`` flag for its answer, and the typed fact columns."""
    envelope = f"coalesce({parse_variant('reply')}, if({is_json('reply')}, {_ANSWER_AND_USAGE_EXPR}, NULL))"
    return with_typed_facts(
        with_columns_evaluated_once(log_df, envelope=envelope), _ANSWER_EXPR, spec
    )


def get_first_answers(log_df: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Return the facts from the earliest call of each series, even if it failed. Later calls are not parsed."""
    # Sort by the study key first so the sort prefix resolves most comparisons; run names nearly always tie.
    first_calls_df = first_per_key(log_df, [KEY, "run_name"], CALL_ORDER)
    return parse_replies(first_calls_df, spec).selectExpr(
        *SERIES_KEYS, "call_id", "called_at", "valid", *spec.names
    )


def call_usage(log_df: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Return the deduplicated calls with their validity and billed prompt and completion tokens."""

    def usage_expr(name: str) -> str:
        return (
            as_integer(f"try_variant_get(envelope, '$.usage.{name}')") + f" AS {name}"
        )

    return (
        parse_replies(log_df, spec)
        .selectExpr(
            *SERIES_KEYS,
            *CALL_ORDER,
            "valid",
            usage_expr("prompt_tokens"),
            usage_expr("completion_tokens"),
        )
        .distinct()
    )


def find_spec_violations(log_df: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Return the deduplicated calls with an invalid ``reply``, with the first failure ``reason`` and its ``field``."""
    expected_keys = literal(spec.names)
    invalid_df = parse_replies(log_df, spec).filter("NOT valid")
    violations_df = with_columns_evaluated_once(
        invalid_df, given=answers.keys(_ANSWER_EXPR)
    ).selectExpr(
        "*",
        f"array_min(array_except({expected_keys}, given)) AS missing",
        f"array_min(array_except(given, {expected_keys})) AS extra",
        f"array_min({answers.find_mistyped_facts(_ANSWER_EXPR, spec)}) AS mistyped",
    )
    return violations_df.selectExpr(
        "call_id",
        *SERIES_KEYS,
        """CASE
            WHEN reply IS NULL THEN 'no_reply'
            WHEN envelope IS NULL THEN 'not_json'
            WHEN given IS NULL THEN 'no_answer'
            WHEN missing IS NOT NULL THEN 'missing_key'
            WHEN extra IS NOT NULL THEN 'extra_key'
            ELSE 'wrong_type'
        END AS reason""",
        "if(given IS NULL, NULL, coalesce(missing, extra, mistyped)) AS field",
        "reply",
    ).distinct()


def answer_drift(log_df: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Count how often consecutive valid answers in a series differ, per run and fact."""
    calls_df = (
        parse_replies(log_df, spec)
        .filter("valid")
        .selectExpr(*SERIES_KEYS, *CALL_ORDER, *spec.names)
        .distinct()
    )
    field_aggs = {
        name: {
            "studies": "count(*)",
            "unstable_studies": f"count_if({name} > 0)",
            "comparisons": "sum(comparisons)",
            "flips": f"sum({name})",
        }
        for name in spec.names
    }
    return aggregate_by_field(
        _count_flips_per_series(calls_df, spec).filter("comparisons > 0"),
        field_aggs,
        by=["run_name"],
    )


def _count_flips_per_series(calls_df: DataFrame, spec: FactSpec) -> DataFrame:
    """Return one row per series with its number of ``comparisons`` and a flip count column for each fact.

    Long series are split into chunks. Each chunk counts its own flips and keeps its first and last answer,
    which are then used to count the flips across chunk boundaries.
    """
    partition_by = ", ".join(SERIES_KEYS)
    order_by = ", ".join(CALL_ORDER)
    flip_aggs = {
        name: f"count_if(previous IS NOT NULL AND NOT previous.{name} <=> answer.{name})"
        for name in spec.names
    }
    chunks_df = (
        repartition_by_chunk(
            assign_range_chunks(calls_df, [KEY, "run_name", *CALL_ORDER])
        )
        .selectExpr(
            *SERIES_KEYS, *CALL_ORDER, "chunk", f"{sql.struct(*spec.names)} AS answer"
        )
        .selectExpr(
            "*",
            f"lag(answer) OVER (PARTITION BY {partition_by}, chunk ORDER BY {order_by}) AS previous",
        )
        .groupBy(*SERIES_KEYS, "chunk")
        .agg(
            *to_columns(
                "count(*) AS calls",
                f"min_by(answer, struct({order_by})) AS first_answer",
                f"max_by(answer, struct({order_by})) AS last_answer",
                *(f"{agg} AS {name}" for name, agg in flip_aggs.items()),
            )
        )
    )
    prev_chunk_answer = (
        f"lag(last_answer) OVER (PARTITION BY {partition_by} ORDER BY chunk)"
    )
    total_aggs = (f"sum({name}) + {agg} AS {name}" for name, agg in flip_aggs.items())
    return (
        chunks_df.selectExpr(
            "*", "first_answer AS answer", f"{prev_chunk_answer} AS previous"
        )
        .groupBy(*SERIES_KEYS)
        .agg(*to_columns("sum(calls) - 1 AS comparisons", *total_aggs))
    )


def find_mergeable_bursts(
    bursts_df: DataFrame, spans_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the bursts within ``gap_minutes`` of the overall time range of their series' new spans."""
    gap = f"INTERVAL {gap_minutes:d} MINUTES"
    bounds_df = spans_df.groupBy(*SERIES_KEYS).agg(
        *to_columns(
            f"min(first_call) - {gap} AS since", f"max(last_call) + {gap} AS until"
        )
    )
    joined_df = join_evenly(
        bursts_df, checkpoint(bounds_df), SERIES_KEYS, "first_call", "inner"
    )
    return joined_df.filter("last_call >= since AND first_call <= until").drop(
        "since", "until"
    )


def merge_bursts(spans_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each series by merging spans that overlap or are at most ``gap_minutes`` apart.

    A span has ``first_call``, ``last_call``, ``calls`` and ``failed``; it may be a single call or an
    existing burst. Spans that start in the same ``gap_minutes`` time bucket always merge, so they are
    pre-aggregated. This limits each window partition to one row per bucket, even for a hot key.
    """
    gap = f"INTERVAL {gap_minutes:d} MINUTES"
    merge_aggs = to_columns(
        "min(first_call) AS first_call",
        "max(last_call) AS last_call",
        "sum(calls) AS calls",
        "sum(failed) AS failed",
    )
    buckets_df = (
        spans_df.selectExpr(
            "*", f"(first_call - TIMESTAMP_NTZ '0001-01-01') DIV {gap} AS stretch"
        )
        .groupBy(*SERIES_KEYS, "stretch")
        .agg(*merge_aggs)
    )
    series_window = f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY first_call ROWS"
    prev_max_end = f"max(last_call) OVER ({series_window} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        buckets_df.selectExpr("*", f"first_call - {prev_max_end} AS pause")
        .selectExpr(
            "*",
            f"sum(if(pause > {gap}, 1, 0)) OVER ({series_window} UNBOUNDED PRECEDING) burst",
        )
        .groupBy(*SERIES_KEYS, "burst")
        .agg(*merge_aggs)
        .drop("burst")
    )
