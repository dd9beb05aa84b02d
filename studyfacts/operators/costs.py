"""Estimate the token cost of an extraction and report actual usage from the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts.functions.numbers import rounded_quotient, rounded_ratio
from studyfacts.functions.sql import to_columns
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.extraction import EXTRACTION_PATH
from studyfacts.operators.replies import SERIES_KEYS, call_usage
from studyfacts.operators.rows import (
    get_pending_rows,
    aggregate_by_field,
    with_group_minimum,
)
from studyfacts.preset import KEY
from studyfacts.scratch import checkpoint

# Heuristics: prompt characters per token, and tokens per answer.
CHARS_PER_TOKEN = 4
ANSWER_TOKENS = 120

_SECTION_CHARS = "coalesce(length(inclusion_text) + length(exclusion_text), 0L)"
_PROMPT_CHARS = f"if(needs_llm_split, criteria_chars, {_SECTION_CHARS})"


def estimate_tokens(criteria: DataFrame, done: DataFrame) -> DataFrame:
    """Estimate token usage for ``all`` split criteria and for the ``pending`` ones not in ``done``."""
    sizes = criteria.selectExpr(
        KEY, f"{_SECTION_CHARS} AS sections", f"{_PROMPT_CHARS} AS chars"
    )
    with_done_flag = sizes.join(
        done.selectExpr(KEY, "true AS done").distinct(), KEY, "left"
    )

    def build_estimate_aggs(scope_filter: str) -> dict[str, str]:
        def sum_in_scope(column: str) -> str:
            return f"coalesce(sum({column}) FILTER (WHERE {scope_filter}), 0)"

        return {
            "studies": sum_in_scope("1"),
            "est_input_tokens": rounded_quotient(
                sum_in_scope("chars"), CHARS_PER_TOKEN
            ),
            "est_output_tokens": f"{ANSWER_TOKENS} * {sum_in_scope('1')}",
            "est_input_millions": rounded_ratio(
                sum_in_scope("sections"), CHARS_PER_TOKEN * 10**6, 3
            ),
        }

    aggs_by_scope = {
        "all": build_estimate_aggs("true"),
        "pending": build_estimate_aggs("done IS NULL"),
    }
    return aggregate_by_field(with_done_flag, aggs_by_scope).withColumnRenamed(
        "field", "scope"
    )


def plan_runs(criteria: DataFrame, done: DataFrame, token_budget: int) -> DataFrame:
    """Assign split criteria not in ``done`` to runs in key order, starting a new run every ``token_budget`` tokens."""
    token_estimates = criteria.selectExpr(
        KEY,
        f"{EXTRACTION_PATH} AS extraction_path",
        f"{ANSWER_TOKENS} + ceil({_PROMPT_CHARS} / {CHARS_PER_TOKEN}) AS est_tokens",
    )
    pending = checkpoint(
        get_pending_rows(token_estimates, done.selectExpr(KEY).distinct())
    )
    queue = with_exclusive_running_sum(pending, "tokens_before", "est_tokens", [KEY])
    return queue.selectExpr("*", f"1 + tokens_before DIV {token_budget:d} AS run_no")


def _text_lengths(studies: DataFrame) -> DataFrame:
    with_text = studies.filter("criteria_text IS NOT NULL")
    return with_text.selectExpr(KEY, "bigint(length(criteria_text)) AS chars")


def spend_report(call_log: DataFrame, studies: DataFrame) -> DataFrame:
    """Per run, report billed and estimated tokens, and redundant calls made after a study had a valid answer."""
    call_order = "struct(called_at, call_id)"
    calls = with_group_minimum(
        checkpoint(call_usage(call_log)),
        SERIES_KEYS,
        "answered",
        f"if(valid, {call_order}, NULL)",
        "call_id",
    )
    is_redundant = f"{call_order} > answered"
    per_study = calls.groupBy(*SERIES_KEYS).agg(
        *to_columns(
            "count(*) AS calls",
            "count(prompt_tokens) AS billed_calls",
            "sum(prompt_tokens) AS prompt_tokens",
            "sum(completion_tokens) AS completion_tokens",
            f"count_if({is_redundant}) AS needless_calls",
            f"sum(nvl(prompt_tokens, 0) + nvl(completion_tokens, 0)) FILTER (WHERE {is_redundant})"
            " AS needless_tokens",
        )
    )
    est_prompt_tokens = rounded_quotient("sum(billed_calls * chars)", CHARS_PER_TOKEN)
    return (
        per_study.join(_text_lengths(studies), KEY, "left")
        .groupBy("run_name")
        .agg(
            *to_columns(
                "sum(calls) AS calls",
                "sum(prompt_tokens) AS prompt_tokens",
                "sum(completion_tokens) AS completion_tokens",
                f"{est_prompt_tokens} AS est_prompt_tokens",
                "sum(needless_calls) AS needless_calls",
                "sum(needless_tokens) AS needless_tokens",
            )
        )
        .fillna(0)
    )


def fit_token_cost(call_log: DataFrame, studies: DataFrame) -> DataFrame:
    """Per run, fit a least-squares regression of billed prompt tokens on text length and report its RMSE.

    All calls for a study share one text length, so they are pre-aggregated before the join. The sums
    use exact decimals to avoid catastrophic cancellation when they are subtracted.
    """
    per_study = (
        call_usage(call_log)
        .filter("prompt_tokens IS NOT NULL")
        .selectExpr(*SERIES_KEYS, "CAST(prompt_tokens AS decimal(19)) AS y")
        .groupBy(*SERIES_KEYS)
        .agg(*to_columns("count(*) AS n", "sum(y) AS y", "sum(y * y) AS yy"))
    )
    lengths = _text_lengths(studies).selectExpr(KEY, "CAST(chars AS decimal(10)) AS x")
    ratio = CHARS_PER_TOKEN
    moments = (
        per_study.join(lengths, KEY)
        .groupBy("run_name")
        .agg(
            *to_columns(
                "sum(n) AS points",
                "double(sum(n * x)) / sum(n) AS mean_x",
                "double(sum(y)) / sum(n) AS mean_y",
                "double(sum(n) * sum(n * x * x) - sum(n * x) * sum(n * x)) AS spread_x",
                "double(sum(n) * sum(yy) - sum(y) * sum(y)) AS spread_y",
                "double(sum(n) * sum(x * y) - sum(n * x) * sum(y)) AS joint",
                f"double(sum({ratio * ratio} * yy - {2 * ratio} * x * y + n * x * x)) AS rule_error",
            )
        )
    )
    scaled_sse = "spread_y - slope * joint"
    return moments.selectExpr("*", "try_divide(joint, spread_x) AS slope").selectExpr(
        "run_name",
        "points",
        "mean_y - slope * mean_x AS base_tokens",
        "slope AS tokens_per_char",
        f"sqrt(if({scaled_sse} < 0, 0, {scaled_sse})) / points AS rmse",
        f"sqrt(rule_error / points) / {ratio} AS rule_rmse",
    )
