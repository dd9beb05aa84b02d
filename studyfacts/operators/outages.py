"""Distinguish model service outages from sporadic failures using the call log.

A study whose first call got no reply is stored with null facts. A failure streak too long to be explained by chance
indicates an outage, and the affected studies are worth retrying. The streak lengths that do occur by chance show how
low the circuit breaker threshold ``Model.trips_after`` can be set without triggering unnecessary probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns, literal
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.replies import CALL_ORDER, SERIES_KEYS
from studyfacts.operators.rows import first_per_key, join_evenly, union_by_name
from studyfacts.scratch import checkpoint

# Gaps and islands: a streak's failures and the reply that ends it share the same count of preceding replies.
_STREAK_KEYS = ["run_name", "replies_before"]


def failure_streaks(call_log: DataFrame, significance_level: float = 0.01) -> DataFrame:
    """Return one row per streak of consecutive calls in a run that got no reply.

    Each row has ``first_call``, ``last_call``, the number of failed ``calls``, and ``recovered_at``, the time of the
    next reply or null. ``lost_studies`` counts the studies whose first call is in the streak. ``by_chance`` is the
    expected number of streaks at least this long if calls fail independently, at the Laplace-smoothed failure rate
    of the run's other calls. ``is_outage`` is true if that is below ``significance_level``.

    The running count is computed in chunks and streaks are aggregated before the shuffle, so no single task has to
    process a whole run or streak.
    """
    calls = call_log.selectExpr(
        *SERIES_KEYS, *CALL_ORDER, "reply IS NULL AS has_failed"
    ).distinct()
    numbered_calls = checkpoint(
        with_exclusive_running_sum(
            calls, "replies_before", "int(NOT has_failed)", CALL_ORDER, ["run_name"]
        )
    )
    failed_first_calls = (
        first_per_key(numbered_calls, SERIES_KEYS, CALL_ORDER)
        .filter("has_failed")
        .selectExpr(*_STREAK_KEYS, "true AS is_lost")
    )
    streaks = (
        union_by_name(numbered_calls, failed_first_calls)
        .groupBy(*_STREAK_KEYS)
        .agg(
            *to_columns(
                "min(called_at) FILTER (WHERE has_failed) AS first_call",
                "max(called_at) FILTER (WHERE has_failed) AS last_call",
                "max(called_at) FILTER (WHERE NOT has_failed) AS recovered_at",
                "count_if(has_failed) AS calls",
                "count(is_lost) AS lost_studies",
            )
        )
    )
    run_totals = numbered_calls.groupBy("run_name").agg(
        *to_columns("count(*) AS made", "count_if(has_failed) AS failed")
    )
    streaks_with_totals = join_evenly(
        streaks.filter("calls > 0"),
        checkpoint(run_totals),
        ["run_name"],
        "replies_before",
        "inner",
    )

    # Exclude the streak's own calls, or a long outage would inflate the baseline failure rate and go undetected.
    failure_rate = "((failed - calls + 1) / (made - calls + 2))"
    expected_streaks = f"pow({failure_rate}, calls) * (1 + (made - calls) * (1 - {failure_rate})) AS by_chance"
    scored_streaks = streaks_with_totals.selectExpr(
        *streaks.drop("replies_before").columns, expected_streaks
    )
    return scored_streaks.selectExpr(
        "*", f"by_chance < {literal(float(significance_level))} AS is_outage"
    )
