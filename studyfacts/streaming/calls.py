"""Streaming jobs that monitor the model service's call log: daily health, retry bursts and weekly accuracy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions.sql import to_columns
from studyfacts.operators import replies, scoring
from studyfacts.operators.replies import SERIES_KEYS
from studyfacts.plans.views import load_views
from studyfacts.preset import FACTS, KEY, PRODUCTION_RUN
from studyfacts.scratch import checkpoint
from studyfacts.sources.store import Store, Table
from studyfacts.streaming.feed import BatchHandler, consume


def _consume_calls(
    store: Store,
    name: str,
    data_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    handler: BatchHandler,
    replay: bool,
) -> None:
    """Deduplicate calls by ``call_id`` across all micro-batches and pass them to ``handler``.

    ``transform`` reduces log rows to what the job needs, including ``call_id``. Seen IDs are kept in Spark's state
    store, so a micro-batch costs one lookup per row regardless of how long the stream has run. The state is
    checkpointed with the offsets, so a retried micro-batch receives the same calls again.
    """

    def deduplicate_calls(call_log: DataFrame) -> DataFrame:
        return transform(call_log).dropDuplicates(["call_id"])

    def process_batch(calls: DataFrame, tag: str) -> None:
        # Evaluating the micro-batch updates the state store, so materialize it exactly once and in full.
        handler(checkpoint(calls), tag)

    consume(
        store, name, data_dir, "model_replies", process_batch, replay, deduplicate_calls
    )


def _update_running_totals(
    totals: Table, counts: DataFrame, keys: Sequence[str], tag: str
) -> None:
    """Add ``counts`` to a small table of running totals, summing each non-key column."""
    sum_exprs = (
        f"sum({name}) AS {name}" for name in counts.columns if name not in keys
    )
    combined = counts.unionByName(totals.read_or_empty(like=counts))
    totals.replace(combined.groupBy(*keys).agg(*to_columns(*sum_exprs)), tag=tag)


def _epoch_hour_sql(timestamp_expr: str) -> str:
    return f"({timestamp_expr} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 HOUR"


def stream_call_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    replay: bool = True,
) -> DataFrame:
    """Count calls, failures and late log rows per run and day; alert when over 10% fail or are invalid."""
    store = Store(spark, store_dir)
    health_table = store.table("monitor.call_health")

    def classify_calls(call_log: DataFrame) -> DataFrame:
        return replies.parse_replies(call_log).selectExpr(
            "call_id",
            "run_name",
            "to_date(called_at) AS call_date",
            "1L AS calls",
            "bigint(reply IS NULL) AS failed",
            "bigint(reply IS NOT NULL AND NOT valid) AS invalid",
            "bigint(logged_at > called_at + INTERVAL 1 HOUR) AS late",
        )

    def update_daily_counts(calls: DataFrame, tag: str) -> None:
        _update_running_totals(
            health_table, calls.drop("call_id"), ["run_name", "call_date"], tag
        )

    _consume_calls(
        store, "call_health", data_dir, classify_calls, update_daily_counts, replay
    )
    return health_table.read().selectExpr(
        "*", "10 * (failed + invalid) > calls AS alert"
    )


def stream_repeat_call_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    gap_minutes: int = 60,
    replay: bool = True,
) -> DataFrame:
    """Find bursts of calls for the same study at most ``gap_minutes`` apart, which indicate a retry loop.

    Single calls are stored too, since a late row may turn one into a burst or merge two bursts. Bursts are keyed by
    their end hour, so a micro-batch reads only the buckets from its earliest call (minus the gap) onward, and
    rewrites only those that change.
    """
    store = Store(spark, store_dir)
    bursts_table = store.keyed("monitor.call_bursts", "hour")
    hours_table = store.table("monitor.call_hours")
    hour_expr = f"{_epoch_hour_sql('last_call')} AS hour"
    min_hour_expr = _epoch_hour_sql(
        f"min(first_call) - INTERVAL {gap_minutes:d} MINUTES"
    )

    def select_call_events(call_log: DataFrame) -> DataFrame:
        return call_log.selectExpr(
            "call_id", "called_at", *SERIES_KEYS, "bigint(reply IS NULL) AS failed"
        )

    def upsert_bursts(calls: DataFrame, tag: str) -> None:
        new_bursts = calls.selectExpr(
            *SERIES_KEYS,
            "called_at AS first_call",
            "called_at AS last_call",
            "1L AS calls",
            "failed",
        )
        all_hours = hours_table.replace(
            new_bursts.selectExpr(hour_expr)
            .union(hours_table.read_or_empty(like=new_bursts.selectExpr(hour_expr)))
            .distinct()
        )
        candidate_hours = all_hours.filter(
            all_hours.hour >= new_bursts.selectExpr(min_hour_expr).scalar()
        )
        stored_bursts = (
            bursts_table.lookup(candidate_hours)
            if bursts_table.exists()
            else new_bursts.limit(0)
        )
        mergeable_bursts = checkpoint(
            replies.find_mergeable_bursts(stored_bursts, new_bursts, gap_minutes)
        )
        merged_bursts = replies.merge_bursts(
            new_bursts.unionByName(mergeable_bursts.drop("hour")), gap_minutes
        )
        bursts_table.upsert(
            merged_bursts.selectExpr("*", hour_expr),
            instead_of=mergeable_bursts.selectExpr(
                hour_expr, *SERIES_KEYS, "first_call"
            ),
            tag=tag,
        )

    _consume_calls(
        store, "call_bursts", data_dir, select_call_events, upsert_bursts, replay
    )
    return bursts_table.read().filter("calls >= 2").drop("hour")


def stream_weekly_accuracy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    replay: bool = True,
) -> DataFrame:
    """Score valid production replies against the hand labels by week to detect model drift."""
    store = Store(spark, store_dir)
    accuracy_table = store.table("monitor.weekly_accuracy")
    labels = checkpoint(
        scoring.count_fact_values(load_views(spark, data_dir).labels(), [KEY])
    )

    def select_valid_replies(call_log: DataFrame) -> DataFrame:
        valid_replies = replies.parse_replies(
            replies.filter_by_runs(call_log, PRODUCTION_RUN)
        ).filter("valid")
        return valid_replies.selectExpr("call_id", "called_at", KEY, *FACTS.names)

    def update_weekly_scores(calls: DataFrame, tag: str) -> None:
        week_start_expr = (
            "date_sub(to_date(called_at), weekday(called_at)) AS week_start"
        )
        predictions = scoring.count_fact_values(
            calls.selectExpr("*", week_start_expr), [KEY, "week_start"]
        )
        _update_running_totals(
            accuracy_table,
            scoring.score_value_counts(labels, predictions, ["week_start"]),
            ["week_start", "field"],
            tag,
        )

    _consume_calls(
        store,
        "weekly_accuracy",
        data_dir,
        select_valid_replies,
        update_weekly_scores,
        replay,
    )
    return scoring.with_accuracy(accuracy_table.read())
