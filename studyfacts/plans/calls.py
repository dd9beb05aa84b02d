"""Jobs that report on answers, failures and cost from the model service's call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.operators import checks, costs, extraction, outages, replies
from studyfacts.plans.views import load_views
from studyfacts.preset import KEY, REFINED_EVAL_RUN
from studyfacts.sources.store import Store


def flatten_replies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one validated, typed row per run and study, taken from the earliest call."""
    answers_df = replies.get_first_answers(
        load_views(spark, data_dir).input("model_replies")
    )
    return Store(spark, store_dir).table("core.typed_answers").replace(answers_df)


def reply_violations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine every reply that violates the fact schema, with its raw text, and return the reasons."""
    violations_df = replies.find_spec_violations(
        load_views(spark, data_dir).input("model_replies")
    )
    return (
        Store(spark, store_dir)
        .table("quarantine.replies")
        .replace(violations_df)
        .drop("reply")
    )


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count production facts and failed calls per extraction path. The path is null if the text is unknown."""
    views = load_views(spark, data_dir)
    paths_df = extraction.build_prompt(views.criteria()).selectExpr(
        KEY, "extraction_path"
    )
    return extraction.extraction_health(views.facts().join(paths_df, KEY, "left"))


def failure_streaks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rarity: float = 0.01,
) -> DataFrame:
    """Write each streak of unanswered calls, the studies lost to it, and whether its length is statistically significant."""
    streaks_df = outages.failure_streaks(
        load_views(spark, data_dir).input("model_replies"), rarity
    )
    return Store(spark, store_dir).table("monitor.failure_streaks").replace(streaks_df)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether the extraction is complete: studies, criteria, facts and labels, and their gaps."""
    views = load_views(spark, data_dir)
    return checks.reconcile_counts(
        views.studies("criteria_text"),
        views.calls(),
        views.labels(),
        views.calls(REFINED_EVAL_RUN),
    )


def repeat_call_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the model's answer changes across repeated calls for the same study."""
    return replies.answer_drift(load_views(spark, data_dir).input("model_replies"))


def token_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's billed tokens with the estimate, and report the cost of its unnecessary calls."""
    views = load_views(spark, data_dir)
    return costs.spend_report(views.input("model_replies"), views.texts())


def learn_token_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress billed prompt tokens on text length, and compare the fit with the four-characters-per-token heuristic."""
    views = load_views(spark, data_dir)
    return costs.fit_token_cost(views.input("model_replies"), views.texts())
