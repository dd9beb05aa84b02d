"""Jobs that evaluate logged answers against manual labels and analyze the errors. No model is called."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions.sql import literal
from studyfacts.operators import agreement, failure_modes, labels, replies, scoring
from studyfacts.plans.views import load_views
from studyfacts.preset import (
    FACTS,
    FIRST_EVAL_RUN,
    KEY,
    PRODUCTION_RUN,
    REFINED_EVAL_RUN,
)


def _load_label_prediction_pairs(
    spark: SparkSession, data_dir: str, run: str
) -> DataFrame:
    views = load_views(spark, data_dir)
    return scoring.join_labels_to_predictions(views.labels(), views.facts(run))


def field_accuracy(
    spark: SparkSession, data_dir: str, run: str = REFINED_EVAL_RUN
) -> DataFrame:
    """Compute a run's accuracy per fact. Numbers less than 0.01 apart count as equal."""
    return scoring.field_accuracy(_load_label_prediction_pairs(spark, data_dir, run))


def overall_accuracy(
    spark: SparkSession, data_dir: str, run: str = REFINED_EVAL_RUN
) -> DataFrame:
    """Compute a run's exact-match accuracy across all facts."""
    return scoring.overall_accuracy(_load_label_prediction_pairs(spark, data_dir, run))


def label_disagreements(
    spark: SparkSession, data_dir: str, run: str = REFINED_EVAL_RUN
) -> DataFrame:
    """List every label value that differs from the run's prediction."""
    return scoring.disagreements(_load_label_prediction_pairs(spark, data_dir, run))


def accuracy_confidence_intervals(
    spark: SparkSession, data_dir: str, run: str = REFINED_EVAL_RUN, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each accuracy, to distinguish improvements from noise."""
    return agreement.bootstrap_accuracy_intervals(
        _load_label_prediction_pairs(spark, data_dir, run), seed=seed
    )


def compare_prompt_versions(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_EVAL_RUN,
    refined: str = REFINED_EVAL_RUN,
) -> DataFrame:
    """Count the fixes and regressions caused by a prompt change, per fact."""
    views = load_views(spark, data_dir)
    return scoring.compare_runs(
        views.labels(), views.facts(first), views.facts(refined)
    )


def flag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall per run and flag."""
    views = load_views(spark, data_dir)
    pairs_df = scoring.join_labels_to_predictions(
        views.labels(), replies.get_first_answers(views.input("model_replies"))
    )
    return scoring.flag_confusion(pairs_df, by=["run_name"])


def accuracy_by_failure_mode(
    spark: SparkSession, data_dir: str, run: str = PRODUCTION_RUN
) -> DataFrame:
    """Compute a run's accuracy on clean texts, irregular texts, and texts with each known difficult wording."""
    views = load_views(spark, data_dir)
    return scoring.accuracy_by_slice(views.labels(), views.facts(run), views.criteria())


def discover_failure_modes(
    spark: SparkSession, data_dir: str, run: str = PRODUCTION_RUN
) -> DataFrame:
    """Group a run's errors by the line that misled the model, to show which fact descriptions need improving.

    Only the first label row of each study is used. Failed calls are excluded, as outages are unrelated to wording.
    """
    views = load_views(spark, data_dir)
    pairs_df = scoring.join_labels_to_predictions(
        labels.get_first_labels(views.labels()), views.facts(run).filter("valid")
    )
    # Force a sort-merge join: Spark decides to broadcast by compressed file size, which badly underestimates texts.
    return failure_modes.group_errors_by_wording(
        pairs_df.join(views.texts().hint("merge"), KEY)
    )


def labeler_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-annotator agreement, which is an upper bound on measurable accuracy."""
    return agreement.labeler_agreement(load_views(spark, data_dir).labels())


def label_consensus(
    spark: SparkSession, data_dir: str, run: str = PRODUCTION_RUN
) -> DataFrame:
    """Estimate the reliability of each labeler and the model, without treating any of them as ground truth."""
    views = load_views(spark, data_dir)
    labeler_votes_df = views.labels().selectExpr(
        "'labeler' AS kind", "labeler AS voter", KEY, *FACTS.flags
    )
    model_votes_df = views.facts(run).selectExpr(
        "'model' AS kind", f"{literal(run)} AS voter", KEY, *FACTS.flags
    )
    return agreement.estimate_voter_reliability(
        labeler_votes_df.unionByName(model_votes_df)
    )
