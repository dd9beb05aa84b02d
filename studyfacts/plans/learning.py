"""Jobs that train lightweight models on existing labels and stored model responses.

A quarter of the studies is held out by key hash, so the split is stable as the corpus grows. Each job saves its
model in the ``models`` layer, predicts from the saved model, and stores its held-out metrics alongside it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions import sql
from studyfacts.functions.sql import to_columns, literal
from studyfacts.functions.text import lines
from studyfacts.operators import (
    checks,
    classifier,
    failure_modes,
    labels,
    scoring,
    similarity,
)
from studyfacts.plans.views import Views, load_views
from studyfacts.preset import FACTS, KEY
from studyfacts.scratch import checkpoint
from studyfacts.sources.store import Store

log = logging.getLogger(__name__)

HELD_OUT_EXPR = f"right(md5({KEY}), 1) < '4' AS held_out"

# Minimum BMI thresholds that each get their own class label.
CLINICAL_BMI_FLOORS = (25, 27, 30, 35)


def _texts_with_holdout_flag(views: Views) -> DataFrame:
    return views.texts().selectExpr(KEY, HELD_OUT_EXPR, "criteria_text AS text")


def _train_and_save(
    store: Store, name: str, examples: DataFrame, targets: Sequence[str], **fit_kwargs
) -> DataFrame:
    """Fit a model on the training split, save it, and return the saved model."""
    model = classifier.fit(examples.filter("NOT held_out"), targets, **fit_kwargs)
    return store.table(f"models.{name}").replace(model)


def _save_and_log_metrics(store: Store, name: str, metrics: DataFrame) -> None:
    for row in store.table(f"models.{name}_quality").replace(metrics).collect():
        log.info("%s on held-out studies: %s", name, row.asDict())


def _held_out_accuracy(
    predictions: DataFrame, group_col: str, is_correct_expr: str
) -> DataFrame:
    """Compute held-out accuracy grouped by ``group_col``, ignoring rows where ``is_correct_expr`` is null."""
    counts = (
        predictions.filter(f"held_out AND ({is_correct_expr}) IS NOT NULL")
        .groupBy(group_col)
        .agg(
            *to_columns(
                "count(*) AS compared", f"count_if({is_correct_expr}) AS correct"
            )
        )
    )
    return scoring.with_accuracy(counts, "compared")


def learn_fact_flags(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the manual labels, and predict the boolean facts for every text without LLM calls."""
    views = load_views(spark, data_dir)
    store = Store(spark, store_dir)
    flag_labels = labels.get_first_labels(views.labels()).selectExpr(KEY, *FACTS.flags)
    studies = checkpoint(_texts_with_holdout_flag(views).join(flag_labels, KEY, "left"))

    scored = checkpoint(
        classifier.score(
            studies, _train_and_save(store, "fact_flags", studies, FACTS.flags)
        )
    )
    correctness_expr = sql.rows(
        sql.struct(flag=literal(name), is_right=f"{name} = (score_{name} > 0.5)")
        for name in FACTS.flags
    )
    _save_and_log_metrics(
        store,
        "fact_flags",
        _held_out_accuracy(
            scored.selectExpr("held_out", correctness_expr), "flag", "is_right"
        ),
    )
    return scored.selectExpr(
        KEY, "held_out", *(f"score_{name} > 0.5 AS {name}" for name in FACTS.flags)
    )


def learn_bmi_floor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train on the extracted facts to predict each study's minimum BMI class, including for pending studies."""
    views = load_views(spark, data_dir)
    store = Store(spark, store_dir)
    classes = ["none", *map(str, CLINICAL_BMI_FLOORS), "other"]
    floor_class_expr = f"""CASE
        WHEN min_bmi IS NULL THEN 'none'
        WHEN min_bmi IN {CLINICAL_BMI_FLOORS} THEN string(int(min_bmi))
        ELSE 'other' END"""
    class_labels = (
        views.facts()
        .filter("valid")
        .selectExpr(KEY, f"{floor_class_expr} AS known_class")
    )
    studies = checkpoint(
        _texts_with_holdout_flag(views).join(class_labels, KEY, "left")
    )

    examples = studies.selectExpr(
        "*", *(f"known_class = '{name}' AS is_{name}" for name in classes)
    )
    model = _train_and_save(
        store, "bmi_floor", examples, [f"is_{name}" for name in classes]
    )
    scores = sql.array(f"score_is_{name}" for name in classes)
    argmax_expr = f"element_at({literal(classes)}, int(array_position({scores}, array_max({scores}))))"
    predictions = checkpoint(
        classifier.score(studies, model).selectExpr(
            KEY, "held_out", "known_class", f"{argmax_expr} AS predicted_class"
        )
    )
    _save_and_log_metrics(
        store,
        "bmi_floor",
        _held_out_accuracy(predictions, "known_class", "predicted_class = known_class"),
    )
    return predictions


def learn_review_priority(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score each valid extraction by its ``risk`` of being wrong, to prioritise manual review."""
    views = load_views(spark, data_dir)
    store = Store(spark, store_dir)
    facts = checkpoint(views.facts().filter("valid"))
    any_error = sql.any_of(
        f"{failure_modes.error_kind_expr(fact)} IS NOT NULL" for fact in FACTS.facts
    )
    error_labels = scoring.join_labels_to_predictions(
        labels.get_first_labels(views.labels()), facts
    ).selectExpr(KEY, f"{any_error} AS known_wrong")
    studies = failure_modes.with_review_text(facts, views.texts()).join(
        error_labels, KEY, "left"
    )
    studies = checkpoint(studies.selectExpr(KEY, HELD_OUT_EXPR, "known_wrong", "text"))

    model = _train_and_save(
        store, "review_priority", studies, ["known_wrong"], penalty=25
    )
    risk_scores = checkpoint(
        classifier.score(studies, model).selectExpr(
            KEY,
            "held_out",
            "known_wrong",
            f"{classifier.sigmoid_expr('score_known_wrong')} AS risk",
        )
    )
    metrics = classifier.compute_auc(
        risk_scores.filter("held_out"), "risk", "known_wrong"
    )
    _save_and_log_metrics(store, "review_priority", metrics)
    return risk_scores


def learn_section_tagger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train an inclusion/exclusion line classifier on cleanly split studies, and tag held-out and irregular ones."""
    store = Store(spark, store_dir)
    sections_expr = sql.rows(
        [
            sql.struct(origin="'inclusion'", text="inclusion_text"),
            sql.struct(origin="'exclusion'", text="exclusion_text"),
            sql.struct(
                origin="'irregular'", text="if(needs_llm_split, criteria_text, NULL)"
            ),
        ]
    )
    criteria_lines = (
        checkpoint(
            load_views(spark, data_dir)
            .criteria()
            .selectExpr(KEY, HELD_OUT_EXPR, sections_expr)
        )
        .selectExpr("*", f"posexplode({lines('text')}) AS (before, line)")
        .filter("line RLIKE '[A-Za-z]'")
        .selectExpr(KEY, "origin", "before + 1 AS line_no", "held_out", "line")
    )
    inference_filter = "held_out OR origin = 'irregular'"
    training_lines = (
        criteria_lines.filter(f"NOT ({inference_filter})")
        .groupBy(
            *to_columns("held_out", "line AS text", "origin = 'exclusion' AS excludes")
        )
        .agg(*to_columns("count(*) AS repeats"))
    )
    model = _train_and_save(
        store, "section_tagger", training_lines, ["excludes"], weight="repeats"
    )

    tagged = checkpoint(
        classifier.score(
            criteria_lines.filter(inference_filter).selectExpr("*", "line AS text"),
            model,
        ).selectExpr(
            *criteria_lines.columns,
            "if(score_excludes > 0.5, 'exclusion', 'inclusion') AS predicted",
        )
    )
    eval_lines = tagged.filter("origin <> 'irregular'")
    _save_and_log_metrics(
        store,
        "section_tagger",
        _held_out_accuracy(eval_lines, "origin", "predicted = origin"),
    )
    return tagged


def few_shot_examples(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Find similar labelled studies to use as few-shot examples for each pending study."""
    views = load_views(spark, data_dir)
    row_counts = checks.count_rows_per_key(
        calls=views.calls(), label_rows=views.labels()
    )
    texts = (
        views.texts()
        .join(row_counts, KEY, "left")
        .selectExpr(
            KEY,
            "criteria_text AS text",
            "coalesce(calls, 0) = 0 AS needs_examples",
            "coalesce(label_rows, 0) > 0 AS is_example",
        )
    )
    return similarity.find_nearest_examples(texts, size)
