"""Evaluation jobs: freeze a sample, collect blind manual labels, generate predictions, and score them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from studyfacts.clients import RULE_BASED_MODEL, ModelConfig
from studyfacts.functions.sql import any_of
from studyfacts.operators import (
    examples,
    extraction,
    labels,
    sampling,
    scoring,
    sections,
)
from studyfacts.operators.corpus import IMPLAUSIBILITY_RULES
from studyfacts.operators.rows import get_pending_rows, filter_by_keys
from studyfacts.plans import stages
from studyfacts.plans.views import LABELS_TABLE, PREDICTIONS_TABLE, load_views
from studyfacts.preset import FACTS, KEY
from studyfacts.scratch import checkpoint
from studyfacts.session import resolve_model, small_arrow_batches
from studyfacts.sources import sheets
from studyfacts.sources.store import Store

log = logging.getLogger(__name__)

SAMPLE_SIZE = 30


def freeze_eval_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Store a reproducible sample of cleanly split studies, so it stays fixed as new studies arrive."""
    candidates = sections.clean_rows(load_views(spark, data_dir).criteria("title"))
    selected = sampling.hash_sample(
        candidates.selectExpr(KEY, "title", "inclusion_text", "exclusion_text"), size
    )
    sample = Store(spark, store_dir).table("eval.eval_sample").replace(selected)
    row_count = sample.count()
    log.log(
        logging.INFO if row_count == size else logging.WARNING,
        "sampled %d of %d studies",
        row_count,
        size,
    )
    return sample


def _get_or_create_sample(
    spark: SparkSession, data_dir: str, store: Store
) -> DataFrame:
    """Return the stored evaluation sample, creating it if it doesn't exist."""
    table = store.table("eval.eval_sample")
    return (
        table.read()
        if table.exists()
        else freeze_eval_sample(spark, data_dir, store.root)
    )


def stratified_eval_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Store a weighted, stratified sample of ``size`` unlabelled studies per layout and study type."""
    views = load_views(spark, data_dir)
    strata = ["split_method", "study_type"]
    studies = sections.split_lenient(views.texts("study_type")).selectExpr(KEY, *strata)
    unlabelled = get_pending_rows(studies, views.labels().selectExpr(KEY).distinct())
    sample = sampling.stratified_sample(unlabelled, strata, size)
    return Store(spark, store_dir).table("eval.stratified_sample").replace(sample)


def export_label_template(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the frozen sample as one CSV sheet with blank fact cells, then read it back and return it."""
    store = Store(spark, store_dir)
    sample = _get_or_create_sample(spark, data_dir, store)
    folder = store.new_folder("eval.templates")
    sheets.write_label_template(sample, folder)
    log.info("the sheet to label is in %s", folder)
    return sheets.read_sheets(spark, folder, [*sample.columns, *FACTS.names]).drop(
        "sheet_name"
    )


def load_label_folder(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored labels with those from the completed CSV sheets in ``data_dir``.

    Unparseable cells are first written to ``eval.label_problems`` with their sheet name and key.
    """
    store = Store(spark, store_dir)
    raw_labels = sheets.read_sheets(spark, data_dir, [KEY, *FACTS.names])
    report = store.table("eval.label_problems")
    num_rejected_sheets, num_warned_studies = (
        report.replace(labels.find_invalid_labels(raw_labels))
        .selectExpr(
            "count(DISTINCT sheet_name) FILTER (WHERE severity = 'error')",
            f"count(DISTINCT {KEY}) FILTER (WHERE severity = 'warning')",
        )
        .collect()[0]
    )
    if num_rejected_sheets or num_warned_studies:
        log.warning(
            "%d sheets rejected, %d studies with unreadable flags: see %s",
            num_rejected_sheets,
            num_warned_studies,
            report.path,
        )
    stored_labels = store.table(LABELS_TABLE).replace(labels.parse_labels(raw_labels))
    log.info("loaded %d label rows", stored_labels.count())
    return stored_labels


def load_labels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage the manual labels as CSV, validate their cells, and store the typed labels."""
    store = Store(spark, store_dir)
    folder = store.new_folder("eval.sheets")
    sheets.write_sheets(load_views(spark, data_dir).input("hand_labels"), folder)
    return load_label_folder(spark, folder, store.root)


def invalid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid label cells, reporting invalid numbers as errors and invalid flags as warnings."""
    return labels.find_invalid_labels(load_views(spark, data_dir).input("hand_labels"))


def predict_eval_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
) -> DataFrame:
    """Run the model on the frozen sample, and store raw and typed responses so scoring needs no further calls."""
    store = Store(spark, store_dir)
    sample = _get_or_create_sample(spark, data_dir, store).selectExpr(
        "*", "false AS needs_llm_split", "string(NULL) AS criteria_text"
    )
    prompts = extraction.build_prompt(sample).selectExpr(KEY, "criteria_block")
    responses = store.table("eval.eval_predictions").replace(
        extraction.try_extract(prompts, resolve_model(spark, model))
    )
    return store.table(PREDICTIONS_TABLE).replace(extraction.flatten_facts(responses))


def evaluate_extraction(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
) -> DataFrame:
    """Run the full evaluation, store the disagreements, and return per-fact and ``overall`` accuracy."""
    store = Store(spark, store_dir)
    ground_truth = load_labels(spark, data_dir, store.root)
    predictions = predict_eval_sample(spark, data_dir, store.root, model)

    pairs = scoring.join_labels_to_predictions(ground_truth, predictions)
    store.table("eval.disagreements").replace(scoring.disagreements(pairs))
    if unlabelled := get_pending_rows(predictions.selectExpr(KEY), pairs).collect():
        log.warning(
            "sampled, but without a label: %s",
            ", ".join(sorted(key for (key,) in unlabelled)),
        )

    metric_cols = ["correct", "accuracy_pct"]
    per_fact = scoring.field_accuracy(pairs).selectExpr(
        "field", "pairs AS compared", *metric_cols
    )
    return per_fact.union(
        scoring.overall_accuracy(pairs).selectExpr(
            "'overall'", "total_fields", *metric_cols
        )
    )


def compare_candidate_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig = RULE_BASED_MODEL,
) -> DataFrame:
    """Run a candidate model on every labelled study, and count its fixes and regressions relative to production.

    The default candidate is the free rule-based baseline, which shows how much the paid calls improve accuracy.
    """
    views = load_views(spark, data_dir)
    labelled = filter_by_keys(
        views.documents(), views.labels().selectExpr(KEY).distinct()
    )
    predictions = extraction.extract(stages.criteria_of(labelled), model)
    candidate_facts = (
        Store(spark, store_dir).table("eval.candidate_facts").replace(predictions)
    )
    return scoring.compare_runs(
        views.labels(), views.facts(), candidate_facts
    ).withColumnsRenamed(
        {"first_correct": "production_correct", "refined_correct": "candidate_correct"}
    )


def compare_example_prompts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
    size: int = 3,
) -> DataFrame:
    """Compare zero-shot and few-shot prompts on every labelled study, counting few-shot fixes and regressions.

    This shows whether the longer prompts of ``extract_with_examples`` justify their cost. A study's examples come
    from other labelled studies, so its own labels never leak into its prompt.
    """
    views = load_views(spark, data_dir)
    store = Store(spark, store_dir)
    model = resolve_model(spark, model)
    ground_truth = checkpoint(views.labels())
    labelled = checkpoint(
        stages.criteria_of(
            filter_by_keys(views.documents(), ground_truth.select(KEY).distinct())
        )
    )
    zero_shot_facts = store.table("eval.plain_facts").replace(
        extraction.extract(labelled, model)
    )

    few_shot_inputs = labelled.join(
        examples.build_example_answers(ground_truth), KEY, "left"
    ).selectExpr("*", "true AS needs_examples")
    responses = extraction.try_extract(
        examples.with_few_shot_examples(few_shot_inputs, size), model
    )
    with small_arrow_batches(spark):
        few_shot_facts = store.table("eval.facts_with_examples").replace(
            extraction.flatten_facts(responses)
        )
    return scoring.compare_runs(
        ground_truth, zero_shot_facts, few_shot_facts
    ).withColumnsRenamed(
        {"first_correct": "plain_correct", "refined_correct": "examples_correct"}
    )


def curated_facts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the production facts corrected by unanimous manual labels. Implausible label rows are ignored."""
    views = load_views(spark, data_dir)
    plausible_labels = views.labels().filter(
        f"{any_of(IMPLAUSIBILITY_RULES.values())} IS NOT TRUE"
    )
    return (
        Store(spark, store_dir)
        .table("core.curated_facts")
        .replace(labels.apply_label_corrections(views.facts(), plausible_labels))
    )
