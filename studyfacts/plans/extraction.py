"""Jobs that extract facts with a model, reusing stored responses to avoid duplicate paid calls."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from studyfacts.clients import KEYWORD_STUB_MODEL, ModelConfig
from studyfacts.functions.sql import literal
from studyfacts.operators import (
    chunks,
    costs,
    examples,
    extraction,
    loads,
    rows,
    sampling,
    sections,
)
from studyfacts.operators.documents import extract_study_fields
from studyfacts.plans import stages
from studyfacts.plans.views import Views, load_views
from studyfacts.preset import FACTS, HBA1C_DIRECTION, KEY
from studyfacts.scratch import checkpoint, materialize_in_batches
from studyfacts.session import resolve_model, get_configured_model, small_arrow_batches
from studyfacts.sources.store import Store, Table
from studyfacts.spec import Fact, FactSpec

log = logging.getLogger(__name__)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each study's prompt from its two sections, falling back to the full text for irregular layouts."""
    prompts = extraction.build_prompt(load_views(spark, data_dir).criteria())
    return prompts.selectExpr(KEY, "extraction_path", "criteria_block", "prompt")


def estimate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate token usage for the full corpus and for the pending studies, without calling the model."""
    views = load_views(spark, data_dir)
    return costs.estimate_tokens(views.criteria(), done=views.calls())


def plan_pending_extractions(
    spark: SparkSession, data_dir: str, budget: int = 5000
) -> DataFrame:
    """Group the studies that have no production call yet into runs of about ``budget`` tokens."""
    views = load_views(spark, data_dir)
    return costs.plan_runs(views.criteria(), views.calls(), budget)


def pilot_extraction(
    spark: SparkSession,
    data_dir: str,
    model: ModelConfig | None = None,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Run the model on a random sample of cleanly split studies, and return each response with its sections."""
    sample = sampling.random_sample(
        sections.clean_rows(load_views(spark, data_dir).criteria()), size, seed
    )
    display_cols = [KEY, "inclusion_text", "exclusion_text"]
    prompts = extraction.build_prompt(sample).selectExpr(
        *display_cols, "criteria_block"
    )
    responses = checkpoint(extraction.try_extract(prompts, resolve_model(spark, model)))
    return extraction.flatten_facts(responses).selectExpr(*display_cols, "answer")


def extract_facts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
    round_size: int = stages.EXTRACTION_BATCH_SIZE,
) -> DataFrame:
    """Extract and store the facts of every study that has criteria. A failed call produces a row of nulls.

    Results are committed in batches of at most ``round_size``, and a rerun resumes after the last committed batch.
    """
    table = stages.get_or_create_facts_table(Store(spark, store_dir, data_dir))
    studies = load_views(spark, data_dir).documents()
    facts = stages.extract_incremental(
        studies, table, resolve_model(spark, model), round_size=round_size
    )
    return facts.selectExpr(KEY, *FACTS.names, "extraction_path")


def extract_with_hosted_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract and store facts using the hosted model in the session config. Raise if none is configured."""
    if not (model := get_configured_model(spark)):
        raise ValueError(
            "set spark.studyfacts.model.url and spark.studyfacts.model.name to reach a hosted model"
        )
    table = stages.get_or_create_facts_table(Store(spark, store_dir, data_dir))
    facts = stages.extract_incremental(
        load_views(spark, data_dir).documents(), table, model
    )
    return facts.selectExpr(KEY, *FACTS.names, "extraction_path", "answered_by")


def _get_upserted_texts(views: Views) -> DataFrame:
    """Return the key and ``criteria_text`` of the studies that the pending loads insert or update."""
    latest_records = loads.get_latest_records(
        checkpoint(loads.stage_lines(views.input("batch_lines")))
    )
    return checkpoint(
        extract_study_fields(latest_records.select(KEY, "payload"), "criteria_text")
    )


def extract_facts_incremental(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
) -> DataFrame:
    """Extract facts from the raw table, then from the studies in the pending loads that have no facts yet."""
    views = load_views(spark, data_dir)
    table = stages.get_or_create_facts_table(Store(spark, store_dir, data_dir))
    model = resolve_model(spark, model)
    stages.extract_incremental(views.documents(), table, model)
    # The first run verified every row that the loads don't modify, so only upserted rows can still be pending.
    facts = stages.extract_incremental(_get_upserted_texts(views), table, model)
    return facts.selectExpr(KEY, *FACTS.names, "extraction_path", "run_no")


def refresh_amended_facts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
) -> DataFrame:
    """Re-extract the studies whose criteria text changed since extraction, and return the changed fields.

    Texts come from the raw table with the pending loads applied. The result includes earlier refreshes.
    """
    views = load_views(spark, data_dir)
    store = Store(spark, store_dir, data_dir)
    model = resolve_model(spark, model)
    table = stages.get_or_create_facts_table(store)
    amendments = store.keyed("core.fact_amendments")
    stages.require_compatible_model(table, model)
    if not table.exists():
        stages.extract_incremental(views.documents(), table, model)
    facts = table.read()
    run_no = stages.get_next_run_number(table)

    texts = rows.upsert(views.studies("criteria_text"), _get_upserted_texts(views))
    digests = texts.selectExpr(KEY, f"{stages.CRITERIA_DIGEST} AS digest")
    amended = rows.filter_by_keys(
        texts, digests.join(facts, KEY).filter("digest <> criteria_digest").select(KEY)
    )
    for batch in materialize_in_batches(
        stages.criteria_of(amended), stages.EXTRACTION_BATCH_SIZE
    )[1]:
        new_facts = stages.extract_fact_rows(batch, model, run_no)
        amendments.upsert(
            extraction.changed_fields(new_facts.selectExpr(KEY, *FACTS.names), facts)
        )
        table.upsert(new_facts)
    return amendments.read()


def retry_failed_extractions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
) -> DataFrame:
    """Retry each failed extraction once. Incremental runs never retry stored failures.

    If the facts table doesn't exist, it is initialised from the logged production calls.
    """
    views = load_views(spark, data_dir)
    model = resolve_model(spark, model)
    table = stages.get_or_create_facts_table(
        Store(spark, store_dir, data_dir), logged_in=views
    )
    stages.require_compatible_model(table, model)
    has_failed = extraction.has_failed()
    failed_keys = table.read().filter(has_failed).selectExpr(KEY)
    to_retry = stages.criteria_of(rows.filter_by_keys(views.documents(), failed_keys))
    (attempts, batches), run_no = materialize_in_batches(
        to_retry, stages.EXTRACTION_BATCH_SIZE
    ), stages.get_next_run_number(table)
    for batch in batches:
        table.upsert(
            stages.extract_fact_rows(batch, model, run_no).filter(f"NOT {has_failed}")
        )
    outcome_expr = f"""if(retried,
        if({has_failed}, 'failed_again', 'recovered'),
        if({has_failed}, 'no_prompt', 'kept')) AS outcome"""
    retried = attempts.selectExpr(KEY, "true AS retried")
    return (
        table.read()
        .join(retried, KEY, "left")
        .selectExpr(KEY, *FACTS.names, outcome_expr)
    )


def backfill_new_fact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
    fact: Fact = HBA1C_DIRECTION,
    where: str = "hba1c_threshold IS NOT NULL",
    round_size: int = stages.EXTRACTION_BATCH_SIZE,
) -> DataFrame:
    """Backfill a new fact by extracting only that fact for each stored row that matches ``where``.

    Existing rows and values are preserved, and columns are added for the fact, its outcome and the model name.
    ``outcome`` is ``answered`` (even if the value is null), ``failed`` or ``not_asked``; later runs process only
    ``not_asked`` rows. If the facts table doesn't exist, it is initialised from the logged production calls.
    """
    views = load_views(spark, data_dir)
    model = resolve_model(spark, model)
    table = stages.get_or_create_facts_table(
        Store(spark, store_dir, data_dir), logged_in=views
    )
    spec = FactSpec(FACTS.instruction, (fact,))
    outcome_col = f"{fact.name}_outcome"
    answered_by_col = f"{fact.name}_answered_by"
    stages.require_compatible_model(table, model, answered_by_col)
    pending = table.read().filter(where)
    if outcome_col in pending.columns:
        pending = pending.filter(f"{outcome_col} IS NULL")
    elif fact.name.lower() in map(str.lower, pending.columns):
        raise ValueError(f"the facts table has a column {fact.name} already")

    prompts = extraction.build_prompt(
        stages.criteria_of(rows.filter_by_keys(views.documents(), pending.select(KEY))),
        spec,
    )
    for batch in materialize_in_batches(
        prompts.select(KEY, "criteria_block"), round_size
    )[1]:
        responses = extraction.flatten_facts(
            checkpoint(extraction.try_extract(batch, model, spec)), spec
        ).selectExpr(
            KEY,
            fact.name,
            f"if(answer IS NULL, 'failed', 'answered') AS {outcome_col}",
            f"{literal(model.name)} AS {answered_by_col}",
        )
        table.upsert(
            table.lookup(batch.select(KEY))
            .drop(fact.name, outcome_col, answered_by_col)
            .join(responses, KEY)
        )
    return table.read().selectExpr(
        KEY, *FACTS.names, fact.name, f"coalesce({outcome_col}, 'not_asked') AS outcome"
    )


def extract_with_examples(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
    size: int = 3,
    round_size: int = stages.EXTRACTION_BATCH_SIZE,
) -> DataFrame:
    """Extract facts for pending studies, using up to ``size`` similar labelled studies as few-shot examples.

    Results are stored with their prompts and examples, separately from the production facts, so the two prompting
    strategies can be distinguished. Studies that already have a row in that table are skipped.
    """
    views = load_views(spark, data_dir)
    model = resolve_model(spark, model)
    table = Store(spark, store_dir, data_dir).keyed("core.facts_with_examples")
    stages.require_compatible_model(table, model)
    logged_keys = views.calls().select(KEY)
    processed = (
        logged_keys.union(table.read_or_empty(like=logged_keys).select(KEY))
        .distinct()
        .selectExpr(KEY, "true AS is_done")
    )
    study_status = processed.join(
        examples.build_example_answers(views.labels()), KEY, "full"
    )
    criteria = sections.split_strict(views.texts().join(study_status, KEY, "left"))
    prompts = examples.with_few_shot_examples(
        criteria.selectExpr("*", "is_done IS NULL AS needs_examples"), size
    )

    prompt_expr = f"concat({literal(FACTS.instruction)}, criteria_block) AS prompt"
    audit_exprs = (
        f"{extraction.UTC_NOW} AS extracted_at",
        f"{literal(model.name)} AS answered_by",
    )
    for batch in materialize_in_batches(prompts, round_size)[1]:
        with small_arrow_batches(spark):
            responses = checkpoint(
                extraction.try_extract(batch.selectExpr("*", prompt_expr), model)
            )
        table.append(
            extraction.flatten_facts(responses).selectExpr(
                "* EXCEPT (answer)", *audit_exprs
            )
        )
    return table.read().drop("extracted_at", "answered_by")


def extract_shared_prompts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
) -> DataFrame:
    """Deduplicate prompts by digest, call the model once per prompt, and join the responses back to the studies."""
    table = Store(spark, store_dir).table("core.prompt_answers")
    model = resolve_model(spark, model)
    stages.require_compatible_model(table, model)
    blocks = extraction.with_block_digest(load_views(spark, data_dir).criteria())
    pending = (
        rows.get_pending_rows(blocks, table.read(), ["digest"])
        if table.exists()
        else blocks
    )
    for prompts in materialize_in_batches(
        pending.drop(KEY).dropDuplicates(["digest"]), stages.EXTRACTION_BATCH_SIZE
    )[1]:
        responses = extraction.flatten_facts(extraction.try_extract(prompts, model))
        table.append(responses.selectExpr("*", f"{literal(model.name)} AS answered_by"))
    return extraction.join_answers_by_digest(
        blocks, table.read().drop("answer", "answered_by")
    )


def extract_in_batches(
    texts: DataFrame,
    facts_table: Table,
    model: ModelConfig,
    rounds: int,
    before_commit: Callable[[int], None] = lambda round_no: None,
) -> None:
    """Extract facts from the pending texts in key order, committing each batch atomically.

    The batch size is the total text count divided by ``rounds``. Progress is read only from ``facts_table``, so an
    interruption loses at most the in-flight batch. ``before_commit`` may raise to abort a batch.
    """
    stages.require_compatible_model(facts_table, model)
    batch_size = max(1, math.ceil(texts.count() / rounds))
    pending = (
        rows.get_pending_rows(texts, facts_table.read())
        if facts_table.exists()
        else texts
    )
    for round_no, (first_key, last_key) in enumerate(
        chunks.compute_key_ranges(pending, batch_size),
        stages.get_next_run_number(facts_table),
    ):
        batch = sections.split_strict(
            pending.filter(
                f"{KEY} BETWEEN {literal(first_key)} AND {literal(last_key)}"
            )
        )
        facts_table.append(
            stages.extract_fact_rows(batch, model, round_no),
            audit=lambda _: before_commit(round_no),
        )
        log.info("stored extraction round %d, up to %s", round_no, last_key)


def resume_extraction(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
    rounds: int = 4,
    stop_in_round: int | None = None,
) -> DataFrame:
    """Test crash recovery by interrupting a batched extraction once and then resuming it.

    The failure is injected at the worst point: after the batch's files are written but before they are committed.
    That batch's model calls are repeated, so unless ``stop_in_round`` is set, only a run with the free stub
    model is interrupted, in round 3.
    """
    store = Store(spark, store_dir, data_dir)
    model = resolve_model(spark, model)
    if stop_in_round is None and model is KEYWORD_STUB_MODEL:
        stop_in_round = 3
    texts = checkpoint(load_views(spark, data_dir).texts())

    def inject_failure(round_no: int) -> None:
        if round_no == stop_in_round:
            raise InterruptedError(f"stopped in round {round_no}")

    with suppress(InterruptedError):
        extract_in_batches(
            texts,
            stages.get_or_create_facts_table(store),
            model,
            rounds,
            inject_failure,
        )
    table = stages.get_or_create_facts_table(store)
    extract_in_batches(texts, table, model, rounds)
    facts = (
        table.read()
        if table.exists()
        else stages.extract_fact_rows(
            sections.split_strict(texts.limit(0)), model, run_no=1
        )
    )
    return facts.selectExpr(KEY, "run_no AS round_no", *FACTS.names, "extraction_path")
