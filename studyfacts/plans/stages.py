"""Shared pipeline stages that write to the store. Each is safe to rerun after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from studyfacts.clients import KEYWORD_STUB_MODEL, ModelConfig
from studyfacts.functions.sql import literal
from studyfacts.functions.text import digest
from studyfacts.operators import checks, loads, pages, replies
from studyfacts.operators.documents import extract_study_fields, with_document
from studyfacts.operators.extraction import extract
from studyfacts.operators.rows import observe_metrics, get_pending_rows, filter_by_keys
from studyfacts.operators.sections import ROUTING_ERROR_AGGS, split_strict
from studyfacts.plans.views import (
    CRITERIA_TABLE,
    FACTS_TABLE,
    RAW_TABLE,
    TRIALS_TABLE,
    Views,
    with_parsed_payload,
)
from studyfacts.preset import FACTS, KEY, STUDY_FIELDS
from studyfacts.scratch import checkpoint, materialize_in_batches
from studyfacts.sources import batches
from studyfacts.sources.inputs import create_empty_input
from studyfacts.sources.store import Store, Table

log = logging.getLogger(__name__)

# Stored with each facts row to detect whether the study's text has changed since extraction.
CRITERIA_DIGEST = digest("criteria_text")

# Maximum model calls per batch, which limits how many responses a failed extraction can lose.
EXTRACTION_BATCH_SIZE = 1_000_000


class LoadStats(NamedTuple):
    """Counts of loads ``applied`` and ``aborted``, and of studies ``inserted`` and ``updated``."""

    applied: int
    aborted: int
    inserted: int
    updated: int


def get_or_create_raw_table(store: Store, initial: DataFrame | None = None) -> Table:
    """Return the raw table, seeding it from ``initial`` if it doesn't exist yet.

    The table stores each original ``payload`` alongside its parsed form in the variant column ``document``.
    """
    table = store.keyed(RAW_TABLE, derive=with_document)
    if initial is not None and not table.exists():
        table.replace(initial, audit=checks.require_unique_keys)
    return table


def merge_raw(rows: DataFrame, raw: Table, tag: str = "") -> tuple[int, int]:
    """Upsert one row per study into the raw table and return the inserted and updated counts."""
    return raw.upsert(rows, tag=tag, audit=checks.require_unique_keys)


def get_or_create_facts_table(store: Store, logged_in: Views | None = None) -> Table:
    """Return the facts table, seeding it from the production call log in ``logged_in`` if it doesn't exist yet."""
    table = store.keyed(FACTS_TABLE)
    if logged_in is not None and not table.exists():
        table.replace(
            _build_fact_rows_from_log(
                replies.get_first_answers(logged_in.calls()), logged_in.texts()
            )
        )
    return table


def publish_batches(
    saved_pages: DataFrame, store: Store, cap: int | None = None
) -> DataFrame:
    """Write each fetch as a batch of up to ``cap`` records, then read the lines back as a single load."""
    parsed_pages = checkpoint(pages.parse_pages(saved_pages))
    new_records, observation = observe_metrics(
        pages.select_new_records(parsed_pages, cap),
        "count(position) AS written",
        "sum(seen) AS seen",
    )
    folder = store.new_folder("raw.batches")
    batches.write_batches(
        pages.build_keyed_records(parsed_pages, checkpoint(new_records)), folder
    )
    written_count = observation.get["written"]
    seen_count = observation.get["seen"]
    log.info(
        "wrote %d records to %s; skipped %d keyless or repeated",
        written_count,
        folder,
        seen_count - written_count,
    )
    if not written_count:
        return create_empty_input(store.spark, "batch_lines")
    return batches.read_batches(store.spark, folder)


def apply_loads(lines: DataFrame, raw: Table) -> LoadStats:
    """Merge the valid loads in ``lines`` into ``raw`` in a single write, reading ``lines`` only once.

    All counts are collected while the rows are staged and merged, so they trigger no extra Spark jobs.
    """
    staged_df, observation = observe_metrics(
        loads.stage_lines(lines), *loads.STAGING_COUNT_AGGS
    )
    staged_df = checkpoint(staged_df)
    metrics = observation.get
    applied_count = len(metrics["sound_loads"])
    aborted_loads = set(metrics["loads"]) - set(metrics["sound_loads"])
    inserted, updated = (
        merge_raw(loads.get_latest_records(staged_df), raw) if applied_count else (0, 0)
    )
    log.info("landed %d lines with %d records", metrics["lines"], metrics["records"])
    log.info(
        "applied %d loads: %d inserted, %d updated", applied_count, inserted, updated
    )
    if aborted_loads:
        log.warning(
            "aborted %d loads since %s: a malformed line, or no batch file",
            len(aborted_loads),
            min(aborted_loads),
        )
    return LoadStats(applied_count, len(aborted_loads), inserted, updated)


def flatten_trials(raw: DataFrame) -> DataFrame:
    return extract_study_fields(raw).selectExpr(
        KEY, *STUDY_FIELDS, "source_batch", "ingested_at"
    )


def criteria_of(studies: DataFrame) -> DataFrame:
    """Apply the strict section split to ``criteria_text``, first extracting it from raw rows if needed."""
    texts = (
        studies
        if "criteria_text" in studies.columns
        else extract_study_fields(studies, "criteria_text")
    )
    return split_strict(texts.selectExpr(KEY, "criteria_text"))


def store_trials(raw: DataFrame, store: Store, raw_version: str) -> DataFrame:
    """Overwrite the trials table with the flattened raw rows."""
    return store.keyed(TRIALS_TABLE).replace(flatten_trials(raw), basis=raw_version)


def store_criteria(trials: DataFrame, store: Store, raw_version: str) -> DataFrame:
    """Overwrite the criteria table with the strict section split, unless its routing flags fail validation."""
    return store.keyed(CRITERIA_TABLE).replace(
        criteria_of(trials), faults=ROUTING_ERROR_AGGS, basis=raw_version
    )


def refresh_study_tables(store: Store) -> tuple[DataFrame, DataFrame]:
    """Return the stored trials and criteria, rebuilding each if it is stale relative to the raw table."""
    raw, trials, criteria = map(store.table, (RAW_TABLE, TRIALS_TABLE, CRITERIA_TABLE))
    if not trials.is_based_on(raw):
        store_trials(with_parsed_payload(raw.read()), store, raw.version())
    if not criteria.is_based_on(raw):
        store_criteria(trials.read(), store, raw.version())
    return trials.read(), criteria.read()


def require_compatible_model(
    answers: Table, model: ModelConfig, column: str = "answered_by"
) -> None:
    """Raise if ``model`` would mix stub and real answers, as stub answers would look real and block real calls."""
    if not answers.exists() or column not in (stored_df := answers.read()).columns:
        return
    is_incompatible = f"({column} = {literal(KEYWORD_STUB_MODEL.name)}) != {model.name == KEYWORD_STUB_MODEL.name}"
    if conflicting_row := stored_df.filter(is_incompatible).select(column).first():
        raise checks.IntegrityError(
            f"{answers.path} holds answers by {conflicting_row[0]}; use another store for those by {model.name}"
        )


def get_next_run_number(facts: Table) -> int:
    """Return the next extraction run number for ``facts``, starting at 1."""
    if not facts.exists():
        return 1
    return facts.read().selectExpr("coalesce(max(run_no), 0) + 1").first()[0]


def extract_fact_rows(
    criteria: DataFrame, model: ModelConfig, run_no: int
) -> DataFrame:
    """Call the model eagerly and return rows for the facts table."""
    return _extract_and_persist_answers(_select_prompt_inputs(criteria), model, run_no)


def _select_prompt_inputs(criteria: DataFrame) -> DataFrame:
    """Select only the columns needed for each study's prompt, plus the digest of its text."""
    full_text_expr = "if(needs_llm_split, criteria_text, NULL) AS criteria_text"
    section_columns = "needs_llm_split", "inclusion_text", "exclusion_text"
    return criteria.selectExpr(
        KEY, f"{CRITERIA_DIGEST} AS criteria_digest", *section_columns, full_text_expr
    )


def _extract_and_persist_answers(
    prompt_inputs: DataFrame, model: ModelConfig, run_no: int
) -> DataFrame:
    """Call the model and checkpoint its answers before any shuffle, so that they survive executor loss."""
    answers = extract(prompt_inputs, model, keep=(KEY, "criteria_digest"))
    return checkpoint(
        answers.selectExpr(
            "*", f"{literal(model.name)} AS answered_by", f"{run_no:d} AS run_no"
        )
    )


def _build_fact_rows_from_log(answers: DataFrame, texts: DataFrame) -> DataFrame:
    """Build facts table rows from the call log. The log omits the text sent, so the current text is assumed."""
    digests = texts.selectExpr(KEY, f"{CRITERIA_DIGEST} AS criteria_digest")
    return answers.join(digests, KEY, "left").selectExpr(
        KEY,
        "criteria_digest",
        *FACTS.names,
        "string(NULL) AS extraction_path",
        "called_at AS extracted_at",
        "string(NULL) AS answered_by",
        "1 AS run_no",
    )


def extract_incremental(
    studies: DataFrame,
    facts: Table,
    model: ModelConfig,
    to_criteria: Callable[[DataFrame], DataFrame] = criteria_of,
    round_size: int = EXTRACTION_BATCH_SIZE,
) -> DataFrame:
    """Append facts for the studies that have criteria but no facts row, and return the table.

    Answers are committed in batches of at most ``round_size``, so a failure loses at most one batch. A failed
    call still gets a row and isn't retried. ``to_criteria`` converts studies to split criteria and receives only
    pending studies. The final batch is committed only if every study with criteria then has exactly one row.
    """
    require_compatible_model(facts, model)
    if facts.exists():
        studies = filter_by_keys(
            studies, get_pending_rows(studies.selectExpr(KEY), facts.read())
        )
    run_no = get_next_run_number(facts)
    pending_df, (*leading_batches, final_batch) = materialize_in_batches(
        _select_prompt_inputs(to_criteria(studies)), round_size
    )
    for batch_no, batch_df in enumerate(leading_batches, 1):
        facts.append(_extract_and_persist_answers(batch_df, model, run_no))
        log.info("stored extraction round %d of %d", batch_no, len(leading_batches) + 1)
    return facts.append(
        _extract_and_persist_answers(final_batch, model, run_no),
        audit=lambda table: checks.require_complete_facts(table, pending_df),
    )
