"""Jobs that ingest study documents from saved API pages and batch files into the raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studyfacts.operators import changes, loads, pages
from studyfacts.operators.checks import IntegrityError, require_zero_counts
from studyfacts.operators.documents import summarize_records, summarize_studies
from studyfacts.operators.extraction import UTC_NOW
from studyfacts.operators.rows import (
    join_evenly,
    observe_metrics,
    filter_by_keys,
    union_by_name,
)
from studyfacts.plans import stages
from studyfacts.plans.views import Views, load_views
from studyfacts.preset import KEY, STUDY_FIELDS
from studyfacts.scratch import checkpoint
from studyfacts.sources import batches, page_files
from studyfacts.sources.store import Store


def fetch_pages_to_batches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Write each saved fetch as a gzipped NDJSON batch, and summarise every line read back from it.

    Elements without a key are skipped, and duplicate studies keep their first occurrence.
    """
    lines = stages.publish_batches(
        load_views(spark, data_dir).input("api_pages"), Store(spark, store_dir), cap
    )
    return summarize_records(lines, "source_batch", KEY)


def fetch_cap_report(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = (20, 2000)
) -> DataFrame:
    """Report what each fetch would write and skip under each study limit in ``caps``."""
    return pages.ingest_report(load_views(spark, data_dir).input("api_pages"), caps)


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetches are complete, with an unbroken chain of page tokens and no missing studies."""
    return pages.audit_pagination(load_views(spark, data_dir).input("api_pages"))


def load_batches_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the pending lines to a landing folder, upsert them into the raw table, and summarise each study.

    Loads are applied in timestamp order. A load with a malformed line is skipped entirely; later loads still run.
    """
    views = load_views(spark, data_dir)
    store = Store(spark, store_dir, data_dir)
    raw_table = stages.get_or_create_raw_table(
        store, initial=views.input("studies_raw")
    )
    landing_dir = store.new_folder("raw.landing")
    batches.write_loads(views.input("batch_lines"), landing_dir)
    stages.apply_loads(batches.read_loads(spark, landing_dir), raw_table)
    return summarize_studies(raw_table.read(), KEY, "source_batch", "ingested_at")


def load_batch_folder(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the ``studies_*.ndjson`` files in ``data_dir`` into the raw table as one load, or raise an error."""
    return _upsert_or_raise(
        batches.read_batches(spark, data_dir), Store(spark, store_dir, data_dir)
    )


def load_page_folder(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Batch the responses saved as ``<data_dir>/<batch id>/page_<n>.json``, and upsert them into the raw table."""
    store = Store(spark, store_dir, data_dir)
    return _upsert_or_raise(
        stages.publish_batches(page_files.read_pages(spark, data_dir), store, cap),
        store,
    )


def load_page_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Upsert the response files in ``pages_dir`` into the raw table, and store the outcome of each file and element.

    Without ``pages_dir``, the saved pages in ``data_dir`` are first written out as response files. If a study
    appears in several fetches, the payload from the latest fetch is stored verbatim.
    """
    views = load_views(spark, data_dir)
    store = Store(spark, store_dir, data_dir)
    raw_table = stages.get_or_create_raw_table(
        store, initial=views.input("studies_raw")
    )
    if pages_dir is None:
        pages_dir = store.new_folder("raw.pages")
        page_files.write_pages(views.input("api_pages"), pages_dir)
    parsed = checkpoint(pages.parse_pages(page_files.read_pages(spark, pages_dir)))
    raw_before = raw_table.read()
    outcomes, metrics = observe_metrics(
        pages.audit_element_outcomes(parsed, raw_before),
        "count_if(outcome = 'inserted') AS inserted",
    )
    outcomes = checkpoint(outcomes)

    upserts = outcomes.filter("outcome IN ('inserted', 'updated')").withColumn(
        "position", outcomes.position - 1
    )
    records = pages.build_keyed_records(parsed, upserts).selectExpr(
        KEY, "payload", f"{UTC_NOW} AS ingested_at", "source_batch"
    )
    stages.merge_raw(records, raw_table)
    row_count_diff = (
        raw_table.read().count() - raw_before.count() - metrics.get["inserted"]
    )
    require_zero_counts(
        {"unaccounted_rows": row_count_diff},
        "the raw table didn't grow by the inserted studies",
    )
    return store.table("raw.page_account").replace(outcomes, basis=raw_table.version())


def _upsert_or_raise(lines: DataFrame, store: Store) -> DataFrame:
    raw_table = stages.get_or_create_raw_table(store)
    if not stages.apply_loads(lines, raw_table).applied:
        raise IntegrityError(
            "nothing was loaded: there is no batch with lines, or one has a malformed line; see load_line_account"
        )
    return summarize_studies(raw_table.read(), KEY, "source_batch", "ingested_at")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each pending load and report its row counts: before, landed, inserted, updated and after."""
    views = load_views(spark, data_dir)
    return loads.upsert_report(
        views.studies(),
        checkpoint(loads.stage_lines(views.input("batch_lines"), payload=False)),
    )


def load_line_account(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches_dir: str | None = None,
) -> DataFrame:
    """Store the dry-run outcome of every pending line, including which lines would abort their load and why.

    No load is applied. Invalid JSON is classified as ``cut_off``, ``glued`` (concatenated with the next line) or
    ``not_json``. Skipped lines are ``other_file``, ``blank``, ``keyless`` or ``no_batch``. Records are ``inserted``,
    ``updated``, ``superseded`` within their load, or ``aborted`` with it. If ``batches_dir`` is set, the NDJSON
    batches in that folder are treated as the only pending load.
    """
    views = load_views(spark, data_dir)
    validated = checkpoint(
        loads.validate_lines(_read_pending_lines(views, batches_dir))
    )
    if batches_dir:
        validated = checkpoint(batches.with_line_numbers(validated))
    return (
        Store(spark, store_dir)
        .table("raw.line_account")
        .replace(loads.audit_line_outcomes(views.studies(), validated))
    )


def _read_pending_lines(views: Views, batches_dir: str | None) -> DataFrame:
    return (
        batches.read_batches(views.spark, batches_dir)
        if batches_dir
        else views.input("batch_lines")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, batches, load times and duplicate keys for the raw table and the pending records."""
    views = load_views(spark, data_dir)
    raw_audit = loads.load_audit(views.input("studies_raw"), "ingested_at")
    pending_audit = loads.load_audit(
        loads.records(views.input("batch_lines"), payload=False), "load_at"
    )
    return raw_audit.selectExpr("'studies_raw' AS source", "*").unionByName(
        pending_audit.selectExpr("'batch_lines' AS source", "*")
    )


def approx_load_overlap(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate per-load and cumulative distinct study counts. Loads with a stored sketch aren't parsed again."""
    sketches = Store(spark, store_dir).table("raw.load_sketches")
    lines = load_views(spark, data_dir).input("batch_lines")
    if sketches.exists():
        lines = join_evenly(
            lines,
            sketches.read().select("load_at"),
            ["load_at"],
            "line_no",
            "left_anti",
        )
    return loads.estimate_load_overlap(sketches.append(loads.build_key_sketches(lines)))


def study_version_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the history of each study's status, enrollment and criteria, which the raw table doesn't retain."""
    views = load_views(spark, data_dir)
    history = loads.build_version_history(
        views.input("studies_raw"), views.input("batch_lines")
    )
    return Store(spark, store_dir).table("core.study_history").replace(history)


def payload_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches_dir: str | None = None,
) -> DataFrame:
    """Store each JSON path that a pending load would add, remove or change in a study, without applying the load.

    Each study is compared with its previous version from the raw table or an earlier load. New studies and loads that
    would abort produce no rows. If ``batches_dir`` is set, its NDJSON files are treated as the only pending load.
    """
    path_changes = _diff_loads(spark, data_dir, batches_dir).selectExpr(
        "load_at", KEY, "inline(changes)"
    )
    return Store(spark, store_dir).table("raw.payload_changes").replace(path_changes)


def load_change_report(
    spark: SparkSession, data_dir: str, batches_dir: str | None = None
) -> DataFrame:
    """Count each pending load's no-op updates, updates that affect the trials table, and criteria changes.

    The criteria count is an upper bound on the model calls needed to refresh the facts. Loads are compared as in
    ``payload_changes``, and loads that update no study are omitted.
    """
    path_groups = {
        "trials_changed": STUDY_FIELDS.values(),
        "criteria_changed": [STUDY_FIELDS["criteria_text"]],
    }
    return changes.count_changes(
        _diff_loads(spark, data_dir, batches_dir), "load_at", path_groups
    )


def _diff_loads(
    spark: SparkSession, data_dir: str, batches_dir: str | None
) -> DataFrame:
    """Return each study's changes per valid load. Only raw rows whose keys appear in those loads are flattened."""
    views = load_views(spark, data_dir)
    latest_records = checkpoint(
        loads.get_latest_records_per_load(
            checkpoint(loads.stage_lines(_read_pending_lines(views, batches_dir)))
        )
    )
    existing = filter_by_keys(
        views.raw().select(KEY, "payload"), latest_records.select(KEY)
    )
    incoming = latest_records.selectExpr(KEY, "payload", "ingested_at AS load_at")
    return changes.compare_versions(
        union_by_name(changes.with_leaves(existing), changes.with_leaves(incoming)),
        ["load_at"],
    )
