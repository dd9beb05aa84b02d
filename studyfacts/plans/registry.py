"""End-to-end pipelines from registry documents to the studies that match a patient."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from studyfacts.clients import ModelConfig
from studyfacts.functions.sql import to_columns, literal, struct
from studyfacts.operators import loads, matching
from studyfacts.operators.rows import latest_per_key, get_pending_rows, filter_by_keys
from studyfacts.operators.sections import ROUTING_ERROR_AGGS
from studyfacts.plans import stages
from studyfacts.plans.views import CRITERIA_TABLE, FACTS_TABLE, TRIALS_TABLE, load_views
from studyfacts.preset import KEY
from studyfacts.scratch import checkpoint
from studyfacts.session import resolve_model
from studyfacts.sources.store import Store

_LOAD_TAG_FORMAT = "load-%Y%m%dT%H%M%S%f"
# Columns of the trials table that are included in a study's match entry.
_DISPLAY_COLUMNS = ("title", "overall_status")


def run_registry_to_matches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
    bmi: float = 32.0,
) -> DataFrame:
    """Batch, load, flatten, split and extract, then list the studies that accept this BMI without diabetes.

    Every stage validates its table before publishing it. A rerun on the same store, after an interruption or
    with new pages, resumes from the earliest fetch that has changed. The model is called only for
    studies that have no facts yet.
    """
    views = load_views(spark, data_dir)
    store = Store(spark, store_dir, data_dir)
    raw = stages.get_or_create_raw_table(store, initial=views.input("studies_raw"))
    loaded_fetches = store.table("raw.loaded_fetches")
    pages = views.input("api_pages")
    fetch_checksums = pages.groupBy("source_batch").agg(
        *to_columns("sum(hash(page_no, fetched_at, http_status)) AS checksum")
    )
    if loaded_fetches.exists():
        # Later fetches take precedence, so reload everything from the first changed fetch onwards.
        (first_changed_batch,) = (
            fetch_checksums.subtract(loaded_fetches.read())
            .selectExpr("min(source_batch)")
            .first()
        )
        pages = pages.filter(f"source_batch >= {literal(first_changed_batch)}")
    stages.apply_loads(stages.publish_batches(pages, store), raw)
    loaded_fetches.replace(fetch_checksums)

    trials, criteria = stages.refresh_study_tables(store)
    facts = stages.extract_incremental(
        criteria,
        stages.get_or_create_facts_table(store),
        resolve_model(spark, model),
        _as_split,
    )
    return matching.match_studies(facts, trials, bmi).selectExpr(
        KEY, "title", "min_bmi", "max_bmi", "extraction_path", "source_batch"
    )


def track_matches_across_loads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
    bmi: float = 32.0,
) -> DataFrame:
    """Apply pending loads in order, and list the matches for this BMI that each added, removed or changed.

    After each load, the stored trials, criteria and facts are updated incrementally for that load's studies.
    The model is called only for new and modified texts. Reruns skip completed work, including after an interruption.
    """
    views = load_views(spark, data_dir)
    store = Store(spark, store_dir, data_dir)
    stages.get_or_create_raw_table(store, initial=views.input("studies_raw"))
    tracker = _MatchTracker(store, resolve_model(spark, model), bmi)
    incoming_records = checkpoint(
        loads.get_latest_records_per_load(
            checkpoint(loads.stage_lines(views.input("batch_lines")))
        )
    )
    tracker.catch_up()
    for (load_at,) in (
        incoming_records.select("ingested_at")
        .distinct()
        .sort("ingested_at")
        .toLocalIterator()
    ):
        tracker.apply(
            load_at, incoming_records.filter(f"ingested_at = {literal(load_at)}")
        )
    return tracker.changes()


def _as_split(criteria: DataFrame) -> DataFrame:
    return criteria


class _MatchTracker:
    """Keeps a store's tables in sync with its raw table and maintains the match history for one BMI.

    A history row is appended whenever a study's match entry changes. Rows with a null ``load_at`` record
    the baseline before the tracked loads. Each write carries its load's tag, which makes it idempotent.
    """

    def __init__(self, store: Store, model: ModelConfig, bmi: float):
        self._store = store
        self._model = model
        self._bmi = bmi
        self._raw = stages.get_or_create_raw_table(store)
        self._trials = store.keyed(TRIALS_TABLE)
        self._criteria = store.keyed(CRITERIA_TABLE)
        self._facts = store.keyed(FACTS_TABLE)
        self._history = store.table("core.matches_at_" + f"{bmi:g}".replace(".", "_"))

    def catch_up(self) -> None:
        """Sync every table with the raw table. This also completes a partially applied load."""
        trials, criteria = stages.refresh_study_tables(self._store)
        if not self._history.is_based_on(self._raw):
            last_tag = self._raw.tags()[-1]
            self._record(
                trials, criteria, last_tag if last_tag.startswith("load-") else ""
            )

    def apply(self, load_at: datetime, latest_records: DataFrame) -> None:
        tag = load_at.strftime(_LOAD_TAG_FORMAT)
        if tag in self._history.tags():
            return
        stages.merge_raw(latest_records, self._raw, tag)
        commit_metadata = {"tag": tag, "basis": self._raw.version()}
        self._trials.upsert(stages.flatten_trials(latest_records), **commit_metadata)
        # A lookup scans whole buckets on every evaluation, so read the load's rows back once and checkpoint them.
        trials = checkpoint(
            self._trials.lookup(latest_records.select(KEY)).select(
                KEY, *_DISPLAY_COLUMNS, "criteria_text"
            )
        )
        keys = trials.select(KEY)
        self._criteria.upsert(
            stages.criteria_of(trials),
            instead_of=keys,
            faults=ROUTING_ERROR_AGGS,
            **commit_metadata,
        )
        self._record(trials, checkpoint(self._criteria.lookup(keys)), tag)

    def changes(self) -> DataFrame:
        tracked_history = self._history.read().filter("load_at IS NOT NULL")
        change_type_expr = "CASE WHEN before IS NULL THEN 'added' WHEN entry IS NULL THEN 'removed' ELSE 'changed' END"
        changes_df = tracked_history.selectExpr(
            "load_at",
            KEY,
            f"{change_type_expr} AS change",
            "coalesce(entry, before) AS shown",
        )
        return changes_df.select("load_at", KEY, "change", "shown.*")

    def _record(self, trials: DataFrame, criteria: DataFrame, tag: str) -> None:
        """Refresh the facts for these trials and append any changed match entries to the history."""
        keys = trials.select(KEY)
        stages.require_compatible_model(self._facts, self._model)
        if self._facts.exists():
            stored_facts = self._facts.lookup(keys)
            current_digests = criteria.selectExpr(
                KEY, f"{stages.CRITERIA_DIGEST} AS criteria_digest"
            )
            stale_facts = get_pending_rows(
                stored_facts, current_digests, current_digests.columns
            )
            self._facts.upsert(
                stored_facts.limit(0), instead_of=stale_facts.select(KEY)
            )
        facts = stages.extract_incremental(
            criteria, self._facts, self._model, _as_split
        )

        studies = trials.select(KEY, *_DISPLAY_COLUMNS).join(
            criteria.select(KEY, "criteria_chars"), KEY, "left"
        )
        entry_expr = struct(*_DISPLAY_COLUMNS, "criteria_chars", "min_bmi", "max_bmi")
        current_matches = checkpoint(
            matching.match_studies(facts, studies, self._bmi).selectExpr(
                KEY, f"{entry_expr} AS entry"
            )
        )
        version = self._raw.version()
        history = self._history.read_or_empty(
            like=current_matches.selectExpr("*", "'' AS raw_version")
        )
        if self._history.exists():
            history = filter_by_keys(history, keys)
        previous_matches = latest_per_key(history, [KEY], ["raw_version"])
        changed_matches = current_matches.join(
            previous_matches.selectExpr(KEY, "entry AS before"), KEY, "full"
        ).filter("NOT entry <=> before")
        load_at = datetime.strptime(tag, _LOAD_TAG_FORMAT) if tag else None
        metadata_exprs = (
            f"CAST({literal(load_at)} AS timestamp_ntz) AS load_at",
            f"{literal(version)} AS raw_version",
        )
        self._history.append(
            changed_matches.selectExpr("*", *metadata_exprs), tag=tag, basis=version
        )
