"""Lazy, read-only views over ``data_dir`` that the jobs use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.operators import labels, matching, replies
from studyfacts.operators.documents import extract_study_fields
from studyfacts.operators.extraction import has_failed
from studyfacts.operators.sections import split_strict
from studyfacts.preset import FACTS, KEY, PRODUCTION_RUN, REFINED_EVAL_RUN
from studyfacts.sources import folders
from studyfacts.sources.inputs import input_path, create_empty_input, read_input
from studyfacts.sources.store import Store

# Stored tables that downstream jobs can use as input.
RAW_TABLE = "raw.studies_raw"
TRIALS_TABLE = "core.trials"
CRITERIA_TABLE = "core.trial_criteria"
FACTS_TABLE = "core.trial_facts"
LABELS_TABLE = "eval.eval_labels"
PREDICTIONS_TABLE = "eval.eval_pred_flat"


def load_views(spark: SparkSession, data_dir: str) -> Views:
    """Return views over a directory of input tables, or over a store populated by upstream jobs."""
    store = Store(spark, data_dir)
    is_store = (
        not folders.exists(spark, input_path(data_dir, "studies_raw"))
        and store.table(RAW_TABLE).exists()
    )
    return StoreViews(store) if is_store else Views(spark, data_dir)


def with_parsed_payload(stored_raw: DataFrame) -> DataFrame:
    """Replace the JSON text in the ``payload`` column of stored raw rows with the parsed document."""
    return stored_raw.selectExpr(
        KEY, "document AS payload", "ingested_at", "source_batch"
    )


class Views:
    """Views of studies, facts and labels, backed by the input tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def input(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    def raw_version(self) -> str:
        """Return the version of the underlying stored raw table, or an empty string for input tables."""
        return ""

    def raw(self) -> DataFrame:
        """Return the raw table, with ``payload`` in the format that is cheapest to query."""
        return self.input("studies_raw")

    def documents(self) -> DataFrame:
        """Return each study's key with its criteria text, or with its ``payload`` if the text isn't extracted yet."""
        return self.raw().selectExpr(KEY, "payload")

    def studies(self, *fields: str) -> DataFrame:
        """Return the key and the requested document fields for every study."""
        if not fields:
            return self.input("studies_raw").selectExpr(KEY)
        return extract_study_fields(self.raw().selectExpr(KEY, "payload"), *fields)

    def texts(self, *fields: str) -> DataFrame:
        """Return the studies with a non-null ``criteria_text``."""
        return self.studies(*fields, "criteria_text").filter(
            "criteria_text IS NOT NULL"
        )

    def criteria(self, *fields: str) -> DataFrame:
        """Return the strict section split of every criteria text."""
        return split_strict(self.texts(*fields))

    def calls(self, run: str = PRODUCTION_RUN) -> DataFrame:
        """Return the model calls for a run, including failed calls, each with its study key."""
        return replies.filter_by_runs(self.input("model_replies"), run)

    def facts(self, run: str = PRODUCTION_RUN) -> DataFrame:
        """Return the key, ``valid`` flag and facts from each study's earliest call in a run."""
        return replies.get_first_answers(self.calls(run)).selectExpr(
            KEY, "valid", *FACTS.names
        )

    def extracted(self, *fields: str) -> DataFrame:
        """Return the studies that have valid production facts, joined to those facts."""
        return self.studies(*fields).join(self.facts().filter("valid"), KEY)

    def entry_rules(self, *fields: str) -> DataFrame:
        """Return the ``extracted`` studies with the other fields needed to determine eligibility."""
        eligibility_fields = (
            "overall_status",
            "enrollment",
            "sex",
            "min_age_raw",
            "max_age_raw",
        )
        return matching.with_ages_in_years(self.extracted(*eligibility_fields, *fields))

    def labels(self) -> DataFrame:
        """Return the typed rows of the accepted label sheets."""
        return labels.parse_labels(self.input("hand_labels").drop("title", "note"))


class StoreViews(Views):
    """Views backed by a store, whose raw, facts and labels tables replace the input tables.

    Payload JSON is never reparsed. The trials and criteria tables are used when they are up to date with the raw
    table; otherwise the views fall back to the raw table's parsed documents.
    """

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root)
        self.store = store

    def input(self, name: str) -> DataFrame:
        if name == "studies_raw":
            return (
                self.store.table(RAW_TABLE)
                .read()
                .select(KEY, "payload", "ingested_at", "source_batch")
            )
        # A store has no pending loads, since all of them have already been applied.
        return (
            create_empty_input(self.spark, name)
            if name == "batch_lines"
            else super().input(name)
        )

    def raw_version(self) -> str:
        return self.store.table(RAW_TABLE).version()

    def raw(self) -> DataFrame:
        return with_parsed_payload(self.store.table(RAW_TABLE).read())

    def documents(self) -> DataFrame:
        return (
            self.studies("criteria_text")
            if self._is_current(TRIALS_TABLE)
            else super().documents()
        )

    def studies(self, *fields: str) -> DataFrame:
        if self._is_current(TRIALS_TABLE):
            return self.store.table(TRIALS_TABLE).read().select(KEY, *fields)
        return super().studies(*fields)

    def criteria(self, *fields: str) -> DataFrame:
        # When extra fields are requested, recomputing the split from the trials' texts is cheaper than a join.
        if not fields and self._is_current(CRITERIA_TABLE):
            return self.store.table(CRITERIA_TABLE).read()
        return super().criteria(*fields)

    def calls(self, run: str = PRODUCTION_RUN) -> DataFrame:
        table_by_run = {
            PRODUCTION_RUN: FACTS_TABLE,
            REFINED_EVAL_RUN: PREDICTIONS_TABLE,
        }
        if run not in table_by_run:
            raise ValueError(
                f"a store has only the runs {' and '.join(table_by_run)}, not {run}"
            )
        empty_df = replies.get_first_answers(
            create_empty_input(self.spark, "model_replies")
        )
        return self.store.table(table_by_run[run]).read_or_empty(like=empty_df)

    def facts(self, run: str = PRODUCTION_RUN) -> DataFrame:
        return self.calls(run).selectExpr(
            KEY, f"NOT {has_failed()} AS valid", *FACTS.names
        )

    def labels(self) -> DataFrame:
        return (
            self.store.table(LABELS_TABLE)
            .read()
            .selectExpr("*", "sheet_name AS labeler")
        )

    def _is_current(self, name: str) -> bool:
        return self.store.table(name).is_based_on(self.store.table(RAW_TABLE))
