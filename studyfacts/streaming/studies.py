"""Streaming jobs over batch lines: upsert the latest version of each study and extract facts from new criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.clients import ModelConfig
from studyfacts.functions.sql import to_columns, literal, struct
from studyfacts.operators import loads
from studyfacts.operators.documents import extract_study_fields, summarize_studies
from studyfacts.operators.extraction import extract
from studyfacts.operators.rows import (
    latest_per_key,
    observe_metrics,
    get_pending_rows,
    union_by_name,
)
from studyfacts.operators.sections import split_strict
from studyfacts.plans import stages
from studyfacts.plans.views import load_views
from studyfacts.preset import FACTS, KEY
from studyfacts.scratch import checkpoint
from studyfacts.session import resolve_model
from studyfacts.sources.store import Store
from studyfacts.streaming.feed import consume


def stream_latest_studies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    replay: bool = True,
) -> DataFrame:
    """Upsert incoming studies into the raw table; a late-arriving older batch never overwrites a newer one.

    Malformed lines are written to ``quarantine.batch_lines`` and do not block the stream.
    """
    store = Store(spark, store_dir, data_dir)
    raw_table = stages.get_or_create_raw_table(
        store, initial=load_views(spark, data_dir).input("studies_raw")
    )
    quarantine_table = store.table("quarantine.batch_lines")
    # Record each streamed row's source line as a tiebreaker for later upserts. Other rows have null, which sorts first.
    arrival_expr = f"{struct(*loads.RECENCY_ORDER[1:])} AS arrival"

    def upsert_batch(lines_df: DataFrame, tag: str) -> None:
        parsed_df = loads.parse_lines(lines_df).withColumn(
            "line", *to_columns("if(malformed, line, NULL)")
        )
        parsed_df, observation = observe_metrics(
            parsed_df, f"min(if({loads.IS_RECORD}, source_batch, NULL)) AS oldest"
        )
        parsed_df = checkpoint(parsed_df)
        quarantine_table.append(
            parsed_df.filter("malformed").selectExpr(*lines_df.columns), tag=tag
        )
        records_df = loads.records(parsed_df)
        latest_df = latest_per_key(records_df, [KEY], loads.RECENCY_ORDER)
        incoming_df = latest_df.selectExpr(
            KEY, "payload", "load_at AS ingested_at", "source_batch", arrival_expr
        )
        # Stored rows older than every incoming record cannot block an update, so files with only such rows are pruned.
        existing_df = raw_table.lookup(records_df.select(KEY).distinct()).filter(
            f"source_batch >= {literal(observation.get['oldest'])}"
        )
        stored_versions_df = union_by_name(
            existing_df, incoming_df.limit(0)
        ).selectExpr(KEY, "struct(source_batch, arrival) AS stored")
        updates_df = incoming_df.join(stored_versions_df, KEY, "left").filter(
            "stored IS NULL OR struct(source_batch, arrival) > stored"
        )
        stages.merge_raw(updates_df.drop("stored"), raw_table, tag)

    consume(store, "latest_studies", data_dir, "batch_lines", upsert_batch, replay)
    return summarize_studies(raw_table.read(), KEY, "source_batch", "ingested_at")


def stream_extract_new_criteria(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ModelConfig | None = None,
    replay: bool = True,
) -> DataFrame:
    """Extract facts once per study and criteria text, skipping pairs already in this stream or the raw table."""
    store, model, dedup_keys = (
        Store(spark, store_dir),
        resolve_model(spark, model),
        [KEY, "criteria_md5"],
    )
    hash_expr = "md5(criteria_text) AS criteria_md5"
    known_texts_table = store.table("core.known_texts")
    facts_table = store.table("core.facts_by_text")
    stages.require_compatible_model(facts_table, model)
    if not known_texts_table.exists():
        known_texts_table.replace(
            load_views(spark, data_dir).texts().selectExpr(KEY, hash_expr)
        )
    known_df = known_texts_table.read()

    def extract_batch(lines_df: DataFrame, tag: str) -> None:
        texts_df = extract_study_fields(
            loads.records(lines_df).selectExpr(KEY, "payload"), "criteria_text"
        )
        texts_df = (
            texts_df.filter("criteria_text IS NOT NULL")
            .distinct()
            .selectExpr("*", hash_expr)
        )
        seen_df = known_df.unionByName(
            facts_table.read_or_empty(like=known_df).selectExpr(*dedup_keys)
        )
        extracted_df = extract(
            split_strict(get_pending_rows(texts_df, seen_df, dedup_keys)),
            model,
            keep=dedup_keys,
        )
        facts_table.append(
            extracted_df.selectExpr("*", f"{literal(model.name)} AS answered_by"),
            tag=tag,
        )

    consume(store, "new_criteria", data_dir, "batch_lines", extract_batch, replay)
    return facts_table.read().selectExpr(*dedup_keys, "extraction_path", *FACTS.names)
