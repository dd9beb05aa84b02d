"""Streaming job that matches incoming patients to recruiting studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.plans.matching import build_recruiting_index
from studyfacts.plans.views import load_views
from studyfacts.sources.store import Store
from studyfacts.streaming.feed import consume


def stream_patient_matches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    replay: bool = True,
) -> DataFrame:
    """Return, for each patient, the number of matching recruiting studies for their condition and the largest match."""
    store = Store(spark, store_dir)
    matches_table = store.table("core.patient_answers")
    index = build_recruiting_index(load_views(spark, data_dir))

    def append_matches(patients_df: DataFrame, tag: str) -> None:
        matches_table.append(index.best_matches(patients_df), tag=tag)

    consume(store, "patient_matches", data_dir, "patients", append_matches, replay)
    return matches_table.read()
