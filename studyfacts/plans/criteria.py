"""Jobs that build the trials table, split eligibility criteria into sections, and validate the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.operators import sampling, sections
from studyfacts.plans import stages
from studyfacts.plans.views import CRITERIA_TABLE, load_views
from studyfacts.preset import KEY
from studyfacts.sources.store import Store


def build_trials(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the raw documents into the typed trials table, one row per study."""
    views = load_views(spark, data_dir)
    return stages.store_trials(
        views.raw(), Store(spark, store_dir, data_dir), views.raw_version()
    )


def split_criteria_strict(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the inclusion and exclusion sections of texts with clean headers, and flag the rest for the model."""
    views = load_views(spark, data_dir)
    return stages.store_criteria(
        views.texts(), Store(spark, store_dir, data_dir), views.raw_version()
    )


def split_criteria_lenient(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split each text on the available headers, and store its sections and which of the five layouts it has."""
    criteria = sections.split_lenient(load_views(spark, data_dir).texts())
    return Store(spark, store_dir, data_dir).keyed(CRITERIA_TABLE).replace(criteria)


def split_method_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and section lengths of each layout."""
    return sections.split_profile(
        sections.split_lenient(load_views(spark, data_dir).texts())
    )


def routing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of studies routed to the full-text fallback, and whether any study is left unrouted."""
    return sections.routing_profile(load_views(spark, data_dir).criteria())


def irregular_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the texts that don't split cleanly, each with its layout."""
    criteria = sections.split_lenient(load_views(spark, data_dir).texts())
    return sections.filter_irregular_rows(criteria).selectExpr(
        KEY, "split_method", "criteria_text"
    )


def split_text_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean splits that drop more than 20% of their text, for example because of a long preamble."""
    return sections.measure_text_loss(load_views(spark, data_dir).criteria())


def split_spot_check(
    spark: SparkSession, data_dir: str, size: int = 8, width: int = 90, seed: int = 0
) -> DataFrame:
    """Preview the start of each section in a random sample of clean splits, for manual review."""
    sample = sampling.random_sample(
        sections.clean_rows(load_views(spark, data_dir).criteria()), size, seed
    )
    return sample.selectExpr(
        KEY,
        f"left(inclusion_text, {width:d}) AS incl_preview",
        f"left(exclusion_text, {width:d}) AS excl_preview",
    )


def common_exclusion_clauses(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Rank exclusion lines by study count to identify candidates for new facts to extract."""
    return sections.find_common_clauses(
        load_views(spark, data_dir).criteria(), "exclusion_text", size
    )
