"""Jobs that profile the structure and data quality of the raw documents."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions.sql import literal
from studyfacts.operators import profiling, sampling
from studyfacts.operators.documents import explode_paths, extract_study_fields
from studyfacts.plans import stages
from studyfacts.plans.views import StoreViews, load_views
from studyfacts.preset import KEY, MODULES_PATH, STUDY_FIELDS
from studyfacts.sources import folders
from studyfacts.sources.store import Store

log = logging.getLogger(__name__)

PREVIEW_FIELDS = (
    "title",
    "study_type",
    "phases",
    "overall_status",
    "conditions",
    "min_age_raw",
    "max_age_raw",
    "sex",
    "healthy_volunteers",
)

# JSON paths that the trials table either omits or exposes only after type coercion.
UNMODELLED_PATHS = (
    "$.hasResults",
    f"$.{MODULES_PATH}.designModule.phases[]",
    f"$.{MODULES_PATH}.designModule.enrollmentInfo.count",
    f"$.{MODULES_PATH}.sponsorCollaboratorsModule.collaborators[].name",
    f"$.{MODULES_PATH}.contactsLocationsModule.locations[].city",
    f"$.{MODULES_PATH}.outcomesModule.primaryOutcomes",
    f"$.{MODULES_PATH}.oversightModule",
)


def preview_studies(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return a flattened preview of the first ``size`` studies by key. Only their documents are parsed."""
    raw = load_views(spark, data_dir).raw().selectExpr(KEY, "payload")
    return extract_study_fields(sampling.preview(raw, size), *PREVIEW_FIELDS)


def module_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the modules found in the documents, with the count and percentage of studies containing each."""
    coverage = profiling.key_coverage(load_views(spark, data_dir).raw(), MODULES_PATH)
    return coverage.toDF("module_name", "studies", "pct")


def payload_structure(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    nct_id: str | None = None,
) -> DataFrame:
    """List every path in the documents with its JSON types, and write a sample payload for manual inspection.

    The sample is the study ``nct_id`` if given, otherwise an arbitrary study with a non-null payload.
    """
    views = load_views(spark, data_dir)
    key_filter = "true" if nct_id is None else f"{KEY} = {literal(nct_id)}"
    if (
        sample_row := views.input("studies_raw")
        .filter(f"payload IS NOT NULL AND {key_filter}")
        .first()
    ):
        path = Store(spark, store_dir).new_folder("reports.payloads") + "/payload.json"
        folders.write_text(spark, path, sample_row.payload)
        log.info("the payload of %s is in %s", sample_row[KEY], path)
    elif nct_id is not None:
        raise ValueError(f"there is no payload of {nct_id}")
    structure = profiling.profile_json_structure(views.raw())
    return structure.withColumnsRenamed(
        {"documents": "studies", "example": f"example_{KEY}"}
    )


def query_stored_documents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    paths: Sequence[str] = UNMODELLED_PATHS,
) -> DataFrame:
    """List every value matching the JSON ``paths`` in the parsed documents of the stored raw table.

    A dot selects an object field and ``[]`` explodes an array. If ``data_dir`` is not a store and the store has no
    raw table yet, the table is first created from the input. Later queries on any path need no further parsing.
    """
    views = load_views(spark, data_dir)
    if store_dir or not isinstance(views, StoreViews):
        store = Store(spark, store_dir, data_dir)
        stages.get_or_create_raw_table(store, initial=views.input("studies_raw"))
        views = StoreViews(store)
    return explode_paths(views.raw().select(KEY, "payload"), paths)


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each modelled field, the documents where it is present, JSON null or missing."""
    return profiling.path_coverage(
        load_views(spark, data_dir).raw(), STUDY_FIELDS.values()
    )


def study_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies by type, including those with a null type."""
    studies = load_views(spark, data_dir).studies("study_type")
    return profiling.value_counts(studies, "study_type").toDF("study_type", "studies")


def phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each phase is listed; a study with two phases counts under both."""
    raw = load_views(spark, data_dir).raw()
    return profiling.element_counts(raw, STUDY_FIELDS["phases"].path).toDF(
        "phase", "listings"
    )


def criteria_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length statistics and an estimated total token count for the eligibility texts."""
    return profiling.length_profile(
        load_views(spark, data_dir).texts(), "criteria_text"
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentile of text length per batch and overall."""
    studies = extract_study_fields(load_views(spark, data_dir).raw(), "criteria_text")
    return profiling.approx_length_quantiles(
        studies, "criteria_text", by="source_batch"
    )


def criteria_length_extremes(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Return the longest and shortest eligibility texts, which tend to expose edge cases."""
    extremes = profiling.length_extremes(
        load_views(spark, data_dir).texts(), "criteria_text", size
    )
    return extremes.withColumnRenamed("chars", "criteria_chars")


def header_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count texts by header and bullet style, to estimate the coverage of rule-based parsing."""
    return profiling.pattern_profile(
        load_views(spark, data_dir).texts(), "criteria_text"
    )


def batch_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source batch to detect schema drift."""
    return profiling.batch_profile(load_views(spark, data_dir).raw())
