"""The results that people read, as complete and sorted text files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from studyfacts.operators.rows import create_small_dataframe
from studyfacts.plans import accuracy, criteria, insights, matching, profile
from studyfacts.preset import KEY
from studyfacts.sources.reports import Order, read_reports, write_reports
from studyfacts.sources.store import Store

log = logging.getLogger(__name__)

# The jobs that are published, each with the commonest or the worst first.
REPORTS = {
    profile.module_coverage: Order("-studies", ["module_name"]),
    profile.study_type_counts: Order("-studies", ["study_type"]),
    profile.phase_counts: Order("-listings", ["phase"]),
    criteria.split_method_profile: Order("-studies", ["split_method"]),
    criteria.routing_check: Order("-studies", ["split_method"]),
    accuracy.field_accuracy: Order("accuracy_pct", ["field"]),
    insights.bmi_floor_histogram: Order("min_bmi"),
    accuracy.label_disagreements: Order(texts=["field", KEY]),
    matching.match_studies: Order(texts=[KEY]),
}


def publish_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the profile, accuracy and match results as sorted text, and summarise each record as read back.

    They replace the earlier reports all at once: the table ``reports.current`` says where each one is.
    """
    store = Store(spark, store_dir)
    folder = store.new_folder("reports.text")
    write_reports(
        {job.__name__: (job(spark, data_dir), order) for job, order in REPORTS.items()},
        folder,
    )
    places = [(job.__name__, f"{folder}/report={job.__name__}") for job in REPORTS]
    store.table("reports.current").replace(
        create_small_dataframe(spark, places, "report string, folder string").coalesce(
            1
        )
    )
    log.info("the reports are in %s", folder)

    def first_of(*columns: str) -> str:
        return "coalesce(" + ", ".join(f"cells['{name}']" for name in columns) + ")"

    return read_reports(spark, folder).selectExpr(
        "report",
        "place",
        f"{first_of('module_name', 'study_type', 'phase', 'split_method', 'field', 'title')} AS item",
        f"cells['{KEY}'] AS {KEY}",
        f"bigint({first_of('studies', 'listings')}) AS frequency",
        f"double({first_of('accuracy_pct', 'min_bmi')}) AS figure",
    )
