"""Jobs that match a single patient or a whole cohort to eligible studies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions.sql import to_columns
from studyfacts.operators import labels, matching, scoring
from studyfacts.operators.cohort import StudyIndex
from studyfacts.operators.matching import StudyFilter
from studyfacts.plans.views import Views, load_views
from studyfacts.preset import FACTS, KEY
from studyfacts.sources.store import Store

SAVED_FILTERS = {
    "late_phase": StudyFilter(phases=["PHASE3", "PHASE4"]),
    "open_or_done": StudyFilter(statuses=["RECRUITING", "COMPLETED"]),
    "recruiting_phase2": StudyFilter(["PHASE2"], ["RECRUITING"], "INTERVENTIONAL"),
}


def filter_studies(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, StudyFilter] = SAVED_FILTERS,
) -> DataFrame:
    """List the studies that pass each named filter on phase, status and type."""
    studies = load_views(spark, data_dir).studies(
        "study_type", "overall_status", "phases"
    )
    return matching.filter_studies(studies, filters)


def match_studies(spark: SparkSession, data_dir: str, bmi: float = 32.0) -> DataFrame:
    """List the studies that accept a patient with the given BMI and no diabetes.

    Only studies that specify a minimum BMI and have no diabetes criterion are considered.
    """
    views = load_views(spark, data_dir)
    matches = matching.match_studies(views.facts(), views.studies("title"), bmi)
    return matches.selectExpr(KEY, "title", "min_bmi", "max_bmi")


def match_studies_inclusive(
    spark: SparkSession, data_dir: str, bmi: float = 32.0
) -> DataFrame:
    """Like ``match_studies``, but also include studies that have no minimum BMI or that exclude diabetes."""
    views = load_views(spark, data_dir)
    matches = matching.match_studies(
        views.facts(),
        views.studies("title"),
        bmi,
        open_floor=True,
        allow_excludes_diabetes=True,
    )
    return matches.selectExpr(
        KEY,
        "title",
        "min_bmi",
        "max_bmi",
        "min_bmi IS NULL AS open_floor",
        "excludes_diabetes",
    )


def bmi_acceptance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies that accept each BMI from 15 to 60, in steps of 0.5."""
    bmi_values = [half_steps / 2 for half_steps in range(30, 121)]
    return matching.acceptance_curve(
        load_views(spark, data_dir).extracted(), bmi_values
    )


def eligibility_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one row per study, joining the registry's age and sex limits to the extracted facts."""
    views = load_views(spark, data_dir)
    passthrough_columns = ["overall_status", "sex", "healthy_volunteers"]
    trials = views.studies(
        *passthrough_columns, "min_age_raw", "max_age_raw", "criteria_text"
    )
    eligibility_df = matching.eligibility(trials, views.facts()).selectExpr(
        KEY,
        *passthrough_columns,
        "min_age_years",
        "max_age_years",
        "fact_state",
        *FACTS.names,
    )
    return Store(spark, store_dir).table("core.eligibility").replace(eligibility_df)


def build_recruiting_index(
    views: Views, patients: DataFrame | None = None, by_condition: bool = True
) -> StudyIndex:
    """Index the eligibility rules of the recruiting studies that have valid facts."""
    return StudyIndex(
        views.entry_rules("conditions").filter("overall_status = 'RECRUITING'"),
        by_condition,
        patients,
    )


def match_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and recruiting studies that each patient is eligible for, regardless of condition."""
    views = load_views(spark, data_dir)
    patients = views.input("patients")
    return StudyIndex(views.entry_rules(), patients=patients).count_studies(patients)


def patient_shortlists(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """For each patient, list the largest recruiting studies of their condition that they are eligible for."""
    views = load_views(spark, data_dir)
    patients = views.input("patients")
    return build_recruiting_index(views, patients).shortlists(patients, size)


def study_screening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recruiting study, count the patients in the full cohort who remain after each eligibility check."""
    views = load_views(spark, data_dir)
    skipped_checks_by_stage = {
        "after_bmi": ["age", "sex", "history"],
        "after_age": ["sex", "history"],
        "after_sex": ["history"],
        "eligible": [],
    }
    patients = views.input("patients")
    return build_recruiting_index(views, patients, by_condition=False).count_patients(
        patients, skipped_checks_by_stage
    )


def criterion_relaxation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recruiting study, count the extra patients with its conditions who qualify if one check is dropped."""
    views = load_views(spark, data_dir)
    checks = ["bmi", "age", "sex", "history"]
    skipped_checks = {
        "eligible": [],
        **{f"without_{check}": [check] for check in checks},
    }
    patients = views.input("patients")
    counts = build_recruiting_index(views, patients).count_patients(
        patients, skipped_checks
    )
    return counts.selectExpr(
        KEY,
        "eligible",
        *(f"without_{check} - eligible AS gain_without_{check}" for check in checks),
    )


def match_error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true positive, false positive and false negative patient matches for each hand-labelled study."""
    views = load_views(spark, data_dir)
    labels_df = labels.get_first_labels(views.labels()).select(KEY, *FACTS.names)
    fact_variants = matching.expand_fact_variants(
        scoring.join_labels_to_predictions(labels_df, views.entry_rules())
    )
    patients = views.input("patients")
    index = StudyIndex(
        fact_variants.withColumn(KEY, *to_columns(f"struct({KEY} AS study, reading)")),
        patients=patients,
    )
    match_counts = index.count_patients(patients, {"patients": []}).select(
        f"{KEY}.*", "patients"
    )
    return (
        match_counts.groupBy("study")
        .pivot("reading", ["extracted", "labelled", "both"])
        .sum("patients")
        .selectExpr(
            f"study AS {KEY}",
            "`both` AS rightly_offered",
            "extracted - `both` AS wrongly_offered",
            "labelled - `both` AS wrongly_refused",
        )
    )


def competing_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recruiting study and condition, count the other recruiting studies with overlapping eligibility."""
    return build_recruiting_index(load_views(spark, data_dir)).count_rivals()


def covering_study_portfolio(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Greedily select recruiting studies to maximise the number of patients eligible for at least one."""
    views = load_views(spark, data_dir)
    patients = views.input("patients")
    return build_recruiting_index(views, patients).covering_portfolio(patients, size)
