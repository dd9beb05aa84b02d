"""Corpus-level analytics and data quality checks on the production facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions.sql import literal
from studyfacts.operators import corpus, labels, matching
from studyfacts.plans.views import load_views
from studyfacts.preset import KEY


def bmi_floor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies per minimum BMI. Correct values should cluster at clinical thresholds such as 27 and 30."""
    return corpus.threshold_histogram(load_views(spark, data_dir).facts(), "min_bmi")


def fact_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies with each exclusion or requirement."""
    return corpus.fact_prevalence(load_views(spark, data_dir).facts())


def estimate_true_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flag's true prevalence with a 95% interval, correcting for errors measured against the labels."""
    views = load_views(spark, data_dir)
    return corpus.corrected_prevalence(
        views.facts().filter("valid"), labels.get_first_flag_labels(views.labels())
    )


def restrictiveness_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate eligibility restrictions by sponsor class and study type, with all subtotals."""
    studies = load_views(spark, data_dir).extracted(
        "sponsor_class", "study_type", "enrollment"
    )
    return corpus.prevalence_by_segment(studies, "sponsor_class", "study_type")


def eligibility_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the typical minimum BMI and the diabetes criteria for each condition, intervention and phase."""
    studies = load_views(spark, data_dir).extracted(
        "conditions", "interventions", "phases"
    )
    return corpus.eligibility_by_topic(studies)


def top_sponsors_by_matches(
    spark: SparkSession, data_dir: str, bmi: float = 32.0, size: int = 10
) -> DataFrame:
    """Rank the sponsors in each class by their number of studies open to a patient with this BMI and no diabetes."""
    views = load_views(spark, data_dir)
    studies = views.studies("sponsor_class", "lead_sponsor", "enrollment").join(
        views.facts(), KEY, "left"
    )
    return corpus.top_sponsors(
        studies, matching.eligibility_predicate(literal(float(bmi))), size
    )


def bmi_floor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trend in minimum BMI by study start year."""
    return corpus.floor_trend(load_views(spark, data_dir).extracted("start_date_raw"))


def implausible_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible values in extracted facts and manual labels, such as HbA1c left in mmol/mol."""
    views = load_views(spark, data_dir)
    fact_violations = corpus.find_implausible_facts(views.facts()).selectExpr(
        "'facts' AS source", "*"
    )
    return fact_violations.unionByName(
        corpus.find_implausible_facts(views.labels()).selectExpr(
            "'labels' AS source", "*"
        )
    )


def ungrounded_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List extracted numbers that don't appear in the study's text, indicating hallucination or unit conversion."""
    views = load_views(spark, data_dir)
    return corpus.find_ungrounded_numbers(views.facts(), views.texts())


def shared_text_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies with identical text but conflicting facts, which reveals errors without needing labels."""
    views = load_views(spark, data_dir)
    return corpus.count_duplicate_text_conflicts(
        views.facts().filter("valid"), views.texts()
    )
