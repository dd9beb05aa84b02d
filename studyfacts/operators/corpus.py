"""Corpus-level statistics and data quality checks for extracted facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts.functions import sql
from studyfacts.functions.sql import to_columns, literal
from studyfacts.functions.text import contains_any, digest, find_all, normalize_name
from studyfacts.operators.rows import (
    with_columns_evaluated_once,
    aggregate_by_field,
    top_k_per_key,
)
from studyfacts.operators.scoring import count_fact_values
from studyfacts.preset import FACTS, KEY, RESTRICTIONS
from studyfacts.spec import FactSpec

# Maps each rule name to a SQL predicate that flags fact values no real study would have.
IMPLAUSIBILITY_RULES = {
    "hba1c_unit": "hba1c_threshold > 20",
    "bmi_range": "min_bmi NOT BETWEEN 10 AND 80 OR max_bmi NOT BETWEEN 10 AND 80",
    "bounds_reversed": "min_bmi > max_bmi",
    "diabetes_conflict": "requires_diabetes AND excludes_diabetes",
}

# Maps each topic kind to the array column that holds a study's topics.
TOPIC_COLUMNS = {
    "condition": "conditions",
    "intervention": "interventions.name",
    "phase": "phases",
}

_PREVALENCE_AGGS = [
    "count(*) AS studies",
    *(f"count_if({condition}) AS {name}" for name, condition in RESTRICTIONS.items()),
]


def threshold_histogram(facts: DataFrame, field: str) -> DataFrame:
    """Count studies per distinct non-null value of a numeric fact."""
    return (
        facts.filter(f"{field} IS NOT NULL")
        .groupBy(field)
        .agg(*to_columns("count(*) AS studies"))
    )


def fact_prevalence(facts: DataFrame) -> DataFrame:
    """Return one row with the total study count and the count for each restriction."""
    return facts.selectExpr(*_PREVALENCE_AGGS)


def corrected_prevalence(
    facts: DataFrame, labels: DataFrame, z: float = 1.96, spec: FactSpec = FACTS
) -> DataFrame:
    """Estimate the true number of studies with each flag, with a confidence interval of ``z`` standard errors.

    ``labels`` has one row per labelled study. Studies are stratified by their extracted flag, and the labelled ones
    in each of the two strata are treated as a sample drawn without replacement. ``estimated`` is null if a non-empty
    stratum has fewer than two labels. Any selection bias in the labelled studies carries over to the estimate.
    """
    ground_truth = labels.selectExpr(
        KEY, *(f"{flag} AS labeled_{flag}" for flag in spec.flags)
    )

    def build_stratum_stats(flag: str, condition: str) -> str:
        return sql.struct(
            size=f"double(count_if({condition}))",
            sampled=f"count_if({condition} AND labeled_{flag} IS NOT NULL)",
            share=f"avg(if({condition}, int(labeled_{flag}), NULL))",
        )

    def sum_over_strata(term: str) -> str:
        stratum_term = (
            f"CASE WHEN s.size = 0 THEN 0D WHEN s.sampled >= 2 THEN {term} END"
        )
        return f"aggregate(strata, 0D, (total, s) -> total + {stratum_term})"

    aggs_by_flag = {
        flag: {
            "studies": "count(*)",
            "extracted": f"count_if({flag})",
            "labeled": f"count(labeled_{flag})",
            "strata": sql.array(
                [
                    build_stratum_stats(flag, flag),
                    build_stratum_stats(flag, f"NOT {flag}"),
                ]
            ),
        }
        for flag in spec.flags
    }
    variance = sum_over_strata(
        "s.size * (s.size - s.sampled) * s.share * (1 - s.share) / (s.sampled - 1)"
    )
    estimates = aggregate_by_field(
        facts.join(ground_truth, KEY, "left"), aggs_by_flag
    ).selectExpr(
        "* EXCEPT (strata)",
        f"{sum_over_strata('s.size * s.share')} AS estimated",
        f"{literal(z)} * sqrt({variance}) AS margin",
    )
    return estimates.selectExpr(
        "* EXCEPT (margin)", "estimated - margin AS low", "estimated + margin AS high"
    )


def prevalence_by_segment(
    studies: DataFrame, first_column: str, second_column: str
) -> DataFrame:
    """Compute ``fact_prevalence`` and enrollment over a cube of two columns: both, each alone, and the total."""
    grouping_labels = literal(["both", first_column, second_column, "total"])
    segments = studies.cube(first_column, second_column).agg(
        *to_columns(
            f"{grouping_labels}[int(grouping_id())] AS grouped_by",
            *_PREVALENCE_AGGS,
            "coalesce(sum(enrollment), 0) AS enrollment",
        )
    )
    return segments.selectExpr("grouped_by", "* EXCEPT (grouped_by)")


def eligibility_by_topic(studies: DataFrame) -> DataFrame:
    """Summarize study counts, diabetes rules and the most common minimum BMI per condition, intervention and phase."""
    topic_rows = sql.rows(
        sql.struct(
            kind=literal(kind),
            topics=f"array_distinct(transform({column}, name -> {normalize_name('name')}))",
        )
        for kind, column in TOPIC_COLUMNS.items()
    )
    per_min_bmi = (
        studies.selectExpr("*", topic_rows)
        .selectExpr("*", "explode(topics) AS topic")
        .filter("topic IS NOT NULL")
        .groupBy("kind", "topic", "min_bmi")
        .agg(*to_columns(*_PREVALENCE_AGGS))
    )
    min_bmi_mode = (
        "min_by(min_bmi, struct(-studies, min_bmi)) FILTER (WHERE min_bmi IS NOT NULL)"
    )
    return per_min_bmi.groupBy("kind", "topic").agg(
        *to_columns(
            "sum(studies) AS studies",
            "sum(excl_diabetes) AS excl_diabetes",
            "sum(req_diabetes) AS req_diabetes",
            f"{min_bmi_mode} AS usual_min_bmi",
        )
    )


def top_sponsors(studies: DataFrame, predicate: str, k: int) -> DataFrame:
    """Return the top ``k`` sponsors per sponsor class by number of studies matching the SQL ``predicate``."""
    sponsors = (
        with_columns_evaluated_once(studies, sponsor=normalize_name("lead_sponsor"))
        .filter("sponsor IS NOT NULL")
        .groupBy("sponsor_class", "sponsor")
        .agg(
            *to_columns(
                "count(*) AS studies",
                f"count_if({predicate}) AS matches",
                f"coalesce(sum(enrollment) FILTER (WHERE {predicate}), 0) AS matching_enrollment",
            )
        )
        .filter("matches > 0")
    )
    return top_k_per_key(
        sponsors, ["sponsor_class"], ["matches DESC", "sponsor"], k
    ).selectExpr(
        "sponsor_class", "place", "sponsor", "studies", "matches", "matching_enrollment"
    )


def floor_trend(studies: DataFrame) -> DataFrame:
    """Per start year, compute the median minimum BMI, the share of minimums under 30, and the prior year's share."""
    date_pattern = literal(r"\A[0-9]{4}(-[0-9]{2}){1,2}\z")
    per_min_bmi = (
        studies.filter(f"start_date_raw RLIKE {date_pattern}")
        .groupBy(
            *to_columns(
                "try_cast(left(start_date_raw, 4) AS int) AS start_year", "min_bmi"
            )
        )
        .agg(*to_columns("count(*) AS studies", "count(min_bmi) AS floors"))
    )
    per_year = per_min_bmi.groupBy("start_year").agg(
        *to_columns(
            "sum(studies) AS studies",
            "sum(floors) AS with_floor",
            "percentile(min_bmi, 0.5, floors) AS median_floor",
            "try_divide(sum(if(min_bmi < 30, floors, 0)), sum(floors)) AS share_under_30",
        )
    )
    prior_year_window = "ORDER BY start_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return per_year.selectExpr(
        "*", f"max(share_under_30) OVER ({prior_year_window}) AS prior_share_under_30"
    )


def find_implausible_facts(facts: DataFrame) -> DataFrame:
    """Count the rows flagged by ``IMPLAUSIBILITY_RULES`` per study and ``problem``."""
    return (
        facts.filter(f"{KEY} IS NOT NULL")
        .selectExpr(KEY, f"explode({sql.names_where(IMPLAUSIBILITY_RULES)}) AS problem")
        .groupBy(KEY, "problem")
        .agg(*to_columns("count(*) AS affected_rows"))
    )


def find_ungrounded_numbers(
    facts: DataFrame, studies: DataFrame, spec: FactSpec = FACTS
) -> DataFrame:
    """Find extracted numbers that don't appear in their study's criteria text.

    Numbers are parsed out before the join to avoid shuffling the text.
    """
    number_matches = find_all("criteria_text", r"[0-9]+(?:\.[0-9]+)?")
    text_numbers = studies.filter("criteria_text IS NOT NULL").selectExpr(
        KEY,
        f"array_distinct(CAST({number_matches} AS array<double>)) AS numbers",
        f"{contains_any('criteria_text', 'mmol/mol')} AS mentions_mmol",
    )
    unpivot_expr = sql.rows(
        sql.struct(field=literal(name), value=name) for name in spec.numbers
    )
    return (
        facts.join(text_numbers, KEY)
        .selectExpr("*", unpivot_expr)
        .filter("NOT array_contains(numbers, value)")
        .selectExpr(KEY, "field", "value", "mentions_mmol")
    )


def count_duplicate_text_conflicts(
    facts: DataFrame, studies: DataFrame, spec: FactSpec = FACTS
) -> DataFrame:
    """Per fact, count the duplicate criteria texts whose studies received conflicting answers.

    ``outvoted`` counts the studies that differ from the most common answer for their text. A text has at most
    one correct answer, so this is a lower bound on the number of errors.
    """
    digests = studies.filter("criteria_text IS NOT NULL").selectExpr(
        KEY, f"{digest('criteria_text')} AS digest"
    )
    duplicate_texts = (
        count_fact_values(facts.join(digests, KEY), ["digest"], spec)
        .groupBy("digest", "field")
        .agg(
            *to_columns("sum(count) AS studies", "sum(count) - max(count) AS outvoted")
        )
        .filter("studies > 1")
    )
    return duplicate_texts.groupBy("field").agg(
        *to_columns(
            "count(*) AS shared_texts",
            "sum(studies) AS studies",
            "count_if(outvoted > 0) AS conflicting_texts",
            "sum(outvoted) AS outvoted",
        )
    )
