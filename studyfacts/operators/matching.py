"""Filter studies by registry fields, or by eligibility for a non-diabetic patient with a given BMI."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from studyfacts.functions.numbers import age_in_years
from studyfacts.functions.sql import (
    all_of,
    to_columns,
    literal,
    names_where,
    rows,
    struct,
)
from studyfacts.preset import FACTS, KEY
from studyfacts.spec import FactSpec


@dataclass(frozen=True)
class StudyFilter:
    """Filter conditions combined with AND. A field set to None matches every study."""

    phases: Sequence[str] | None = None
    statuses: Sequence[str] | None = None
    study_type: str | None = None

    def condition(self) -> str:
        allowed_values = {
            "phases": self.phases,
            "array(overall_status)": self.statuses,
            "array(study_type)": None if self.study_type is None else [self.study_type],
        }
        return all_of(
            f"arrays_overlap({array_expr}, {literal(list(values))})"
            for array_expr, values in allowed_values.items()
            if values is not None
        )


def filter_studies(trials: DataFrame, filters: Mapping[str, StudyFilter]) -> DataFrame:
    """Return one row per trial and matching filter, identified by ``filter_name``, in a single scan."""
    matched_filters = names_where(
        {name: study_filter.condition() for name, study_filter in filters.items()}
    )
    return trials.selectExpr(f"explode({matched_filters}) AS filter_name", "*")


def eligibility_predicate(
    bmi: str, open_floor: bool = False, allow_excludes_diabetes: bool = False
) -> str:
    """Return a SQL predicate on a study's facts that is true if the patient is eligible.

    By default a study must specify a minimum BMI and have no diabetes criteria. ``open_floor`` also
    matches studies with no minimum, unless their model call failed. ``allow_excludes_diabetes``
    also matches studies that exclude diabetes, since the patient doesn't have it.
    """
    no_min_bmi = (
        "min_bmi IS NULL AND requires_diabetes IS NOT NULL" if open_floor else "false"
    )
    return all_of(
        [
            f"{bmi} >= min_bmi OR {no_min_bmi}",
            f"({bmi} > max_bmi) IS NOT TRUE",
            "requires_diabetes IS NOT TRUE",
            "true" if allow_excludes_diabetes else "excludes_diabetes IS NOT TRUE",
        ]
    )


def match_studies(
    facts: DataFrame,
    trials: DataFrame,
    bmi: float,
    open_floor: bool = False,
    allow_excludes_diabetes: bool = False,
) -> DataFrame:
    """Return the trials the patient is eligible for, with their facts. See ``eligibility_predicate`` for options."""
    matching_facts = facts.filter(
        eligibility_predicate(literal(float(bmi)), open_floor, allow_excludes_diabetes)
    )
    return trials.join(matching_facts, KEY)


def acceptance_curve(facts: DataFrame, bmis: Sequence[float]) -> DataFrame:
    """Count the matching studies for each BMI, under the default rules and with both eligibility options enabled."""
    explode_bmis = f"explode({literal([float(bmi) for bmi in bmis])}) AS bmi"
    counts = (
        facts.groupBy("min_bmi", "max_bmi", "requires_diabetes", "excludes_diabetes")
        .count()
        .selectExpr("*", explode_bmis)
        .selectExpr(
            "bmi",
            f"if({eligibility_predicate('bmi')}, count, 0) AS strict",
            f"if({eligibility_predicate('bmi', True, True)}, count, 0) AS inclusive",
        )
    )
    zero_counts = facts.sparkSession.sql(
        f"SELECT {explode_bmis}, 0L AS strict, 0L AS inclusive"
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("bmi")
        .agg(
            *to_columns("sum(strict) AS studies", "sum(inclusive) AS inclusive_studies")
        )
    )


def expand_fact_variants(pairs: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Expand each label/prediction pair into three rows, one per ``reading``, with unprefixed fact columns.

    The variants are ``extracted``; ``labelled``, where an invalid flag falls back to its extracted value; and
    ``both``, which matches only the patients who are eligible under both of the other two.
    """
    extracted = {
        name: f"predicted_{name}" for name in ["min_bmi", "max_bmi", *spec.flags]
    }
    labelled = {
        name: f"coalesce({name}, predicted_{name})" if name in spec.flags else name
        for name in extracted
    }
    intersection = {
        name: f"{'least' if name == 'max_bmi' else 'greatest'}({extracted[name]}, {labelled[name]})"
        for name in extracted
    }
    variants = {"extracted": extracted, "labelled": labelled, "both": intersection}
    passthrough_cols = pairs.drop(*spec.names, *extracted.values()).columns
    return pairs.selectExpr(
        *passthrough_cols,
        rows(
            struct(reading=literal(name), **facts) for name, facts in variants.items()
        ),
    )


def with_ages_in_years(trials: DataFrame) -> DataFrame:
    """Replace the registry's raw age limit strings with ``min_age_years`` and ``max_age_years``."""
    return trials.selectExpr(
        "* EXCEPT (min_age_raw, max_age_raw)",
        f"{age_in_years('min_age_raw')} AS min_age_years",
        f"{age_in_years('max_age_raw')} AS max_age_years",
    )


def eligibility(
    trials: DataFrame, facts: DataFrame, spec: FactSpec = FACTS
) -> DataFrame:
    """Enrich each trial with its age limits in years, its ``fact_state`` and its facts, if any."""
    trials_with_ages = with_ages_in_years(trials).selectExpr(
        "*", "criteria_text IS NOT NULL AS has_criteria"
    )
    return trials_with_ages.join(
        facts.selectExpr(KEY, "valid", *spec.names), KEY, "left"
    ).selectExpr(
        "* EXCEPT (has_criteria, valid)",
        """CASE
            WHEN valid THEN 'extracted'
            WHEN NOT valid THEN 'failed'
            WHEN has_criteria THEN 'pending'
            ELSE 'no_criteria'
        END AS fact_state""",
    )
