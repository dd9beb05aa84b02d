"""Attribute model errors to the criteria wording associated with them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from studyfacts.functions import sql
from studyfacts.functions.sql import to_columns, literal
from studyfacts.functions.text import normalize_lines, find_all, lines
from studyfacts.operators.rows import (
    with_columns_evaluated_once,
    first_per_key,
    join_evenly,
)
from studyfacts.operators.scoring import is_correct
from studyfacts.preset import FACT_KEYWORDS, FACTS, KEY
from studyfacts.scratch import checkpoint
from studyfacts.spec import Fact, FactSpec


def error_kind_expr(fact: Fact) -> str:
    """Return SQL classifying the error on ``fact``: null if the prediction is correct or a flag label is invalid."""
    absent_value = "NULL" if fact.is_number else "false"
    is_invalid_label = "false" if fact.is_number else f"{fact.name} IS NULL"
    return f"""CASE
        WHEN {is_correct(fact)} OR {is_invalid_label} THEN NULL
        WHEN predicted_{fact.name} <=> {absent_value} THEN 'missed'
        WHEN {fact.name} <=> {absent_value} THEN 'invented'
        ELSE 'misread' END"""


def with_review_text(
    facts: DataFrame,
    studies: DataFrame,
    keywords: Mapping[str, Sequence[str]] = FACT_KEYWORDS,
    spec: FactSpec = FACTS,
) -> DataFrame:
    """Add a ``text`` column of tokens that cross each fact with the words of the criteria lines mentioning it.

    Wording alone is a weak predictor of errors. It becomes informative when combined with the extracted value,
    e.g. "insulin" with a false flag, or a number that does not appear in the relevant lines.
    """

    def filter_lines(text_lines: str, phrases: Sequence[str]) -> str:
        return f"filter({text_lines}, line -> {sql.any_of(f'contains(line, {literal(p)})' for p in phrases)})"

    def tokenize_fact_lines(name: str) -> str:
        fact_text = f"array_join({filter_lines('relevant', keywords[name])}, ' ')"
        return find_all(fact_text, r"[a-z]+|[0-9]+(?:\.[0-9]+)?")

    def build_feature_tokens(fact: Fact) -> str:
        name, tokens = fact.name, f"about_{fact.name}"
        is_value_in_text = (
            f"exists({tokens}, word -> word RLIKE '^[0-9]' AND double(word) = {name})"
        )
        value_tag = f"if({name} IS NULL, 'none', string({is_value_in_text if fact.is_number else name}))"
        mention_tag = f"if(size({tokens}) = 0, 'silent', 'raised')"
        # Produces " min_bmi_none_raised min_bmi_none_bmi min_bmi_none_percentile ...".
        return f"concat_ws(' {name}_' || {value_tag} || '_', '', '', {mention_tag}, {tokens})"

    all_keywords = sorted(
        {keyword for name in spec.names for keyword in keywords[name]}
    )
    relevant = with_columns_evaluated_once(
        studies, relevant=filter_lines(lines("lower(criteria_text)"), all_keywords)
    )
    tokenized = relevant.selectExpr(
        KEY, *(f"{tokenize_fact_lines(name)} AS about_{name}" for name in spec.names)
    )
    text_expr = f"concat({', '.join(map(build_feature_tokens, spec.facts))}) AS text"
    return facts.join(tokenized, KEY).selectExpr(*facts.columns, text_expr)


def group_errors_by_wording(
    pairs: DataFrame,
    spec: FactSpec = FACTS,
    min_evidence: float = 7.0,
    min_errors: int = 3,
) -> DataFrame:
    """Group the errors in ``pairs`` by wording. Expects one row per study, including its ``criteria_text``.

    A wording is a line with its numbers masked as ``#``. It is error-prone for a fact if its studies have at
    least ``min_errors`` errors on that fact, and their error rate exceeds the overall rate with a
    log-likelihood ratio of at least ``min_evidence``. Each error is attributed to its study's highest-scoring
    error-prone wording, or to a null wording if there is none, so the groups sum to the total error count.
    """
    # Digits inside a word, as in "hba1c", are not masked.
    masked_wording = (
        "array_join(split(wording, '[0-9](?<![a-z0-9].)[0-9]*([.][0-9]+)?'), '#')"
    )
    wordings = f"array_distinct(transform({normalize_lines(lines('criteria_text'))}, wording -> {masked_wording}))"
    studies = checkpoint(
        pairs.selectExpr(
            KEY,
            f"{wordings} AS wordings",
            *(f"{error_kind_expr(fact)} AS {fact.name}" for fact in spec.facts),
        )
    )
    error_prone_wordings = checkpoint(
        _find_error_prone_wordings(studies, spec, min_evidence, min_errors)
    )
    unpivot_facts = sql.rows(
        sql.struct(field=literal(name), kind=name) for name in spec.names
    )
    errors = (
        studies.selectExpr(KEY, "wordings", unpivot_facts)
        .filter("kind IS NOT NULL")
        .selectExpr(KEY, "field", "kind", "explode_outer(wordings) AS wording")
    )
    scored_errors = join_evenly(
        errors, error_prone_wordings, ["field", "wording"], spread_by=KEY
    )
    attributed_errors = first_per_key(
        scored_errors, [KEY, "field"], ["evidence DESC NULLS LAST", "wording"]
    )
    return attributed_errors.groupBy(
        *to_columns("field", "if(evidence IS NULL, NULL, wording) AS wording")
    ).agg(
        *to_columns(
            "count(*) AS disagreements",
            *(
                f"count_if(kind = '{kind}') AS {kind}"
                for kind in ("missed", "invented", "misread")
            ),
            "max(studies) AS studies_with_wording",
            "max(error_rate) AS error_rate",
            "max(usual_rate) AS usual_error_rate",
            f"min({KEY}) AS example_{KEY}",
        )
    )


def _find_error_prone_wordings(
    studies: DataFrame, spec: FactSpec, min_evidence: float, min_errors: int
) -> DataFrame:
    """Return each error-prone ``field`` and ``wording`` with its ``studies``, ``error_rate`` and ``evidence`` score."""
    rates = sql.array(
        sql.struct(
            field=literal(name),
            errors=f"count({name})",
            rate=f"avg(int({name} IS NOT NULL))",
        )
        for name in spec.names
    )
    correct_term = "if(error_rate = 1, 0, (1 - error_rate) * ln((1 - error_rate) / (1 - usual_rate)))"
    log_likelihood_ratio = (
        f"studies * (error_rate * ln(error_rate / usual_rate) + {correct_term})"
    )
    return (
        studies.selectExpr("*", "explode(wordings) AS wording")
        .groupBy("wording")
        .agg(*to_columns("count(*) AS studies", f"{rates} AS here"))
        .withColumn("overall", studies.selectExpr(rates).scalar())
        .selectExpr("wording", "studies", "inline(arrays_zip(here, overall))")
        .filter(f"here.errors >= {min_errors:d} AND here.rate > overall.rate")
        .selectExpr(
            "here.field",
            "wording",
            "studies",
            "here.rate AS error_rate",
            "overall.rate AS usual_rate",
        )
        .selectExpr(
            "*", f"if(error_rate > usual_rate, {log_likelihood_ratio}, 0) AS evidence"
        )
        .filter(f"evidence >= {literal(float(min_evidence))}")
    )
