"""Score predictions against labels.

A *pair* is a label row joined to the prediction for its study. Label columns use the fact names and
prediction columns use ``predicted_<name>``. Comparisons are null-safe, since null means "not stated".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from studyfacts.functions import sql
from studyfacts.functions.numbers import (
    TOLERANCE,
    percent,
    format_decimal,
    values_match,
)
from studyfacts.functions.sql import to_columns, literal
from studyfacts.functions.text import contains_any
from studyfacts.operators.labels import LABEL_ROW_KEYS
from studyfacts.operators.rows import aggregate_by_field
from studyfacts.preset import FACTS, HARD_WORDINGS, KEY
from studyfacts.spec import Fact, FactSpec


def join_labels_to_predictions(
    labels_df: DataFrame,
    predictions_df: DataFrame,
    spec: FactSpec = FACTS,
    prefix: str = "predicted",
) -> DataFrame:
    """Inner join labels to predictions on the exact study key, prefixing the predicted fact columns."""
    prefixed_df = predictions_df.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in spec.names}
    )
    return labels_df.join(prefixed_df, KEY)


def is_correct(
    fact: Fact, tolerance: float = TOLERANCE, prefix: str = "predicted"
) -> str:
    """Return a SQL predicate for whether label and prediction match on ``fact``. Only numbers use the tolerance."""
    return values_match(
        fact.name, f"{prefix}_{fact.name}", tolerance if fact.is_number else 0.0
    )


def with_accuracy(counts_df: DataFrame, total_col: str = "pairs") -> DataFrame:
    """Add ``accuracy_pct``, which is ``correct`` as a percentage of ``total_col``."""
    return counts_df.selectExpr("*", f"{percent('correct', total_col)} AS accuracy_pct")


def field_accuracy(
    pairs_df: DataFrame,
    spec: FactSpec = FACTS,
    tolerance: float = TOLERANCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``pairs``, ``correct`` and ``accuracy_pct`` per group and fact."""
    field_aggs = {
        fact.name: {
            "pairs": "count(*)",
            "correct": f"count_if({is_correct(fact, tolerance)})",
        }
        for fact in spec.facts
    }
    return with_accuracy(aggregate_by_field(pairs_df, field_aggs, by))


def count_fact_values(
    df: DataFrame, by: Sequence[str], spec: FactSpec = FACTS
) -> DataFrame:
    """Count rows per group, fact (``field``) and ``value``. Flags are cast to 0 or 1."""
    unpivot_expr = sql.rows(
        sql.struct(field=literal(name), value=f"double({name})") for name in spec.names
    )
    return df.selectExpr(*by, unpivot_expr).groupBy(*by, "field", "value").count()


def score_value_counts(
    label_counts_df: DataFrame, prediction_counts_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``pairs`` and ``correct`` per group and fact from each side's per-key ``count_fact_values``.

    Joining distinct values instead of rows avoids join explosion for studies with many labels and predictions.
    """
    renamed_df = prediction_counts_df.withColumnsRenamed(
        {"value": "predicted", "count": "predictions"}
    )
    is_match = values_match("value", "predicted", TOLERANCE)
    return (
        label_counts_df.join(renamed_df.hint("merge"), [KEY, "field"])
        .groupBy(*by, "field")
        .agg(
            *to_columns(
                "sum(count * predictions) AS pairs",
                f"sum(if({is_match}, count * predictions, 0)) AS correct",
            )
        )
    )


def overall_accuracy(pairs_df: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Return a single row with the exact-match accuracy across all facts."""
    correct_expr = " + ".join(
        f"count_if({is_correct(fact, tolerance=0)})" for fact in spec.facts
    )
    counts_df = pairs_df.selectExpr(
        "count(*) AS pairs",
        f"{len(spec.facts)} * count(*) AS total_fields",
        f"{correct_expr} AS correct",
    )
    return with_accuracy(counts_df, "total_fields")


def unpivot_fields(pairs_df: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Unpivot to one row per pair and fact, with ``labeled`` and ``predicted`` as doubles. Flags become 0 or 1."""
    fact_structs = (
        sql.struct(
            field=literal(fact.name),
            is_number=literal(fact.is_number),
            labeled=f"double({fact.name})",
            predicted=f"double(predicted_{fact.name})",
        )
        for fact in spec.facts
    )
    return pairs_df.selectExpr("*", sql.rows(fact_structs))


def disagreements(pairs_df: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Return one row per pair and fact whose values are not exactly equal, with both values as strings."""

    def format_value(column: str) -> str:
        return f"if(is_number, {format_decimal(column)}, string(boolean({column}))) AS {column}"

    mismatches_df = unpivot_fields(pairs_df, spec).filter("NOT labeled <=> predicted")
    return mismatches_df.selectExpr(
        *LABEL_ROW_KEYS,
        "field",
        KEY,
        format_value("labeled"),
        format_value("predicted"),
    )


def compare_runs(
    labels_df: DataFrame,
    first_df: DataFrame,
    refined_df: DataFrame,
    spec: FactSpec = FACTS,
) -> DataFrame:
    """Count fixed, regressed and changed answers per fact, over the label rows that both runs predicted."""
    pairs_df = join_labels_to_predictions(
        labels_df, first_df.selectExpr(KEY, *spec.names), spec, "first"
    )
    pairs_df = join_labels_to_predictions(
        pairs_df, refined_df.selectExpr(KEY, *spec.names), spec, "refined"
    )

    def build_aggs(fact: Fact) -> dict[str, str]:
        first_correct = is_correct(fact, prefix="first")
        refined_correct = is_correct(fact, prefix="refined")
        return {
            "pairs": "count(*)",
            "first_correct": f"count_if({first_correct})",
            "refined_correct": f"count_if({refined_correct})",
            "gained": f"count_if({refined_correct} AND NOT {first_correct})",
            "lost": f"count_if({first_correct} AND NOT {refined_correct})",
            "changed": f"count_if(NOT first_{fact.name} <=> refined_{fact.name})",
        }

    return aggregate_by_field(
        pairs_df, {fact.name: build_aggs(fact) for fact in spec.facts}
    )


def flag_confusion(
    pairs_df: DataFrame, by: Sequence[str] = (), spec: FactSpec = FACTS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per group and flag. Pairs with a null are ``unscored``."""
    field_aggs = {
        name: {
            "true_pos": f"count_if({name} AND predicted_{name})",
            "false_pos": f"count_if(NOT {name} AND predicted_{name})",
            "false_neg": f"count_if({name} AND NOT predicted_{name})",
            "true_neg": f"count_if(NOT {name} AND NOT predicted_{name})",
            "unscored": f"count_if({name} IS NULL OR predicted_{name} IS NULL)",
        }
        for name in spec.flags
    }
    return aggregate_by_field(pairs_df, field_aggs, by).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS precision",
        "try_divide(true_pos, true_pos + false_neg) AS recall",
    )


def accuracy_by_slice(
    labels_df: DataFrame,
    predictions_df: DataFrame,
    criteria_df: DataFrame,
    phrases_by_slice: Mapping[str, Sequence[str]] = HARD_WORDINGS,
    spec: FactSpec = FACTS,
) -> DataFrame:
    """Compute ``field_accuracy`` for clean texts, irregular texts, and the texts matching each group of phrases."""
    slices_expr = sql.names_where(
        {
            "clean": "NOT needs_llm_split",
            "irregular": "needs_llm_split",
            **{
                name: contains_any("criteria_text", *phrases)
                for name, phrases in phrases_by_slice.items()
            },
        }
    )
    sliced_df = predictions_df.join(
        criteria_df.selectExpr(KEY, f"{slices_expr} AS slices"), KEY
    )
    pairs_df = join_labels_to_predictions(labels_df, sliced_df, spec).selectExpr(
        "*", "explode(slices) AS slice"
    )
    return field_accuracy(pairs_df, spec, by=["slice"])
