"""Data integrity checks that fail the job, and row count reconciliation across tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from studyfacts.functions.sql import to_columns
from studyfacts.operators.rows import union_by_name
from studyfacts.preset import KEY

_DUPLICATE_COUNT_EXPR = f"count(*) - count(DISTINCT {KEY}) AS surplus_rows"


class IntegrityError(RuntimeError):
    """Raised when a table violates a constraint that downstream steps rely on."""


def require_zero_counts(counts: Mapping[str, int], message: str) -> None:
    if violations := {name: count for name, count in counts.items() if count}:
        raise IntegrityError(f"{message}: {violations}")


def count_rows_per_key(**tables: DataFrame) -> DataFrame:
    """Return one row per key found in any table, with its row count in each table in a column named after it."""
    tagged_dfs = (
        df.selectExpr(KEY, f"{index} AS source")
        for index, df in enumerate(tables.values())
    )
    count_exprs = (
        f"count_if(source = {index}) AS {name}" for index, name in enumerate(tables)
    )
    return union_by_name(*tagged_dfs).groupBy(KEY).agg(*to_columns(*count_exprs))


def require_unique_keys(table: DataFrame) -> None:
    """Raise ``IntegrityError`` if the table has duplicate or null keys."""
    require_zero_counts(
        table.selectExpr(_DUPLICATE_COUNT_EXPR).collect()[0].asDict(),
        "keys aren't unique",
    )


def require_complete_facts(facts_df: DataFrame, expected_df: DataFrame) -> None:
    """Raise ``IntegrityError`` if a study has multiple facts rows, or a study in ``expected_df`` has none."""
    counts_df = count_rows_per_key(facts=facts_df, due=expected_df)
    violations_df = counts_df.selectExpr(
        "count_if(facts > 1) AS repeated", "count_if(facts = 0) AS still_due"
    )
    require_zero_counts(
        violations_df.collect()[0].asDict(), "facts and criteria don't add up"
    )


def reconcile_counts(
    studies_df: DataFrame,
    extracted_df: DataFrame,
    labels_df: DataFrame,
    predicted_df: DataFrame,
) -> DataFrame:
    """Return one row of counts reconciling studies with extracted keys, and label rows with predicted keys."""
    tagged_df = union_by_name(
        studies_df.selectExpr(
            KEY, "true AS study", "criteria_text IS NOT NULL AS criteria"
        ),
        extracted_df.selectExpr(KEY, "true AS extracted"),
        labels_df.selectExpr(KEY, "true AS label"),
        predicted_df.selectExpr(KEY, "true AS predicted"),
    )
    per_key_df = tagged_df.groupBy(KEY).agg(
        *to_columns(
            *(
                f"count_if({column}) AS {column}"
                for column in tagged_df.columns
                if column != KEY
            )
        )
    )
    return per_key_df.selectExpr(
        "sum(study) AS studies",
        "sum(criteria) AS with_criteria",
        "count_if(extracted > 0) AS extracted",
        "count_if(criteria > 0 AND extracted = 0) AS pending",
        "count_if(criteria = 0 AND extracted > 0) AS orphan_facts",
        "sum(label) AS label_rows",
        "sum(label) FILTER (WHERE predicted = 0) AS unpaired_labels",
    ).fillna(0)
