"""Parse manually annotated sheets into typed labels.

An invalid flag is only a warning and loads as null. An invalid number rejects the whole sheet,
because a null number would mean that the study does not specify a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts.functions import cells, sql
from studyfacts.functions.sql import to_columns, literal
from studyfacts.operators.rows import first_per_key, join_aggregate
from studyfacts.preset import FACTS, KEY
from studyfacts.spec import FactSpec

LABEL_ROW_KEYS = ["sheet_name", "row_no"]


def find_rejected_sheets(sheets: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Return the names of the sheets that contain an invalid number."""
    invalid_rows = sheets.filter(sql.any_of(map(cells.is_bad_number, spec.numbers)))
    return invalid_rows.selectExpr("sheet_name").distinct()


def parse_labels(sheets: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Return the accepted sheets' rows with typed facts. Keys are kept as entered; empty keys become null."""
    parse_exprs = {
        KEY: f"nullif({KEY}, '')",
        **{name: cells.number(name) for name in spec.numbers},
        **{name: cells.flag(name) for name in spec.flags},
    }
    accepted = join_aggregate(
        sheets, find_rejected_sheets(sheets, spec), ["sheet_name"], "left_anti"
    )
    return accepted.selectExpr(
        *(f"{parse_exprs.get(name, name)} AS {name}" for name in sheets.columns)
    )


def get_first_labels(labels: DataFrame) -> DataFrame:
    """Return the first label row for each study, ordered by sheet and row."""
    return first_per_key(labels.filter(f"{KEY} IS NOT NULL"), [KEY], LABEL_ROW_KEYS)


def get_first_flag_labels(labels: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Return the first non-null label for each study and flag, ordered by sheet and row."""
    sort_key = sql.struct(*LABEL_ROW_KEYS)
    agg_exprs = (
        f"min_by({flag}, {sort_key}) FILTER (WHERE {flag} IS NOT NULL) AS {flag}"
        for flag in spec.flags
    )
    return labels.filter(f"{KEY} IS NOT NULL").groupBy(KEY).agg(*to_columns(*agg_exprs))


def find_invalid_labels(sheets: DataFrame, spec: FactSpec = FACTS) -> DataFrame:
    """Return one row per invalid fact cell, with its raw value and ``severity``."""
    severity = {
        **{
            name: f"if({cells.is_bad_number(name)}, 'error', NULL)"
            for name in spec.numbers
        },
        **{
            name: f"if({cells.flag(name)} IS NULL, 'warning', NULL)"
            for name in spec.flags
        },
    }
    unpivot_cells = sql.rows(
        sql.struct(field=literal(name), cell=name, severity=severity[name])
        for name in spec.names
    )
    return (
        sheets.selectExpr(*LABEL_ROW_KEYS, KEY, unpivot_cells)
        .filter("severity IS NOT NULL")
        .selectExpr(*LABEL_ROW_KEYS, "field", KEY, "cell", "severity")
    )


def apply_label_corrections(
    facts: DataFrame, labels: DataFrame, spec: FactSpec = FACTS
) -> DataFrame:
    """Overwrite values in ``facts`` where all of a study's labels agree, and add ``corrected_fields``.

    Invalid flags are ignored. A blank number counts as a vote that the study does not specify a value.
    """
    votes = {
        name: f"if({name} IS NULL, NULL, struct({name} AS value))"
        for name in spec.flags
    }
    votes |= {name: f"struct({name} AS value)" for name in spec.numbers}
    consensus = labels.groupBy(KEY).agg(
        *to_columns(
            *(
                f"if(min({vote}) = max({vote}), min({vote}), NULL) AS agreed_{name}"
                for name, vote in votes.items()
            )
        )
    )
    needs_correction = {
        name: f"agreed_{name} IS NOT NULL AND NOT agreed_{name}.value <=> {name}"
        for name in sorted(spec.names)
    }
    return facts.join(consensus, KEY, "left").selectExpr(
        KEY,
        *(
            f"if({needs_correction[name]}, agreed_{name}.value, {name}) AS {name}"
            for name in spec.names
        ),
        f"{sql.names_where(needs_correction)} AS corrected_fields",
    )
