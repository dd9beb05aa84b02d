"""Flatten and explode JSON documents into columns and rows.

A document column holds either JSON text or a variant. Text is parsed once per query, and only for the requested
paths. For a variant in a stored table, only those paths are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, VariantType

from studyfacts import kernels
from studyfacts.functions import sql, variants
from studyfacts.functions.json_text import (
    is_json,
    member,
    parse_as,
    parse_variant,
    build_struct_type,
)
from studyfacts.functions.sql import literal
from studyfacts.operators.rows import with_columns_evaluated_once
from studyfacts.preset import STUDY_FIELDS
from studyfacts.spec import Field

# Maps each field of a study summary to its output expression.
_SUMMARY_EXPRS = {
    "overall_status": "overall_status",
    "enrollment": "enrollment",
    "criteria_text": "bigint(length(criteria_text)) AS criteria_chars",
}


@cache
def _parse_ddl_type(ddl: str) -> DataType:
    return DataType.fromDDL(ddl)


def _is_variant_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, VariantType)


def with_document(
    df: DataFrame, column: str = "payload", name: str = "document"
) -> DataFrame:
    """Parse the JSON text in ``column`` into a new variant column, which is null for null or malformed input.

    Variants don't support duplicate object keys. Only documents that have them go through a Python UDF, which keeps
    the last value for each key. A document over the 128 MiB variant size limit fails the job.
    """
    first_pass = with_columns_evaluated_once(df, _parsed=parse_variant(column))
    rejected_json = F.expr(f"if(_parsed IS NULL AND {is_json(column)}, {column}, NULL)")
    repaired = first_pass.withColumn(
        "_repaired",
        F.arrow_udf(kernels.without_repeated_names, "string")(rejected_json),
    )
    reparse_expr = f"coalesce({parse_variant('_repaired')}, raise_error('a JSON document is too large for a variant'))"
    return repaired.selectExpr(
        "* EXCEPT (_parsed, _repaired)",
        f"if(_repaired IS NULL, _parsed, {reparse_expr}) AS {name}",
    )


def parsed(df: DataFrame, column: str = "payload") -> DataFrame:
    """Convert ``column`` to a variant if it isn't one already."""
    if _is_variant_column(df, column):
        return df
    return (
        with_document(df, column, "_document")
        .drop(column)
        .withColumnRenamed("_document", column)
    )


def flatten_payload(
    df: DataFrame, fields: Iterable[Field], column: str = "payload"
) -> DataFrame:
    """Replace the documents in ``column`` with one typed column per field.

    A field is null if its path is missing, its value is JSON null or can't be cast, or the JSON is malformed.
    See ``variants.cast_variant`` for the casting rules. No rows are dropped.
    """
    fields = list(fields)
    if _is_variant_column(df, column):
        values = {
            f"_{field.name}": variants.get_nested_field(column, field.path.split("."))
            for field in fields
        }
        document = sql.struct(**values)
        sources = [member("_document", name) for name in values]
    else:
        document = parse_as(
            column, build_struct_type({field.path: "variant" for field in fields})
        )
        sources = [member("_document", field.path) for field in fields]
    # Spark's size estimate ignores columns added by a generator, but shrinks when they are dropped. Build the variants
    # before the generator; otherwise a large corpus would appear small enough to broadcast.
    extracted = with_columns_evaluated_once(
        df.withColumn(column, F.expr(document)), _document=column
    )
    cast_exprs = (
        variants.cast_variant(source, _parse_ddl_type(field.type))
        for source, field in zip(sources, fields)
    )
    columns = (f"{value} AS {field.name}" for value, field in zip(cast_exprs, fields))
    return extracted.selectExpr(f"* EXCEPT ({column}, _document)", *columns)


def extract_study_fields(df: DataFrame, *field_names: str) -> DataFrame:
    """Replace ``payload`` with the named study fields, or with all of them if none are given."""
    return flatten_payload(
        df, (STUDY_FIELDS[name] for name in field_names or STUDY_FIELDS)
    )


def summarize_studies(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``keep_columns`` and the summary fields of ``payload`` that distinguish a study's versions."""
    return extract_study_fields(df, *_SUMMARY_EXPRS).selectExpr(
        *keep_columns, *_SUMMARY_EXPRS.values()
    )


def summarize_records(lines: DataFrame, *record_fields: str) -> DataFrame:
    """Select the top-level ``record_fields`` and the study summary fields, parsing each ``line`` only once."""
    payload_fields = [
        replace(STUDY_FIELDS[name], path=f"payload.{STUDY_FIELDS[name].path}")
        for name in _SUMMARY_EXPRS
    ]
    fields = [*(Field(name, name) for name in record_fields), *payload_fields]
    return flatten_payload(lines.select("line"), fields, "line").selectExpr(
        *record_fields, *_SUMMARY_EXPRS.values()
    )


def explode_keys(df: DataFrame, path: str, column: str = "payload") -> DataFrame:
    """Explode the object at ``path`` into one row per member, with its name in ``key``."""
    if _is_variant_column(df, column):
        members = variants.members(variants.get_nested_field(column, path.split(".")))
    else:
        members = member(
            parse_as(column, build_struct_type({path: "map<string, string>"})), path
        )
    with_keys = with_columns_evaluated_once(
        df, _names=f"array_distinct(map_keys({members}))"
    )
    return with_keys.selectExpr(
        f"* EXCEPT ({column}, _names)", "explode(_names) AS key"
    )


def explode_values(df: DataFrame, path: str, column: str = "payload") -> DataFrame:
    """Explode the array at ``path`` into one row per element, as a string in ``value``."""
    elements = flatten_payload(df, [Field("elements", path, "array<string>")], column)
    return elements.selectExpr("* EXCEPT (elements)", "explode(elements) AS value")


def explode_paths(
    df: DataFrame, paths: Sequence[str], column: str = "payload"
) -> DataFrame:
    """Return one row per value matched by each of ``paths``; see ``variants.values_at_path`` for the syntax.

    Each row has the ``path``, the value's 1-based ``position`` among that path's matches in the document, and its
    ``json_type``. Scalars are in ``text_value``, ``number_value`` or ``boolean_value``; arrays and objects report
    their size in ``children``. All paths are read in a single scan with no shuffle.
    """
    if not paths:
        raise ValueError("give at least one path")
    passthrough_columns = [
        sql.identifier(name) for name in df.columns if name != column
    ]
    structs_by_path = {
        path: sql.struct(
            path=literal(path), _values=variants.values_at_path(column, path)
        )
        for path in paths
    }
    values = (
        parsed(df, column)
        .selectExpr(*passthrough_columns, sql.rows(structs_by_path.values()))
        .selectExpr(
            *passthrough_columns, "path", "posexplode(_values) AS (position, _value)"
        )
    )
    return with_columns_evaluated_once(
        values, json_type=variants.json_type("_value")
    ).selectExpr(
        *passthrough_columns,
        "path",
        "position + 1 AS position",
        "json_type",
        "if(json_type = 'string', string(_value), NULL) AS text_value",
        "if(json_type = 'number', double(_value), NULL) AS number_value",
        "if(json_type = 'boolean', boolean(_value), NULL) AS boolean_value",
        f"""CASE json_type
            WHEN 'object' THEN size({variants.members("_value")})
            WHEN 'array' THEN size({variants.elements("_value")})
        END AS children""",
    )
