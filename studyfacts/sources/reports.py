"""Read and write reports as sorted, tab-separated text: a header line followed by one line per row.

Cells are JSON-encoded, so strings are quoted, line breaks and tabs are escaped, nothing is truncated, and null
is distinct from the empty string. A large report is a folder of part files whose names sort in row order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions import sql
from studyfacts.functions.sql import to_columns, identifier, literal
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.rows import union_by_name
from studyfacts.scratch import checkpoint
from studyfacts.sources.batches import LINE_ORDER

_SORT_KEYS = ["is_row", "number IS NULL", "number", "texts", "line"]


class Order(NamedTuple):
    """Ascending sort, nulls last, by the ``number`` expression, then the ``texts`` columns, then the formatted line."""

    number: str = "0"
    texts: Sequence[str] = ()


def to_sorted_lines(df: DataFrame, order: Order = Order()) -> DataFrame:
    """Format ``df`` as a single ``line`` column: the header followed by the sorted rows."""
    return (
        checkpoint(_format_lines(df, order))
        .orderBy(*to_columns(*_SORT_KEYS))
        .select("line")
    )


def write_reports(reports: Mapping[str, tuple[DataFrame, Order]], folder: str) -> None:
    """Write each report to ``<folder>/report=<name>``, using a single distributed sort for all of them."""
    lines = union_by_name(
        *(
            _format_lines(*report).selectExpr("*", f"{literal(name)} AS report")
            for name, report in reports.items()
        )
    )
    sorted_lines = checkpoint(lines).orderBy(*to_columns("report", *_SORT_KEYS))
    sorted_lines.select("report", "line").write.partitionBy("report").text(folder)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``report`` name, 1-based row number (``place``) and ``cells`` (column name to string map)."""
    lines = spark.read.schema("value string, report string").text(folder, lineSep="\n")
    split_lines = lines.selectExpr(
        "report", f"{LINE_ORDER} AS position", "split(value, '\\t') AS cells"
    )
    numbered_lines = checkpoint(
        with_exclusive_running_sum(
            split_lines, "place", "1", ["position"], keys=["report"]
        )
    )
    headers = numbered_lines.filter("place = 0").selectExpr("report", "cells AS names")
    decoded_cells = (
        "transform(cells, cell -> from_json('[' || cell || ']', 'array<string>')[0])"
    )
    records = numbered_lines.filter("place > 0").join(
        headers.hint("broadcast"), "report"
    )
    return records.selectExpr(
        "report", "place", f"map_from_arrays(names, {decoded_cells}) AS cells"
    )


def _format_lines(df: DataFrame, order: Order) -> DataFrame:
    def encode_cell(name: str) -> str:
        json_array = (
            f"to_json(array({identifier(name)}), map('ignoreNullFields', 'false'))"
        )
        return f"substr({json_array}, 2, length({json_array}) - 2)"

    text_sort_keys = sql.array(
        sql.struct(is_null=f"{name} IS NULL", text=f"string({name})")
        for name in ["''", *order.texts]
    )
    rows = df.selectExpr(
        "true AS is_row",
        f"double({order.number}) AS number",
        f"{text_sort_keys} AS texts",
        f"concat_ws('\\t', {', '.join(map(encode_cell, df.columns))}) AS line",
    )
    header = literal("\t".join(df.columns))
    return union_by_name(
        rows, df.sparkSession.sql(f"SELECT false AS is_row, {header} AS line")
    )
