"""Read and write label sheets as spreadsheet-compatible CSV: UTF-8, doubled quotes, multi-line cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions.sql import to_columns, identifier, literal, struct
from studyfacts.operators.rows import join_evenly
from studyfacts.preset import FACTS, KEY
from studyfacts.scratch import checkpoint
from studyfacts.spec import FactSpec

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would make the parser drop NUL characters.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Characters to strip from column names: a byte order mark, the CR of a CRLF line ending, and padding.
_HEADER_STRIP_CHARS = "\ufeff\r\t "


def write_sheets(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV files with a header. Nulls and empty strings are both written as empty cells."""
    df.write.options(**_CSV_OPTIONS, header="true", emptyValue="").csv(folder)


def write_label_template(
    sample: DataFrame, folder: str, spec: FactSpec = FACTS
) -> None:
    """Write a single sheet for manual labelling: the sample sorted by key, with a blank column per fact.

    The fact columns are blanked even if the sample has them, so a labeller never sees an answer.
    """
    context_columns = [
        identifier(name) for name in sample.columns if name not in spec.names
    ]
    sheet = sample.selectExpr(
        *context_columns, *(f"string(NULL) AS {name}" for name in spec.names)
    )
    write_sheets(sheet.repartition(1).sortWithinPartitions(KEY), folder)


def read_sheets(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``sheet_name``, ``row_no`` and the given string ``columns`` from the CSV files at ``path``.

    Each file is parsed using its own header, so columns may be reordered or added; a file missing
    any of ``columns`` raises an error. Rows are identified by file name and position, unless the
    file has its own ``sheet_name`` and ``row_no`` columns, as a multi-sheet export does. Empty
    cells are read as null.
    """
    output_columns = ["sheet_name", "row_no", *columns]

    def cell_sql(name: str, fallback: str) -> str:
        column_index = f"layout.places[{output_columns.index(name)}]"
        value = f"trim(TRAILING if({column_index} = layout.before_crlf, '\\r', '') FROM get(cells, {column_index}))"
        return f"if({column_index} >= 0, nullif({value}, ''), {fallback})"

    def missing_column_error_sql(name: str) -> str:
        return f"raise_error(file_name || {literal(f' has no column {name}')})"

    records = _extract_data_rows(checkpoint(_read_records(spark, path)), output_columns)
    return checkpoint(
        records.selectExpr(
            f"coalesce({cell_sql('sheet_name', 'file_name')}, '') AS sheet_name",
            f"bigint({cell_sql('row_no', 'string(row_no)')}) AS row_no",
            *(
                f"{cell_sql(name, missing_column_error_sql(name))} AS {identifier(name)}"
                for name in columns
            ),
        )
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every record, including headers, as a ``cells`` array, since Spark would apply one header to all files."""

    def read_csv(schema: str, *columns: str) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine="true", columnNameOfCorruptRecord="unfit"
        )
        return reader.csv(path).selectExpr(
            *columns, "_metadata.file_path", "monotonically_increasing_id() AS place"
        )

    # With a one-column schema, wider records land intact in the corrupt record column.
    # Their comma count gives an upper bound on the number of cells.
    comma_counts = read_csv(
        "c0 string, unfit string",
        "regexp_count(coalesce(unfit, c0, ''), ',') AS commas",
    )
    headers = comma_counts.groupBy("file_path").agg(
        *to_columns("min_by(commas, place) AS commas")
    )
    (max_columns,) = headers.selectExpr("coalesce(max(commas), 0) + 1").first()
    return read_csv(
        ", ".join(f"c{i} string" for i in range(max_columns)),
        "array(*) AS cells",
        "_metadata.file_name",
    )


def _extract_data_rows(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-header records with their ``row_no`` and the column ``layout`` from their file's header."""
    header = f"transform(cells, name -> btrim(name, {literal(_HEADER_STRIP_CHARS)}))"
    layout = struct(
        places=f"transform({literal(columns)}, wanted -> int(array_position({header}, wanted)) - 1)",
        # Lines are split on LF to preserve CRs within cells, so CRLF line endings leave a CR on the last column.
        before_crlf="array_position(transform(cells, name -> endswith(name, '\\r')), true) - 1",
    )
    header_rows = records.groupBy("file_path").agg(
        *to_columns("min(place) AS start", "min_by(cells, place) AS cells")
    )
    layouts = checkpoint(
        header_rows.selectExpr("file_path", "start", f"{layout} AS layout")
    )
    # A multi-line CSV file is read by a single task, so its records have consecutive ``place`` values.
    with_layout = join_evenly(records, layouts, ["file_path"], spread_by="place")
    return with_layout.selectExpr("*", "place - start AS row_no").filter("row_no > 0")
