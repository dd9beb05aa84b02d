"""Schemas and readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.preset import FACTS
from studyfacts.sources import folders

SCHEMAS = {
    "api_pages": (
        "source_batch string, page_no bigint, page_token string, http_status int, "
        "fetched_at timestamp_ntz, body string"
    ),
    "batch_lines": "file_name string, line_no bigint, line string, load_at timestamp_ntz",
    "studies_raw": "nct_id string, payload string, ingested_at timestamp_ntz, source_batch string",
    "model_replies": (
        "call_id bigint, nct_id string, run_name string, called_at timestamp_ntz, "
        "logged_at timestamp_ntz, reply string"
    ),
    "hand_labels": (
        "sheet_name string, row_no bigint, labeler string, nct_id string, title string, "
        + "".join(f"{name} string, " for name in FACTS.names)
        + "note string"
    ),
    "patients": (
        "patient_id bigint, asked_at timestamp_ntz, main_condition string, bmi double, "
        "has_diabetes boolean, had_bariatric_surgery boolean, is_pregnant boolean, "
        "age_years int, sex string"
    ),
}

# Primary key columns of each table. Rows with the same key are duplicates.
PRIMARY_KEYS = {
    "api_pages": ("source_batch", "page_no"),
    "batch_lines": ("load_at", "file_name", "line_no"),
    "studies_raw": ("nct_id",),
    "model_replies": ("call_id",),
    "hand_labels": ("sheet_name", "row_no"),
    "patients": ("patient_id",),
}


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def get_document_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the total size of the input tables that hold study documents, or of all of ``data_dir`` if none exist."""
    table_paths = [
        input_path(data_dir, name)
        for name in ("studies_raw", "batch_lines", "api_pages")
    ]
    for paths in (table_paths, [str(data_dir)]):
        if existing_paths := [path for path in paths if folders.exists(spark, path)]:
            return sum(folders.get_size_bytes(spark, path) for path in existing_paths)
    return 0


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def create_empty_input(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of an input table."""
    return spark.range(0).selectExpr(
        f"inline(CAST(NULL AS array<struct<{SCHEMAS[name]}>>))"
    )
