"""Read and write NDJSON batch files.

A batch is either a file ``studies_<batch id>.ndjson``, optionally gzipped, or a folder
``file_name=studies_<batch id>.ndjson`` of numbered part files. Spark writes the second form, so that no
batch has to pass through a single task.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from studyfacts.functions.sql import literal
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.rows import get_shuffle_partitions
from studyfacts.preset import KEY
from studyfacts.sources import folders
from studyfacts.sources.inputs import create_empty_input

BATCH_GLOB = "studies_*.ndjson"

# Sort key that preserves line order within a batch without computing line numbers: part file, split offset, row ID.
LINE_ORDER = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id())"


def write_batches(records: DataFrame, folder: str) -> None:
    """Write one gzipped batch per ``source_batch``, embedding each ``payload`` without reserializing it.

    Line breaks, which JSON only allows between tokens, are replaced with spaces. There is no shuffle: each task
    writes a part file for every batch it has records for.
    """
    envelope = f"trim(TRAILING '}}' FROM to_json(struct({KEY}, source_batch)))"
    single_line_payload = (
        "replace(replace(coalesce(payload, 'null'), '\\n', ' '), '\\r', ' ')"
    )
    lines = records.selectExpr(
        f"""concat({envelope}, ',"payload":', {single_line_payload}, '}}') AS line""",
        f"replace({literal(BATCH_GLOB)}, '*', source_batch) AS file_name",
    )
    lines.write.partitionBy("file_name").text(folder, compression="gzip")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all batches under ``folder`` as a single load with the current timestamp. Other files are not opened."""
    load_at = datetime.now(UTC).replace(tzinfo=None)
    name_pattern = re.escape(BATCH_GLOB).replace(r"\*", "[^/]*")
    path_pattern = literal(rf"/(?:file_name=)?({name_pattern})(?:\.gz|/[^/]+)?$")
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.filter(f"_metadata.file_path RLIKE {path_pattern}").selectExpr(
        f"regexp_extract(_metadata.file_path, {path_pattern}, 1) AS file_name",
        f"{LINE_ORDER} AS line_no",
        "value AS line",
        f"{literal(load_at)} AS load_at",
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace the ``line_no`` sort key with a 1-based line number per batch. ``lines`` must be checkpointed."""
    with_offsets = with_exclusive_running_sum(
        lines, "earlier", "1L", ["line_no"], ["load_at", "file_name"]
    )
    return with_offsets.withColumn("line_no", with_offsets.earlier + 1).drop("earlier")


def write_loads(lines: DataFrame, folder: str) -> None:
    """Write ``lines`` as text files, with one folder of batches per ``load_at``.

    Rows are deduplicated and part files are numbered in line order. Embedded line feeds are
    replaced with carriage returns, which are equivalent in JSON.
    """
    sort_keys = ["load_at", "file_name", "line_no"]
    (
        lines.repartitionByRange(get_shuffle_partitions(lines), *sort_keys)
        .dropDuplicates(sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("replace(line, '\\n', '\\r') AS line", "load_at", "file_name")
        .write.partitionBy("load_at", "file_name")
        .text(folder)
    )


def read_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all loads under ``folder``. Filters on ``load_at`` or ``file_name`` prune partitions."""
    if not any(
        name.startswith("load_at=") for name in folders.list_names(spark, folder)
    ):
        return create_empty_input(spark, "batch_lines")
    schema = "value string, load_at timestamp_ntz, file_name string"
    lines = spark.read.schema(schema).text(folder, lineSep="\n")
    return lines.selectExpr(
        "file_name", f"{LINE_ORDER} AS line_no", "value AS line", "load_at"
    )
