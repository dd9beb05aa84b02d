"""Parse, validate and deduplicate batch file lines for loading into the raw table.

Input lines have ``file_name``, ``line_no``, ``line`` and ``load_at`` columns. A *record* is a batch file line
that is a JSON object with a key and a ``source_batch``. All pending loads are processed in one pass,
with the same result as applying them sequentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from studyfacts.functions.json_spans import classify_json_error, extract_raw_member
from studyfacts.functions.json_text import is_json, parse_as
from studyfacts.functions.sql import to_columns, literal
from studyfacts.functions.text import digest
from studyfacts.functions.variants import as_non_empty_string
from studyfacts.operators.documents import extract_study_fields
from studyfacts.operators.rows import (
    with_columns_evaluated_once,
    latest_per_key,
    union_by_name,
)
from studyfacts.preset import KEY
from studyfacts.sources.batches import BATCH_GLOB

IS_RECORD = f"{KEY} IS NOT NULL AND source_batch IS NOT NULL"

# Orders a study's records by recency. Rows not read from a batch line are null in all but ``source_batch``.
RECENCY_ORDER = ["source_batch", "load_at", "file_name", "line_no"]

_LINE_KEYS = ["load_at", "file_name", "line_no"]
_PRECEDENCE_ORDER = ["load_at", "source_batch", "file_name", "line_no"]

# Match the batch file name pattern, which excludes notes and partial uploads.
_IS_BATCH_FILE = "startswith(file_name, {}) AND endswith(file_name, {})".format(
    *map(literal, BATCH_GLOB.split("*"))
)
_IS_NON_BLANK = "line RLIKE " + literal(r"\P{IsWhite_Space}")

# Metrics that can be observed while the ``stage_lines`` output is written. There are few loads, so the sets are small.
STAGING_COUNT_AGGS = (
    "count(malformed) AS lines",
    f"count_if({IS_RECORD}) AS records",
    "collect_set(string(load_at)) AS loads",
    "array_except(collect_set(if(in_batch, string(load_at), NULL)), collect_set(if(malformed, string(load_at), NULL)))"
    " AS sound_loads",
)


def parse_lines(lines: DataFrame, payload: bool = True) -> DataFrame:
    """Parse the non-blank lines of batch files, adding the key, ``source_batch``, ``payload`` and ``malformed``.

    The payload is the raw text of that JSON member, or null if it is missing or JSON null. Pass ``payload=False``
    when it isn't needed, to save a pass over each line.
    """
    return _parse_record_columns(
        lines.filter(f"{_IS_BATCH_FILE} AND {_IS_NON_BLANK}"), "true", payload
    )


def stage_lines(lines: DataFrame, payload: bool = True) -> DataFrame:
    """Derive all columns needed for a load in one pass. Checkpoint the result before passing it downstream.

    Unlike ``parse_lines``, this keeps every row, adds ``in_batch`` and drops the ``line`` column. ``malformed`` is
    null for blank lines and lines from non-batch files.
    """
    flagged = lines.selectExpr("*", f"{_IS_BATCH_FILE} AS in_batch")
    return _parse_record_columns(
        flagged, f"in_batch AND {_IS_NON_BLANK}", payload
    ).drop("line")


def _parse_record_columns(
    lines: DataFrame, should_parse: str, payload: bool
) -> DataFrame:
    record = parse_as("line", f"struct<{KEY}: variant, source_batch: variant>")
    raw_payload = (
        f"get(array_remove(array({extract_raw_member('line', 'payload')}), 'null'), 0)"
    )
    return with_columns_evaluated_once(
        lines, record=f"if({should_parse}, {record}, NULL)"
    ).selectExpr(
        *lines.columns,
        f"{as_non_empty_string(f'record.{KEY}')} AS {KEY}",
        f"{as_non_empty_string('record.source_batch')} AS source_batch",
        *([f"if(record IS NULL, NULL, {raw_payload}) AS payload"] if payload else []),
        f"if({should_parse}, record IS NULL AND NOT {is_json('line')}, NULL) AS malformed",
    )


def records(lines: DataFrame, payload: bool = True) -> DataFrame:
    """Return the records in ``lines``, including duplicates. Output of ``parse_lines`` is not parsed again."""
    parsed = lines if "malformed" in lines.columns else parse_lines(lines, payload)
    return parsed.filter(IS_RECORD).drop("line", "malformed")


def _is_aborted_load(staged: DataFrame) -> Column:
    """Return the aborted loads as an array. Loads are few and each is a hot key, so a lookup avoids a skewed join."""
    return staged.filter("malformed").selectExpr("collect_set(load_at)").scalar()


def _filter_valid_load_records(staged: DataFrame) -> DataFrame:
    """Return the records of the loads that have no malformed lines."""
    candidates = staged.filter(IS_RECORD).withColumn(
        "aborted", _is_aborted_load(staged)
    )
    return candidates.filter("NOT array_contains(aborted, load_at)")


def _deduplicate_records(staged: DataFrame, keys: list[str]) -> DataFrame:
    latest = latest_per_key(_filter_valid_load_records(staged), keys, _PRECEDENCE_ORDER)
    return latest.selectExpr(KEY, "payload", "load_at AS ingested_at", "source_batch")


def get_latest_records(staged: DataFrame) -> DataFrame:
    """Return one raw row per key, from the newest batch of the latest valid load that contains the key."""
    return _deduplicate_records(staged, [KEY])


def get_latest_records_per_load(staged: DataFrame) -> DataFrame:
    """Return one raw row per key and valid load, with the load time as ``ingested_at``."""
    return _deduplicate_records(staged, [KEY, "load_at"])


def upsert_report(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Report whether each load aborts, its landed, inserted and updated counts, and the table size before and after."""
    distinct_lines = staged.select(
        "load_at", "file_name", "line_no", "in_batch", "malformed"
    ).distinct()
    loads = _aggregate_load_outcomes(
        distinct_lines,
        _flag_new_keys(
            target, _filter_valid_load_records(staged).select(KEY, "load_at").distinct()
        ),
    )
    running_totals = loads.selectExpr(
        "*", "sum(inserted) OVER (ORDER BY load_at) AS rows_after"
    )
    return running_totals.filter("load_at IS NOT NULL").selectExpr(
        "load_at",
        "aborted",
        "rows_after - inserted AS rows_before",
        "if(aborted, 0, lines) AS landed",
        "inserted",
        "updated",
        "rows_after",
    )


def _aggregate_load_outcomes(lines: DataFrame, flagged_keys: DataFrame) -> DataFrame:
    return (
        union_by_name(lines.select("load_at", "in_batch", "malformed"), flagged_keys)
        .groupBy("load_at")
        .agg(
            *to_columns(
                "count_if(in_batch) = 0 OR count_if(malformed) > 0 AS aborted",
                "count(malformed) AS lines",
                "count_if(is_new) AS inserted",
                "count_if(NOT is_new) AS updated",
            )
        )
    )


def _flag_new_keys(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Flag each ``incoming`` row (one per load and key) with ``is_new`` if no earlier load contained its key.

    The keys in ``target`` are treated as a load with a null timestamp, which sorts first and inserts the whole table.
    """
    is_new = f"row_number() OVER (PARTITION BY {KEY} ORDER BY load_at) = 1 AS is_new"
    return union_by_name(incoming, target.selectExpr(KEY)).selectExpr(
        f"* EXCEPT ({KEY})", is_new
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Apply ``stage_lines`` without payloads, and add a ``fault`` for each line that is not a record."""
    fault = f"""CASE
        WHEN NOT in_batch THEN 'other_file'
        WHEN malformed IS NULL THEN 'blank'
        WHEN malformed THEN {classify_json_error("written")}
        WHEN {KEY} IS NULL THEN 'keyless'
        WHEN source_batch IS NULL THEN 'no_batch'
    END AS fault"""
    return stage_lines(
        lines.selectExpr("*", "line AS written"), payload=False
    ).selectExpr("* EXCEPT (written)", fault)


def audit_line_outcomes(target: DataFrame, validated: DataFrame) -> DataFrame:
    """Return each distinct line of the checkpointed ``validated`` with its ``outcome`` if loaded into ``target``.

    A non-record line reports its fault, and sets ``aborts_load`` if it is invalid JSON. A record is ``aborted`` if its
    load has such a line, ``superseded`` by another record in its load, or else ``inserted`` or ``updated``. Only keys
    are shuffled, and outcomes are joined back on line position, so a study with many lines does not cause skew.
    """
    latest = latest_per_key(
        _filter_valid_load_records(validated), [KEY, "load_at"], _PRECEDENCE_ORDER
    ).select(KEY, *_LINE_KEYS)
    upserts = _flag_new_keys(target, latest).filter("load_at IS NOT NULL")
    outcome = """CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN array_contains(aborted, load_at) THEN 'aborted'
        WHEN is_new IS NULL THEN 'superseded'
        WHEN is_new THEN 'inserted'
        ELSE 'updated'
    END AS outcome"""
    joined = (
        validated.distinct()
        .join(upserts, _LINE_KEYS, "left")
        .withColumn("aborted", _is_aborted_load(validated))
    )
    return joined.selectExpr(
        *_LINE_KEYS, KEY, outcome, "malformed IS TRUE AS aborts_load"
    )


def load_audit(df: DataFrame, load_time_col: str) -> DataFrame:
    """Return one row with the row, distinct key and batch counts, first and last load times, and a duplicates flag."""
    return df.selectExpr(
        "count(*) AS total_rows",
        f"count(DISTINCT {KEY}) AS distinct_studies",
        "count(DISTINCT source_batch) AS batches",
        f"min({load_time_col}) AS first_load",
        f"max({load_time_col}) AS last_load",
    ).selectExpr("*", "total_rows > distinct_studies AS has_duplicates")


def build_key_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Return each load's ``records`` count and a HyperLogLog ``sketch`` of its keys with 2^precision buckets."""
    sketch = f"hll_sketch_agg({KEY}, {precision:d}) AS sketch"
    return (
        records(lines, payload=False)
        .groupBy("load_at")
        .agg(*to_columns("count(*) AS records", sketch))
    )


def estimate_load_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct study counts using only the sketches."""
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (ORDER BY load_at ROWS UNBOUNDED PRECEDING)"
    )
    return sketches.selectExpr(
        "load_at",
        "records",
        "hll_sketch_estimate(sketch) AS studies",
        f"hll_sketch_estimate({cumulative_sketch}) AS studies_so_far",
    )


def build_version_history(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per range of batches in which a study's status, enrollment and criteria were unchanged.

    Texts are compared by SHA-256 hash to avoid shuffling them. A study's window partition has one row per batch.
    """
    all_records = union_by_name(records(lines), raw.drop("ingested_at"))
    states = extract_study_fields(
        all_records, "overall_status", "enrollment", "criteria_text"
    ).selectExpr(
        KEY,
        *RECENCY_ORDER,
        f"struct(overall_status, enrollment, {digest('criteria_text')} AS criteria) AS state",
    )
    study_window = f"OVER (PARTITION BY {KEY} ORDER BY source_batch)"
    changes = (
        latest_per_key(states, [KEY, "source_batch"], RECENCY_ORDER)
        .selectExpr(
            KEY, "source_batch", "state", f"lag(state) {study_window} AS previous"
        )
        .filter("NOT state <=> previous")
    )
    return changes.selectExpr(
        KEY,
        f"row_number() {study_window} AS version_no",
        "source_batch AS from_batch",
        f"lead(source_batch) {study_window} AS to_batch",
        "state.overall_status",
        "state.enrollment",
        "previous IS NOT NULL AND NOT state.criteria <=> previous.criteria AS criteria_changed",
    )
