"""Tests for the load outcome of each pending batch line. All lines are synthetic, some intentionally malformed."""

import gzip
import json
from collections import Counter

from studyfacts.functions.json_spans import classify_json_error
from studyfacts.plans import ingest
from tests.support import (
    evaluate_expression,
    make_batch_lines,
    record,
    query_reference_rows,
    rows,
    study,
    collect_sorted_tuples,
    write_tables,
)


def test_detects_truncation_at_any_offset(spark):
    full_line = record(
        "A", title='brackets ]}} {{ and "quotes" \\', conditions=["x", "é"]
    )
    truncated_lines = [full_line[:end] for end in range(1, len(full_line))]
    assert set(
        evaluate_expression(
            spark,
            classify_json_error("line"),
            line=[*truncated_lines, '{"a": "' + '\\"}' * 200_000],
        )
    ) == {"cut_off"}


def test_classifies_other_json_errors_by_brackets_outside_strings(spark):
    expected = {
        record("A") + record("B"): "glued",
        "{} \t{}": "glued",
        '{"a": "}{",}': "not_json",
        '{"a": "[[["} and more': "not_json",
        '{}"between"{}': "not_json",
        '"a": 1}': "not_json",
        "try again later": "not_json",
    }
    assert evaluate_expression(
        spark, classify_json_error("line"), line=list(expected)
    ) == list(expected.values())


def test_assigns_exactly_one_outcome_per_line(spark, tmp_path, as_on_a_cluster):
    loads = [
        [
            (record("A"), "updated"),
            (record("B", "b3"), "inserted"),
            (record("B", "b2"), "superseded"),
            (record("C"), "superseded"),
            (record("C"), "inserted"),
            (" ", "blank"),
            (None, "blank"),
            ("[1]", "keyless"),
            (record(7), "keyless"),
            (json.dumps({"nct_id": "D"}), "no_batch"),
        ],
        [
            (record("D"), "aborted"),
            (record("E")[:-1], "cut_off"),
            (record("E") * 2, "glued"),
            ("?", "not_json"),
        ],
        [(record("B", "b1"), "updated"), (record("D"), "inserted")],
    ]
    lines = [
        row
        for load, cases in enumerate(loads, 1)
        for row in make_batch_lines([line for line, _ in cases], load=load)
    ]
    lines += make_batch_lines(["{"], "studies_x.ndjson.tmp", load=3)
    data_dir = write_tables(tmp_path, studies_raw=[study("A")], batch_lines=lines * 2)

    audit_rows = rows(
        ingest.load_line_account(spark, data_dir).orderBy(
            "load_at", "file_name", "line_no"
        )
    )
    assert [row["outcome"] for row in audit_rows] == [
        *(outcome for cases in loads for _, outcome in cases),
        "other_file",
    ]
    assert [row["outcome"] for row in audit_rows if row["aborts_load"]] == [
        "cut_off",
        "glued",
        "not_json",
    ]
    counts = Counter((row["load_at"], row["outcome"]) for row in audit_rows)
    for load in query_reference_rows("load_report", data_dir):
        assert all(
            counts[load["load_at"], outcome] == load[outcome]
            for outcome in ("inserted", "updated")
        )


def test_line_numbers_match_physical_lines_in_source_files(
    spark, tmp_path, settings, as_on_a_cluster
):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    lines = [record("hot" if number % 3 else f"K{number}") for number in range(300)]
    lines[40], lines[250] = "", lines[250][:30]
    (batch_dir := tmp_path / "delivery").mkdir()
    (batch_dir / "studies_1.ndjson").write_text("\n".join(lines))
    (batch_dir / "studies_2.ndjson.gz").write_bytes(
        gzip.compress(f"\n{record('A') * 2}\n".encode())
    )

    audit_df = ingest.load_line_account(
        spark, write_tables(tmp_path / "tables"), batches_dir=str(batch_dir)
    )
    assert audit_df.count() == 302
    assert collect_sorted_tuples(
        audit_df.filter("aborts_load").select("file_name", "line_no", "outcome")
    ) == [
        ("studies_1.ndjson", 251, "cut_off"),
        ("studies_2.ndjson", 2, "glued"),
    ]
