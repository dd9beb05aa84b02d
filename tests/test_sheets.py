"""Tests for exporting CSV label sheets to annotators and loading them back. The invalid cell values are synthetic."""

import csv
import logging
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyfacts.operators.rows import create_small_dataframe
from studyfacts.plans import evaluation
from studyfacts.preset import FACTS
from studyfacts.sources import sheets
from studyfacts.sources.store import Store
from tests.support import (
    query_reference_rows,
    study,
    text,
    collect_sorted_tuples,
    write_tables,
)

HEADER = ["nct_id", *FACTS.names]


def save(path: Path, *records, **open_kwargs) -> None:
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", **open_kwargs) as file:
        csv.writer(file).writerows(records)


CELLS = st.text(
    st.sampled_from([*" ,\"\\\r\n\t#'a", "\0", "😀", "\u00a0", "\u2028", "\ufeff"]),
    min_size=1,
    max_size=6,
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(st.tuples(CELLS, CELLS), min_size=60, max_size=60))
def test_csv_round_trip_preserves_special_characters(spark, tmp_path_factory, values):
    sheets_dir = str(tmp_path_factory.mktemp("csv") / "sheets")
    sheets.write_sheets(
        create_small_dataframe(spark, values, "a string, b string"), sheets_dir
    )
    assert collect_sorted_tuples(
        sheets.read_sheets(spark, sheets_dir, ["a", "b"]).select("a", "b")
    ) == sorted(values, key=repr)


def test_template_is_single_sorted_standard_csv_with_blank_labels(
    spark, awkward_dir, store_dir
):
    evaluation.export_label_template(spark, awkward_dir, store_dir)
    (csv_path,) = Path(store_dir).rglob("*.csv")
    with open(csv_path, newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    sample = query_reference_rows("freeze_eval_sample", awkward_dir)
    assert header == [*sample[0], *FACTS.names]
    assert records == sorted(
        [cell or "" for cell in row.values()] + [""] * 7 for row in sample
    )


def test_frozen_sample_is_unchanged_by_new_studies(spark, tmp_path, store_dir):
    studies = [study(key, criteria_text=text()) for key in "ABC"]
    evaluation.freeze_eval_sample(
        spark, write_tables(tmp_path, studies_raw=studies[:1]), store_dir
    )
    template_df = evaluation.export_label_template(
        spark, write_tables(tmp_path, studies_raw=studies), store_dir
    )
    assert collect_sorted_tuples(template_df.select("nct_id")) == [("A",)]


def test_each_sheet_is_parsed_with_its_own_header(spark, tmp_path, store_dir, caplog):
    labels_dir = tmp_path / "filled"
    row = ["A", " 27.5", "", "7", "TRUE", "false", "yes", "FALSE"]
    save(labels_dir / "plain.csv", HEADER, row, ["B", *row[1:]], encoding="utf-8-sig")
    save(
        labels_dir / "turned.csv",
        ["remark", *HEADER[::-1]],
        ['said "no",\r\nthen yes', *row[::-1]],
    )
    save(labels_dir / "spoiled.csv", HEADER, row, ["C", "7d", *row[2:]])
    with caplog.at_level(logging.INFO, "studyfacts"):
        labels_df = evaluation.load_label_folder(spark, str(labels_dir), store_dir)

    parsed_values = (27.5, None, 7.0, True, False, None, False)
    assert collect_sorted_tuples(labels_df) == [
        ("plain.csv", 1, "A", *parsed_values),
        ("plain.csv", 2, "B", *parsed_values),
        ("turned.csv", 1, "A", *parsed_values),
    ]
    problems_df = Store(spark, store_dir).table("eval.label_problems").read()
    assert collect_sorted_tuples(problems_df.filter("severity = 'error'")) == [
        ("spoiled.csv", 2, "min_bmi", "C", "7d", "error")
    ]
    assert "1 sheets rejected, 3 studies with unreadable flags" in caplog.text
    assert "loaded 3 label rows" in caplog.text


def test_loads_wide_and_narrow_sheets_together(spark, tmp_path):
    extra_columns = [f'remark\n"{n}"' for n in range(91)]
    save(
        tmp_path / "filled/wide.csv",
        [*extra_columns, *HEADER, "row_no"],
        [*extra_columns, "A", "30", "", "", *["TRUE"] * 4, "17"],
    )
    save(tmp_path / "filled/narrow.csv", HEADER, ["B", *[""] * 7])
    assert collect_sorted_tuples(
        evaluation.load_label_folder(spark, str(tmp_path / "filled"))
    ) == [
        ("narrow.csv", 1, "B", *[None] * 7),
        ("wide.csv", 17, "A", 30.0, None, None, *[True] * 4),
    ]


def test_missing_column_raises_and_preserves_stored_labels(spark, tmp_path, store_dir):
    save(tmp_path / "good/a.csv", HEADER, ["A", *[""] * 7])
    save(tmp_path / "bad/b.csv", HEADER[:-1], ["B", *[""] * 6])
    original_labels = collect_sorted_tuples(
        evaluation.load_label_folder(spark, str(tmp_path / "good"), store_dir)
    )
    with pytest.raises(Exception, match="b.csv has no column excludes_pregnancy"):
        evaluation.load_label_folder(spark, str(tmp_path / "bad"), store_dir)
    assert (
        collect_sorted_tuples(Store(spark, store_dir).table("eval.eval_labels").read())
        == original_labels
    )


def test_evaluation_writes_disagreements_table(
    spark, awkward_dir, store_dir, calls, caplog
):
    scores_df = evaluation.evaluate_extraction(
        spark, awkward_dir, store_dir, calls.model
    )
    ((_, num_compared, num_correct, _),) = collect_sorted_tuples(
        scores_df.filter("field = 'overall'")
    )
    assert (
        Store(spark, store_dir).table("eval.disagreements").read().count()
        == num_compared - num_correct
        > 0
    )
    assert len(calls.new_requests()) == 30
    assert "without a label" in caplog.text
