"""Tests for running jobs by name from the command line."""

import json
from pathlib import Path

import pytest

from studyfacts import __main__ as command_line
from studyfacts.plans.matching import match_studies
from tests.support import document, study, text, collect_sorted_tuples, write_tables


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master, settings: spark)


def test_passes_options_to_job_and_writes_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "matches")
    command_line.main(
        ["match_studies", awkward_dir, "--bmi", "27.5", "--output", output_path]
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(output_path))
        == collect_sorted_tuples(match_studies(spark, awkward_dir, 27.5))
        != []
    )


def test_prints_sorted_untruncated_result_without_output_option(tmp_path, capsys):
    study_types = ["x" * 300, *(f"kind {n:02d}" for n in range(50)), "x" * 300]
    data_dir = write_tables(
        tmp_path,
        studies_raw=[
            study(f"K{n}", study_type=study_type)
            for n, study_type in enumerate(study_types)
        ],
    )
    command_line.main(["study_type_counts", data_dir])
    expected = [
        "study_type\tstudies",
        f'"{study_types[0]}"\t2',
        *(f'"{study_type}"\t1' for study_type in study_types[1:-1]),
    ]
    assert capsys.readouterr().out.splitlines() == expected
    command_line.main(["build_trials", data_dir, "--rows", "2"])
    assert [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()] == [
        "nct_id",
        '"K0"',
        '"K1"',
    ]


def test_help_lists_jobs():
    assert "stream_call_health" in command_line.build_parser().format_help()


def test_end_to_end_from_saved_pages_to_accuracy_and_matches(
    spark, tmp_path, store_dir
):
    def run_job(job, input_dir=store_dir, write_to_store=True):
        output_path = str(tmp_path / job)
        command_line.main(
            [
                job,
                str(input_dir),
                "--output",
                output_path,
                *(["--store-dir", store_dir] if write_to_store else []),
            ]
        )
        return spark.read.parquet(output_path)

    min_bmi_by_study = {"A": 30, "B": 35}
    studies = [
        document(key, title=key, criteria_text=text(f"BMI >= {min_bmi}"))
        for key, min_bmi in min_bmi_by_study.items()
    ]
    (tmp_path / "pages/20250101T000000Z").mkdir(parents=True)
    (tmp_path / "pages/20250101T000000Z/page_1.json").write_text(
        json.dumps({"studies": studies})
    )
    run_job("load_page_folder", tmp_path / "pages")
    assert collect_sorted_tuples(
        run_job("load_audit", write_to_store=False).select("total_rows")
    ) == [(0,), (2,)]
    assert collect_sorted_tuples(
        run_job("estimate_tokens", write_to_store=False).select("scope", "studies")
    ) == [("all", 2), ("pending", 2)]

    run_job("export_label_template")
    (template_path,) = Path(store_dir).rglob("*.csv")
    (tmp_path / "filled").mkdir()
    (tmp_path / "filled/mine.csv").write_text(
        template_path.read_text().replace("," * 7, ",30,," + ",FALSE" * 4)
    )
    run_job("load_label_folder", tmp_path / "filled")
    run_job("predict_eval_sample")
    assert collect_sorted_tuples(
        run_job("label_disagreements", write_to_store=False)
    ) == [("mine.csv", 2, "min_bmi", "B", "30", "35")]

    run_job("extract_facts")
    assert collect_sorted_tuples(run_job("match_studies", write_to_store=False)) == [
        ("A", "A", 30.0, None)
    ]
    assert collect_sorted_tuples(run_job("reconcile_counts", write_to_store=False)) == [
        (2, 2, 2, 0, 0, 2, 0)
    ]
