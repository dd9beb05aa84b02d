"""Integration tests for jobs that read each other's output tables in a shared store."""

from itertools import count

import pytest

from studyfacts.operators.checks import IntegrityError
from studyfacts.operators.rows import get_pending_rows
from studyfacts.plans import criteria, extraction, ingest, matching, registry
from studyfacts.sources import folders
from studyfacts.sources.store import Store
from studyfacts.streaming.studies import stream_latest_studies
from tests.support import (
    answer,
    at,
    make_call,
    document,
    make_batch_lines,
    page,
    get_query_plan,
    record,
    reply,
    study,
    text,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def load(spark, tmp_path_factory, store_dir):
    def load_records(*records: str) -> None:
        batch_dir = tmp_path_factory.mktemp("delivery")
        (batch_dir / "studies_1.ndjson").write_text("\n".join(records))
        ingest.load_batch_folder(spark, str(batch_dir), store_dir)

    return load_records


def floor(min_bmi: int) -> dict:
    return {"criteria_text": text(f"BMI >= {min_bmi}")}


@pytest.mark.parametrize(
    "job",
    [
        extraction.extract_facts,
        extraction.extract_shared_prompts,
        extraction.resume_extraction,
    ],
)
def test_model_run_rejects_store_with_keyword_client_answers(
    spark, load, store_dir, calls, job
):
    load(record("A", **floor(30)))
    job(spark, store_dir, store_dir)
    with pytest.raises(IntegrityError, match="holds answers by keyword stand-in"):
        job(spark, store_dir, store_dir, calls.model)


def test_refresh_after_load_updates_matches(spark, load, store_dir, calls):
    load(record("A", **floor(30)), record("B", **floor(25)))
    extraction.extract_facts(spark, store_dir, store_dir, calls.model)
    load(
        record("A", **floor(35)),
        record("B", title="new", **floor(25)),
        record("C", **floor(20)),
    )
    calls.new_requests()
    amended_df = extraction.refresh_amended_facts(
        spark, store_dir, store_dir, calls.model
    )
    assert collect_sorted_tuples(
        amended_df.select("nct_id", "min_bmi", "changed_fields")
    ) == [("A", 35.0, ["min_bmi"])]
    assert len(calls.new_requests()) == 1
    assert collect_sorted_tuples(matching.match_studies(spark, store_dir)) == [
        ("B", "new", 25.0, None)
    ]


@pytest.mark.parametrize(
    "job", [extraction.refresh_amended_facts, registry.track_matches_across_loads]
)
def test_facts_from_call_log_are_refreshed_after_amendment(
    spark, tmp_path, store_dir, calls, job
):
    data_dir = write_tables(
        tmp_path,
        studies_raw=[study(key, **floor(30)) for key in "AB"],
        model_replies=[
            make_call(i, key, 0, reply(answer(min_bmi=30)))
            for i, key in enumerate("AB")
        ],
        batch_lines=make_batch_lines(
            [record("A", **floor(35)), record("B", **floor(30))]
        ),
    )
    extraction.retry_failed_extractions(spark, data_dir, store_dir, calls.model)
    assert collect_sorted_tuples(
        job(spark, data_dir, store_dir, calls.model).select("nct_id")
    ) == [("A",)]
    assert len(calls.new_requests()) == 1
    ingest.load_batches_upsert(spark, data_dir, store_dir)
    assert collect_sorted_tuples(matching.match_studies(spark, store_dir)) == [
        ("B", None, 30.0, None)
    ]


def test_stored_facts_trials_and_criteria_join_without_a_shuffle(
    spark, load, store_dir, as_on_a_cluster
):
    for keys in ("ABC", "CDE"):
        load(*(record(key, **floor(30)) for key in keys))
        for job in (
            criteria.build_trials,
            criteria.split_criteria_strict,
            extraction.extract_facts,
        ):
            job(spark, store_dir, store_dir)
    table_names = "trial_facts", "trials", "trial_criteria"
    facts_df, trials_df, criteria_df = (
        Store(spark, store_dir).table(f"core.{name}").read() for name in table_names
    )
    joined_dfs = matching.match_studies(spark, store_dir), facts_df.join(
        trials_df, "nct_id"
    ).join(criteria_df, "nct_id")
    for joined_df, expected_count in [
        *((df, 5) for df in joined_dfs),
        (get_pending_rows(criteria_df, facts_df), 0),
    ]:
        assert (
            "Exchange" not in get_query_plan(joined_df)
            and joined_df.count() == expected_count
        )


def test_flattened_tables_are_reused_until_invalidated_by_load(spark, load, store_dir):
    load(record("A", title="old", **floor(30)))
    for job in (
        criteria.build_trials,
        criteria.split_criteria_strict,
        extraction.extract_facts,
    ):
        job(spark, store_dir, store_dir)
    assert "from_json" not in get_query_plan(matching.match_studies(spark, store_dir))
    assert all(
        "trial_criteria" in file
        for file in criteria.routing_check(spark, store_dir).inputFiles()
    )
    criteria.split_criteria_lenient(spark, store_dir, store_dir)
    assert all(
        "/trials/" in file
        for file in criteria.routing_check(spark, store_dir).inputFiles()
    )

    load(record("A", title="new", **floor(30)))
    assert collect_sorted_tuples(matching.match_studies(spark, store_dir)) == [
        ("A", "new", 30.0, None)
    ]


def test_batch_jobs_continue_from_streamed_raw_table(spark, tmp_path, load, store_dir):
    lines = make_batch_lines([record("B", title="b")])
    data_dir = write_tables(
        tmp_path, studies_raw=[study("A", title="a")], batch_lines=lines
    )
    stream_latest_studies(spark, data_dir, store_dir)
    load(record("C", title="c"))
    assert collect_sorted_tuples(
        criteria.build_trials(spark, store_dir, store_dir).select("title")
    ) == [("a",), ("b",), ("c",)]


def test_rerun_starts_from_earliest_changed_fetch(spark, tmp_path, store_dir):
    def run_pipeline(*fetch_ids: str) -> list:
        pages = [
            page(fetch_id, 1, [document("A", title=fetch_id, **floor(30))], last=True)
            for fetch_id in fetch_ids
        ]
        return collect_sorted_tuples(
            registry.run_registry_to_matches(
                spark, write_tables(tmp_path, api_pages=pages), store_dir
            )
        )

    expected = [("A", "f3", 30.0, None, "SPLIT_SECTIONS", "f3")]
    assert (
        run_pipeline("f1", "f3")
        == run_pipeline("f1", "f3")
        == run_pipeline("f1", "f2", "f3")
        == expected
    )
    written_partitions = sorted(
        path.name for path in (tmp_path / "store/raw/batches").glob("*/file_name=*")
    )
    assert written_partitions == [
        f"file_name=studies_{fetch_id}.ndjson" for fetch_id in ("f1", "f2", "f3", "f3")
    ]


@pytest.mark.parametrize(
    "stops", [False, True], ids=["straight through", "stopped after every write"]
)
def test_tracks_matches_across_loads(
    spark, tmp_path, store_dir, calls, monkeypatch, stops
):
    first_load = [
        record("A", **floor(35)),
        record("B", title="renamed", **floor(25)),
        record("C"),
        record("D", **floor(27)),
    ]
    lines = [
        *make_batch_lines(first_load, load=1),
        *make_batch_lines([record("B"), "{"], load=2),
    ]
    lines += make_batch_lines([record("A", **floor(31))], load=3)
    data_dir = write_tables(
        tmp_path,
        studies_raw=[study(key, **floor(25)) for key in "ABC"],
        batch_lines=lines,
    )
    original_create_marker = folders.create_marker
    interrupted_steps = set()

    def interrupt_once_per_table(session, path):
        original_create_marker(session, path)
        step = (
            path.partition("/_published/")[0],
            Store(spark, store_dir).table("raw.studies_raw").version()[:10],
        )
        if stops and step not in interrupted_steps and step[1].endswith("1"):
            interrupted_steps.add(step)
            raise InterruptedError

    monkeypatch.setattr(folders, "create_marker", interrupt_once_per_table)
    for attempt in count():
        try:
            changes = collect_sorted_tuples(
                registry.track_matches_across_loads(
                    spark, data_dir, store_dir, calls.model
                )
            )
            break
        except InterruptedError:
            assert attempt < 5
    assert [(*row[:4], row[6]) for row in sorted(changes)] == [
        (at(1440), "A", "removed", None, 25.0),
        (at(1440), "B", "changed", "renamed", 25.0),
        (at(1440), "C", "removed", None, 25.0),
        (at(1440), "D", "added", None, 27.0),
        (at(4320), "A", "added", None, 31.0),
    ]
    assert attempt == 5 * stops and len(calls.new_requests()) == 6
    for table_name in ("core.trial_criteria", "core.trial_facts"):
        assert collect_sorted_tuples(
            Store(spark, store_dir).table(table_name).read().select("nct_id")
        ) == [("A",), ("B",), ("D",)]
    assert (
        collect_sorted_tuples(
            registry.track_matches_across_loads(spark, data_dir, store_dir, calls.model)
        )
        == changes
    )
    assert calls.new_requests() == [] and "from_json" not in get_query_plan(
        matching.match_studies(spark, store_dir)
    )
