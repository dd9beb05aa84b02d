"""Tests for the extraction jobs: prompts, model call counts and handling of invalid responses."""

import json
import os
from collections import Counter
from functools import partial
from urllib.parse import quote

import pytest
from pyspark import TaskContext

from studyfacts.clients import KeywordClient
from studyfacts.operators import extraction
from studyfacts.operators.rows import create_small_dataframe
from studyfacts.operators.sections import split_strict
from studyfacts.plans import evaluation, stages
from studyfacts.plans import extraction as jobs
from studyfacts.plans.registry import run_registry_to_matches
from studyfacts.plans.views import Views
from studyfacts.preset import FACTS
from studyfacts.sources.store import Store
from studyfacts.spec import Fact, FactSpec
from tests.support import (
    answer,
    assert_matches_reference,
    assert_same_rows,
    make_fake_model,
    query_reference_rows,
    rows,
    study,
    text,
    collect_sorted_tuples,
    write_tables,
)


def get_facts(row: dict) -> dict | None:
    return (
        None
        if row["requires_diabetes"] is None
        else {name: row[name] for name in FACTS.names}
    )


def test_prompt_concatenates_instruction_and_criteria_block(spark, awkward_dir):
    expected = [
        row | {"prompt": FACTS.instruction + row["criteria_block"]}
        for row in query_reference_rows("prompt_blocks", awkward_dir)
    ]
    assert_same_rows(rows(jobs.build_prompts(spark, awkward_dir)), expected)


def test_model_is_called_once_per_study(spark, awkward_dir, store_dir, calls):
    facts_df = jobs.extract_facts(spark, awkward_dir, store_dir, calls.model)
    requests = calls.new_requests()
    blocks = [
        row["criteria_block"]
        for row in query_reference_rows("prompt_blocks", awkward_dir)
    ]
    assert sorted(request["criteria_block"] for request in requests) == sorted(blocks)
    for request in requests:
        assert (request["schema"], request["temperature"], request["max_tokens"]) == (
            FACTS.json_schema(),
            0,
            500,
        )

    assert collect_sorted_tuples(facts_df) == collect_sorted_tuples(
        jobs.extract_facts(spark, awkward_dir, store_dir, calls.model)
    )
    assert calls.new_requests() == []


@pytest.mark.parametrize(
    "job, calls_due",
    [
        (jobs.extract_facts_incremental, lambda result, study_count: len(result)),
        (
            jobs.refresh_amended_facts,
            lambda result, study_count: study_count + len(result),
        ),
        (
            jobs.extract_shared_prompts,
            lambda result, study_count: len({row["asked_as"] for row in result}),
        ),
        (jobs.resume_extraction, lambda result, study_count: study_count),
    ],
    ids=lambda value: value.__name__.strip("<>"),
)
def test_jobs_make_only_required_calls_and_are_idempotent(
    spark, awkward_dir, store_dir, calls, job, calls_due
):
    result = rows(job(spark, awkward_dir, store_dir, calls.model))
    assert result
    assert len(calls.new_requests()) == calls_due(
        result, len(query_reference_rows("texts", awkward_dir))
    )
    assert_same_rows(rows(job(spark, awkward_dir, store_dir, calls.model)), result)
    assert calls.new_requests() == []


def test_refresh_replaces_only_amended_rows(spark, awkward_dir, store_dir):
    before = {
        row["nct_id"]: get_facts(row)
        for row in rows(jobs.extract_facts(spark, awkward_dir, store_dir))
    }
    amended = {
        row["nct_id"]: get_facts(row)
        for row in rows(jobs.refresh_amended_facts(spark, awkward_dir, store_dir))
    }
    stored = rows(stages.get_or_create_facts_table(Store(spark, store_dir)).read())
    assert len(stored) == len(before)
    assert {row["nct_id"]: get_facts(row) for row in stored} == before | amended
    assert {row["nct_id"] for row in stored if row["run_no"] > 1} == set(amended)


def test_retry_reprocesses_only_failed_rows(spark, awkward_dir, store_dir, calls):
    outcomes = rows(
        jobs.retry_failed_extractions(spark, awkward_dir, store_dir, calls.model)
    )
    recovered_ids = {row["nct_id"] for row in outcomes if row["outcome"] == "recovered"}
    assert len(calls.new_requests()) == len(recovered_ids) + sum(
        row["outcome"] == "failed_again" for row in outcomes
    )
    stored = rows(stages.get_or_create_facts_table(Store(spark, store_dir)).read())
    assert (
        {row["nct_id"] for row in stored if row["extracted_at"].year > 2025}
        == recovered_ids
        != set()
    )


def test_failed_batch_commits_no_rows(spark, tmp_path, store_dir, calls):
    data_dir = write_tables(
        tmp_path,
        studies_raw=[study(f"K{n}", criteria_text=f"text {n}") for n in range(7)],
    )
    texts_df = Views(spark, data_dir).texts()
    table = stages.get_or_create_facts_table(Store(spark, store_dir))

    def fail_with_auth_error(request):
        if request.criteria_block.endswith("5"):
            raise PermissionError("key revoked")

    with pytest.raises(Exception, match="key revoked"):
        jobs.extract_in_batches(
            texts_df, table, make_fake_model(fail_with_auth_error, tasks=2), rounds=4
        )
    assert collect_sorted_tuples(table.read().select("nct_id", "run_no")) == [
        ("K0", 1),
        ("K1", 1),
        ("K2", 2),
        ("K3", 2),
    ]
    jobs.extract_in_batches(texts_df, table, calls.model, rounds=4)
    assert collect_sorted_tuples(table.read().select("nct_id", "run_no"))[4:] == [
        ("K4", 3),
        ("K5", 3),
        ("K6", 4),
    ]
    assert len(calls.new_requests()) == 3


def test_task_retry_writes_rows_exactly_once(spark, awkward_dir):
    seen_requests = []

    def crash_on_first_attempt(request):
        seen_requests.append(request)
        if len(seen_requests) == 10 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return KeywordClient().complete(request)

    facts_df = jobs.extract_facts(
        spark, awkward_dir, model=make_fake_model(crash_on_first_attempt, tasks=3)
    )
    assert_matches_reference(facts_df.toArrow(), "extract_facts", awkward_dir)


@pytest.mark.parametrize(
    "stage", ["apply_loads", "store_criteria", "extract_incremental"]
)
def test_pipeline_recovers_after_interruption(
    spark, awkward_dir, store_dir, calls, monkeypatch, stage
):
    run_pipeline = partial(
        run_registry_to_matches, spark, awkward_dir, store_dir, calls.model
    )
    original_stage = getattr(stages, stage)

    def interrupt_after_stage(*args):
        original_stage(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, stage, interrupt_after_stage)
        run_pipeline()
    assert_matches_reference(
        run_pipeline().toArrow(), "run_registry_to_matches", awkward_dir
    )
    assert (
        len(calls.new_requests())
        == stages.get_or_create_facts_table(Store(spark, store_dir)).read().count()
    )


def test_pilot_calls_model_only_for_sampled_studies(
    spark, awkward_dir, empty_dir, calls
):
    pilot_df = jobs.pilot_extraction(spark, awkward_dir, calls.model)
    facts_by_id = {
        row["nct_id"]: get_facts(row)
        for row in query_reference_rows("extract_facts", awkward_dir)
    }
    criteria_by_id = {
        row["nct_id"]: row
        for row in query_reference_rows("split_criteria_strict", awkward_dir)
    }
    for nct_id, inclusion, exclusion, response in collect_sorted_tuples(pilot_df):
        assert inclusion and (inclusion, exclusion) == (
            criteria_by_id[nct_id]["inclusion_text"],
            criteria_by_id[nct_id]["exclusion_text"],
        )
        assert json.loads(response or "null") == facts_by_id[nct_id]
    assert (
        pilot_df.select("nct_id").distinct().count() == len(calls.new_requests()) == 20
    )
    assert collect_sorted_tuples(jobs.pilot_extraction(spark, empty_dir)) == []


def test_eval_sample_predictions_match_production_facts(spark, awkward_dir, calls):
    predictions = rows(
        evaluation.predict_eval_sample(spark, awkward_dir, model=calls.model)
    )
    facts_by_id = {
        row["nct_id"]: get_facts(row)
        for row in query_reference_rows("extract_facts", awkward_dir)
    }
    sample_ids = [
        row["nct_id"] for row in query_reference_rows("freeze_eval_sample", awkward_dir)
    ]
    assert sorted(row["nct_id"] for row in predictions) == sorted(sample_ids)
    assert all(
        json.loads(row["answer"] or "null")
        == get_facts(row)
        == facts_by_id[row["nct_id"]]
        for row in predictions
    )
    assert len(calls.new_requests()) == 30


@pytest.mark.parametrize("limits", [{}, {"threads": 4, "tasks": 3}])
def test_invalid_response_is_treated_as_failed_call(spark, limits):
    valid = answer(
        min_bmi=27.5, max_bmi=1e30, hba1c_threshold=-7, excludes_pregnancy=True
    )
    # Synthetic responses; all but the first are intentionally invalid.
    responses = {
        "good": json.dumps(valid, indent=1),
        "chatter": json.dumps(valid) + " Hope this helps!",
        "fenced": f"```json\n{json.dumps(valid)}\n```",
        "quoted": json.dumps(json.dumps(valid)),
        "listed": json.dumps([valid]),
        "missing": json.dumps({name: valid[name] for name in FACTS.names[1:]}),
        "extra": json.dumps(valid | {"note": None}),
        "number as text": json.dumps(valid | {"min_bmi": "30"}),
        "not a number": json.dumps(valid | {"min_bmi": float("nan")}),
        "null flag": json.dumps(valid | {"requires_diabetes": None}),
        "half a character": "\ud83d",
        "no text": valid,
    }
    prompts_df = create_small_dataframe(
        spark,
        [(name, name) for name in [*responses, "raises"]],
        "name string, criteria_block string",
    )
    model = make_fake_model(lambda request: responses[request.criteria_block], **limits)
    facts = rows(extraction.flatten_facts(extraction.try_extract(prompts_df, model)))
    assert len(facts) == len(responses) + 1
    for row in facts:
        expected = valid if row["name"] == "good" else dict.fromkeys(FACTS.names)
        assert {name: row[name] for name in FACTS.names} == expected
        assert (row["answer"] is None) == (row["name"] != "good")


def test_extracts_with_custom_fact_spec(spark):
    spec = FactSpec(
        "Read.",
        (Fact("weeks", "number", "How long."), Fact("Smokers", "flag", "Barred?")),
    )
    criteria_df = split_strict(
        create_small_dataframe(
            spark, [("A", text())], "nct_id string, criteria_text string"
        )
    )
    model = make_fake_model(
        lambda request: json.dumps(dict(zip(request.schema["required"], [12, True])))
    )
    assert collect_sorted_tuples(
        extraction.extract(criteria_df, model, spec).select(*spec.names)
    ) == [(12.0, True)]


def test_mid_run_failure_preserves_committed_batches(spark, tmp_path, store_dir, calls):
    data_dir = write_tables(
        tmp_path,
        studies_raw=[study(f"K{n}", criteria_text=f"text {n}") for n in range(7)],
    )

    def fail_with_auth_error(request):
        if request.criteria_block.endswith("5"):
            raise PermissionError("key revoked")

    with pytest.raises(Exception, match="key revoked"):
        jobs.extract_facts(
            spark,
            data_dir,
            store_dir,
            make_fake_model(fail_with_auth_error),
            round_size=2,
        )
    assert stages.get_or_create_facts_table(Store(spark, store_dir)).read().count() == 4
    assert (
        jobs.extract_facts(
            spark, data_dir, store_dir, calls.model, round_size=2
        ).count()
        == 7
    )
    assert len(calls.new_requests()) == 3


def test_resume_repeats_calls_only_for_interrupted_batch(spark, awkward_dir, calls):
    facts = rows(
        jobs.resume_extraction(spark, awkward_dir, model=calls.model, stop_in_round=3)
    )
    assert (
        len(calls.new_requests())
        == len(facts) + sum(row["round_no"] == 3 for row in facts)
        > len(facts)
    )


def test_hosted_model_is_configured_from_spark_conf(
    spark, tmp_path, store_dir, settings
):
    data_dir = write_tables(tmp_path, studies_raw=[study("A", criteria_text=text())])
    with pytest.raises(ValueError, match="spark.studyfacts.model.url"):
        jobs.extract_with_hosted_model(spark, data_dir, store_dir)

    # Embed a synthetic response in a data: URL so the real client runs in its task without network access.
    response = json.dumps(
        {"choices": [{"message": {"content": json.dumps(answer(min_bmi=1))}}]}
    )
    model_conf = {
        "url": f"data:application/json,{quote(response)}",
        "name": "reader",
        "threads": "2",
    }
    settings(
        {f"spark.studyfacts.model.{name}": value for name, value in model_conf.items()}
    )
    assert jobs.get_configured_model(spark).threads == 2
    (result,) = rows(jobs.extract_with_hosted_model(spark, data_dir, store_dir))
    assert (result["answered_by"], result["min_bmi"]) == ("reader", 1.0)
    assert collect_sorted_tuples(
        jobs.extract_facts(spark, data_dir).select("min_bmi")
    ) == [(1.0,)]


def test_candidate_model_is_compared_with_production_on_labeled_studies(
    spark, awkward_dir, calls
):
    comparison = rows(
        evaluation.compare_candidate_model(spark, awkward_dir, model=calls.model)
    )
    candidate_facts = {
        row["nct_id"]: row for row in query_reference_rows("extract_facts", awkward_dir)
    }
    labeled_ids = {
        row["nct_id"] for row in query_reference_rows("load_labels", awkward_dir)
    }
    assert len(calls.new_requests()) == len(labeled_ids & candidate_facts.keys())

    outcomes = Counter()
    for cell in query_reference_rows("paired_cells", awkward_dir):
        if (
            cell["stands"]
            and cell["run_name"] == "production"
            and cell["nct_id"] in candidate_facts
        ):
            label = cell["labeled"]
            predicted = candidate_facts[cell["nct_id"]][cell["field"]]
            is_correct = (
                label == predicted
                if None in (label, predicted)
                else abs(label - predicted) < 0.01
            )
            outcomes[cell["field"], cell["matches"], is_correct] += 1
    assert [row["field"] for row in comparison] == FACTS.names
    for row in comparison:
        field = row["field"]
        assert (row["gained"], row["lost"]) == (
            outcomes[field, False, True],
            outcomes[field, True, False],
        )
        assert row["candidate_correct"] == row["gained"] + outcomes[field, True, True]
