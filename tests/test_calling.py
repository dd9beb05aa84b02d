"""Tests for the rate limiter and circuit breaker, using fake services and simulated failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pytest

from studyfacts.calling import GuardedClient, OutageError
from studyfacts.clients import KeywordClient, Request, ThrottledError
from studyfacts.plans import extraction, stages
from studyfacts.sources.store import Store
from tests.support import make_fake_model, study, collect_sorted_tuples, write_tables

EMPTY_REQUEST = Request("", "", {})


def run_model_calls(
    respond, num_requests: int, threads: int = 1, **limits
) -> tuple[list, list]:
    """Send criteria blocks "0", "1", ... and return the answers and a (timestamp, block) log of every call."""
    call_log = []

    def record_and_respond(request):
        call_log.append((time.monotonic(), request.criteria_block))
        return respond(request.criteria_block, len(call_log))

    with ThreadPoolExecutor(threads) as pool:
        client = GuardedClient(
            make_fake_model(
                record_and_respond,
                **{"pauses": (0.01, 0.02), "trips_after": 3, **limits},
            ),
            EMPTY_REQUEST,
            pool.map,
        )
        return (
            client.answers(
                [
                    EMPTY_REQUEST._replace(criteria_block=str(i))
                    for i in range(num_requests)
                ]
            ),
            call_log,
        )


def make_failing_responder(should_fail, error=ConnectionError):
    def respond(block, call_no):
        if should_fail(block, call_no):
            raise error
        return block

    return respond


def test_isolated_failures_return_null_without_extra_calls():
    answers, call_log = run_model_calls(
        make_failing_responder(lambda block, _: block in "134"), 6
    )
    assert answers == ["0", None, "2", None, None, "5"] and len(call_log) == 6


def test_empty_responses_do_not_open_circuit_breaker():
    answers, call_log = run_model_calls(lambda block, _: None, 20)
    assert answers == [None] * 20 and len(call_log) == 20


@pytest.mark.parametrize("threads", [1, 4])
def test_request_specific_failures_are_not_treated_as_outage(threads):
    answers, call_log = run_model_calls(
        make_failing_responder(lambda block, _: block != "", ValueError), 20, threads
    )
    assert answers == [None] * 20 and sum(block != "" for _, block in call_log) == 20


@pytest.mark.parametrize("threads", [1, 4])
@pytest.mark.parametrize(
    "size, sound_calls, error",
    [(500, 5, KeyError), (2, 0, KeyError), (6, 5, TimeoutError)],
)
def test_outage_aborts_regardless_of_remaining_request_count(
    threads, size, sound_calls, error
):
    calls = []
    with pytest.raises(OutageError):
        run_model_calls(
            make_failing_responder(
                lambda _, call_no: calls.append(call_no) or call_no > sound_calls, error
            ),
            size,
            threads,
        )
    assert len(calls) <= sound_calls + 3 + threads + 3


def test_failed_requests_are_retried_after_transient_outage():
    answers, call_log = run_model_calls(
        make_failing_responder(lambda _, call_no: 3 <= call_no <= 7), 8
    )
    assert answers == list("01234567")
    assert [block for _, block in call_log] == list("01" "234" "111" "234567")


def test_threads_share_per_task_rate_limit():
    _, call_log = run_model_calls(
        lambda block, _: block, 21, threads=4, calls_per_second=200, tasks=4
    )
    assert max(call_log)[0] - min(call_log)[0] >= 0.39


def test_throttled_call_is_retried_after_requested_delay():
    answers, call_log = run_model_calls(
        make_failing_responder(lambda _, call_no: call_no == 2, ThrottledError(0.2)), 4
    )
    assert answers == list("0123")
    assert [later - earlier >= 0.2 for (earlier, _), (later, _) in pairwise(call_log)][
        1
    ]


def test_persistent_throttling_raises_outage_error():
    with pytest.raises(OutageError):
        run_model_calls(
            make_failing_responder(lambda *_: True, ThrottledError(0.001)), 5
        )


def test_outage_leaves_round_uncommitted_and_next_run_resumes(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path,
        studies_raw=[study(f"K{n}", criteria_text=f"text {n}") for n in range(6)],
    )
    recovery_marker = str(tmp_path / "repaired")

    def respond(request):
        if request.criteria_block.endswith("4") and not Path(recovery_marker).exists():
            Path(recovery_marker + ".not").touch()
        if (
            Path(recovery_marker + ".not").exists()
            and not Path(recovery_marker).exists()
        ):
            raise ConnectionError
        return KeywordClient().complete(request)

    model = make_fake_model(respond, pauses=(0.01,), calls_per_second=1000, tasks=1)
    with pytest.raises(Exception, match="made up is down"):
        extraction.extract_facts(spark, data_dir, store_dir, model, round_size=3)
    stored_df = stages.get_or_create_facts_table(Store(spark, store_dir)).read()
    assert collect_sorted_tuples(stored_df.select("nct_id", "requires_diabetes")) == [
        (f"K{n}", False) for n in range(3)
    ]
    Path(recovery_marker).touch()
    facts_df = extraction.extract_facts(spark, data_dir, store_dir, model)
    assert collect_sorted_tuples(facts_df.select("requires_diabetes")) == [(False,)] * 6
