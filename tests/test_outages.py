"""Tests for detecting streaks of model calls with no response. All call logs are synthetic."""

import re
from itertools import product

import pytest

from studyfacts.plans.calls import failure_streaks
from tests.support import at, make_call, rows, write_tables


def make_call_log(
    pattern: str, run_name: str, first_id: int = 0, studies: str = ""
) -> list[dict]:
    """Build a log with one call per minute, where each ``x`` in ``pattern`` marks a failed call."""
    nct_ids = studies or map(str, range(len(pattern)))
    return [
        make_call(
            first_id + minute, nct_id, minute, None if status == "x" else "{}", run_name
        )
        for minute, (status, nct_id) in enumerate(zip(pattern, nct_ids))
    ]


def compute_expected_streak_count(
    call_count: int, min_length: int, failure_rate: float
) -> float:
    """Return the expected number of streaks of at least ``min_length`` failures by enumerating all possible logs."""
    logs = map("".join, product("x.", repeat=call_count))
    return sum(
        failure_rate ** log.count("x")
        * (1 - failure_rate) ** log.count(".")
        * len(re.findall(f"x{{{min_length},}}", log))
        for log in logs
    )


def test_streaks_end_at_next_response_and_do_not_span_runs(
    spark, tmp_path, as_on_a_cluster
):
    log = make_call_log("xx.x..xxx", "a", studies="AABBCDEFA") + make_call_log(
        "x.", "b", first_id=100, studies="AA"
    )
    data_dir = write_tables(tmp_path, model_replies=log * 2)
    streaks = rows(failure_streaks(spark, data_dir).orderBy("run_name", "first_call"))
    assert [tuple(row.values())[:6] for row in streaks] == [
        ("a", at(0), at(1), at(2), 2, 1),
        ("a", at(3), at(3), at(4), 1, 0),
        ("a", at(6), at(8), None, 3, 2),
        ("b", at(0), at(0), at(1), 1, 1),
    ]
    cases = [(9, 2, 5 / 9), (9, 1, 6 / 10), (9, 3, 4 / 8), (2, 1, 1 / 3)]
    assert [row["by_chance"] for row in streaks] == pytest.approx(
        [compute_expected_streak_count(*case) for case in cases]
    )
    assert not any(row["is_outage"] for row in streaks)


def test_detects_full_outage_spanning_part_or_all_of_run(
    spark, tmp_path, as_on_a_cluster
):
    baseline_pattern = ("x" + "." * 19) * 25
    log = make_call_log(
        baseline_pattern + "x" * 2000 + "." + baseline_pattern, "partly"
    ) + make_call_log("x" * 20, "wholly", first_id=10_000)
    streaks = rows(failure_streaks(spark, write_tables(tmp_path, model_replies=log)))
    outages = sorted(
        (row["run_name"], row["calls"], row["recovered_at"])
        for row in streaks
        if row["is_outage"]
    )
    assert outages == [("partly", 2000, at(2500)), ("wholly", 20, None)]
    assert len(streaks) == 52
