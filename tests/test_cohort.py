"""Tests for box-based (range join) cohort matching, checked against brute-force matching of all patient-study pairs."""

from collections import defaultdict
from random import Random

import pytest

from studyfacts.functions import sql
from studyfacts.operators import cohort
from studyfacts.operators.ranges import Grid, AxisColumns
from studyfacts.operators.rows import create_small_dataframe, join_evenly
from studyfacts.plans import matching
from tests.support import (
    assert_matches_reference,
    at,
    extracted,
    query_reference_rows,
    study,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize("broadcast_rows", [2000, 3], ids=["few bounds", "many bounds"])
@pytest.mark.parametrize("ranges", [3, 200])
def test_node_join_matches_each_value_once_per_containing_range(
    spark, as_on_a_cluster, monkeypatch, broadcast_rows, ranges
):
    monkeypatch.setattr(sql, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(ranges)
    grid = [round(rng.uniform(-5, 60), 1) for _ in range(80)]
    bounds = [
        (range_id, *(rng.choice([None, *rng.sample(grid, 3)]) for _ in "lh"))
        for range_id in range(ranges)
    ]
    bounds += [(-1, None, None), (-2, 0.0, 0.0), (-3, grid[0], float("inf"))]
    values = list(
        enumerate(
            [*grid, -0.0, -99.0, 99.0, float("inf"), float("-inf"), float("nan"), None]
        )
    )

    def is_in_range(value, low, high):
        value_or_nan = float("nan") if value is None else value
        return (low is None or value_or_nan >= low) and (
            high is None or value_or_nan <= high
        )

    ranges_df = create_small_dataframe(
        spark, bounds, "range int, low double, high double"
    )
    grid = Grid(ranges_df, "range", x=AxisColumns("low", "high", "value"))
    range_nodes_df = grid.spans.selectExpr(
        "range", f"explode({grid.axes['x'].cover('x_span')}) AS node"
    )
    points_df = grid.with_slots(
        create_small_dataframe(spark, values, "point int, value double"), "point"
    )
    point_nodes_df = points_df.selectExpr(
        "point", f"explode({grid.axes['x'].path('x_slot')}) AS node"
    )
    expected = [
        (range_id, point_id)
        for range_id, low, high in bounds
        for point_id, value in values
        if is_in_range(value, low, high)
    ]
    assert sorted(
        collect_sorted_tuples(
            range_nodes_df.join(point_nodes_df, "node").select("range", "point")
        )
    ) == sorted(expected)


def test_portfolio_matches_greedy_set_cover(spark, any_dir):
    uncovered = defaultdict(set)
    for pair in query_reference_rows("candidates", any_dir):
        uncovered[pair["nct_id"]].add(pair["patient_id"])
    expected, covered_count = [], 0
    while len(expected) < 10 and any(uncovered.values()):
        best_study = min(uncovered, key=lambda key: (-len(uncovered[key]), key))
        covered_count += len(uncovered[best_study])
        expected.append(
            (len(expected) + 1, best_study, len(uncovered[best_study]), covered_count)
        )
        uncovered = {
            key: patients - uncovered[best_study] for key, patients in uncovered.items()
        }
    assert (
        sorted(collect_sorted_tuples(matching.covering_study_portfolio(spark, any_dir)))
        == expected
    )


def test_portfolio_recounts_only_studies_overlapping_selected_study(
    spark, tmp_path, monkeypatch
):
    keys = [f"K{n:02d}" for n in range(30)]
    studies = [
        study(key, overall_status="RECRUITING", conditions=keys[n : n + 2])
        for n, key in enumerate(keys)
    ]
    patients = [
        {"patient_id": n, "asked_at": at(n), "main_condition": key}
        for n, key in enumerate(keys)
    ]
    call_log = extracted(**dict.fromkeys(keys, {}))
    data_dir = write_tables(
        tmp_path, studies_raw=studies, model_replies=call_log, patients=patients
    )
    join_input_counts = []

    def spy_join(boxes_df, *args, **kwargs):
        join_input_counts.append(boxes_df.count())
        return join_evenly(boxes_df, *args, **kwargs)

    monkeypatch.setattr(cohort, "join_evenly", spy_join)
    monkeypatch.setattr(sql, "BROADCAST_ROWS", -1)
    portfolio = collect_sorted_tuples(
        matching.covering_study_portfolio(spark, data_dir, size=3)
    )
    assert portfolio == [(1, "K00", 2, 2), (2, "K02", 2, 4), (3, "K04", 2, 6)]
    assert sum(join_input_counts) < 1.5 * max(join_input_counts)


@pytest.mark.parametrize(
    "broadcast_rows", [sql.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_competing_study_counts_are_exact_with_bounded_join_inputs(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    rng = Random(0)
    keys = [f"K{n}" for n in range(400)]
    ages = [None, *(f"{n} Years" for n in range(0, 90, 6))]
    bmis = [None, *range(20, 40, 2)]
    field_choices = {
        "conditions": [
            ["obesity"],
            ["Obesity", "obesity ", None],
            ["obesity", ""],
            ["asthma"],
            [],
            None,
        ],
        "sex": ["ALL", "MALE", "FEMALE", "any", "", None],
        "enrollment": [None, -3, 0, 7, 120, 10**12],
        "min_age_raw": ages[:10],
        "max_age_raw": ages,
    }
    flag_values = [False, False, True]
    fact_choices = {
        "min_bmi": bmis[:7],
        "max_bmi": bmis,
        "requires_diabetes": flag_values,
        "excludes_diabetes": flag_values,
    }

    def sample_fields(choices):
        return {name: rng.choice(values) for name, values in choices.items()}

    studies = [
        study(key, overall_status="RECRUITING", **sample_fields(field_choices))
        for key in keys
    ]
    call_log = extracted(**{key: sample_fields(fact_choices) for key in keys})
    data_dir = write_tables(tmp_path, studies_raw=studies, model_replies=2 * call_log)
    join_input_counts = []

    def spy_join(left_df, right_df, *args, **kwargs):
        join_input_counts.extend([left_df.count(), right_df.count()])
        return join_evenly(left_df, right_df, *args, **kwargs)

    monkeypatch.setattr(cohort, "join_evenly", spy_join)
    monkeypatch.setattr(sql, "BROADCAST_ROWS", broadcast_rows)
    assert_matches_reference(
        matching.competing_studies(spark, data_dir).toArrow(),
        "competing_studies",
        data_dir,
    )
    assert max(join_input_counts) < 10 * len(keys)


@pytest.mark.parametrize("bmi", [25, 29.5, 40])
def test_bmi_acceptance_curve_agrees_with_match_counts(spark, awkward_dir, bmi):
    (point,) = (
        row
        for row in query_reference_rows("bmi_acceptance_curve", awkward_dir)
        if row["bmi"] == bmi
    )
    assert matching.match_studies(spark, awkward_dir, bmi).count() == point["studies"]
    assert (
        matching.match_studies_inclusive(spark, awkward_dir, bmi).count()
        == point["inclusive_studies"]
    )
