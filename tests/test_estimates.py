"""Tests for estimates that have no SQL reference query, checked against brute-force implementations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from studyfacts.functions import sql
from studyfacts.operators import agreement
from studyfacts.plans import accuracy, profile
from studyfacts.plans.views import Views
from studyfacts.preset import FACTS
from tests.support import (
    assert_same_rows,
    query_reference_rows,
    rows,
    collect_sorted_tuples,
)


def group_votes_by_item(data_dir, with_model=True):
    votes_by_item = defaultdict(list)
    for cell in query_reference_rows("label_cells", data_dir):
        if not cell["is_number"] and None not in (
            cell["nct_id"],
            cell["labeler"],
            cell["labeled"],
        ):
            votes_by_item[cell["nct_id"], cell["field"]].append(
                (("labeler", cell["labeler"]), int(cell["labeled"]))
            )
    for facts in query_reference_rows("production_facts", data_dir):
        for flag in FACTS.flags if facts["valid"] and with_model else []:
            votes_by_item[facts["nct_id"], flag].append(
                (("model", "production"), int(facts[flag]))
            )
    return [votes for votes in votes_by_item.values() if len(votes) >= 2]


def compute_expected_reliabilities(vote_groups, iterations):
    reliability, posteriors_by_voter = defaultdict(lambda: 0.8), {}
    for _ in range(iterations):
        posteriors_by_voter = defaultdict(list)
        for votes in vote_groups:
            likelihoods = [
                math.prod(
                    reliability[voter] if vote == true_label else 1 - reliability[voter]
                    for voter, vote in votes
                )
                for true_label in (0, 1)
            ]
            for voter, vote in votes:
                posteriors_by_voter[voter].append(likelihoods[vote] / sum(likelihoods))
        reliability = {
            voter: (1 + sum(posteriors)) / (2 + len(posteriors))
            for voter, posteriors in posteriors_by_voter.items()
        }
    return [
        {
            "kind": kind,
            "voter": name,
            "votes": len(posteriors),
            "reliability": reliability[kind, name],
        }
        for (kind, name), posteriors in posteriors_by_voter.items()
    ]


def test_consensus_matches_python_reference(spark, any_dir):
    assert_same_rows(
        rows(accuracy.label_consensus(spark, any_dir)),
        compute_expected_reliabilities(group_votes_by_item(any_dir), 20),
    )


def test_consensus_with_too_many_voters_to_broadcast(
    spark, awkward_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(sql, "BROADCAST_ROWS", 2)
    votes_df = (
        Views(spark, awkward_dir)
        .labels()
        .selectExpr("*", "'labeler' AS kind", "labeler AS voter")
    )
    salted_result_df = agreement.estimate_voter_reliability(votes_df, iterations=4)
    assert_same_rows(
        rows(salted_result_df),
        compute_expected_reliabilities(
            group_votes_by_item(awkward_dir, with_model=False), 4
        ),
    )


def test_confidence_intervals_agree_with_study_level_bootstrap(spark, sample_dir):
    outcomes = defaultdict(lambda: defaultdict(list))
    for cell in query_reference_rows("refined_cells", sample_dir):
        for field in (cell["field"], "overall"):
            outcomes[field][cell["nct_id"]].append(cell["matches"])
    intervals = collect_sorted_tuples(
        accuracy.accuracy_confidence_intervals(spark, sample_dir)
    )
    assert [row[0] for row in intervals] == sorted(outcomes)
    for field, study_count, accuracy_pct, low, high in intervals:
        correct, compared = np.array(
            [(sum(matches), len(matches)) for matches in outcomes[field].values()]
        ).T
        sample_indices = np.random.default_rng(1).integers(
            len(correct), size=(20_000, len(correct))
        )
        bootstrap_accuracies = (
            100
            * correct[sample_indices].sum(axis=1)
            / compared[sample_indices].sum(axis=1)
        )
        bounds = np.percentile(bootstrap_accuracies, [1, 5, 95, 99])
        assert (study_count, accuracy_pct) == (
            len(correct),
            pytest.approx(100 * correct.sum() / compared.sum()),
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_confidence_intervals_are_independent_of_partitioning(
    spark, awkward_dir, request
):
    coalesced_result = collect_sorted_tuples(
        accuracy.accuracy_confidence_intervals(spark, awkward_dir)
    )
    request.getfixturevalue("as_on_a_cluster")
    assert (
        collect_sorted_tuples(
            accuracy.accuracy_confidence_intervals(spark, awkward_dir)
        )
        == coalesced_result
    )


def test_confidence_intervals_are_null_for_empty_input(spark, empty_dir):
    expected = sorted(
        (field, 0, None, None, None) for field in [*FACTS.names, "overall"]
    )
    assert (
        collect_sorted_tuples(accuracy.accuracy_confidence_intervals(spark, empty_dir))
        == expected
    )


def test_length_quantiles_are_within_one_percent_rank_error(spark, any_dir):
    lengths_by_batch = defaultdict(list)
    for trial in query_reference_rows("build_trials", any_dir):
        for batch in (
            (trial["source_batch"], None) if trial["criteria_text"] is not None else ()
        ):
            lengths_by_batch[batch].append(len(trial["criteria_text"]))
    quantiles = collect_sorted_tuples(profile.approx_length_quantiles(spark, any_dir))
    assert {row[:2] for row in quantiles} == {
        (batch, percentile) for batch in lengths_by_batch for percentile in (50, 95, 99)
    }
    for batch, percentile, text_count, quantile_length in quantiles:
        ranks = [
            rank
            for rank, length in enumerate(sorted(lengths_by_batch[batch]), 1)
            if length == quantile_length
        ]
        assert text_count == len(lengths_by_batch[batch])
        assert any(
            abs(rank - text_count * percentile / 100) <= text_count / 100 + 1
            for rank in ranks
        )
