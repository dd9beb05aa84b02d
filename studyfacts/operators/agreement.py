"""Quality metrics for labels and scores: inter-annotator agreement, voter reliability and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyfacts import kernels
from studyfacts.functions import sql
from studyfacts.functions.numbers import TOLERANCE, percent
from studyfacts.functions.sql import to_columns, literal
from studyfacts.operators.rows import (
    join_evenly,
    join_aggregate,
    union_by_name,
    aggregate_by_field,
)
from studyfacts.operators.scoring import is_correct, count_fact_values
from studyfacts.preset import FACTS, KEY
from studyfacts.scratch import checkpoint
from studyfacts.spec import FactSpec

_VOTER_KEYS = ["kind", "voter"]

# Grouping keys for pair counts. A group is all of a study's rows (sign 1) or one labeler's rows for it (sign -1).
_PAIR_GROUP_KEYS = [KEY, "sign", "whose"]


def labeler_agreement(
    labels_df: DataFrame, spec: FactSpec = FACTS, tolerance: float = TOLERANCE
) -> DataFrame:
    """For each fact, count the pairs of labels from different labelers on the same study, and how many agree.

    Pair counts are derived from value counts without materializing the pairs: all pairs within a study, minus
    the same-labeler pairs. A null number means "not stated" and is included; a null flag is excluded.
    """
    valid_df = labels_df.filter(f"{KEY} IS NOT NULL AND labeler IS NOT NULL")
    multi_labeler_df = (
        valid_df.groupBy(KEY)
        .agg(*to_columns("min(labeler) < max(labeler) AS by_several"))
        .filter("by_several")
    )
    pair_groups_expr = sql.rows(
        [sql.struct(sign="1", whose="''"), sql.struct(sign="-1", whose="labeler")]
    )
    value_counts_df = count_fact_values(
        join_aggregate(valid_df, multi_labeler_df, [KEY], "left_semi").selectExpr(
            "*", pair_groups_expr
        ),
        _PAIR_GROUP_KEYS,
        spec,
    )
    is_number = f"array_contains({literal(spec.numbers)}, field)"
    value_counts_df = checkpoint(
        value_counts_df.filter(f"value IS NOT NULL OR {is_number}")
    )

    exact_matches_df = value_counts_df.groupBy(*_PAIR_GROUP_KEYS, "field").agg(
        *to_columns(
            "sum(count) * (sum(count) - 1) DIV 2 AS pairs",
            "sum(count * (count - 1) DIV 2) AS agreed",
        )
    )
    near_matches_df = _count_pairs_within_tolerance(
        value_counts_df.filter(is_number), tolerance
    )
    total_exprs = {
        name: {
            metric: f"coalesce(sum(sign * {metric}) FILTER (WHERE field = '{name}'), 0)"
            for metric in ("pairs", "agreed")
        }
        for name in spec.names
    }
    return aggregate_by_field(
        union_by_name(exact_matches_df, near_matches_df), total_exprs
    ).selectExpr("*", f"{percent('agreed', 'pairs')} AS agreement_pct")


def _count_pairs_within_tolerance(
    value_counts_df: DataFrame, tolerance: float
) -> DataFrame:
    """Count pairs of unequal values within ``tolerance`` as ``agreed``. They fall in the same or adjacent bins."""
    group_keys = [*_PAIR_GROUP_KEYS, "field"]
    bin_expr = f"rint(try_divide(value, {literal(2.0 * tolerance)}))"
    lower_df = value_counts_df.selectExpr(
        "*", f"explode(array({bin_expr}, {bin_expr} + 1)) AS bin"
    )
    upper_df = value_counts_df.selectExpr(
        *group_keys, f"{bin_expr} AS bin", "value AS above", "count AS others"
    )
    return (
        lower_df.join(upper_df.hint("merge"), [*group_keys, "bin"])
        .filter(f"above > value AND above - value < {literal(float(tolerance))}")
        .selectExpr(*group_keys, "count * others AS agreed")
    )


def estimate_voter_reliability(
    votes_df: DataFrame,
    spec: FactSpec = FACTS,
    iterations: int = 20,
    prior: float = 0.8,
) -> DataFrame:
    """Estimate each voter's accuracy on the flags without ground truth, using expectation maximization.

    ``votes_df`` has ``kind``, ``voter``, the key and the flags. The E-step estimates the probability that each
    study's flag is true from the votes, weighted by voter reliability. The M-step updates each voter's
    reliability from the probability that their votes are correct.

    Items with identical votes get identical estimates, so they are first aggregated by voting pattern.
    """
    patterns_df = checkpoint(_aggregate_voting_patterns(votes_df, spec))
    num_voters = patterns_df.select(*_VOTER_KEYS).distinct().count()
    weighted_df = patterns_df.selectExpr("*", f"{literal(prior)} AS reliability")
    log_odds = "sum((yes - no) * ln(reliability / (1 - reliability))) OVER (PARTITION BY pattern)"
    for _ in range(iterations):
        reliability_df = checkpoint(
            weighted_df.selectExpr("*", f"(1 + tanh({log_odds} / 2)) / 2 AS truth")
            .groupBy(*_VOTER_KEYS)
            .agg(
                *to_columns(
                    "sum(items * (yes + no)) AS votes",
                    "sum(items * (yes * truth + no * (1 - truth))) AS support",
                )
            )
            .selectExpr(
                *_VOTER_KEYS, "votes", "(1 + support) / (2 + votes) AS reliability"
            )
        )
        weighted_df = join_evenly(
            patterns_df,
            reliability_df,
            _VOTER_KEYS,
            spread_by="pattern",
            rows=num_voters,
        )
    return reliability_df


def _aggregate_voting_patterns(votes_df: DataFrame, spec: FactSpec) -> DataFrame:
    """Return ``yes`` and ``no`` counts per pattern and voter, with the number of ``items`` that share the pattern.

    Votes are pre-aggregated so each study's array has one entry per voter, however many rows they submitted.
    """
    vote_counts_expr = sql.array(
        sql.struct(yes=f"count_if({name})", no=f"count_if(NOT {name})")
        for name in spec.flags
    )
    flag_votes_expr = "transform(voters, v -> struct(v.kind AS kind, v.voter AS voter, v.tally[flag] AS tally))"
    return (
        votes_df.dropna(subset=[KEY, *_VOTER_KEYS])
        .groupBy(KEY, *_VOTER_KEYS)
        .agg(*to_columns(f"{vote_counts_expr} AS tally"))
        .groupBy(KEY)
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(kind, voter, tally))) AS voters"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {len(spec.flags) - 1})) AS flag")
        .selectExpr(
            f"filter({flag_votes_expr}, v -> v.tally.yes + v.tally.no > 0) AS ballots"
        )
        .groupBy("ballots")
        .agg(*to_columns("count(*) AS items"))
        .filter(
            "size(ballots) > 1 OR exists(ballots, v -> v.tally.yes + v.tally.no > 1)"
        )
        .selectExpr("sha2(to_json(ballots), 256) AS pattern", "items", "ballots")
        .selectExpr("pattern", "items", "inline(ballots)")
        .selectExpr("pattern", "items", *_VOTER_KEYS, "tally.*")
    )


def bootstrap_accuracy_intervals(
    pairs_df: DataFrame,
    spec: FactSpec = FACTS,
    resamples: int = 4000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute accuracy per fact and ``overall``, with a bootstrap confidence interval clustered by study.

    Spark first aggregates the studies into counts per outcome, such as "two pairs, one correct", so the
    resampling cost does not depend on the number of studies.
    """
    # Group by a struct: the bare join key would reuse the join's partitioning and prevent splitting a skewed key.
    per_study_df = pairs_df.groupBy(*to_columns(sql.struct(KEY))).agg(
        *to_columns(
            "count(*) AS pairs",
            *(f"count_if({is_correct(fact)}) AS {fact.name}" for fact in spec.facts),
        )
    )
    facts_by_field = {name: [name] for name in spec.names} | {"overall": spec.names}
    unpivot_expr = sql.rows(
        sql.struct(
            field=literal(field),
            compared=f"{len(names)} * pairs",
            correct=" + ".join(names),
        )
        for field, names in facts_by_field.items()
    )
    outcomes_df = (
        per_study_df.selectExpr(unpivot_expr)
        .groupBy("field", "compared", "correct")
        .agg(*to_columns("count(*) AS studies"))
    )
    zero_counts_df = pairs_df.sparkSession.sql(
        f"SELECT explode({literal(list(facts_by_field))}) AS field, 0L compared, 0L correct, 0L studies"
    )
    compute_interval = kernels.bootstrap_interval
    return (
        outcomes_df.unionByName(zero_counts_df)
        .groupBy("field")
        .applyInArrow(
            lambda field_outcomes: compute_interval(
                field_outcomes, resamples, confidence, seed
            ),
            "field string, studies bigint, accuracy_pct double, low_pct double, high_pct double",
        )
    )
