"""Tests for exact deduplication against a pure-Python reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest

from studyfacts.llm import exact_dedup
from tests.llm.support import corpus, sort_by_repr
from tests.support import get_query_plan, collect_sorted_tuples

TIED_DOCUMENTS = [
    (3001, "a b"),
    (3002, "a\tb\n"),
    (3003, " a\x0bb"),
    (3004, "a\u00a0b"),
]
TIED_DOCUMENTS += [(3005, "é é"), (3006, "éé"), (3007, "A b")]


def group_by_normalized_text(documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    return {
        normalized_text: sorted(
            group, key=lambda doc: (-len(doc[1] or ""), doc[0] is None, doc[0] or 0)
        )
        for normalized_text, group in groups.items()
    }


@pytest.mark.parametrize("counters", [1, 8, 10_000])
def test_result_is_independent_of_sketch_size(spark, odd, as_on_a_cluster, counters):
    documents = odd + TIED_DOCUMENTS
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in group_by_normalized_text(documents).items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert collect_sorted_tuples(
        exact_dedup.mark_copies(corpus(spark, documents), counters)
    ) == sort_by_repr(expected)


@pytest.mark.parametrize("counters", [1, 10_000])
def test_keeps_one_full_row_per_duplicate_group(spark, odd, counters):
    docs_df = corpus(spark, odd + TIED_DOCUMENTS)
    deduped_df = exact_dedup.drop_copies(docs_df, counters)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == sort_by_repr(
        group[0] for group in group_by_normalized_text(odd + TIED_DOCUMENTS).values()
    )


def test_candidates_are_bounded_and_include_all_heavy_hitters(spark):
    values_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, if(id % 10 = 1, -id % 7, id))) AS v"
    )
    heavy_hitters = {
        v
        for v, count in collect_sorted_tuples(
            values_df.groupBy("v").count().where(f"count > {200_000 * 8 // 1000}")
        )
    }
    candidates = {
        v
        for (v,) in collect_sorted_tuples(
            exact_dedup.find_heavy_hitter_candidates(values_df, "v", 1000)
        )
    }
    assert (
        len(heavy_hitters) == 7
        and heavy_hitters <= candidates
        and len(candidates) <= 1000
    )


def test_plan_broadcasts_heavy_hitters_and_has_no_python_udfs(
    spark, odd, as_on_a_cluster
):
    for operator in (exact_dedup.mark_copies, exact_dedup.drop_copies):
        plan = get_query_plan(operator(corpus(spark, odd)))
        assert "BroadcastHashJoin" in plan and not re.search(
            "Python|InArrow|InPandas|SortMergeJoin", plan
        )


def test_empty_corpus(spark):
    empty_df = corpus(spark, [])
    assert (
        collect_sorted_tuples(exact_dedup.mark_copies(empty_df))
        == collect_sorted_tuples(exact_dedup.drop_copies(empty_df))
        == []
    )
