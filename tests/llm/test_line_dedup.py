"""Tests for line deduplication against a pure-Python reference implementation. All texts are synthetic."""

import re
from collections import defaultdict
from random import Random

import pytest

from studyfacts.functions import sql
from studyfacts.llm import line_dedup, queries
from studyfacts.llm.frames import stage_to_parquet
from studyfacts.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.llm.support import assert_matches_sql, corpus, sort_by_repr, generate_text
from tests.support import get_query_plan, rows, collect_sorted_tuples

FOOTER = "All rights reserved by nobody"


def normalize_line(line):
    return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()


def dedup_lines_reference(documents, min_chars=20, min_documents=3):
    docs_by_line = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            docs_by_line[normalize_line(line)].add((doc_id is not None, doc_id))

    def should_keep(doc_id, line_key):
        return (
            len(line_key) < min_chars
            or len(docs_by_line[line_key]) < min_documents
            or max(docs_by_line[line_key])[1] == doc_id
        )

    results = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return sort_by_repr(results)


@pytest.fixture(scope="module")
def lined(odd):
    rng = Random(3)
    line_pool = [generate_text(rng, rng.randint(2, 9)) for _ in range(400)]

    def generate_line():
        base_line = FOOTER if rng.random() < 1 / 3 else rng.choice(line_pool)
        return (
            rng.choice(["", " ", "\t\x0b", "\u00a0"])
            + rng.choice([base_line, base_line.upper()])
            + rng.choice(["", "\r"])
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for _ in range(200)
    ]
    long_text = "\n".join(
        (
            generate_line()
            if line_number % 500 < 3
            else f"line number {line_number} of many"
        )
        for line_number in range(20_000)
    )
    return [
        *odd,
        *enumerate(texts, 3000),
        (2999, long_text),
        (None, texts[0]),
        (3001, texts[1]),
        (3002, texts[7]),
    ]


@pytest.mark.parametrize(
    "counters, broadcast_rows", [(10_000, 500_000), (16, -1)], ids=["small", "large"]
)
@pytest.mark.parametrize("min_chars, min_documents", [(20, 3), (0, 1), (30, 5)])
def test_edge_case_rows_match_reference(
    spark,
    lined,
    as_on_a_cluster,
    monkeypatch,
    counters,
    broadcast_rows,
    min_chars,
    min_documents,
):
    monkeypatch.setattr(sql, "BROADCAST_ROWS", broadcast_rows)
    deduped_df = drop_repeated_lines(
        corpus(spark, lined), min_chars, min_documents, counters
    )
    assert collect_sorted_tuples(deduped_df) == dedup_lines_reference(
        lined, min_chars, min_documents
    )


def test_drops_only_lines_meeting_length_and_document_count_thresholds(spark):
    rare_line = "only two documents have this"
    short_line = "é" * 19
    min_length_line = "é" * 20
    documents = [
        (1, f"{FOOTER}\n{rare_line}\n{rare_line}\n{short_line}\n{min_length_line}\n"),
        (2, f"  {FOOTER.upper()}\r"),
        (3, f"{rare_line}\n{short_line}\n{min_length_line}\n{min_length_line.upper()}"),
        (9, f"{FOOTER}\n{short_line}\n{min_length_line}\n{FOOTER}"),
    ]
    assert collect_sorted_tuples(drop_repeated_lines(corpus(spark, documents))) == [
        (1, f"{rare_line}\n{rare_line}\n{short_line}\n", 6, 2),
        (2, "", 1, 1),
        (3, f"{rare_line}\n{short_line}\n{min_length_line.upper()}", 4, 1),
        (9, documents[3][1], 4, 0),
    ]


def test_bitmaps_omit_words_with_no_dropped_lines(spark):
    lines = [
        FOOTER if line_number in (0, 63, 700) else f"line number {line_number} of many"
        for line_number in range(5000)
    ]
    (bitmap_row,) = rows(
        build_keep_bitmaps(
            corpus(spark, [(1, "\n".join(lines)), (2, FOOTER)]), min_documents=2
        )
    )
    assert bitmap_row["row_key"]["doc_id"] == 1
    assert bitmap_row["bitmap"] == [
        {"full": 0, "bits": 2**63 - 2},
        {"full": 9, "bits": ~(1 << 60)},
    ]


def test_skewed_line_is_spread_across_partitions_without_python_udfs(
    spark, as_on_a_cluster, monkeypatch
):
    pass_dfs = []
    original_with_holders = line_dedup._with_holders
    monkeypatch.setattr(
        line_dedup,
        "_with_holders",
        lambda *args: pass_dfs.append(original_with_holders(*args)) or pass_dfs[-1],
    )
    text_expr = (
        f"concat_ws('\\n', md5(string(id)), '{FOOTER}', sha(string(id))) AS text"
    )
    deduped_df = drop_repeated_lines(
        spark.range(20_000).selectExpr("id AS doc_id", text_expr)
    )
    assert collect_sorted_tuples(
        deduped_df.where("n_dropped = 0").select("doc_id")
    ) == [(19_999,)]
    first_pass_df, second_pass_df = pass_dfs
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                first_pass_df.groupBy(*sql.to_columns("spark_partition_id()")).count()
            )
        )
        < 15_000
    )
    assert second_pass_df.where("holders > 1").count() <= 3 * 8
    assert not re.search(
        "Python|InArrow|InPandas",
        get_query_plan(first_pass_df) + get_query_plan(deduped_df),
    )


def test_apply_bitmaps_avoids_shuffling_bucketed_corpus_and_skips_modified_text(
    spark, lined, tmp_path, monkeypatch
):
    monkeypatch.setattr(sql, "BROADCAST_ROWS", -1)
    documents = list(enumerate([FOOTER, *(text for _, text in lined)]))
    bitmaps_df = stage_to_parquet(build_keep_bitmaps(corpus(spark, documents)))
    modified_df = corpus(spark, [(0, "no footer any more"), *documents[1:]]).select(
        "doc_id", "text"
    )
    modified_df.write.bucketBy(8, "doc_id").saveAsTable(
        "bucketed_corpus", path=str(tmp_path / "corpus")
    )
    deduped_df = apply_bitmaps(spark.table("bucketed_corpus"), bitmaps_df)
    assert get_query_plan(deduped_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_query_plan(deduped_df)
    assert collect_sorted_tuples(deduped_df) == [
        (0, "no footer any more", 1, 0),
        *dedup_lines_reference(documents)[1:],
    ]


def test_empty_corpus(spark):
    assert collect_sorted_tuples(drop_repeated_lines(corpus(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_lines(spark, sample_dir),
        queries.REPEATED_LINES_SQL,
        sample_dir,
    )
