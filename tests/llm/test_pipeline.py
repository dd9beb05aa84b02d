"""Pipeline tests on a synthetic corpus with one injected case per stage, plus query checks against reference SQL."""

import zlib
from random import Random

import duckdb
import pytest

import corpus_pipeline
from studyfacts.llm import queries
from studyfacts.llm.frames import stage_to_parquet
from studyfacts.operators.rows import create_small_dataframe
from tests.llm.support import corpus, sort_by_repr, generate_text
from tests.support import assert_same_rows, rows, collect_sorted_tuples


def write(output_dir, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = Random(3)
    long_text = generate_text(rng, 3000)
    benchmark_item = generate_text(rng, 20)
    clean_docs = [(n, generate_text(rng, 50)) for n in range(100)] + [
        (100, long_text),
        (101, None),
        (None, generate_text(rng, 50)),
    ]
    toxic_docs = [
        (n, " grubble ".join(generate_text(rng, 12) for _ in range(4)))
        for n in range(200, 240)
    ]
    injected_docs = [
        (301, clean_docs[1][1].replace(" ", "")),
        clean_docs[2],
        (302, long_text.title()),
        (303, f"{generate_text(rng, 40)} {benchmark_item}"),
    ]
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in clean_docs[:100] + toxic_docs
    ]
    return write(
        tmp_path_factory.mktemp("planted"),
        documents=corpus(spark, clean_docs + toxic_docs + injected_docs),
        labels=create_small_dataframe(spark, labels, "doc_id bigint, toxic int"),
        benchmark=create_small_dataframe(
            spark, [(1, benchmark_item)], "item_id bigint, text string"
        ),
    )


def test_each_stage_drops_only_its_injected_rows(spark, planted_dir, library_ids):
    docs_df, dropped_ids_by_stage = (
        spark.read.parquet(f"{planted_dir}/documents.parquet"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage_to_parquet(stage(spark, docs_df, planted_dir))
        assert filtered_df.schema == docs_df.schema and set(
            collect_sorted_tuples(filtered_df)
        ) <= set(collect_sorted_tuples(docs_df))
        dropped_ids_by_stage[name] = sorted(
            row[0] for row in collect_sorted_tuples(docs_df.exceptAll(filtered_df))
        )
        docs_df = filtered_df
    assert dropped_ids_by_stage == {
        "toxicity": list(range(200, 240)),
        "exact_dedup": [2, 301],
        "simhash_dedup": [302],
        "decontamination": [303],
    }
    token_counts_df = (
        corpus_pipeline.run(spark, planted_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert collect_sorted_tuples(token_counts_df) == sort_by_repr(
        (row["doc_id"], len(library_ids(row["text"]))) for row in rows(docs_df)
    )


def test_held_out_labels_do_not_affect_toxicity_scores(spark, planted_dir, tmp_path):
    docs_df, labels_df = (
        spark.read.parquet(f"{planted_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    relabelled_dir = write(
        tmp_path, documents=docs_df.repartition(5), labels=flipped_labels_df
    )
    scores = rows(queries.toxicity_scores(spark, planted_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in scores
        if row["doc_id"]
    )
    assert_same_rows(rows(queries.toxicity_scores(spark, relabelled_dir)), scores)


def test_held_out_texts_are_scored_but_excluded_from_training(spark, tmp_path):
    data_dir = write(
        tmp_path, documents=corpus(spark, [(n, f"common own{n}") for n in range(40)])
    )
    held_out_ids = {n for n in range(40) if zlib.crc32(b"%d" % n) % 10 == 0}
    scores_df = queries.language_scores(spark, data_dir).select(
        "doc_id", "held_out", "n_known", "train_tokens"
    )
    expected = [
        (
            n,
            n in held_out_ids,
            2 if n in held_out_ids else 3,
            3 * (40 - len(held_out_ids)),
        )
        for n in range(40)
    ]
    assert held_out_ids and collect_sorted_tuples(scores_df) == sort_by_repr(expected)


def test_empty_tables(spark, planted_dir, tmp_path):
    table_names = ("documents", "labels", "benchmark")
    empty_data_dir = write(
        tmp_path,
        **{
            name: spark.read.parquet(f"{planted_dir}/{name}.parquet").limit(0)
            for name in table_names
        },
    )
    assert collect_sorted_tuples(corpus_pipeline.run(spark, empty_data_dir)) == []


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.archive_pages, queries.ARCHIVED_PAGES_SQL, "pages"),
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL, "documents"),
    ],
    ids=["archive_pages", "exact_copies"],
)
def test_queries_match_reference_sql(
    spark, odd, sample_dir, tmp_path, query, statement, table
):
    docs_df = corpus(spark, odd).select("doc_id", "text")
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "left(text, 9) AS url", "repeat(text, 5) AS html"
    )
    edge_case_dir = write(tmp_path, documents=docs_df, pages=pages_df)
    for data_dir, file_pattern in [
        (sample_dir, f"{table}.parquet"),
        (edge_case_dir, f"{table}.parquet/*.parquet"),
    ]:
        connection = duckdb.connect()
        connection.read_parquet(f"{data_dir}/{file_pattern}").create_view(table)
        assert_same_rows(
            rows(query(spark, data_dir)),
            connection.sql(statement).to_arrow_table().to_pylist(),
        )
