"""Helpers for building small test corpora. All texts, pages, labels and chat turns in these tests are synthetic."""

from __future__ import annotations

from random import Random

import duckdb

from studyfacts.operators.rows import create_small_dataframe
from tests.support import assert_same_rows

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vé", "on", "das"]

# Extra column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row_key whole_row rank best place count salt key words score kept fingerprint text_sha256 n_tokens "
    "variant spans is_toxic size draw ids digest payload original parts section `a.b`"
).split()


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def corpus(spark, documents, num_partitions: int = 3):
    """Build a DataFrame from (id, text) pairs, with extra columns whose names conflict with the operators' own."""
    df = create_small_dataframe(spark, list(documents), "doc_id bigint, text string")
    return with_conflicting_columns(df.repartition(num_partitions))


def make_edge_case_documents() -> list[tuple]:
    """Return documents with null, blank and very long texts, special characters, and null and duplicate ids.

    About a third of the documents share the same text.
    """
    rng = Random(0)
    common_text = generate_text(rng, 40)
    duplicate_text = generate_text(rng, 30)
    texts = [
        *(None, "", " \t\r\n\x0b\x0c", "one", "Two  WORDS", "\u00a0", "\0\0 a\0"),
        "İ ß \u212a 😀 日本語のテキスト \u2003 x \u0085 y <|endoftext|> it's  12,5%\n\n  z ",
        generate_text(rng, 30_000),
        "a" * 3000,
        *(generate_text(rng, rng.randrange(5, 80)) for _ in range(20)),
        *[common_text] * 18,
    ]
    ids = rng.sample(range(-50, 1000), len(texts))
    null_id_docs = [(None, common_text), (None, generate_text(rng, 25)), (None, None)]
    return [
        *zip(ids, texts),
        (2000, duplicate_text),
        (2000, duplicate_text),
        (2000, generate_text(rng, 9) + common_text),
        (2**62, duplicate_text),
        *null_id_docs,
    ]


def sort_by_repr(values) -> list:
    return sorted(values, key=repr)


def assert_matches_sql(result_df, query: str, data_dir: str) -> None:
    """Assert that ``result_df`` is non-empty and has the same rows and column types as the DuckDB ``query``."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    actual = result_df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert len(actual) and actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
