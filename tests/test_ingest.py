"""Tests for ingesting API pages and loading batch files. Malformed lines are synthetic."""

import gzip
import json
import logging
from pathlib import Path

import pytest

from studyfacts.operators.checks import IntegrityError
from studyfacts.plans import ingest
from studyfacts.plans.stages import get_or_create_raw_table
from studyfacts.sources.store import Store
from tests.support import (
    document,
    make_batch_lines,
    page,
    record,
    query_reference_rows,
    study,
    collect_sorted_tuples,
    write_tables,
)


def collect_enrollments(df):
    return dict(collect_sorted_tuples(df.select("nct_id", "enrollment")))


def test_writes_batches_as_gzipped_ndjson_with_full_payloads(
    spark, tmp_path, store_dir, caplog
):
    first_document = document("A", title='Ünï😀 "q" \\ \n') | {
        "unknown": {"z": [1.25, None, 10**25], "a": {}}
    }
    pages = [
        page(
            "20250101T000000Z",
            1,
            [first_document, {}, document("A", title="again")],
            last=True,
        ),
        page("20250102T000000Z", 1, [document("B}")], last=True),
    ]
    with caplog.at_level(logging.INFO, "studyfacts"):
        ingest.fetch_pages_to_batches(
            spark, write_tables(tmp_path, api_pages=pages), store_dir
        )

    records_by_partition = {
        part_file.parent.name: [json.loads(line) for line in gzip.open(part_file)]
        for part_file in Path(store_dir).rglob("part-*.gz")
    }
    assert records_by_partition == {
        "file_name=studies_20250101T000000Z.ndjson": [
            {
                "nct_id": "A",
                "source_batch": "20250101T000000Z",
                "payload": first_document,
            }
        ],
        "file_name=studies_20250102T000000Z.ndjson": [
            {
                "nct_id": "B}",
                "source_batch": "20250102T000000Z",
                "payload": document("B}"),
            }
        ],
    }
    assert "wrote 2 records" in caplog.text and "skipped 2" in caplog.text


def test_fetch_cap_counts_only_distinct_keys(spark, tmp_path):
    a, b, c, d = map(document, "ABCD")
    data_dir = write_tables(
        tmp_path,
        api_pages=[page("f", 1, [a, {}, b]), page("f", 2, [a, c, {}, d], True)],
    )
    assert collect_sorted_tuples(ingest.fetch_cap_report(spark, data_dir, [3, 9])) == [
        ("f", 3, 3, 2, "C"),
        ("f", 9, 4, 3, "D"),
    ]
    assert list(
        collect_enrollments(ingest.fetch_pages_to_batches(spark, data_dir, cap=3))
    ) == ["A", "B", "C"]


def test_page_files_are_read_in_numeric_order(spark, tmp_path, store_dir):
    (tmp_path / "pages/f").mkdir(parents=True)
    for page_no in (2, 10):
        body = json.loads(
            page("f", page_no, [document("A", enrollment=page_no)])["body"]
        )
        (tmp_path / f"pages/f/page_{page_no}.json").write_text(
            json.dumps(body, indent=2)
        )
    assert collect_enrollments(
        ingest.load_page_folder(spark, str(tmp_path / "pages"), store_dir)
    ) == {"A": 2}


@pytest.fixture
def deliver(tmp_path_factory):
    def write_batch_dir(files: dict[str, list[str]]) -> str:
        batch_dir = tmp_path_factory.mktemp("delivery")
        for name, lines in files.items():
            content = "\r\n".join(lines).encode()
            (batch_dir / name).write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        return str(batch_dir)

    return write_batch_dir


def test_batch_load_upserts_idempotently(spark, deliver, store_dir):
    batch_dir = deliver(
        {
            "studies_1.ndjson": [
                record("A", "b3", enrollment=1),
                "",
                record("B", "b1", enrollment=2),
            ],
            "studies_2.ndjson.gz": [
                record("A", "b2", enrollment=3),
                record("B", "b1", enrollment=4),
            ],
            "studies_3.ndjson.tmp": ["half a li"],
        }
    )
    for _ in range(2):
        assert collect_enrollments(
            ingest.load_batch_folder(spark, batch_dir, store_dir)
        ) == {"A": 1, "B": 4}
    older_batch_dir = deliver({"studies_0.ndjson": [record("A", "b0", enrollment=5)]})
    assert collect_enrollments(
        ingest.load_batch_folder(spark, older_batch_dir, store_dir)
    ) == {"A": 5, "B": 4}


def test_deduplication_keeps_last_line_across_file_splits(spark, deliver, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    batch_dir = deliver(
        {"studies_1.ndjson": [record(f"K{n % 7}", enrollment=n) for n in range(140)]}
    )
    assert collect_enrollments(ingest.load_batch_folder(spark, batch_dir)) == {
        f"K{n % 7}": n for n in range(133, 140)
    }


def test_failed_load_leaves_table_unchanged(spark, deliver, store_dir):
    ingest.load_batch_folder(
        spark, deliver({"studies_1.ndjson": [record("A")]}), store_dir
    )
    before = collect_sorted_tuples(
        get_or_create_raw_table(Store(spark, store_dir)).read()
    )
    with pytest.raises(IntegrityError):
        ingest.load_batch_folder(
            spark,
            deliver({"studies_2.ndjson": [record("B"), record("C")[:-1]]}),
            store_dir,
        )
    with pytest.raises(IntegrityError, match="no batch"):
        ingest.load_batch_folder(
            spark, deliver({"notes.txt": [record("B")]}), store_dir
        )
    assert (
        collect_sorted_tuples(get_or_create_raw_table(Store(spark, store_dir)).read())
        == before
    )
    assert json.loads(before[0][1]) == document("A")


def test_line_with_duplicate_json_keys_is_not_malformed(spark, deliver):
    line = '{"nct_id": "A", "source_batch": "b", "payload": {"x": 1, "x": 2}}'
    assert collect_enrollments(
        ingest.load_batch_folder(spark, deliver({"studies_1.ndjson": [line]}))
    ) == {"A": None}


def test_upsert_fails_when_target_has_duplicate_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        studies_raw=[study("A")] * 2,
        batch_lines=make_batch_lines([record("B")]),
    )
    with pytest.raises(IntegrityError, match="unique"):
        ingest.load_batches_upsert(spark, data_dir)


@pytest.mark.parametrize("tables", ["awkward_dir", "large_sample_dir", "empty_dir"])
def test_overlap_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = [
        (row["load_at"], row["nct_id"])
        for row in query_reference_rows("batch_records", data_dir)
    ]
    estimates = collect_sorted_tuples(ingest.approx_load_overlap(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(
        {load_at for load_at, _ in records}
    )
    for load_at, record_count, distinct_count, cumulative_count in estimates:
        keys = [key for timestamp, key in records if timestamp == load_at]
        assert record_count == len(keys)
        assert distinct_count == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        assert cumulative_count == pytest.approx(
            len({key for timestamp, key in records if timestamp <= load_at}),
            rel=0.05,
            abs=2,
        )


def test_overlap_reuses_stored_sketches_of_earlier_loads(spark, tmp_path, store_dir):
    ingest.approx_load_overlap(
        spark,
        write_tables(tmp_path, batch_lines=make_batch_lines(map(record, "AB"))),
        store_dir,
    )
    second_load_dir = write_tables(
        tmp_path, batch_lines=make_batch_lines(map(record, "BCC"), load=2)
    )
    for _ in range(2):
        overlap = sorted(
            collect_sorted_tuples(
                ingest.approx_load_overlap(spark, second_load_dir, store_dir)
            )
        )
        assert [row[1:] for row in overlap] == [(2, 2, 2), (3, 2, 3)]
