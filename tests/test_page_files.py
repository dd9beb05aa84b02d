"""Tests for saving API responses as page files and for their load audit. All pages are synthetic, some deliberately malformed."""

import json
from pathlib import Path

from studyfacts.plans import ingest
from studyfacts.plans.views import Views
from studyfacts.sources import page_files
from studyfacts.sources.store import Store
from tests.support import document, page, study, collect_sorted_tuples, write_tables


def test_page_files_round_trip(spark, tmp_path):
    bodies = [None, "", "one\r\ntwo\n", "\ufeff é😀", "{}"]
    batches = ["", "_hidden", ".", "a b+c/ü%20:=*", "plain"]
    pages = [
        page(batch, page_no, []) | {"body": body}
        for batch, page_no, body in zip(batches, range(-1, 9), bodies)
    ]
    pages += [pages[-1], page("plain", 12, []) | {"http_status": 503, "body": None}]
    pages_df = Views(spark, write_tables(tmp_path, api_pages=pages)).input("api_pages")
    pages_dir = str(tmp_path / "a %20 b")
    page_files.write_pages(pages_df, pages_dir)
    expected_df = pages_df.selectExpr(
        "source_batch", "page_no", "http_status", "coalesce(body, '')"
    ).distinct()
    assert collect_sorted_tuples(
        page_files.read_pages(spark, pages_dir)
    ) == collect_sorted_tuples(expected_df)
    assert Path(pages_dir, "source_batch=plain/page_3.json").read_bytes() == b"{}"


def test_load_reports_outcome_for_every_file_and_element(spark, tmp_path, store_dir):
    latest_payload = json.dumps(document("B", enrollment=2), indent=1)
    elements = [
        document("A"),
        None,
        json.dumps(document("C")),
        document(""),
        document("B"),
        document("A", title="x"),
    ]
    files = {
        "f1/page_1.json": page("f1", 1, elements)["body"],
        "f1/page_2.json": "",
        "f1/page_10.json": page("f1", 10, [document("D")])["body"],
        "f2/page_1.json": f'{{"studies": [\n{latest_payload}\n]}}',
        "f2/page_2.json": "<html>",
        "f3/page_1.http_503.json": page("f3", 1, [document("E")])["body"],
        "f4/page_1.json": "[1]",
        "f4/notes.txt": "no page",
    }
    for name, content in files.items():
        (tmp_path / "pages" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "pages" / name).write_text(content)
    data_dir = write_tables(tmp_path, studies_raw=[study("A", title="old"), study("Z")])

    for expected_outcome in ("inserted", "updated"):
        assert sorted(
            collect_sorted_tuples(
                ingest.load_page_files(
                    spark, data_dir, store_dir, str(tmp_path / "pages")
                )
            )
        ) == [
            ("f1", 1, 1, "A", "updated"),
            ("f1", 1, 2, None, "not_object"),
            ("f1", 1, 3, None, "not_object"),
            ("f1", 1, 4, None, "keyless"),
            ("f1", 1, 5, "B", "superseded"),
            ("f1", 1, 6, "A", "repeated"),
            ("f1", 2, 0, None, "not_json"),
            ("f1", 10, 0, None, "after_stop"),
            ("f2", 1, 1, "B", expected_outcome),
            ("f2", 2, 0, None, "after_stop"),
            ("f3", 1, 0, None, "http_error"),
            ("f4", 1, 0, None, "no_studies"),
        ]
        stored_df = (
            Store(spark, store_dir)
            .table("raw.studies_raw")
            .read()
            .select("nct_id", "payload")
        )
        assert collect_sorted_tuples(stored_df) == [
            ("A", json.dumps(document("A"))),
            ("B", latest_payload),
            ("Z", study("Z")["payload"]),
        ]
