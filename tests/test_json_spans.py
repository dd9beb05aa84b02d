"""Tests for extracting raw JSON substrings. All documents are synthetic, including deliberate edge cases."""

import gzip
import json
import time
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyfacts.functions import json_spans
from studyfacts.plans import criteria, ingest
from studyfacts.plans.stages import get_or_create_raw_table
from studyfacts.sources.store import Store
from tests.support import (
    document,
    evaluate_expression,
    make_batch_lines,
    page,
    record,
    study,
    collect_sorted_tuples,
    write_tables,
)

JSON_STRINGS = st.text(alphabet='a"\\[]{},: \né😀', max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_STRINGS,
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(JSON_STRINGS, children, max_size=4),
    max_leaves=12,
)
DEEPLY_NESTED_VALUES = JSON_VALUES.map(
    lambda value: [[{"a": [[[{"]": [[1, [[{"b": value}]], "["]]}]]], "c": value}]]
)
JSON_DOCUMENTS = st.builds(
    json.dumps,
    JSON_VALUES | DEEPLY_NESTED_VALUES,
    indent=st.sampled_from([None, 0, "\t"]),
    ensure_ascii=st.booleans(),
)


def read_stored_payloads(spark, store_dir) -> dict:
    return dict(
        collect_sorted_tuples(
            get_or_create_raw_table(Store(spark, store_dir))
            .read()
            .select("nct_id", "payload")
        )
    )


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(JSON_DOCUMENTS, max_size=5), min_size=15, max_size=15),
    st.sampled_from(["", " ", "\r\n\t"]),
)
def test_elements_and_members_are_extracted_verbatim(spark, element_lists, pad):
    arrays = [
        f"[{pad}{f'{pad},{pad}'.join(elements)}{pad}]" for elements in element_lists
    ]
    assert (
        evaluate_expression(spark, json_spans.elements("t"), t=arrays) == element_lists
    )
    objects = [
        f'{pad}{{"x":{array},{pad}"wanted"{pad}:{pad}{array}{pad},"y":{{"wanted":1}}}}{pad}'
        for array in arrays
    ]
    assert (
        evaluate_expression(
            spark, json_spans.extract_raw_member("t", "wanted"), t=objects
        )
        == arrays
    )


@pytest.mark.parametrize("levels", [9, 10, 11, 400])
def test_handles_any_nesting_depth(spark, levels):
    nested = '{ "a]" : 1, "b": ' * levels + "[ 1 ,2 ]" + " }" * levels
    assert evaluate_expression(
        spark, json_spans.elements("t"), t=[f'[{nested} , "x",{nested}]']
    ) == [[nested, '"x"', nested]]
    assert evaluate_expression(
        spark,
        json_spans.extract_raw_member("t", "b"),
        t=[f'{{"a":{nested},"b" : {nested} ,"c":2}}'],
    ) == [nested]


@pytest.mark.parametrize(
    "last",
    ["0", "[ " * 12 + "1, " * 300_000 + "[" * 12 + "]" * 24],
    ids=["shallow", "deep"],
)
def test_large_array_is_split_in_single_pass(spark, last):
    elements = [*(f'{{"n": [{number}]}}' for number in range(300_000)), last]
    start_time = time.monotonic()
    assert evaluate_expression(
        spark, json_spans.elements("t"), t=[f"[{', '.join(elements)}]"]
    ) == [elements]
    assert time.monotonic() - start_time < 60


def test_member_lookup_decodes_keys_and_returns_last_duplicate(spark):
    expected = {
        '{"p\\u0061y\\u006Coad": 1}': "1",
        '{"payload": 1, "payload": 2}': "2",
        '{"payload:": 1, "Payload": 2, "payloads": 3, "\\"payload": 4, "x": "\\"payload\\": 5"}': None,
        '["payload"]': None,
        "{}": None,
    }
    assert evaluate_expression(
        spark, json_spans.extract_raw_member("t", "payload"), t=list(expected)
    ) == list(expected.values())
    assert (
        evaluate_expression(
            spark, json_spans.elements("t"), t=['{"a": [1]}', '"[1]"', "7", None]
        )
        == [None] * 4
    )


def test_double_encoded_document_is_skipped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        api_pages=[page("f", 1, [json.dumps(document("A")), document("B")], last=True)],
    )
    assert collect_sorted_tuples(
        ingest.fetch_pages_to_batches(spark, data_dir).select("nct_id")
    ) == [("B",)]
    assert collect_sorted_tuples(ingest.fetch_cap_report(spark, data_dir, [20])) == [
        ("f", 20, 1, 1, "B")
    ]


def test_payload_of_any_json_type_is_stored_verbatim(spark, tmp_path, store_dir):
    double_encoded = json.dumps(json.dumps(document("B", overall_status="RECRUITING")))
    payloads = {
        "A": '"abc"',
        "B": double_encoded,
        "C": '{ "n" : 1.50E+3, "s": "\\u00e9\\/é" }',
        "D": "[ ]",
        "E": "-0.0",
    }
    lines = [
        f'{{"payload": {payload} , "nct_id": "{nct_id}", "source_batch": "b"}}'
        for nct_id, payload in payloads.items()
    ]
    lines += [
        '{"nct_id": "F", "source_batch": "b", "payload": null}',
        '{"nct_id": "G", "source_batch": "b"}',
    ]
    loaded_df = ingest.load_batches_upsert(
        spark, write_tables(tmp_path, batch_lines=make_batch_lines(lines)), store_dir
    )
    assert collect_sorted_tuples(loaded_df.select("overall_status")) == [(None,)] * 7
    assert read_stored_payloads(spark, store_dir) == payloads | {"F": None, "G": None}


def test_multiline_element_is_written_as_single_ndjson_line(spark, tmp_path, store_dir):
    element = document("A", title="two\nlines")
    multiline_page = page("f", 1, []) | {
        "body": json.dumps({"studies": [element]}, indent=2).replace("\n", "\r\n")
    }
    ingest.fetch_pages_to_batches(
        spark, write_tables(tmp_path, api_pages=[multiline_page]), store_dir
    )
    (line,) = (
        line
        for part_file in Path(store_dir).rglob("part-*.gz")
        for line in gzip.open(part_file, "rt")
    )
    assert json.loads(line)["payload"] == element


def test_handles_very_long_strings_and_numbers(spark, tmp_path, store_dir):
    fields = {
        "title": "long",
        "criteria_text": "x" * 20_100_000,
        "enrollment": 10**1500,
    }
    lines = make_batch_lines([record("B", **fields)])
    data_dir = write_tables(
        tmp_path, studies_raw=[study("A", **fields)], batch_lines=lines
    )
    trials_df = criteria.build_trials(spark, data_dir).selectExpr(
        "title", "enrollment", "length(criteria_text)"
    )
    assert collect_sorted_tuples(trials_df) == [("long", None, 20_100_000)]
    loaded_df = ingest.load_batches_upsert(spark, data_dir, store_dir).select(
        "nct_id", "criteria_chars"
    )
    assert collect_sorted_tuples(loaded_df) == [("A", 20_100_000), ("B", 20_100_000)]
