"""Tests for diffing document versions. All documents are synthetic, and some are deliberately malformed."""

import json
from collections import defaultdict
from random import Random

from studyfacts.operators.changes import compare_versions, with_leaves
from studyfacts.operators.rows import create_small_dataframe
from studyfacts.plans import ingest, stages
from studyfacts.sources.inputs import read_input
from studyfacts.sources.store import Store
from tests.support import (
    at,
    document,
    make_batch_lines,
    record,
    rows,
    study,
    collect_sorted_tuples,
    write_tables,
)


def compute_changes(spark, pairs) -> list[dict]:
    versions = [
        (key, version, payload)
        for key, pair in enumerate(pairs)
        for version, payload in enumerate(pair)
    ]
    diff_df = compare_versions(
        with_leaves(
            create_small_dataframe(spark, versions, "k int, n int, payload string")
        ),
        ["n"],
        "k",
    )
    return [
        {change["path"]: change["change"] for change in row["changes"]}
        for row in rows(diff_df.orderBy("k"))
    ]


def iter_json_leaves(value, path="$", indices=()):
    if isinstance(value, dict) and value:
        for name, member in value.items():
            yield from iter_json_leaves(member, f"{path}.{name}", indices)
    elif isinstance(value, list) and value:
        for index, element in enumerate(value):
            yield from iter_json_leaves(element, f"{path}[]", (*indices, index))
    else:
        yield path, (indices, repr(value))


def plain_changes(pair) -> dict:
    old_leaves = defaultdict(set)
    new_leaves = defaultdict(set)
    for leaves_by_path, payload in zip((old_leaves, new_leaves), pair):
        for path, leaf in iter_json_leaves(json.loads(payload, parse_int=float)):
            leaves_by_path[path].add(leaf)
    changed_paths = [
        path
        for path in {*old_leaves, *new_leaves}
        if old_leaves[path] != new_leaves[path]
    ]
    return {
        path: (
            "added"
            if not old_leaves[path]
            else "changed" if new_leaves[path] else "removed"
        )
        for path in changed_paths
    }


def test_change_detection_edge_cases(spark):
    nested_template = "[" * 300 + "{}" + "]" * 300
    expected = {
        ('{"a": 1.50, "b": "é/"}', '{ "b" : "\\u00e9\\/", "a" : 15e-1 }'): {},
        ('{"a": 1, "a": 2}', '{"a": 2}'): {},
        ('{"a": 1, "b": true}', '{"a": "1.0", "b": "true"}'): {
            "$.a": "changed",
            "$.b": "changed",
        },
        ('{"a": null}', '{"b": null}'): {"$.a": "removed", "$.b": "added"},
        ('{"a": [1, 2], "b": []}', '{"a": [2, 1], "b": {}}'): {
            "$.a[]": "changed",
            "$.b": "changed",
        },
        ('{"a": [{"x": 1}]}', '{"a": [{"x": 1}, {"y": 1}]}'): {"$.a[].y": "added"},
        ('{"a": []}', '{"a": [0]}'): {"$.a": "removed", "$.a[]": "added"},
        (None, '{"a": 1}'): {"$.a": "added"},
        ('{"a": 1}', '{"a": 1'): {"$.a": "removed"},
        (None, None): {},
        (nested_template.format(1), nested_template.format(2)): {
            "$" + "[]" * 300: "changed"
        },
    }
    assert compute_changes(spark, expected) == list(expected.values())


def test_diff_of_random_edits_matches_python_reference(spark, as_on_a_cluster):
    rng = Random(0)

    def random_value(depth):
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(
                [None, True, False, 0, 1, 1.0, 2.5, "", "1", "null", "[]", "é"]
            )
        if rng.random() < 0.5:
            return [random_value(depth - 1) for _ in range(rng.randrange(4))]
        return {
            name: random_value(depth - 1)
            for name in rng.sample("abcAü", rng.randrange(5))
        }

    def apply_random_edits(old):
        if rng.random() < 0.1:
            return random_value(2)
        if isinstance(old, dict):
            return {
                name: apply_random_edits(old[name])
                for name in reversed(old)
                if rng.random() < 0.95
            }
        return (
            [apply_random_edits(element) for element in old if rng.random() < 0.95]
            if isinstance(old, list)
            else old
        )

    pairs = [
        (json.dumps(old), json.dumps(apply_random_edits(old), indent=1))
        for old in (random_value(4) for _ in range(400))
    ]
    expected = list(map(plain_changes, pairs))
    assert compute_changes(spark, pairs) == expected and 50 < expected.count({}) < 350


def test_each_load_is_diffed_against_state_after_previous_loads(spark, tmp_path):
    existing_studies = [
        study("A", title="old"),
        study("B", title="same"),
        study("C"),
        study("Z"),
    ]
    extra_field_record = json.dumps(
        {
            "nct_id": "C",
            "source_batch": "b2",
            "payload": document("C") | {"hasResults": True},
        }
    )
    first_load = [
        record("A", title="lost"),
        record("A", title="new"),
        record("B", title="same"),
        extra_field_record,
        record("N"),
    ]
    aborted_load = [record("A", title="never"), "{"]
    last_load = [record("A", title="new"), record("N", criteria_text="x")]
    lines = [
        line
        for load, records in enumerate([first_load, aborted_load, last_load], 1)
        for line in make_batch_lines(records, load=load)
    ]
    data_dir = write_tables(tmp_path, studies_raw=existing_studies, batch_lines=lines)
    assert collect_sorted_tuples(
        ingest.payload_changes(spark, data_dir).select(
            "nct_id", "load_at", "path", "change"
        )
    ) == [
        ("A", at(1440), "$.protocolSection.identificationModule.briefTitle", "changed"),
        ("C", at(1440), "$.hasResults", "added"),
        (
            "N",
            at(4320),
            "$.protocolSection.eligibilityModule.eligibilityCriteria",
            "added",
        ),
    ]
    report_df = ingest.load_change_report(spark, data_dir)
    assert sorted(collect_sorted_tuples(report_df)) == [
        (at(1440), 3, 1, 1, 0),
        (at(4320), 2, 1, 1, 1),
    ]


def test_change_report_previews_batch_folder_without_modifying_store(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path,
        studies_raw=[study("A", criteria_text="old"), study("B", enrollment=5)],
    )
    raw_table = stages.get_or_create_raw_table(
        Store(spark, store_dir), read_input(spark, data_dir, "studies_raw")
    )
    initial_version = raw_table.version()
    batch_dir = tmp_path / "next"
    batch_dir.mkdir()
    (batch_dir / "studies_b2.ndjson").write_text(
        "\n".join([record("A", criteria_text="new"), record("B", enrollment=5)])
    )
    assert collect_sorted_tuples(
        ingest.load_change_report(spark, store_dir, str(batch_dir)).drop("load_at")
    ) == [(2, 1, 1, 1)]
    assert raw_table.version() == initial_version
