"""Tests for storing parsed documents and querying them by JSON path. Documents are synthetic, some deliberately malformed."""

import json
import re
from collections import Counter
from random import Random

import pytest

from studyfacts.functions import variants
from studyfacts.operators.documents import explode_paths
from studyfacts.plans import criteria, profile
from studyfacts.plans.views import Views
from studyfacts.sources.store import Store
from tests.support import (
    assert_same_rows,
    connect,
    get_query_plan,
    rows,
    study,
    collect_sorted_tuples,
    write_tables,
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def write_study_payloads(output_dir, **payloads) -> str:
    return write_tables(
        output_dir,
        studies_raw=[
            study(key) | {"payload": payload} for key, payload in payloads.items()
        ],
    )


@pytest.fixture(scope="module")
def filled_store(spark, awkward_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("parsed"))
    profile.query_stored_documents(spark, awkward_dir, store_dir)
    return store_dir


@pytest.mark.parametrize(
    "job",
    [
        profile.module_coverage,
        profile.field_coverage,
        profile.phase_counts,
        profile.study_type_counts,
        profile.preview_studies,
        profile.payload_structure,
        profile.batch_quality_profile,
        profile.criteria_length_profile,
        profile.query_stored_documents,
        criteria.build_trials,
    ],
)
def test_store_results_match_raw_json_without_reading_payload(
    spark, awkward_dir, filled_store, job
):
    result_df = job(spark, filled_store)
    assert not re.search(
        r"from_json|parseJson|Python|payload:string", get_query_plan(result_df)
    )
    assert_same_rows(rows(result_df), rows(job(spark, awkward_dir)))


def test_paths_are_pushed_down_to_scan(spark, filled_store):
    assert "ReadSchema: struct<document:struct<0:variant>>" in get_query_plan(
        profile.phase_counts(spark, filled_store)
    )


def test_store_preserves_every_study_and_raw_payload(spark, awkward_dir, filled_store):
    stored_df = (
        Store(spark, filled_store)
        .table("raw.studies_raw")
        .read()
        .select("nct_id", "payload")
    )
    assert dict(collect_sorted_tuples(stored_df)) == dict(
        connect(awkward_dir).sql("SELECT nct_id, payload FROM studies_raw").fetchall()
    )


def test_extracts_values_by_path(spark, tmp_path, store_dir):
    data_dir = write_study_payloads(
        tmp_path,
        A='{"sites": [{"city": "K\\u00f6ln"}, {"city": null}, {}, "x", {"city": "7"}, {"city": 7.5e0}, {"City": 1}]}',
        B='{"sites": 1, "sites": [{"city": 1, "city": [[], {}]}, {"city": {"a": 1, "a": 2}}, {"city": 1e400}]}',
        C='{"sites": {"city": "no list"}, "it\'s \\"odd\\"?": [[true], [false, true], 3]}',
        D='{"sites": [{"city": "cut"}',
        E=None,
        F="null",
    )
    paths = ["$.sites[].city", '$.it\'s "odd"?[][]', "$"]
    result_df = profile.query_stored_documents(spark, data_dir, store_dir, paths)
    assert [
        collect_sorted_tuples(result_df.filter(result_df.path == path).drop("path"))
        for path in paths
    ] == [
        [
            ("A", 1, "string", "Köln", None, None, None),
            ("A", 2, "null", None, None, None, None),
            ("A", 3, "string", "7", None, None, None),
            ("A", 4, "number", None, 7.5, None, None),
            ("B", 1, "array", None, None, None, 2),
            ("B", 2, "object", None, None, None, 1),
            ("B", 3, "number", None, float("inf"), None, None),
        ],
        [
            ("C", position, "boolean", None, None, value, None)
            for position, value in enumerate([True, False, True], 1)
        ],
        [
            ("A", 1, "object", None, None, None, 1),
            ("B", 1, "object", None, None, None, 1),
            ("C", 1, "object", None, None, None, 2),
            ("F", 1, "null", None, None, None, None),
        ],
    ]
    assert "Exchange" not in get_query_plan(result_df)
    assert (
        profile.query_stored_documents(
            spark, data_dir, store_dir, ["$.sites.city"]
        ).count()
        == 1
    )
    assert len(Store(spark, store_dir).table("raw.studies_raw").tags()) == 1


@pytest.mark.parametrize("path", ["sites", "$sites", "$.sites[0]", "$.a[]b"])
def test_rejects_malformed_path(path):
    with pytest.raises(ValueError):
        variants.values_at_path("document", path)


def test_non_scalar_values_in_arrays_become_null_instead_of_strings(spark, tmp_path):
    interventions = [{"type": "DRUG", "name": ["x"], "description": 5}, "a word", None]
    malformed_study = study(
        "A",
        conditions=[{"n": "Obesity"}, "Asthma", ["x"], 7],
        interventions=interventions,
        phases={"a": 1},
    )
    trials_df = criteria.build_trials(
        spark, write_tables(tmp_path, studies_raw=[malformed_study])
    )
    assert collect_sorted_tuples(
        trials_df.select("conditions", "interventions", "phases")
    ) == [
        (
            [None, "Asthma", None, "7"],
            [{"type": "DRUG", "name": None, "description": "5"}, None, None],
            None,
        )
    ]


def iter_json_values(value, path="$"):
    yield path, JSON_TYPE_NAMES[type(value)]
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_json_values(member, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_values(element, f"{path}[]")


def test_payload_structure_matches_python_reference(spark, any_dir):
    occurrences, keys_by_typed_path = Counter(), {}
    for key, payload in (
        connect(any_dir).sql("SELECT nct_id, payload FROM studies_raw").fetchall()
    ):
        try:
            typed_paths = list(
                iter_json_values(json.loads(payload or "", parse_int=float))
            )
        except ValueError:
            typed_paths = [("$", "unreadable")]
        occurrences.update(typed_paths)
        for typed_path in typed_paths:
            keys_by_typed_path.setdefault(typed_path, set()).add(key)
    expected = [
        (*typed_path, occurrences[typed_path], len(keys), min(keys))
        for typed_path, keys in keys_by_typed_path.items()
    ]
    assert collect_sorted_tuples(profile.payload_structure(spark, any_dir)) == sorted(
        expected, key=repr
    )


def test_payload_structure_handles_deep_nesting_with_single_shuffle(spark, tmp_path):
    structure_df = profile.payload_structure(
        spark, write_study_payloads(tmp_path, A='[{"a":' * 150 + "1" + "}]" * 150)
    )
    assert get_query_plan(structure_df).count("Exchange") == 1
    actual = collect_sorted_tuples(structure_df)
    assert len(actual) == 301 and ("$" + "[].a" * 150, "number", 1, 1, "A") in actual


def test_documents_round_trip_through_store(spark, tmp_path, store_dir):
    """Parquet shreds common variant paths into typed columns, which must preserve field names and types."""
    rng = Random(0)
    field_names = [
        "a",
        "A",
        "",
        "a.b",
        "a b",
        "é",
        "value",
        "typed_value",
        "metadata",
        "0",
    ]
    scalars = [
        None,
        True,
        "",
        "7",
        7,
        120,
        -0.5,
        1.25,
        10**17,
        10**30,
        10**45,
        1e-30,
        1.5e300,
    ]

    def random_value(depth):
        if not depth or rng.random() < 0.3:
            return rng.choice(scalars[: rng.choice([8, len(scalars)])])
        children = {
            name: random_value(depth - 1)
            for name in rng.sample(field_names, rng.randrange(4))
        }
        return children if rng.random() < 0.7 else list(children.values())

    def make_structured_document():
        numbers = {
            "a": rng.choice([120, 1.25]),
            "A": rng.choice([7, 10**17]),
            "0": rng.choice([10**30, 1e-5]),
        }
        return {
            "a": numbers,
            "A": {"a": "upper", "": [numbers, numbers]},
            "a b": random_value(2),
            "value": [random_value(1)],
        }

    paths = [
        "$.a.a",
        "$.a.A",
        "$.A.a",
        "$.A.A",
        "$.a.0",
        "$.A.[].a",
        "$.a b",
        "$.value[]",
        "$.a b.é",
        "$.a b[]",
    ]
    for i, make_document in enumerate(
        [make_structured_document, lambda: random_value(4)]
    ):
        data_dir = write_study_payloads(
            tmp_path, **{f"K{key}": json.dumps(make_document()) for key in range(200)}
        )
        result_df = profile.query_stored_documents(
            spark, data_dir, f"{store_dir}/{i}", paths
        )
        assert (
            collect_sorted_tuples(result_df)
            == collect_sorted_tuples(
                explode_paths(Views(spark, data_dir).documents(), paths)
            )
            != []
        )
        stored_df, raw_df = (
            profile.payload_structure(spark, input_dir)
            for input_dir in (f"{store_dir}/{i}", data_dir)
        )
        assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(raw_df)


def test_stores_documents_at_max_nesting_depth(spark, tmp_path, store_dir):
    payload_by_depth = {
        depth: '{"a":' * (depth - 1) + '{"b":1,"b":2}' + "}" * (depth - 1)
        for depth in (1000, 1001)
    }
    data_dir = write_study_payloads(
        tmp_path, A=payload_by_depth[1000], B=payload_by_depth[1001]
    )
    assert collect_sorted_tuples(
        profile.query_stored_documents(spark, data_dir, store_dir, ["$.a.a"]).select(
            "nct_id"
        )
    ) == [("A",)]
    assert profile.payload_structure(spark, store_dir).count() == 1002
