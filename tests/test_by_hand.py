"""Job tests on small synthetic inputs with hand-computed results. Some JSON is intentionally malformed."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from studyfacts.plans import (
    calls,
    criteria,
    evaluation,
    ingest,
    insights,
    matching,
    profile,
    reports,
)
from studyfacts.plans.stages import get_or_create_raw_table
from studyfacts.sources.store import Store
from tests.support import (
    answer,
    at,
    make_call,
    document,
    extracted,
    make_batch_lines,
    make_label,
    page,
    record,
    reply,
    study,
    collect_sorted_tuples,
    write_tables,
)

NULL_FACTS = (None,) * 7


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, write_tables(tmp_path, **tables), *args
    )


def recruiting(key: str, **fields) -> dict:
    return study(
        key, **{"overall_status": "RECRUITING", "conditions": ["Obesity"], **fields}
    )


def make_patients(*overrides: dict) -> list[dict]:
    defaults = {
        "asked_at": at(0),
        "main_condition": "obesity",
        "bmi": 32.0,
        "age_years": 40,
        "sex": "FEMALE",
    }
    return [
        {"patient_id": n, **defaults, **override}
        for n, override in enumerate(overrides)
    ]


def test_load_report(run):
    lines = [
        *make_batch_lines([record("A"), record("B"), record("B"), "{}", ""], load=1),
        *make_batch_lines([record("C") + ',"x":1'], load=2),
        *make_batch_lines(['"nct_id","payload":{}'], load=3),
        *make_batch_lines([record("C")], "notes.txt", load=4),
        *make_batch_lines([record("B"), record("C")], load=5),
    ]
    assert sorted(
        collect_sorted_tuples(
            run(ingest.load_report, studies_raw=[study("A")], batch_lines=lines)
        )
    ) == [
        (at(1440), False, 1, 4, 1, 1, 2),
        (at(2880), True, 2, 0, 0, 0, 2),
        (at(4320), True, 2, 0, 0, 0, 2),
        (at(5760), True, 2, 0, 0, 0, 2),
        (at(7200), False, 2, 2, 1, 1, 3),
    ]


def test_payloads_preserve_numeric_precision(spark, tmp_path, store_dir):
    extra_fields = '"n": [12345678901234567.89, 1e400, -0.10E-999 , 7], "s": "1.5, \\" 2.5]", "last": 0.1234567890123456789}'
    study_json = json.dumps(document("A"))[:-1] + ", " + extra_fields
    (tmp_path / "pages/f").mkdir(parents=True)
    (tmp_path / "pages/f/page_1.json").write_text(
        f'{{"studies": [1.5, {json.dumps(document(2.5))}, {study_json}]}}'
    )
    ingest.load_page_folder(spark, str(tmp_path / "pages"), store_dir)
    ((stored_payload,),) = collect_sorted_tuples(
        get_or_create_raw_table(Store(spark, store_dir)).read().select("payload")
    )
    assert json.loads(stored_payload, parse_float=Decimal) == json.loads(
        study_json, parse_float=Decimal
    )


def test_fields_are_cast_based_on_json_type(run):
    integer_cases = [(120.0, 120), (12000000.0, 12000000), (1e18, 10**18), ("120", 120)]
    integer_cases += [(1.5, None), (True, None), (1e19, None)]
    boolean_cases = [(True, True), ("false", False), ("yes", None), (1, None)]
    string_cases = [("", ""), (12, "12"), ('["x"]', '["x"]'), (["x"], None), ({}, None)]
    cases = {
        "enrollment": integer_cases,
        "healthy_volunteers": boolean_cases,
        "criteria_text": string_cases,
    }
    studies = [
        study(f"{name}{n}", **{name: raw_value})
        for name in cases
        for n, (raw_value, _) in enumerate(cases[name])
    ]
    trials_df = run(criteria.build_trials, studies_raw=studies)
    for name, field_cases in cases.items():
        actual = collect_sorted_tuples(
            trials_df.filter(f"nct_id LIKE '{name}%'").select("nct_id", name)
        )
        assert [value for _, value in actual] == [value for _, value in field_cases]


def test_page_chain_audit(run):
    studies = [document("A"), {}]
    pages = [page("whole", 1, studies, totalCount=4), page("whole", 2, studies, True)]
    pages += [page("short", 1, studies, True, totalCount=3)]
    pages += [
        page("gap", 1, studies),
        page("gap", 3, studies, True),
        page("headless", 2, studies, True),
    ]
    assert collect_sorted_tuples(
        run(ingest.page_chain_audit, api_pages=pages + pages[:1])
    ) == [
        ("gap", 2, 1, 2, None, False),
        ("headless", 1, 0, 0, None, False),
        ("short", 1, 1, 2, 3, False),
        ("whole", 2, 2, 4, 4, True),
    ]


def test_study_version_history(run):
    snapshots = [("b4", 6, "y"), ("b2", 5, "x"), ("b3", 9, None), ("b3", 6, "x")]
    lines = make_batch_lines(
        record("A", batch, enrollment=enrollment, criteria_text=text)
        for batch, enrollment, text in snapshots
    )
    existing_studies = [study("A", enrollment=5, criteria_text="x")]
    assert collect_sorted_tuples(
        run(
            ingest.study_version_history,
            studies_raw=existing_studies,
            batch_lines=lines,
        )
    ) == [
        ("A", 1, "b1", "b3", None, 5, False),
        ("A", 2, "b3", "b4", None, 6, False),
        ("A", 3, "b4", None, None, 6, True),
    ]


def test_flatten_replies_and_reply_violations(run):
    valid_reply = reply(answer(min_bmi=30))
    replies = {
        "A": valid_reply,
        "B": '{"id":1,"id":2,' + valid_reply[1:].replace("}]", ', "x": 1, "x": 2}, 7]'),
        "C": valid_reply + ',"usage":{"prompt_tokens":1}',
        "D": None,
        "E": '{"id":1,"id":2}',
        "F": reply({"min_bmi": 30}),
        "G": reply(answer(note=1)),
        "H": reply(answer(min_bmi="30")),
    }
    call_log = [
        make_call(n, key, 0, text) for n, (key, text) in enumerate(replies.items())
    ] + [make_call(9, "D", 1, valid_reply)]
    assert collect_sorted_tuples(
        run(calls.flatten_replies, model_replies=call_log).drop(
            "run_name", "call_id", "called_at"
        )
    ) == [
        *((key, True, 30.0, None, None, False, False, False, False) for key in "AB"),
        *((key, False, *NULL_FACTS) for key in "CDEFGH"),
    ]
    assert collect_sorted_tuples(
        run(calls.reply_violations).select("nct_id", "reason", "field")
    ) == [
        ("C", "not_json", None),
        ("D", "no_reply", None),
        ("E", "no_answer", None),
        ("F", "missing_key", "excludes_diabetes"),
        ("G", "extra_key", "note"),
        ("H", "wrong_type", "min_bmi"),
    ]


def test_token_spend_report(run):
    usage = {"prompt_tokens": 100, "completion_tokens": 10}
    replies = [
        None,
        reply({}, usage=usage),
        reply(answer(), usage=usage),
        '{"a":1,"a":2,' + reply({}, usage=usage)[1:],
    ]
    call_log = [make_call(n, "A", n, text) for n, text in enumerate(replies)]
    studies = [study("A", criteria_text="é" * 10)]
    report_df = run(
        calls.token_spend_report,
        model_replies=call_log + call_log[-1:],
        studies_raw=studies,
    )
    assert collect_sorted_tuples(report_df) == [("production", 4, 300, 30, 8, 1, 110)]


def test_curated_facts(run):
    labels = [
        make_label(1, "A", min_bmi="27"),
        make_label(2, "A", min_bmi="27", excludes_pregnancy="TRUE"),
    ]
    labels += [
        make_label(3, "B", min_bmi="270"),
        make_label(4, "C", excludes_diabetes="TRUE", requires_diabetes="?"),
    ]
    call_log = extracted(**dict.fromkeys("ABC", {"min_bmi": 30}))
    assert collect_sorted_tuples(
        run(evaluation.curated_facts, model_replies=call_log, hand_labels=labels)
    ) == [
        ("A", 27.0, None, None, False, False, False, False, ["min_bmi"]),
        ("B", 30.0, None, None, False, False, False, False, []),
        (
            "C",
            None,
            None,
            None,
            False,
            True,
            False,
            False,
            ["excludes_diabetes", "min_bmi"],
        ),
    ]


def test_shared_text_conflicts(run):
    studies = [study(key, criteria_text=text) for key, text in zip("ABCDEF", "xxxyyz")]
    call_log = extracted(
        A={"min_bmi": 30}, B={"min_bmi": 30}, C={}, D={}, E={}, F={"min_bmi": 1}
    )
    conflicts_df = run(
        insights.shared_text_conflicts, studies_raw=studies, model_replies=call_log
    )
    assert collect_sorted_tuples(conflicts_df.filter("field LIKE '%bmi'")) == [
        ("max_bmi", 2, 5, 0, 0),
        ("min_bmi", 2, 5, 1, 1),
    ]


def test_criterion_relaxation(run):
    single_criterion_failures = [
        {"bmi": 25.0},
        {"bmi": None},
        {"age_years": 9},
        {"is_pregnant": True},
    ]
    patients = make_patients(
        {},
        *single_criterion_failures,
        {"sex": "MALE", "bmi": 25.0},
        {"main_condition": "asthma"},
    )
    studies = [recruiting("A", sex="FEMALE", min_age_raw="18 Years")]
    call_log = extracted(A={"min_bmi": 30, "excludes_pregnancy": True})
    gains_df = run(
        matching.criterion_relaxation,
        studies_raw=studies,
        model_replies=call_log,
        patients=patients,
    )
    assert collect_sorted_tuples(gains_df) == [("A", 1, 2, 1, 0, 1)]


def test_match_error_impact(run):
    patients = make_patients(
        {"bmi": 28.0},
        {"bmi": 29.0},
        {},
        {"bmi": 41.0},
        {"bmi": None},
        {"is_pregnant": True},
    )
    call_log = extracted(A={"min_bmi": 30, "excludes_pregnancy": True}, B={}, C={})
    labels = [
        make_label(1, "A", min_bmi="27", max_bmi="40", excludes_pregnancy="?"),
        make_label(2, "A"),
    ]
    labels += [make_label(3, "B", excludes_pregnancy="TRUE")]
    tables = {
        "studies_raw": list(map(study, "ABC")),
        "model_replies": call_log,
        "hand_labels": labels,
        "patients": patients,
    }
    assert collect_sorted_tuples(run(matching.match_error_impact, **tables)) == [
        ("A", 1, 1, 2),
        ("B", 5, 1, 0),
    ]


def test_competing_studies(run):
    studies = [
        recruiting("A", enrollment=1, conditions=["Obesity", " OBESITY", "Asthma"])
    ]
    studies += [
        recruiting("B", enrollment=10, sex="MALE"),
        recruiting("C", enrollment=100, sex="FEMALE"),
    ]
    studies += [recruiting("D"), recruiting("E")]
    call_log = extracted(
        A={"max_bmi": 30, "requires_diabetes": True},
        B={"min_bmi": 30},
        C={"min_bmi": 30.5},
        D={"excludes_diabetes": True},
        E={"min_bmi": 40, "max_bmi": 20},
    )
    assert collect_sorted_tuples(
        run(matching.competing_studies, studies_raw=studies, model_replies=call_log)
    ) == [
        ("A", "asthma", 0, 0, 0),
        ("A", "obesity", 4, 1, 10),
        ("B", "obesity", 4, 2, 1),
        ("C", "obesity", 4, 1, 0),
        ("D", "obesity", 4, 2, 110),
        ("E", "obesity", 4, 0, 0),
    ]


def test_payload_structure(run, store_dir):
    payloads = {
        "B": '{"a": [1, 2.5, {"\\u00e9": null}], "b": 1, "b": {}}',
        "A": ' {"a[]": "x",\n "a": [3]}',
        "C": None,
    }
    payloads |= {"D": "[NaN]", "E": "true"}
    studies = [study(key) | {"payload": payload} for key, payload in payloads.items()]
    assert collect_sorted_tuples(
        run(profile.payload_structure, store_dir, "A", studies_raw=studies)
    ) == [
        ("$", "boolean", 1, 1, "E"),
        ("$", "object", 2, 2, "A"),
        ("$", "unreadable", 2, 2, "C"),
        ("$.a", "array", 2, 2, "A"),
        ("$.a[]", "number", 3, 2, "A"),
        ("$.a[]", "object", 1, 1, "B"),
        ("$.a[]", "string", 1, 1, "A"),
        ("$.a[].é", "null", 1, 1, "B"),
        ("$.b", "object", 1, 1, "B"),
    ]
    assert [path.read_text() for path in Path(store_dir).rglob("payload.json")] == [
        payloads["A"]
    ]
    with pytest.raises(ValueError, match="no payload of C"):
        run(profile.payload_structure, store_dir, "C")
    assert collect_sorted_tuples(run(profile.payload_structure, studies_raw=[])) == []


def test_reports_are_sorted_untruncated_and_replaced_on_republish(
    spark, run, store_dir, as_on_a_cluster
):
    def read_report_lines(name: str) -> list[str]:
        report_dir = dict(
            collect_sorted_tuples(
                Store(spark, store_dir).table("reports.current").read()
            )
        )[name]
        return [
            line
            for part_file in sorted(Path(report_dir).glob("part-*"))
            for line in part_file.read_text().splitlines()
        ]

    run(reports.publish_reports, store_dir)
    assert read_report_lines("study_type_counts") == ["study_type\tstudies"]

    study_types = ["b", None, "", "z", "z"]
    title = "é\t" * 200
    studies = [
        study(key, study_type=study_type, title=title)
        for key, study_type in zip("ABCDE", study_types)
    ]
    published_df = run(
        reports.publish_reports,
        store_dir,
        studies_raw=studies,
        model_replies=extracted(A={"min_bmi": 30}),
    )
    assert read_report_lines("study_type_counts")[1:] == [
        '"z"\t2',
        '""\t1',
        '"b"\t1',
        "null\t1",
    ]
    assert collect_sorted_tuples(published_df.filter("report = 'match_studies'")) == [
        ("match_studies", 1, title, "A", None, 30.0)
    ]
