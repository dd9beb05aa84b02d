"""Small, skewed input tables of edge cases, in which one hot key of each kind holds about a third of the rows.

All data is synthetic. The malformed JSON and wrongly typed values are intentional.
"""

from __future__ import annotations

import json
from random import Random

from studyfacts.preset import FACTS
from tests.support import answer, at, make_call, document, make_batch_lines, page, reply

KEYS = [f"NCT{number:03d}" for number in range(150)] + [
    "nct001",
    " NCT002",
    "Ü😀",
    "Ü\uffee",
    "it's ${x}",
]
STORED_KEYS = KEYS[:110] + KEYS[-4:]

INCLUSION_CRITERIA = [
    "* BMI >= 30",
    "- bmi >= 27.5 and BMI <= 32",
    "1. BMI >= 032.0, BMI >= 40",
    "• BMI >= 95th percentile",
    "HbA1c >= 53 MMOL/MOL",
    "HbA1c >= 6.5.1 or BMI <= ٣٠",
    "Diagnosed type 2 diabetes",
    "grouped by BMI band 30-34.9 kg/m2",
    "meets no exclusion criteria",
    'a "quoted", back\\slashed line\r',
]
EXCLUSION_CRITERIA = [
    "* Pregnant",
    "  -  pregnant\t\r",
    "12. Prior BARIATRIC surgery",
    "*no space",
    "* * two markers",
    "* ",
    "\u00a0- İnsulin-dependent diabetes",
    "• Insulin-dependent diabetes",
    "Type 1 diabetes, 5 \u212a",
]
ELIGIBILITY_TEMPLATES = [
    *["Inclusion Criteria:\n{0}\n\nExclusion Criteria:\n{1}"] * 6,
    "İ😀 KEY INCLUSION CRITERIA \u00a0\n{0}  exclusion criteria: {1}\t  ",
    "Background. " * 30 + "Inclusion criteria\r\n{0}\r\nExclusion criteria\r\n{1}",
    "BMI >= 20 applies. Inclusion Criteria:\n{0}\nExclusion Criteria:\n{1}\nInclusion Criteria: again",
    "Inclusion Criteria:\n{0}\nExclusion Criteria:\n{1}\nSee protocol appendix",
    "Exclusion Criteria:\n{1}\nInclusion Criteria:\n{0}",
    "Inclusion Criteria:\n{0} ",
    "Exclusion Criteria:\n{1}",
    "İnclusion Criteria:\n{0}\nExclusion:\n{1}",
    "{0}",
    "",
]
FIELD_VALUES = {
    "title": ["Plain", "", ' padded, "quoted"\r\n\\ ', "Ünï😀", "\\.", "#1"],
    "official_title": ["Long", 12],
    "lead_sponsor": [
        "Acme",
        "Acme",
        " ACME ",
        "Ärzte",
        "ärzte",
        "",
        "  ",
        *"abcdefghijklmnop",
    ],
    "sponsor_class": ["OTHER", "OTHER", "OTHER", "other"],
    "study_type": ["INTERVENTIONAL"] * 5 + ["OBSERVATIONAL", "interventional ", ""],
    "phases": [
        [],
        ["PHASE2"],
        ["PHASE2", "PHASE3"],
        ["PHASE4", "PHASE4", None],
        ["NA"],
        "PHASE2",
    ],
    "enrollment": [0, 50, 50, 120, "120", "many", 2**40, -5],
    "overall_status": ["RECRUITING"] * 5 + ["COMPLETED", "recruiting"],
    "start_date_raw": [
        "2020-01",
        "2021-13-45",
        "2021-02",
        "2023-05-01",
        "2024",
        "2024-01\n",
        "٢٠٢٤-01",
    ],
    "conditions": [
        ["Obesity"],
        ["Obesity", " obesity "],
        ["Asthma", "OBESITY", None],
        ["Émphysema", ""],
        [],
    ],
    "interventions": [
        [],
        [
            {"type": "DRUG", "name": "Pill", "dose": 5},
            {"name": " PILL"},
            {"description": "x"},
        ],
    ],
    "min_age_raw": [
        "18 Years",
        "1 year",
        "216 MONTHS",
        "1461 Days",
        "26 Weeks",
        "48 Hours",
        "18",
        "18 Years ",
    ],
    "max_age_raw": [
        "65 Years",
        "65 Years",
        "17 Years",
        "N/A",
        "5 Minutes",
        "2 Wee\u212as",
    ],
    "sex": ["ALL"] * 4 + ["FEMALE", "MALE", "female"],
    "healthy_volunteers": [True, False, "perhaps"],
}
NUMERIC_FACT_VALUES = {
    "min_bmi": [None, None, 25, 27.5, 30, 30.0, 32, 35, 5, 95],
    "max_bmi": [None, None, None, 29.9, 32, 40, 4e1, 100],
    "hba1c_threshold": [None, None, 6.5, 7, 53],
}
NUMBER_CELLS = [
    None,
    "",
    " ",
    "30",
    "30",
    "30.005",
    "30.01",
    "7.01",
    "\t27.5\u00a0",
    "+3e1",
    ".5",
    "32.",
    "53",
]
INVALID_NUMBER_CELLS = ["7%", "7d", "27,5", "NaN", "3 0", "٣٠"]
FLAG_CELLS = [
    "TRUE",
    "FALSE",
    "FALSE",
    "FALSE",
    " true\u2003",
    "False\t",
    "yes",
    "1",
    "",
    None,
]


def _pick_skewed_key(rng: Random) -> str:
    return KEYS[0] if rng.random() < 1 / 3 else rng.choice(KEYS)


def _criteria(rng: Random) -> str:
    if rng.random() < 1 / 3:
        return ELIGIBILITY_TEMPLATES[0].format(
            INCLUSION_CRITERIA[0], EXCLUSION_CRITERIA[0]
        )
    return rng.choice(ELIGIBILITY_TEMPLATES).format(
        *(
            "\n".join(rng.choices(criteria, k=3))
            for criteria in (INCLUSION_CRITERIA, EXCLUSION_CRITERIA)
        )
    )


def _document(rng: Random, key) -> dict:
    values = {name: rng.choice(choices) for name, choices in FIELD_VALUES.items()}
    values["criteria_text"] = _criteria(rng)
    fields = {
        name: value if rng.random() > 0.05 else None
        for name, value in values.items()
        if rng.random() > 0.07
    }
    doc = document(key, **fields)
    if rng.random() < 0.15:
        module = rng.choice(
            [
                "designModule",
                "conditionsModule",
                "newModule",
                "ünusual.name",
                "DesignModule",
            ]
        )
        doc["protocolSection"][module] = rng.choice([None, {}, [], "withheld", 7])
    return doc


def _studies(rng: Random) -> list[dict]:
    payloads = [
        json.dumps(_document(rng, key), ensure_ascii=rng.random() < 0.5)
        for key in STORED_KEYS
    ]
    payloads[3:10] = [
        None,
        "",
        "[1]",
        "null",
        '{"protocolSection": 3}',
        payloads[8][:-9],
        payloads[9] + " tail",
    ]
    return [
        {
            "nct_id": key,
            "payload": payload,
            "ingested_at": at(-n),
            "source_batch": rng.choice(["b1", "b3", "b5"]),
        }
        for n, (key, payload) in enumerate(zip(STORED_KEYS, payloads))
    ]


def _generate_pages(rng: Random) -> list[dict]:
    def make_study():
        if rng.random() < 0.15:
            return rng.choice(
                [
                    None,
                    0,
                    "withheld",
                    [],
                    {},
                    document(""),
                    document(None),
                    document(17),
                ]
            )
        return _document(rng, _pick_skewed_key(rng))

    def make_pages(batch: str, num_pages: int, **first_page_fields) -> list[dict]:
        return [
            page(
                batch,
                n,
                [make_study() for _ in range(5)],
                n == num_pages,
                **(first_page_fields if n == 1 else {}),
            )
            for n in range(1, num_pages + 1)
        ]

    pages = (
        make_pages("long", 16, totalCount=80)
        + make_pages("short", 2, totalCount=11)
        + make_pages("a b/ü%20:=", 1)
    )
    corruptions = [
        {"http_status": 503},
        {"body": None},
        {"body": "<html>"},
        {"body": '{"studies": [{"a": 1}'},
        {"body": '{"studies": [], "nextPageToken": "t3"}'},
        {"body": '{"studies": {"a": 1}, "nextPageToken": "t3"}'},
        {"body": json.dumps({"studies": [document("NCT149")], "nextPageToken": ""})},
        {"page_token": "T2"},
    ]
    for i, corruption in enumerate(corruptions):
        first, second, third = make_pages(f"damaged{i}", 3, totalCount="15")
        pages += [first, second | corruption, third]
    pages += (
        make_pages("gap", 4)[::2]
        + make_pages("headless", 3)[1:]
        + [make_pages("dead", 1)[0] | corruptions[0]]
    )
    return pages + rng.sample(pages, 6)


def _generate_batch_lines(rng: Random) -> list[dict]:
    def make_line():
        if rng.random() < 0.12:
            return rng.choice(
                [
                    None,
                    "",
                    " \t",
                    "[1]",
                    "7",
                    "null",
                    '{"nct_id": 5, "source_batch": "b2"}',
                ]
            )
        key = rng.choice([_pick_skewed_key(rng)] * 12 + ["", None])
        batch = rng.choice(["b1", "b2", "b3", "b4", "b6", ""])
        payload = _document(rng, key) if rng.random() > 0.05 else None
        return json.dumps(
            {"nct_id": key, "payload": payload, "source_batch": batch},
            indent=rng.choice([None, 0]),
        )

    def make_file(file_name: str, load: int, *extra_lines: str) -> list[dict]:
        return make_batch_lines(
            [*(make_line() for _ in range(18)), *extra_lines], file_name, load
        )

    lines = [
        *make_file("studies_a.ndjson", 1),
        *make_file("studies_b c%.ndjson", 1),
        *make_file("studies_a.ndjson.tmp", 1, "not JSON"),
        *make_file(
            "studies_a.ndjson", 2, '{"nct_id": "NCT001", "source_batch": "b9", "payl'
        ),
        *make_file("notes.txt", 3),
        *make_file("studies_.ndjson", 4),
        *make_file(
            "studies_c.ndjson",
            5,
            '{"nct_id": "NCT001", "source_batch": "b9"}{"nct_id": "NCT002"}',
        ),
        *make_batch_lines([None, " "], "studies_blank.ndjson", 6),
        *make_file("studies_a.ndjson", 7),
        *make_file("studies_d.ndjson", 7),
    ]
    return lines + rng.sample(lines, 15)


def _generate_calls(rng: Random) -> list[dict]:
    def make_reply_text():
        facts = answer(
            **{
                name: rng.choice(choices)
                for name, choices in NUMERIC_FACT_VALUES.items()
            },
            **{name: rng.random() < 0.2 for name in FACTS.flags},
        )
        valid_usage = {
            "prompt_tokens": rng.randrange(300, 900),
            "completion_tokens": 80,
        }
        usage = rng.choice(
            [valid_usage] * 6 + [None, {"prompt_tokens": "5"}, {"completion_tokens": 9}]
        )
        valid_reply = reply(
            dict(rng.sample(list(facts.items()), len(facts))), usage=usage
        )
        invalid_answers = [
            None,
            [facts],
            json.dumps(facts),
            {},
            {name.upper(): value for name, value in facts.items()},
            facts | {"note": 1, "Zone": None},
            facts | {"min_bmi": "30", "requires_diabetes": "true"},
            facts | {"excludes_pregnancy": None},
            facts | {"max_bmi": True, "excludes_diabetes": 0},
        ]
        invalid_replies = [
            None,
            None,
            "",
            "null",
            "{}",
            valid_reply[:-3],
            valid_reply + "}",
        ]
        invalid_replies += [
            reply(invalid_answer, usage=usage) for invalid_answer in invalid_answers
        ]
        return valid_reply if rng.random() < 0.82 else rng.choice(invalid_replies)

    runs = ["production"] * 4 + [
        "eval_first",
        "eval_refined",
        "eval_refined",
        "Production",
    ]
    calls = []
    for call_id in rng.sample(range(10_000), 900):
        minute = 30 * rng.randrange(130) + rng.choice([0, 0, 0, 1e-6])
        logged_at = at(minute + rng.choice([0, 0, 60, 60.01, 5000]))
        calls.append(
            make_call(
                call_id,
                _pick_skewed_key(rng),
                minute,
                make_reply_text(),
                rng.choice(runs),
            )
            | {"logged_at": logged_at}
        )
    return calls + rng.sample(calls, 40)


def _generate_labels(rng: Random) -> list[dict]:
    labels = [
        {
            "sheet_name": 'big, "odd".csv' if n % 3 == 0 else f"sheet{n % 20}.csv",
            "row_no": 2 * n + 1,
            "labeler": rng.choice(["ann", "ann", "bo", "Bo", "", "production", None]),
            "nct_id": rng.choice([_pick_skewed_key(rng)] * 15 + [None, "", "unknown"]),
            "title": rng.choice([None, *FIELD_VALUES["title"]]),
            **{name: rng.choice(NUMBER_CELLS) for name in FACTS.numbers},
            **{name: rng.choice(FLAG_CELLS) for name in FACTS.flags},
            "note": rng.choice([None, 'one, "two"\nthree\r\n', "\\"]),
        }
        for n in range(300)
    ]
    for row_index, cell in zip([1, 2, 4, 5, 7, 8], INVALID_NUMBER_CELLS):
        labels[row_index][rng.choice(FACTS.numbers)] = cell
    return labels


def _generate_patients(rng: Random) -> list[dict]:
    flag_values = [False, False, True, None]
    return [
        {
            "patient_id": patient_id,
            "asked_at": at(rng.randrange(9000)),
            "main_condition": rng.choice(
                ["Obesity", " OBESITY", "asthma", "Émphysema", "émphysema", "", None]
            ),
            "bmi": rng.choice(
                [
                    None,
                    float("nan"),
                    float("inf"),
                    0.0,
                    25.0,
                    29.9,
                    30.0,
                    32.0,
                    rng.uniform(15, 45),
                ]
            ),
            "has_diabetes": rng.choice(flag_values),
            "had_bariatric_surgery": rng.choice(flag_values),
            "is_pregnant": rng.choice(flag_values),
            "age_years": rng.choice([None, -1, 0, 4, 17, 18, 40, 40, 65, 66]),
            "sex": rng.choice(["FEMALE", "MALE", "ALL", "female", None]),
        }
        for patient_id in range(250)
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    rows_by_table = {
        "studies_raw": _studies(rng),
        "api_pages": _generate_pages(rng),
        "batch_lines": _generate_batch_lines(rng),
        "model_replies": _generate_calls(rng),
        "hand_labels": _generate_labels(rng),
        "patients": _generate_patients(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}
