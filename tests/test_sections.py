"""Tests for parsing JSON documents and splitting criteria text into sections."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from studyfacts.operators import documents, sections
from studyfacts.operators.rows import create_small_dataframe
from studyfacts.plans.criteria import (
    split_criteria_lenient,
    split_criteria_strict,
    split_spot_check,
)
from studyfacts.sources.store import Store
from studyfacts.spec import Field, SectionHeaders
from tests.support import query_reference_rows, rows, collect_sorted_tuples


def texts(spark, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "criteria_text string"
    )


def test_lenient_split_handles_each_header_layout(spark):
    expected = {
        "Inclusion Criteria: a\n\nExclusion Criteria: b": (
            "Inclusion Criteria: a\n\n",
            "Exclusion Criteria: b",
            "BOTH_HEADERS",
        ),
        "İ😀 Key INCLUSION CRITERIA a Key exclusion criteria b ": (
            "INCLUSION CRITERIA a Key",
            "exclusion criteria b",
            "BOTH_HEADERS",
        ),
        "Inclusion Criteria: no exclusion criteria met. Exclusion Criteria: b": (
            "Inclusion Criteria: no",
            "exclusion criteria met. Exclusion Criteria: b",
            "BOTH_HEADERS",
        ),
        "Exclusion Criteria: b Inclusion Criteria: a": (
            "Inclusion Criteria: a",
            "Exclusion Criteria: b Inclusion Criteria: a",
            "EXCLUSION_FIRST",
        ),
        "Inclusion Criteria: a": ("Inclusion Criteria: a", None, "INCLUSION_ONLY"),
        "Exclusion Criteria: b": (None, "Exclusion Criteria: b", "EXCLUSION_ONLY"),
        "Inclusion: a Exclusion: b": (None, None, "NO_HEADERS"),
        "": (None, None, "NO_HEADERS"),
    }
    split_df = sections.split_lenient(texts(spark, [*expected, None]))
    assert {row[0]: row[2:] for row in collect_sorted_tuples(split_df)} == expected


TEXT_FRAGMENTS = st.sampled_from(
    ["Inclusion Criteria", "inclusion criteria", "EXCLUSION CRITERIA", " ", "\n", "İ😀"]
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4), max_size=7).map("".join),
        min_size=25,
        max_size=25,
    )
)
def test_strict_split_uses_first_headers_or_flags_text(spark, criteria_texts):
    for (
        text,
        char_count,
        inclusion,
        exclusion,
        _,
        needs_llm_split,
    ) in collect_sorted_tuples(sections.split_strict(texts(spark, criteria_texts))):
        inclusion_match, exclusion_match = (
            re.search(f"{word} criteria", text, re.I | re.A)
            for word in ("inclusion", "exclusion")
        )
        assert char_count == len(text)
        if (
            inclusion_match
            and exclusion_match
            and inclusion_match.start() < exclusion_match.start()
        ):
            expected_sections = text[
                inclusion_match.start() : exclusion_match.start()
            ].strip(" "), text[exclusion_match.start() :].strip(" ")
            assert (inclusion, exclusion, needs_llm_split) == (
                *expected_sections,
                False,
            )
        else:
            assert (inclusion, exclusion, needs_llm_split) == (None, None, True)


def test_strict_split_supports_custom_headers(spark):
    split_df = sections.split_strict(
        texts(spark, ["x Who (may) join: a Barred: b"]),
        SectionHeaders("who (may)", "barred"),
    )
    assert collect_sorted_tuples(
        split_df.select("inclusion_text", "exclusion_text")
    ) == [("Who (may) join: a", "Barred: b")]


def test_text_loss_of_exactly_20_percent_is_within_threshold(spark):
    retained_text = "Inclusion Criteria:aExclusion Criteria:b"
    criteria_df = sections.split_strict(
        texts(spark, ["x" * 10 + retained_text, "x" * 11 + retained_text])
    )
    assert collect_sorted_tuples(sections.measure_text_loss(criteria_df)) == [
        (2, 1, 21)
    ]


def test_strict_split_overwrites_lenient_table(spark, awkward_dir, store_dir):
    lenient_df = split_criteria_lenient(spark, awkward_dir, store_dir)
    split_criteria_strict(spark, awkward_dir, store_dir)
    stored_df = Store(spark, store_dir).table("core.trial_criteria").read()
    assert stored_df.columns == [*lenient_df.columns, "needs_llm_split"]
    assert stored_df.count() == lenient_df.count()


def test_spot_check_samples_prefixes_of_unflagged_sections(spark, awkward_dir):
    unflagged_rows = {
        (row["nct_id"], row["inclusion_text"][:90], row["exclusion_text"][:90])
        for row in query_reference_rows("split_criteria_strict", awkward_dir)
        if not row["needs_llm_split"]
    }
    sampled_rows = set(collect_sorted_tuples(split_spot_check(spark, awkward_dir)))
    assert len(sampled_rows) == 8 and sampled_rows < unflagged_rows
    assert (
        set(collect_sorted_tuples(split_spot_check(spark, awkward_dir, seed=1)))
        != sampled_rows
    )
    assert (
        set(collect_sorted_tuples(split_spot_check(spark, awkward_dir, size=1000)))
        == unflagged_rows
    )


def test_type_mismatch_or_duplicate_json_key_does_not_affect_other_fields(spark):
    fields = [
        Field("n", "a.n", "bigint"),
        Field("tags", "a.tags", "array<string>"),
        Field("s", "odd name"),
    ]
    expected = {
        '{"a": {"n": "120", "tags": ["x", 1, null]}, "odd name": "s"}': (
            120,
            ["x", "1", None],
            "s",
        ),
        '{"a": {"n": 120.0, "tags": "x"}, "odd name": ""}': (120, None, ""),
        '{"a": {"n": 120.5, "tags": []}}': (None, [], None),
        '{"a": {"n": true}, "z": 1, "z": 2, "odd name": "s"}': (None, None, "s"),
        '{"a": [{"n": 1}], "odd name": "s"}': (None, None, "s"),
        '{"A": {"n": 1}}': (None, None, None),
        '{"odd name": "s", "a": {"n": 1}': (None, None, None),
    }
    df = create_small_dataframe(
        spark,
        [(payload, payload) for payload in expected],
        "original string, payload string",
    )
    assert {
        row["original"]: tuple(row.values())[1:]
        for row in rows(documents.flatten_payload(df, fields))
    } == expected
