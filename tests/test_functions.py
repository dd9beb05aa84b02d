"""Tests for the SQL expression builders, with expected values computed in plain Python."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyfacts.functions import cells, json_text, numbers, text
from studyfacts.functions.sql import literal
from tests.support import evaluate_expression


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "a\nb😀",
        "\\u0041",
        "",
        7,
        -1.5e-9,
        float("inf"),
    ]
    values += [True, None, datetime(2025, 3, 9, 2, 30, 0, 1), ["x", "y"]]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


def test_percent_rounds_half_up(spark):
    numerators, denominators = zip(
        *(
            (numerator, denominator)
            for denominator in (8, 16, 400, 20_000)
            for numerator in range(0, 260, 3)
        )
    )
    for digits in (1, 2):
        step = Decimal(10) ** -digits
        expected = [
            float((100 * Decimal(n) / d).quantize(step, ROUND_HALF_UP))
            for n, d in zip(numerators, denominators)
        ]
        assert (
            evaluate_expression(
                spark, numbers.percent("p", "w", digits), p=numerators, w=denominators
            )
            == expected
        )
    assert evaluate_expression(spark, numbers.percent("p", "w"), p=[0], w=[0]) == [None]


@pytest.mark.parametrize(
    "left, right, with_tolerance, exactly",
    [
        (None, None, True, True),
        (30.0, None, False, False),
        (-999.0, None, False, False),
        (30.005, 30.0, True, False),
        (30.01, 30.0, False, False),
        (7.01, 7.0, True, False),
    ],
)
def test_values_match_with_and_without_tolerance(
    spark, left, right, with_tolerance, exactly
):
    columns = {
        "a": pa.array([left], pa.float64()),
        "b": pa.array([right], pa.float64()),
    }
    assert evaluate_expression(
        spark, numbers.values_match("a", "b", numbers.TOLERANCE), **columns
    ) == [with_tolerance]
    assert evaluate_expression(spark, numbers.values_match("a", "b"), **columns) == [
        exactly
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.floats(-1e15, 1e15), min_size=30, max_size=30))
def test_format_decimal_returns_shortest_round_trip_string(spark, samples):
    values = [
        30.0,
        27.5,
        1e7,
        12345678.9,
        -2.5e-5,
        2e23,
        *(round(value, 20) for value in samples),
    ]
    expected = [format(Decimal(repr(value)).normalize(), "f") for value in values]
    assert evaluate_expression(spark, numbers.format_decimal("x"), x=values) == expected


def test_parses_age_in_years(spark):
    ages = {
        "18 Years": 18.0,
        "6 MONTHS": 0.5,
        "1461 Days": 4.0,
        "1461 Weeks": 28.0,
        "8766 Hour": 1.0,
    }
    ages |= dict.fromkeys(
        ["N/A", "18", "18  Years", "18 Years\n", "1.5 Years", "5 Minutes", None]
    )
    assert evaluate_expression(
        spark, numbers.age_in_years("age"), age=list(ages)
    ) == list(ages.values())


def test_parses_numeric_cells(spark):
    valid = {
        " 27.5\t": 27.5,
        "\u00a030\u2003": 30.0,
        "-.5e1": -5.0,
        "7.": 7.0,
        "": None,
        " ": None,
        None: None,
    }
    invalid = ["7%", "7d", "27,5", "NaN", "Infinity", "0x1", "1_0", ".", "e3", "٧"]
    assert evaluate_expression(spark, cells.number("c"), c=list(valid)) == list(
        valid.values()
    )
    assert evaluate_expression(
        spark, cells.is_bad_number("c"), c=[*valid, *invalid]
    ) == [False] * len(valid) + [True] * len(invalid)


def test_parses_boolean_cells(spark):
    flags = {"TRUE": True, " true\u00a0": True, "False\t": False}
    flags |= dict.fromkeys(["yes", "1", "", "T", "fal\u017fe", None])
    assert evaluate_expression(spark, cells.flag("c"), c=list(flags)) == list(
        flags.values()
    )


def test_case_folding_is_ascii_only(spark):
    kelvin_sign = "\u212a"
    texts = ["KIDNEY", f"{kelvin_sign}IDNEY", "KİDNEY"]
    assert evaluate_expression(spark, text.contains_any("t", "kidney"), t=texts) == [
        True,
        False,
        False,
    ]
    assert evaluate_expression(spark, text.ascii_lower("t"), t=texts) == [
        "kidney",
        f"{kelvin_sign}idney",
        "kİdney",
    ]
    assert evaluate_expression(
        spark, text.contains_any("t", "a.c (x)"), t=["A.C (X)", "abc x"]
    ) == [True, False]


def test_json_validation_is_strict(spark):
    # Synthetic inputs, most of them intentionally malformed.
    valid = ['{"a": 1}', " [1, {}] ", "7", "null", '"x"', '{"a": 1, "a": 2}']
    malformed = [
        "",
        " ",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        "1 2",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        '"\t"',
    ]
    malformed += [
        '{"a": 1},"x":1',
        '{"a": 1},{"a": 2}',
        '{"a": 1}],"x":[2',
        '{"a": 1}]',
        '"a","b":{}',
    ]
    results = evaluate_expression(
        spark, json_text.is_json("t"), t=[*valid, *malformed, None]
    )
    assert results == [True] * len(valid) + [False] * (len(malformed) + 1)
    for parse_expr in (
        json_text.parse_variant("t"),
        json_text.parse_as("t", "struct<a: int>"),
    ):
        assert evaluate_expression(
            spark, f"{parse_expr} IS NULL", t=[valid[0], *malformed]
        ) == [False] + [True] * len(malformed)


def test_build_struct_type_rejects_overlapping_paths():
    with pytest.raises(ValueError):
        json_text.build_struct_type({"a": "string", "a.b": "string"})
