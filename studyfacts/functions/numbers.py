"""Expressions for rounding, comparing and formatting numbers."""

from __future__ import annotations

from studyfacts.functions.sql import literal
from studyfacts.functions.text import ascii_lower

# Two numeric answers match if their absolute difference is strictly less than this.
TOLERANCE = 0.01

# Hours per registry age unit, assuming a year of 365.25 days and twelve equal months.
HOURS_PER_UNIT = {"hour": 1, "day": 24, "week": 168, "month": 730.5, "year": 8766}


def rounded_quotient(dividend: str, divisor: str | int) -> str:
    """Divide two non-negative integers, rounding half up. Null if the divisor is zero.

    Integer arithmetic avoids the floating-point error that can round an exact half the wrong way.
    """
    return f"((2L * ({dividend}) + ({divisor})) DIV nullif(2L * ({divisor}), 0))"


def rounded_ratio(dividend: str, divisor: str | int, digits: int) -> str:
    """Return the quotient of two non-negative integers as a double, rounded half up to ``digits`` places."""
    scale = 10**digits
    return f"({rounded_quotient(f'{scale}L * ({dividend})', divisor)} / {scale}D)"


def percent(part: str, total: str, digits: int = 1) -> str:
    """Return ``part`` as a percentage of ``total``, rounded half up. Null if ``total`` is zero."""
    return rounded_ratio(f"100L * ({part})", total, digits)


def values_match(left: str, right: str, tolerance: float = 0.0) -> str:
    """Check whether two values are both null, are equal, or differ by less than ``tolerance``. Never null."""
    if not tolerance:
        return f"({left} <=> {right})"
    within_tolerance = f"abs({left} - {right}) < {literal(float(tolerance))}"
    return f"({left} <=> {right} OR coalesce({within_tolerance}, false))"


def format_decimal(number: str) -> str:
    """Format a double as the shortest decimal string that round-trips, without an exponent or trailing ``.0``."""
    # Very large and very small doubles are cast to scientific notation, and not always with the fewest digits.
    candidates = f"transform(sequence(0, 16), n -> format_string('%.' || n || 'e', abs({number})))"
    shortest = (
        f"slice(filter({candidates}, text -> double(text) = abs({number})), 1, 1)"
    )
    digits = "replace(substring_index(text, 'e', 1), '.')"
    point_position = "(int(substring_index(text, 'e', -1)) + 1)"
    plain_notation = f"""CASE
        WHEN {point_position} <= 0 THEN '0.' || repeat('0', -{point_position}) || {digits}
        WHEN {point_position} >= length({digits}) THEN rpad({digits}, {point_position}, '0')
        ELSE left({digits}, {point_position}) || '.' || substr({digits}, {point_position} + 1) END"""
    return f"""if(
        contains(string({number}), 'E'),
        if({number} < 0, '-', '') || transform({shortest}, text -> {plain_notation})[0],
        regexp_replace(string({number}), '[.]0$', ''))"""


def age_in_years(age: str) -> str:
    """Convert a registry age such as ``18 Years`` or ``6 Months`` to years. Null for any other format."""
    pattern = literal(rf"(?i)\A([0-9]+) ({'|'.join(HOURS_PER_UNIT)})s?\z")
    amount, unit = (f"regexp_extract({age}, {pattern}, {group})" for group in (1, 2))
    unit_entries = ", ".join(
        f"'{name}', {literal(float(hours))}" for name, hours in HOURS_PER_UNIT.items()
    )
    hours = f"double(nullif({amount}, '')) * try_element_at(map({unit_entries}), {ascii_lower(unit)})"
    return f"({hours} / {HOURS_PER_UNIT['year']})"
