"""Parse manually entered cells in label sheets.

Spark's casts are too lenient for this: they accept ``7d`` as 7.0 and ``yes`` as true.
"""

from __future__ import annotations

from studyfacts.functions.sql import literal

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _whitespace_padded_pattern(pattern: str) -> str:
    return literal(rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z")


def number(cell: str) -> str:
    """Parse ``cell`` as a decimal number, or return null if it is blank or invalid."""
    number_text = f"regexp_extract({cell}, {_whitespace_padded_pattern(f'({_DECIMAL_PATTERN})')}, 1)"
    return f"double(nullif({number_text}, ''))"


def is_bad_number(cell: str) -> str:
    """Check whether ``cell`` is neither blank nor a decimal number. Never null."""
    return f"coalesce({cell} NOT RLIKE {_whitespace_padded_pattern(f'(?:{_DECIMAL_PATTERN})?')}, false)"


def flag(cell: str) -> str:
    """Parse ``cell`` as a case-insensitive ``true`` or ``false``, or return null for anything else."""
    return (
        f"CASE WHEN {cell} RLIKE {_whitespace_padded_pattern('(?i)false')} THEN false "
        f"WHEN {cell} RLIKE {_whitespace_padded_pattern('(?i)true')} THEN true END"
    )
