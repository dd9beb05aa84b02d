"""SQL literals and basic helpers shared by the other expression builders."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Broadcast join threshold for narrow rows (keys and counts), equivalent to a few tens of megabytes.
BROADCAST_ROWS = 500_000


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Lists and tuples become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value)
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, str):
        # Spark applies ${...} variable substitution before parsing, even inside quotes.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        )
        return f"'{escaped}'"
    if isinstance(value, (list, tuple)):
        return array(literal(item) for item in value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def identifier(name: str) -> str:
    """Quote a column or field name so that it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct(*columns: str, **fields: str) -> str:
    """Build a struct of ``columns`` under their own names, followed by ``fields`` aliased by keyword."""
    aliased_fields = (f"{value} AS {name}" for name, value in fields.items())
    return f"struct({', '.join([*columns, *aliased_fields])})"


def rows(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes each input row into one row per struct."""
    return f"inline({array(structs)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def names_where(conditions: dict[str, str]) -> str:
    """Return an array of the names whose condition is true, preserving their order."""
    conditional_names = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact({array(conditional_names)})"


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL strings to columns, for methods such as ``agg`` that don't accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def choose_join_hint(row_count: int) -> str:
    """Return the join hint for ``row_count`` narrow rows: broadcast if small enough, otherwise sort-merge."""
    return "broadcast" if row_count <= BROADCAST_ROWS else "merge"
