"""Path-level change detection between versions of a JSON document, at any nesting depth.

Documents are compared as JSON values. Whitespace, escaping, object key order and number formatting are ignored;
array order is significant. Each version is reduced to its leaf hashes map-side, so the comparison never shuffles
full documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from studyfacts.functions import variants
from studyfacts.functions.sql import to_columns, let, literal, struct
from studyfacts.operators.documents import parsed
from studyfacts.operators.rows import with_columns_evaluated_once
from studyfacts.preset import KEY
from studyfacts.spec import Field


def with_leaves(df: DataFrame, column: str = "payload") -> DataFrame:
    """Replace the JSON documents in ``column`` with their ``leaves``. Null or malformed documents have no leaves."""
    return with_columns_evaluated_once(
        parsed(df, column), leaves=variants.leaves(column)
    ).drop(column)


def compare_versions(
    versions_df: DataFrame, order_by: Sequence[str], key: str = KEY
) -> DataFrame:
    """Diff each version of a ``key`` against the previous one, replacing ``leaves`` with ``changes``.

    Versions are sorted by ``order_by``, and the first version of each key is dropped. ``changes`` lists each ``path``
    that differs, with all elements of an array sharing the path ``[]``. Its ``change`` is ``added`` if the path had
    no leaf before, ``removed`` if it has none now, and ``changed`` otherwise. All versions of a key are shuffled to
    one task, so pass one version per load or batch rather than every occurrence.
    """
    window = f"PARTITION BY {key} ORDER BY {', '.join(order_by)}"
    with_previous_df = versions_df.selectExpr(
        "*", f"lag(leaves) OVER ({window}) AS _before"
    ).filter("_before IS NOT NULL")
    diff_paths = _leaf_paths_expr(
        "concat(array_except(leaves, _before), array_except(_before, leaves))"
    )
    paths_by_change_type = {
        "added": "array_except(now, earlier)",
        "removed": "array_except(earlier, now)",
        "changed": f"array_intersect({diff_paths}, array_intersect(now, earlier))",
    }
    change_arrays = (
        f"transform({paths}, path -> {struct('path', change=literal(change_type))})"
        for change_type, paths in paths_by_change_type.items()
    )
    changes_expr = let(
        "now",
        _leaf_paths_expr("leaves"),
        let(
            "earlier",
            _leaf_paths_expr("_before"),
            f"concat({', '.join(change_arrays)})",
        ),
    )
    return with_columns_evaluated_once(with_previous_df, changes=changes_expr).drop(
        "leaves", "_before"
    )


def count_changes(
    changes_df: DataFrame, group_by: str, field_groups: Mapping[str, Iterable[Field]]
) -> DataFrame:
    """Per ``group_by`` value, count ``updated`` documents, ``unchanged`` ones, and those changed in each field group.

    A field group counts as changed if there is a change at or below the path of any of its fields.
    """
    count_exprs = ["count(*) AS updated", "count_if(size(changes) = 0) AS unchanged"]
    for name, fields in field_groups.items():
        path_pattern = rf"^\$\.(?:{'|'.join(re.escape(field.path) for field in fields)})(?:\z|\.|\[\])"
        count_exprs.append(
            f"count_if(exists(changes.path, path -> path RLIKE {literal(path_pattern)})) AS {name}"
        )
    return changes_df.groupBy(group_by).agg(*to_columns(*count_exprs))


def _leaf_paths_expr(leaves: str) -> str:
    return f"transform({leaves}, leaf -> substr(leaf, {variants.LEAF_HASH_CHARS + 1}))"
