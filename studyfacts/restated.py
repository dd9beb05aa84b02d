"""Reference implementations of the jobs in plain DuckDB SQL, used to independently verify their results.

Each file in a ``sql`` directory contains one query, named for what it computes. It references input tables by
name, along with any other queries listed on its ``-- uses:`` line. The SQL favours clarity over
performance, including pairwise joins, and is only intended for small datasets.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (
        resources.files("studyfacts") / package / "sql"
        for package in ("plans", "streaming")
    )
    files = (
        file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a single SQL statement for the query ``name``, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
