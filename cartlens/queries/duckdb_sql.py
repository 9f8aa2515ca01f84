"""DuckDB reference queries that the tests use to validate the Spark results.

Each file in ``sql/`` is named for what it computes and is written for clarity, not for speed. A
``-- uses: a, b`` directive includes ``a.sql`` and ``b.sql`` as CTEs. ``a as b`` overrides
``b.sql`` with ``a.sql`` for all dependencies listed after it.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _add_with_dependencies(query_ref: str, ctes: dict[str, str]) -> None:
    """Add a query to ``ctes`` after its transitive dependencies, keeping any existing definitions."""
    query_name, _, alias = query_ref.partition(" as ")
    sql = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    for directive in _USES_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            _add_with_dependencies(dependency, ctes)
    ctes.setdefault(alias or query_name, sql)


def standalone_sql(name: str) -> str:
    """Build a query with its dependencies inlined as CTEs. Input tables must be registered by name."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
