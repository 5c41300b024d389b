"""Equivalent DuckDB SQL for the named queries, used to validate their results against a second engine.

Each statement is stored under the query's name in the ``sql`` directory next to the query's module. A line
``-- uses: a, b`` includes the statements ``a.sql`` and ``b.sql`` as CTEs.
"""

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_equivalent_sql(query: Callable) -> str | None:
    """Return a named query's SQL over views named after the input tables, or None if it has no SQL equivalent."""
    return load_sql_statement(query.__name__) if query.__name__ in _SQL_FILES else None


def load_sql_statement(name: str) -> str:
    """Load the statement in ``<name>.sql``, recursively inlining its dependencies as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{load_sql_statement(cte_name)})"
        for cte_name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
