"""Reference SQL for the named queries, written in DuckDB's dialect against the input tables.

The statements define each query's expected result and are not optimized for scale. The tests compare the
Spark jobs against them. Each is stored in the ``sql`` folder next to its query. ``{{name}}`` is a placeholder
for a shared subquery from this package's own ``sql`` folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_SUBQUERY_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def expand_subqueries(sql: str) -> str:
    """Recursively replace ``{{name}}`` placeholders with the shared subqueries."""
    sql_dir = files("desklake") / "sql"
    return _SUBQUERY_PLACEHOLDER.sub(
        lambda match: f"(\n{expand_subqueries((sql_dir / f'{match[1]}.sql').read_text('utf-8'))})",
        sql,
    )


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a named query, or ``None`` if it has no exact SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        expand_subqueries(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )
