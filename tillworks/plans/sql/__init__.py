"""DuckDB reference SQL that defines the expected results of the built-in queries over the shop's tables.

``<query>.sql`` corresponds to the function of the same name in ``tillworks.plans``. The statements
favour clarity over performance and may select from the views in ``shared``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def query_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def with_shared_views(statement: str) -> str:
    """Prepend a CTE for each shared view that the statement references, directly or transitively."""
    unvisited_views = {path.stem: path for path in (_SQL_DIR / "shared").glob("*.sql")}
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in unvisited_views:
                view_sql = unvisited_views.pop(token).read_text(encoding="utf-8")
                collect_ctes(view_sql)
                ctes[token] = f"{token} AS (\n{view_sql})"

    collect_ctes(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"


def load_statement(query_name: str) -> str:
    """Load a query's reference SQL as a self-contained statement."""
    return with_shared_views(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )
