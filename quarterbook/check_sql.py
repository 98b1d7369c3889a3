"""DuckDB reference queries for validating job output on data that fits on one machine.

Each query is a `.sql` file next to its job. A query can declare dependencies on other queries in its
first line: `-- uses: a, b`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    """Return the sorted names of the available reference queries."""
    return sorted(_SQL_FILES)


def build_query(name: str) -> str:
    """Build the named query with its dependencies as CTEs. Expects views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
            uses_match = re.match(r"-- uses: (.+)", sql)
            for dependency in uses_match[1].split(", ") if uses_match else ():
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH RECURSIVE {definitions}\nSELECT * FROM {name}"
