"""DuckDB SQL reference implementations used by the tests to verify each job's output.

``NAME.sql`` defines the job of that name over views of the input tables; ``parts/`` contains shared
subqueries. A ``-- uses: a, b AS c`` directive includes those files as common table expressions
(CTEs). The queries favour readability over performance and are never run by the jobs themselves.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _read(name: str, ctes: dict[str, str]) -> str:
    path = _SQL_DIR / f"{name}.sql"
    sql = (path if path.exists() else _SQL_DIR / "parts" / path.name).read_text(
        encoding="utf-8"
    )
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency, alias in re.findall(r"(\w+)(?: AS (\w+))?", directive):
            if (alias or dependency) not in ctes:
                ctes[alias or dependency] = _read(dependency, ctes)
    return sql


def load_definition(name: str) -> str:
    """Return the job's SQL as a self-contained query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    query = _read(name, ctes)
    cte_clauses = [
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    ]
    return (
        "WITH "
        + ",\n".join([*cte_clauses, f"result AS (\n{query})"])
        + "\nSELECT * FROM result"
    )
