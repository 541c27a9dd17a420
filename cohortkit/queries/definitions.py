"""Reference implementations of the queries in plain DuckDB SQL.

``sql/<query>.sql`` is written for clarity rather than scale, and tests compare each query against
it. Shared CTEs live in ``sql/shared``. A ``-- uses:`` line declares a file's dependencies. The raw
tables must be registered as views under their source names.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def _read_sql(name: str) -> str:
    query_path = _SQL_DIR / f"{name}.sql"
    shared_path = _SHARED_SQL_DIR / f"{name}.sql"
    return (query_path if query_path.exists() else shared_path).read_text(
        encoding="utf-8"
    )


def _iter_dependencies(sql: str) -> Iterator[str]:
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in dependencies.split(", "):
            yield from _iter_dependencies(_read_sql(name))
            yield name


def inline_dependencies(sql: str) -> str:
    """Return a single SQL statement with all transitive dependencies inlined as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_sql(name)})"
        for name in dict.fromkeys(_iter_dependencies(sql))
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"answer AS (\n{sql})"]) + "\nSELECT * FROM answer"
    )


def sql_definition(name: str) -> str:
    """Return the standalone reference SQL for a query."""
    return inline_dependencies(_read_sql(name))


def sql_definitions() -> dict[str, str]:
    """Return all standalone reference SQL definitions, keyed by query name."""
    return {
        file.stem: sql_definition(file.stem) for file in sorted(_SQL_DIR.glob("*.sql"))
    }
