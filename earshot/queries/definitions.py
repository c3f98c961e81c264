"""Reference SQL definitions of the queries, in DuckDB's dialect, used by tests to verify results.

They favour clarity over speed and share no code with the library. A file may begin with
``-- uses: a, b`` lines to declare dependencies on other files and read their results as tables.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}
_USES_PREFIX = "-- uses: "


def has_definition(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement that computes ``name`` from views of the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(", "):
                ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
