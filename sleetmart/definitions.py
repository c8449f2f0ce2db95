"""Reference DuckDB queries that define each job's expected output from the raw tables.

Each package stores its queries in its ``sql`` folder, one file per result. They are brute-force implementations
written for clarity and share no logic with the Spark jobs, so tests can compare the two. A file declares
its dependencies with a line of the form ``-- uses: one, other as alias``.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_query_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_files())


def build_query(name: str) -> str:
    """Build a self-contained query from the named SQL file and its dependencies."""
    return with_dependencies(_read_sql(name))


def with_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for line in sql.splitlines():
            for dependency in (
                line.removeprefix(_DEPENDENCY_PREFIX).split(",")
                if line.startswith(_DEPENDENCY_PREFIX)
                else ()
            ):
                name, _, alias = dependency.strip().partition(" as ")
                if (alias or name) not in ctes:
                    resolve_dependencies(_read_sql(name))
                    ctes[alias or name] = _read_sql(name)

    resolve_dependencies(statement)
    ctes["result"] = statement
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
        + "\nSELECT * FROM result"
    )


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")
