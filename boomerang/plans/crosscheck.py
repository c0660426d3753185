"""DuckDB reference queries that independently verify job results. They are not designed to scale.

Each `NAME.sql` is located next to the job of the same name, or defines a step shared by several jobs.
A file whose first line is `-- uses: a, b` can query the results of those files as tables.
"""

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _files()


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_files()[step].read_text()})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _resolve_dependencies(name: str) -> list[str]:
    """Return `name` and its transitive dependencies in topological order."""
    first_line = _files()[name].read_text().partition("\n")[0]
    deps = (
        first_line.removeprefix(USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            [*(step for dep in deps for step in _resolve_dependencies(dep)), name]
        )
    )
