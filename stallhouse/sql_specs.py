"""Reference SQL specs that define the expected query results, in DuckDB's dialect.

Each package stores its specs in its ``sql`` folder, one file per result. A spec may select from the input tables and
from any other spec by name. A ``{name}`` placeholder inlines that spec instead, so its table references resolve in the
enclosing scope. Jobs never run these statements: they are an independent implementation for tests to compare against.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_spec_names() -> list[str]:
    """Return the sorted names of all SQL specs."""
    return sorted(_load_statements())


def prepend_spec_dependencies(statement: str) -> str:
    """Make ``statement`` self-contained by prepending its transitive dependencies as CTEs and inlining placeholders."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS (\n{sql}\n)" for name, sql in dependencies.items()
        )
        statement = f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
    return _PLACEHOLDER_PATTERN.sub(lambda match: get_spec_sql(match[1]), statement)


def get_spec_sql(name: str) -> str:
    """Return the self-contained SQL for the named spec."""
    return prepend_spec_dependencies(_load_statements()[name])
